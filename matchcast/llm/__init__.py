"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a corpus: mixing sources, chat formatting,
token length statistics, sequence packing, repeated-passage removal, toxicity
scoring, near-duplicate grouping, document fingerprints, nearest neighbours
and web archives. `queries` applies them to the tables of a data folder.
"""
