"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), where docs is the stored result of
the stage before, and returns a DataFrame. All but the last return documents
with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import mixing, packing, passages, tokens, toxicity
from matchcast.llm.near_duplicates import near_duplicates
from matchcast.llm.rows import ROW, discard, store_documents, without_rows
from matchcast.session import scratch_path

# Working copies that the latest stage's result reads. Once that is stored, the next stage removes them.
_copies: list[str] = []


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    discard(spark, _copies)
    model = toxicity.train(docs, labels)
    rows = store_documents(docs, _copies)
    toxic = toxicity.score(rows.select(ROW, "text"), model).where("score >= 0.5")
    return without_rows(rows, toxic).select("_doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    discard(spark, _copies)
    rows = store_documents(docs, _copies)
    # Row numbers stand in for ids, so that null and repeated ids are judged by their texts alone.
    found = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return without_rows(rows, found.where(~F.col("kept")).select(F.col("doc_id").alias(ROW))).select("_doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur more than once."""
    discard(spark, _copies)
    return passages.remove_passages(docs, made=_copies).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, stored in the order of the mix."""
    discard(spark, _copies)
    # The mix deals documents into blocks by number, which equal documents may share.
    rows = docs.select(F.struct("*").alias("_doc"), "source", "text").withColumn(ROW, F.xxhash64("_doc"))
    counts = tokens.with_token_count(rows.select(ROW, "source", "text")).checkpoint()
    mixed = mixing.apply_mix(rows.drop("text"), mixing.plan_mix(counts, max_repeats=2))
    order = ["epoch", "mix_order", ROW]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, as pieces of documents with their places."""
    return packing.pack_pieces(packing.cut_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
