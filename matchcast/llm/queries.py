"""Corpus jobs over the tables of a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import centroids, languages, lengths, mixing, neighbours, packing, tokens, toxicity
from matchcast.llm.near_duplicates import near_duplicates
from matchcast.llm.passages import removal_report
from matchcast.llm.rows import ROW, with_row


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of a mix in which small sources appear up to four times.

    One row per appearance of a document: doc_id, source, n_tokens, epoch,
    mix_order, and the source's target weight.
    """
    docs = with_row(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    counts = tokens.with_token_count(docs).checkpoint()
    plan = mixing.plan_mix(counts, max_repeats=4)
    weights = plan.table.select(F.col("source").alias("_source"), "weight")
    return (mixing.apply_mix(counts, plan)
            .join(F.broadcast(weights) if plan.n_sources <= mixing.BROADCAST_SOURCES else weights,
                  F.col("source").eqNullSafe(F.col("_source"))).drop("_source", ROW))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, what a context limit at each occurring document length keeps and cuts."""
    counts = tokens.with_token_count(_table(spark, data_dir, "documents").select("source", "text"))
    histogram = lengths.length_histogram(counts, by=["source"]).checkpoint()
    return lengths.limit_totals(histogram, by=["source"])


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_pieces(packing.cut_documents(docs)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85 percent of their three-word shingles, by group."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, threshold=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that also occur elsewhere."""
    return removal_report(_table(spark, data_dir, "documents"), least=200)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from the labels outside one fold."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    held_out = toxicity.fold(F.col("doc_id")) == toxicity.HELD_OUT_FOLD
    return toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of 64 components in 40 clusters, after five rounds."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"), k=40, rounds=5, salt="2:")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents outside one fold."""
    docs = _table(spark, data_dir, "documents")
    held_out = languages.fold(F.col("doc_id")) == languages.HELD_OUT_FOLD
    found = languages.predict(docs, languages.train(docs))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
