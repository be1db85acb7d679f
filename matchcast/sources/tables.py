"""Parquet tables the jobs start from.

Each reader selects its columns by name, so the scan reads only what the
query needs (Catalyst prunes further) and the column order is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven text columns of a canonical league file, in header order.
TEXT_COLUMNS = ["matchday", "date", "time", "home_team", "away_team", "result", "status"]

FIXTURE_COLUMNS = ["source_file", "row_no", *TEXT_COLUMNS]
FEED_LINE_COLUMNS = ["feed_name", "line_no", "line"]
FEED_NAME_COLUMNS = ["feed_name", "canonical_name"]
DROP_COLUMNS = ["drop_id", "source_file", "snapshot_seq", "exported_at", "landed_at"]
DROP_ROW_COLUMNS = ["drop_id", "row_no", *TEXT_COLUMNS]


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give a scan of few partitions as many as the session has task slots.

    A table stored as one or a few large row groups would otherwise run all
    of its row-level work (parsing, lookups, scoring) in one task. Such a
    table is hashed on its unique row key, which is skew-free and gives the
    same partitions when a lost task is recomputed. A table that already keeps
    half of the slots busy is left alone: shuffling all its rows, on every read,
    costs more than the idle slots do.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)


def read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical league rows: one row per data line of each league file."""
    rows = spark.read.parquet(_path(data_dir, "fixtures")).select(*FIXTURE_COLUMNS)
    return spread(rows, ["source_file", "row_no"])


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw provider feed files, one row per text line with its bytes."""
    rows = spark.read.parquet(_path(data_dir, "feed_lines")).select(*FEED_LINE_COLUMNS)
    return spread(rows, ["feed_name", "line_no"])


def read_feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider feed file name to canonical league file name."""
    return spark.read.parquet(_path(data_dir, "feed_names")).select(*FEED_NAME_COLUMNS)


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing log of delivered league snapshots."""
    return spark.read.parquet(_path(data_dir, "drops")).select(*DROP_COLUMNS)


def read_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content of each delivered snapshot."""
    rows = spark.read.parquet(_path(data_dir, "drop_rows")).select(*DROP_ROW_COLUMNS)
    return spread(rows, ["drop_id", "row_no"])
