"""Row identity for operations that must return to the exact row they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.session import scratch_path

ROW = "_row"
# Row numbers that may be sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 2_000_000


def with_row(df: DataFrame) -> DataFrame:
    """Number the rows, uniquely also where keys are null or repeat.

    The numbers follow from how a scan splits its files, which may change with
    the cores at hand. They hold within one scan only; what is read more than
    once takes its numbers from store_rows.
    """
    return df.withColumn(ROW, F.monotonically_increasing_id())


def store_rows(df: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Number the rows once and store them in the shared folder, so that every scan sees the same numbers.

    made, if given, takes note of the folder, for discard.
    """
    path, rows = scratch_path(df.sparkSession, "rows"), with_row(df)
    rows.write.parquet(path)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Remove stored rows that nothing reads any more; made names folders that store_rows wrote in this run."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def store_documents(docs: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Stored rows with _doc, the document as one column so that no name of it meets another, and its text."""
    return store_rows(docs.select(F.struct("*").alias("_doc")), made).select("_doc", ROW, F.col("_doc.text").alias("text"))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not among the dropped ones."""
    numbers = dropped.select(ROW).checkpoint()
    return rows.join(F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else numbers, ROW, "left_anti")
