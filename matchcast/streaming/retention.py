"""Keeping only the newest snapshots of every league file while more keep landing.

Streaming state holds the versions kept per file, never more than asked for. The rows
of all snapshots kept after a batch lie together in rows/batch=N, so the number of
files does not follow that of snapshots. Once newer batches are complete, older
folders are removed, and with them the rows of the snapshots that were pushed out.
What became of every snapshot stays on record in events/batch=N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.sources.tables import TEXT_COLUMNS
from matchcast.streaming import versions
from matchcast.streaming.snapshots import DROP_LOG_SCHEMA

_HELD_SCHEMA = "seqs array<int>, exported array<long>, ids array<long>"
_EVENT_SCHEMA = "drop_id long, source_file string, snapshot_seq int, expired long"
_ROW_COLUMNS = ["drop_id", "row_no", *TEXT_COLUMNS]


def _landings(keep: int):
    def events(key, batches, state):
        """What each landing does to the versions held of one file: it is kept, or some version expires."""
        import pandas as pd
        held = list(zip(*state.get)) if state.exists else []
        out = []
        rows = pd.concat(list(batches)).sort_values(["landed", "drop_id"])
        for r in rows.itertuples():
            drop = (int(r.snapshot_seq), int(r.exported), int(r.drop_id))
            if drop in held:
                continue
            held.append(drop)
            out.append((drop, None))
            if len(held) > keep:
                oldest = min(held)
                held.remove(oldest)
                out.append((oldest, int(r.landed)))
        if held:
            state.update(tuple(list(c) for c in zip(*held)))
        yield pd.DataFrame({"drop_id": pd.array([d[2] for d, _ in out], "Int64"), "source_file": [key[0]] * len(out),
                            "snapshot_seq": pd.array([d[0] for d, _ in out], "Int32"),
                            "expired": pd.array([at for _, at in out], "Int64")})
    return events


def start_retention_stream(spark: SparkSession, drop_rows: DataFrame, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           keep: int = 2, trigger: str | None = "300 seconds", max_files_per_trigger: int | None = None):
    """Store the rows of landed snapshots below out_dir/rows, the newest `keep` of each file (see kept_rows).

    The drop log lands as files in landing_dir, in landing order. A snapshot expires
    once `keep` newer ones have landed, a late one on arrival. trigger=None drains
    what is there and stops.
    """
    reader = spark.readStream.schema(DROP_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(landing_dir).select(
        "source_file", "drop_id", "snapshot_seq", F.unix_micros("exported_at").alias("exported"), F.unix_micros("landed_at").alias("landed"))
    found = log.groupBy("source_file").applyInPandasWithState(_landings(keep), _EVENT_SCHEMA, _HELD_SCHEMA, "update", "NoTimeout")
    retention = versions.Retention(spark, 2)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch lives in its own session: land it first, then work from the files.
        landed = versions.version_path(f"{out_dir}/landed", batch_id)
        batch.write.mode("overwrite").parquet(landed)
        retention.made(landed)
        events = spark.read.schema(_EVENT_SCHEMA).parquet(landed)
        fate = events.groupBy("drop_id", "source_file", "snapshot_seq").agg(F.max("expired").alias("expired"))
        sizes = drop_rows.join(fate.select("drop_id"), "drop_id").groupBy("drop_id").agg(F.count(F.lit(1)).alias("rows"))
        recorded = versions.version_path(f"{out_dir}/events", batch_id)
        (fate.join(sizes, "drop_id", "left").select(*fate.columns, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
         .write.mode("overwrite").parquet(recorded))
        fate = spark.read.parquet(recorded)
        rows = drop_rows.join(fate.where("expired is null").select("drop_id"), "drop_id").select(*_ROW_COLUMNS)
        previous = [v for v in versions.committed_versions(spark, f"{out_dir}/rows") if v < batch_id]
        if previous:
            before = spark.read.schema(rows.schema).parquet(versions.version_path(f"{out_dir}/rows", previous[-1]))
            rows = before.join(fate.select("drop_id"), "drop_id", "left_anti").unionByName(rows)
        stored = versions.version_path(f"{out_dir}/rows", batch_id)
        rows.write.mode("overwrite").parquet(stored)
        retention.made(stored)
        for name in ("landed", "rows"):
            for path in retention.superseded(f"{out_dir}/{name}"):
                retention.remove(path)

    writer = found.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def kept_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored rows of every snapshot kept after the newest complete batch."""
    path = versions.latest_version(spark, f"{out_dir}/rows")
    if path is None:
        raise RuntimeError(f"no committed rows below {out_dir}")
    return spark.read.parquet(path)


def snapshot_fates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every landed snapshot: its rows, whether it is kept, and when it expired."""
    root = f"{out_dir}/events"
    paths = [versions.version_path(root, b) for b in versions.committed_versions(spark, root)]
    if not paths:
        raise RuntimeError(f"no committed landings below {out_dir}")
    # A repeated log entry of an expired snapshot expires at once, with an earlier time than the first.
    fates = spark.read.parquet(*paths).groupBy("drop_id", "source_file", "snapshot_seq").agg(
        F.max("rows").alias("rows"), F.max("expired").alias("_expired"))
    return fates.select("drop_id", "source_file", "snapshot_seq", "rows", F.col("_expired").isNull().alias("kept"),
                        F.timestamp_micros("_expired").alias("expired_at"))
