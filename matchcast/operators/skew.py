"""Many-to-one lookups that stay balanced when one key holds a huge share of rows.

A placeholder team can appear in a third of all rows. Joining a rating table
onto the rows by team would send all of that key's rows to one reduce task.
Here, keys whose weight (the number of big-side rows expected to carry them)
exceeds a threshold are split: each big-side row of a hot key draws a salt
from a hash of its own row key, and the lookup table repeats the hot key's
row once per salt, so the key's rows spread over that many tasks.

The hot-key list is broadcast, and its size is bounded by construction: no more
keys than the number of big-side rows divided by the threshold can exceed it.

Use it when the lookup table is known to be too large to broadcast: it
shuffles the big side on (key, salt). When the table is small, a plain join
is cheaper, since adaptive execution then broadcasts the table and the big
side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Big-side rows of one key that one task handles comfortably.
HOT_ROWS = 2_000_000


def hot_keys(table: DataFrame, keys: list[str], weight: str,
             hot_rows: int | None = None) -> DataFrame:
    """The keys above hot_rows, with their salt counts."""
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    salts = F.ceil(F.col(weight) / F.lit(float(hot_rows)))
    return (table.where(F.col(weight) > F.lit(hot_rows))
            .select(*keys, salts.cast("int").alias("_salts")))


def salted_lookup(big: DataFrame, table: DataFrame, keys: list[str], weight: str,
                  row_key: list[str], hot_rows: int | None = None,
                  hot: DataFrame | None = None) -> DataFrame:
    """Left-join `table` (one row per key) onto `big`, splitting hot keys.

    row_key names big-side columns that identify a row (the salt is a hash
    of them, so a recomputed task draws the same salts). The weight column
    is not carried into the result. hot may pass a list already computed by
    hot_keys (with the same key names) to share it between lookups.
    """
    if hot is None:
        hot = hot_keys(table, keys, weight, hot_rows)
    hot = F.broadcast(hot)
    n_salts = F.coalesce(F.col("_salts"), F.lit(1))
    rows = (big.join(hot, keys, "left")
            .withColumn("_salt", F.pmod(F.xxhash64(*row_key), n_salts).cast("int"))
            .drop("_salts"))
    values = (table.drop(weight).join(hot, keys, "left")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
              .drop("_salts"))
    return rows.join(values, [*keys, "_salt"], "left").drop("_salt")
