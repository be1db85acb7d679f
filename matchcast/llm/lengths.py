"""Exact token length statistics for every context limit.

Documents are first counted by length, which leaves one row per distinct
length. Suffix sums over that histogram then answer, for every limit, how many
documents are longer, how many tokens remain after truncation and which
quantile the limit is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lengths in one block of the two-step suffix sums.
_BLOCK = 4096


def length_histogram(counts: DataFrame, by: Sequence[str] = (), length: str = "n_tokens") -> DataFrame:
    """Documents per group and length. Null lengths count as 0; a null group is a group."""
    return (counts.groupBy(*by, F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def limit_totals(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What a context limit at each occurring length means for the group.

    Per group and length: n_docs of exactly that length, docs_over (longer
    documents), tokens_over (their tokens), truncated_tokens (all tokens left
    when every document is cut to the limit), all_tokens, and quantile (share
    of documents that fit). An empty histogram gives no rows.
    """
    rows = histogram.withColumns({
        "_block": F.floor(F.col("length") / _BLOCK), "_tokens": F.col("length") * F.col("n_docs")})
    after = Window.partitionBy(*by).orderBy(F.col("_block").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    blocks = (rows.groupBy(*by, "_block").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
              .select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_block").alias("_b"),
                      F.coalesce(F.sum("_d").over(after), F.lit(0)).alias("_docs_after"),
                      F.coalesce(F.sum("_t").over(after), F.lit(0)).alias("_tokens_after"),
                      F.sum("_d").over(whole).alias("_all_docs"),
                      F.sum("_t").over(whole).alias("all_tokens")))
    same = F.col("_block") == F.col("_b")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    longer = (Window.partitionBy(*by, "_block").orderBy(F.col("length").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    docs_over = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("_docs_after")
    tokens_over = F.coalesce(F.sum("_tokens").over(longer), F.lit(0)) + F.col("_tokens_after")
    return (rows.join(blocks, same)
            .withColumns({"docs_over": docs_over, "tokens_over": tokens_over})
            .select(*by, "length", "n_docs", "docs_over", "tokens_over",
                    (F.col("all_tokens") - F.col("tokens_over")
                     + F.col("docs_over") * F.col("length")).alias("truncated_tokens"),
                    "all_tokens",
                    (1 - F.col("docs_over") / F.col("_all_docs")).alias("quantile")))


def quantile_length(totals: DataFrame, share: float, by: Sequence[str] = ()) -> DataFrame:
    """The smallest length that holds at least this share of a group's documents."""
    fits = totals.where(F.col("quantile") >= share - 1e-12)
    return fits.groupBy(*by).agg(F.min("length").alias("length"))
