"""Mixing sources to target weights by temperature.

A source's weight is its token share raised to an exponent between 0 (all
sources alike) and 1 (as they come), normalised. The exponent is found by
repeated subdivision, so that the mix meets a target entropy or keeps the
repetition of small sources under a limit.

A weight becomes a number of tokens, and that number whole passes over the
source plus a part of one more. Each pass visits the source's blocks of
documents in an order of its own, and the last pass ends at the block where
the budget is spent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import ROW

# Tokens of one block, and the least number of blocks that a source is cut into.
BLOCK_TOKENS = 1 << 20
LEAST_BLOCKS = 256
# A plan with more sources than this is joined by shuffling rather than broadcast.
BROADCAST_SOURCES = 100_000
_STEPS, _PASSES = 32, 5


@dataclass(frozen=True)
class MixPlan:
    """Per source: its weight, number of blocks, whole passes and where the last pass ends."""

    table: DataFrame
    exponent: float
    n_sources: int


def _exponent(tokens: DataFrame, entropy_share: float | None, max_repeats: float | None) -> float:
    """The exponent that meets the target, by subdividing [0, 1] _PASSES times.

    Entropy and repetition both fall as the exponent rises. The result is the
    largest exponent whose entropy reaches the target, or the smallest whose
    repetition stays under the limit.
    """
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.col("_all")
    for _ in range(_PASSES):
        points = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        if entropy_share is not None:
            found = tokens.agg(F.count(F.lit(1)).alias("n"), *[
                F.struct(F.sum(F.pow(share, a)), F.sum(F.pow(share, a) * a * F.log(share))).alias(f"p{i}")
                for i, a in enumerate(points)]).first()
            import math
            meets = [math.log(p[0]) - p[1] / p[0] >= entropy_share * math.log(found["n"]) - 1e-12
                     for p in found[1:]]
            at = max((i for i, ok in enumerate(meets) if ok), default=0)
            low, high = points[at], points[min(at + 1, _STEPS)]
        else:
            spread = tokens.agg(F.max(share) / F.min(share)).first()[0]
            meets = [spread ** (1 - a) <= max_repeats + 1e-9 for a in points]
            at = meets.index(True)
            low, high = points[max(at - 1, 0)], points[at]
    return low if entropy_share is not None else high


def _order(seed: int, epoch: Column, block: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.col("source"), epoch, block)


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), F.col(ROW)), n_blocks)


def plan_mix(counts: DataFrame, entropy_share: float | None = None, max_repeats: float | None = None,
             budget: int | None = None, seed: int = 17) -> MixPlan:
    """Weights and passes of every source.

    counts: _row, source and n_tokens per document, from a stored table. Give
    entropy_share (of the entropy of equal weights) or max_repeats (how often
    the most repeated source appears for each appearance of the least repeated
    one). budget: tokens of the mix; None is the smallest budget that shows
    every document at least once. A null source is a source of its own. A
    source without any tokens has no share; its documents appear once.
    """
    if (entropy_share is None) == (max_repeats is None):
        raise ValueError("give either entropy_share or max_repeats")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    counts = counts.select(ROW, "source", "n_tokens")
    tokens = (counts.groupBy("source").agg(F.sum(F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
              .checkpoint())
    live = tokens.where(F.col("tokens") > 0)
    total, n_live = live.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    if not n_live:
        table = tokens.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1).cast("long").alias("n_blocks"),
                              F.lit(1).cast("long").alias("passes"), F.lit(None).cast("long").alias("ends_at"))
        return MixPlan(table, 1.0, tokens.count())
    live = live.withColumn("_all", F.lit(total))
    a = _exponent(live, entropy_share, max_repeats)
    scaled = F.pow(F.col("tokens") / F.lit(total), F.lit(a))
    norm, least = live.agg(F.sum(scaled), F.max(F.col("tokens") / scaled)).first()
    spend = float(budget) if budget is not None else norm * least
    weight = F.when(F.col("tokens") > 0, scaled / F.lit(norm)).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(spend) / F.col("tokens")).otherwise(1.0)
    sources = (tokens.withColumn("weight", weight).withColumn("_exact", passes)
               .withColumn("passes", F.floor(F.col("_exact") + 1e-9))
               .withColumn("_left", F.greatest(F.lit(0.0), F.col("_exact") - F.col("passes")) * F.col("tokens"))
               .withColumn("n_blocks", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("tokens") / BLOCK_TOKENS))))
    own = sources.select(F.col("source").alias("_source"), "n_blocks", "passes", "_left")
    small = tokens.count() <= BROADCAST_SOURCES
    blocks = (counts.join(F.broadcast(own) if small else own, F.col("source").eqNullSafe(F.col("_source")))
              .groupBy("source", _block(F.col("n_blocks")).alias("_block"))
              .agg(F.sum(F.coalesce("n_tokens", F.lit(0))).alias("_size"), F.first("passes").alias("passes"),
                   F.first("_left").alias("_left"))
              .withColumn("_key", _order(seed, F.col("passes") + 1, F.col("_block"))))
    from pyspark.sql import Window
    before = Window.partitionBy("source").orderBy("_key", "_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (blocks.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .where(F.col("_before") + F.col("_size") / 2 <= F.col("_left"))
            .groupBy(F.col("source").alias("_source")).agg(F.max("_key").alias("ends_at")))
    table = (sources.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
             .select("source", "tokens", "weight", "n_blocks", "passes", "ends_at").checkpoint())
    return MixPlan(table, a, tokens.count())


def apply_mix(rows: DataFrame, plan: MixPlan, seed: int = 17) -> DataFrame:
    """Repeat every row as often as the plan shows it.

    rows: _row, source and any other columns, from the table that was planned.
    Adds epoch (from 1) and mix_order, in place of earlier columns of these names;
    reading by epoch, then mix_order visits the blocks of all sources in the planned
    order.
    """
    kept = [c for c in rows.columns if c not in ("epoch", "mix_order")]
    rows = rows.select(F.struct(*kept).alias("_rest"), ROW, "source")
    own = plan.table.select(F.col("source").alias("_source"), "n_blocks", "passes", "ends_at")
    if plan.n_sources <= BROADCAST_SOURCES:
        own = F.broadcast(own)
    last = F.col("passes") + 1
    shown = F.col("passes") + F.coalesce(
        (_order(seed, last, F.col("_block")) <= F.col("ends_at")).cast("long"), F.lit(0))
    return (rows.join(own, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_block", _block(F.col("n_blocks")))
            .withColumn("_shown", shown).where(F.col("_shown") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_shown"))))
            .withColumn("mix_order", _order(seed, F.col("epoch"), F.col("_block")))
            .select("_rest.*", "epoch", "mix_order"))
