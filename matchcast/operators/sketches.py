"""Profiling with bounded error for very large loads.

Quantiles use Greenwald-Khanna summaries merged map-side, so only a
fixed-size summary per league crosses the network whatever the number of
rows. Distinct team counts are exact: a HyperLogLog sketch cannot promise a
relative error bound on a league of twenty names, and the exact count costs
little here, since map-side aggregation reduces the rows to distinct
(league, team) pairs before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy of the quantile summary: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_teams(appearances: DataFrame, by: str = "league",
                          rsd: float | None = None) -> DataFrame:
    """Number of distinct exact team names per group.

    Exact by default; pass rsd to use a HyperLogLog++ sketch instead when
    groups hold millions of names and a standard error of rsd is enough.
    """
    if rsd is not None:
        return appearances.groupBy(by).agg(
            F.approx_count_distinct("team", rsd).cast("long").alias("teams_est"))
    pairs = appearances.select(by, "team").distinct()
    return pairs.groupBy(by).agg(F.count(F.lit(1)).alias("teams_est"))


def approx_goal_quantiles(matches: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total goals per league."""
    played = matches.where(F.col("played")).withColumn(
        "t", F.col("home_goals") + F.col("away_goals"))
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return played.groupBy("league").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "league", "n", F.col("q")[0].cast("int").alias("q50"),
        F.col("q")[1].cast("int").alias("q90"), F.col("q")[2].cast("int").alias("q99"))


def frequent_teams(appearances: DataFrame, share: float = 0.005) -> DataFrame:
    """Team names holding at least `share` of all appearances, with their counts.

    Counting is exact: partial aggregation reduces every input partition to
    one row per team before the shuffle, so the cost is bounded by the number
    of distinct names, and an exact count is within any error bound. The
    total is a scalar subquery, evaluated once, not a join.
    """
    counts = appearances.groupBy("team").agg(F.count(F.lit(1)).alias("count_est"))
    total = appearances.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("count_est") >= total * F.lit(share)).select("team", "count_est")
