"""Scoring matches with the truncated Poisson grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.poisson import MAX_GOALS, poisson_p, with_market_shares, with_markets


def goal_mean(units_col: str):
    return F.col(units_col) / F.lit(100.0)


def market_probabilities(rated: DataFrame, max_goals: int = MAX_GOALS,
                         normalize: bool = False) -> DataFrame:
    """Add the six market probabilities and grid_mass from home/away units.

    With normalize=True every market is a share of grid_mass (opt-in; the
    default keeps the truncated grid as it is). Shares also exist where ratings
    are so high that grid_mass itself is 0 as a double.
    """
    means = goal_mean("home_units"), goal_mean("away_units")
    out = with_markets(rated, *means, max_goals)
    return with_market_shares(out, *means, max_goals) if normalize else out


def double_chance(scored: DataFrame) -> DataFrame:
    """Add p_1x, p_x2, the pick and its probability.

    The home-or-draw pick wins when the home rating is at least the away
    rating, which is the sign of p_1x - p_x2 computed exactly.
    """
    home_pick = F.col("home_units") >= F.col("away_units")
    return scored.withColumns({
        "p_1x": F.col("p_home") + F.col("p_draw"),
        "p_x2": F.col("p_away") + F.col("p_draw"),
    }).withColumns({
        "pick": F.when(home_pick, F.lit("1X")).otherwise(F.lit("X2")),
        "p_pick": F.when(home_pick, F.col("p_1x")).otherwise(F.col("p_x2")),
    })


def score_grid(rated: DataFrame, max_goals: int = MAX_GOALS,
               keys: tuple[str, ...] = ("source_file", "row_no")) -> DataFrame:
    """Long form of the grid: one row per match and scoreline with its p.

    Each row expands by (max_goals + 1) ** 2, a fixed factor, in the task (no
    shuffle). The terms of both sides are computed once per match.
    """
    def goals(units: str):
        return F.explode(F.array(*[F.struct(F.lit(k).alias("goals"), poisson_p(goal_mean(units), k).alias("p"))
                                   for k in range(max_goals + 1)]))

    out = (rated.select(*keys, "away_units", goals("home_units").alias("_home"))
           .select(*keys, "_home", goals("away_units").alias("_away")))
    return out.select(*keys, F.col("_home.goals").alias("home_goals"), F.col("_away.goals").alias("away_goals"),
                      (F.col("_home.p") * F.col("_away.p")).alias("p"))


def most_likely_score(rated: DataFrame, max_goals: int = MAX_GOALS,
                      keys: tuple[str, ...] = ("source_file", "row_no")) -> DataFrame:
    """The single most likely scoreline per match and its probability.

    Ties (a symmetric grid at equal ratings) go to the smaller home goals,
    then the smaller away goals; p is compared rounded to 12 places. A product
    grows with both factors, so a home count has a best cell exactly if it has one
    beside the likeliest away count: each side is searched on its own.
    """
    ks = range(max_goals + 1)
    terms = {f"_{side}{k}": poisson_p(goal_mean(f"{units}_units"), k)
             for side, units in (("h", "home"), ("a", "away")) for k in ks}
    home, away = ([F.col(f"_{side}{k}") for k in ks] for side in "ha")

    def first(cells):
        """The smallest count whose cell rounds to the best value."""
        found = F.lit(max_goals)
        for k in reversed(ks[:-1]):
            found = F.when(F.round(cells[k], 12) == F.col("_best"), F.lit(k)).otherwise(found)
        return found

    best = rated.select(*keys, *[p.alias(name) for name, p in terms.items()]).withColumns(
        {"_home": F.greatest(*home), "_away": F.greatest(*away)})
    best = best.withColumn("_best", F.round(F.col("_home") * F.col("_away"), 12))
    best = best.withColumn("home_goals", first([p * F.col("_away") for p in home]))
    best = best.withColumn("_p", F.get(F.array(*home), F.col("home_goals")))
    best = best.withColumn("away_goals", first([F.col("_p") * p for p in away]))
    return best.select(*keys, "home_goals", "away_goals",
                       (F.col("_p") * F.get(F.array(*away), F.col("away_goals"))).alias("p"))


def goal_distribution(strengths: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Per team, P(k goals) for k = 0..max_goals with its rating as the mean."""
    s = F.col("strength")
    rows = [F.struct(F.lit(k).alias("goals"), poisson_p(s, k).alias("p"))
            for k in range(max_goals + 1)]
    return strengths.select("team", F.inline(F.array(*rows)))
