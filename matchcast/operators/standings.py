"""League tables projected to the end of the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.poisson import with_market_shares
from matchcast.operators.model import goal_mean
from matchcast.sources.tables import TEXT_COLUMNS

CANCELLED = "Cancelado"
WIN_POINTS, DRAW_POINTS = 3, 1


def listed_once(rows: DataFrame) -> DataFrame:
    """League rows without repeats: of rows equal in league and all text, the first by file and row.

    A team against itself is left out.
    """
    first = F.min(F.struct("source_file", "row_no")).alias("_first")
    return (rows.where(F.col("home_team") != F.col("away_team")).groupBy("league", *TEXT_COLUMNS).agg(first)
            .select("_first.*", "league", *TEXT_COLUMNS))


def projected_standings(played: DataFrame, remaining: DataFrame, teams: DataFrame) -> DataFrame:
    """Points won so far plus those expected from the remaining matches, by league.

    played: league, teams and goals. remaining: league, teams and their ratings
    (home_units, away_units). teams: every league and team to list. A match adds 3
    times the chance to win plus the chance to draw, as shares of the score grid.
    """
    hg, ag = F.col("home_goals"), F.col("away_goals")
    draw = F.when(hg == ag, DRAW_POINTS)
    won = played.select("league", *_sides(draw.when(hg > ag, WIN_POINTS).otherwise(0), draw.when(ag > hg, WIN_POINTS).otherwise(0)))
    chances = with_market_shares(remaining, goal_mean("home_units"), goal_mean("away_units"))
    level = DRAW_POINTS * F.col("p_draw")
    due = chances.select("league", *_sides(WIN_POINTS * F.col("p_home") + level, WIN_POINTS * F.col("p_away") + level))
    parts = (won.select("league", "side.*").groupBy("league", "team").agg(
                F.count(F.lit(1)).alias("played"), F.sum("points").cast("long").alias("points"))
             .unionByName(due.select("league", "side.*").groupBy("league", "team").agg(
                F.count(F.lit(1)).alias("remaining"), F.sum("points").alias("expected_points")), allowMissingColumns=True)
             .unionByName(teams.select("league", "team"), allowMissingColumns=True))
    none = F.lit(0)
    table = parts.groupBy("league", "team").agg(
        *[F.coalesce(F.sum(c), none).alias(c) for c in ("played", "points", "remaining")],
        F.coalesce(F.sum("expected_points"), F.lit(0.0)).alias("expected_points"))
    projected = F.col("points") + F.col("expected_points")
    order = Window.partitionBy("league").orderBy(F.round("projected", 9).desc(), "team")
    return table.withColumn("projected", projected).withColumn("position", F.row_number().over(order))


def _sides(home_points, away_points):
    """One row per side of a match with what it gets from it."""
    return [F.explode(F.array(F.struct(F.col("home_team").alias("team"), home_points.alias("points")),
                              F.struct(F.col("away_team").alias("team"), away_points.alias("points")))).alias("side")]
