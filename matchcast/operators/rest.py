"""Rest and recent load of teams before their matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.postponed import POSTPONED
from matchcast.operators.standings import CANCELLED

LOAD_DAYS = 14


def match_rest(matches: DataFrame, load_days: int = LOAD_DAYS) -> DataFrame:
    """Per pending match: days since both teams' latest match day, and their match days in the time before.

    Match days count over all leagues, played or pending; postponed and cancelled
    matches are left out. A team's days are made distinct first, so repeated rows and
    copies of leagues change nothing and a team has at most one row per day.
    """
    off = ~F.col("played") & F.coalesce(F.col("status").isin(POSTPONED, CANCELLED), F.lit(False))
    held = matches.where(F.col("match_date").isNotNull() & ~off)
    days = held.select(F.explode(F.array("home_team", "away_team")).alias("team"), "match_date").distinct()
    in_order = Window.partitionBy("team").orderBy(F.unix_date("match_date"))
    known = days.select("team", "match_date",
                        F.date_diff("match_date", F.lag("match_date").over(in_order)).alias("rest"),
                        F.count(F.lit(1)).over(in_order.rangeBetween(-load_days, -1)).cast("int").alias("load"))
    out = held.where(~F.col("played"))
    for side in ("home", "away"):
        out = out.join(known.withColumnsRenamed({"team": f"{side}_team", "rest": f"{side}_rest", "load": f"{side}_load"}),
                       [f"{side}_team", "match_date"])
    return out.select("source_file", "row_no", "league", "home_team", "away_team", "match_date",
                      "home_rest", "away_rest", "home_load", "away_load")
