"""Runs of matches without defeat, in load order.

A stretch of matches is summed up by four numbers: its length, the unbeaten
run it starts with, the one it ends with and its longest. Two neighbouring
stretches join into one from these alone, so a team's matches are summed up in
blocks of bounded size first and no team has to be ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.matches import team_appearances

# Rows of one league file that are summed up together.
BLOCK_ROWS = 4096


def _stretch(matches: Column, first: Column, last: Column, longest: Column) -> Column:
    return F.struct(matches.cast("long").alias("matches"), first.cast("long").alias("first"),
                    last.cast("long").alias("last"), longest.cast("long").alias("longest"))


def _join(a: Column, b: Column) -> Column:
    """The stretch made of stretch a followed by stretch b."""
    return _stretch(
        a["matches"] + b["matches"],
        F.when(a["first"] == a["matches"], a["matches"] + b["first"]).otherwise(a["first"]),
        F.when(b["last"] == b["matches"], a["last"] + b["matches"]).otherwise(b["last"]),
        F.greatest(a["longest"], b["longest"], a["last"] + b["first"]))


def _join_all(order: list[str]) -> Column:
    """All stretches of a group, joined in order."""
    in_order = F.sort_array(F.collect_list(F.struct(*order, "stretch")))
    none = F.lit(0)
    return F.aggregate(in_order, _stretch(none, none, none, none), lambda done, x: _join(done, x["stretch"]))


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Per team and venue: matches played, and the current and longest unbeaten run.

    Matches count in load order (file, then row), over all leagues together.
    Pending rows neither break nor lengthen a run; repeated rows count each time.
    """
    unbeaten = (F.col("goals_for") >= F.col("goals_against")).cast("long")
    team = ["team", "venue"]
    blocks = (team_appearances(matches.where("played"))
              .withColumn("stretch", _stretch(F.lit(1), unbeaten, unbeaten, unbeaten))
              .groupBy(*team, "source_file", F.floor(F.col("row_no") / BLOCK_ROWS).alias("block"))
              .agg(_join_all(["row_no"]).alias("stretch")))
    return (blocks.groupBy(*team).agg(_join_all(["source_file", "block"]).alias("all"))
            .select(*team, "all.matches", F.col("all.last").alias("current_run"),
                    F.col("all.longest").alias("longest_run")))
