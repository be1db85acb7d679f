"""Postponed matches and the later rows that list them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.ordering import SCAN_BLOCK_ROWS
from matchcast.session import settled

POSTPONED = "Aplazado"
_MATCH = ["source_file", "home_team", "away_team", "matchday_text"]


def postponed_matches(matches: DataFrame, block_rows: int = SCAN_BLOCK_ROWS) -> DataFrame:
    """Every unplayed row marked as postponed, with the next row that lists its match again.

    matches: typed league rows that also hold matchday_text, the matchday as stored.
    The new row is the first later one of the same file, teams and matchday text
    that is not marked as postponed itself; without one its columns are null.

    The search runs in blocks of rows: within a block by a window, beyond it by the
    first fitting row of every block. A pairing that fills a third of a file, such as
    two undrawn places, is so spread over many tasks.
    """
    marked = F.col("status").eqNullSafe(POSTPONED)
    asked = matches.where(marked & ~F.col("played"))
    keys = settled(asked.select(*[F.col(c).alias(f"_{c}") for c in _MATCH]).distinct(), "postponed-pairings")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _MATCH]
    target = F.when(~marked, F.struct("row_no", "match_date", "played"))
    # Few rows, which are read three times below.
    rows = settled(matches.select(*_MATCH, "row_no", "league", "match_date", "status", "played").join(keys, same, "left_semi").withColumns(
        {"_target": target, "_block": F.floor(F.col("row_no") / block_rows)}), "postponed-rows")
    firsts = rows.groupBy(*_MATCH, "_block").agg(F.min("_target").alias("_first"))
    # Counted downwards, the frame up to -1 holds what comes later.
    beyond = Window.partitionBy(*_MATCH).orderBy(-F.col("_block")).rangeBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*[F.col(c).alias(f"_{c}") for c in _MATCH], F.col("_block").alias("_from"),
                            F.min("_first").over(beyond).alias("_carried"))
    later = Window.partitionBy(*_MATCH, "_block").orderBy(-F.col("row_no")).rangeBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("_near", F.min("_target").over(later)).where(marked & ~F.col("played"))
             .join(carried, [*same, F.col("_block") == F.col("_from")], "left")
             .withColumn("_new", F.coalesce("_near", "_carried")))
    return found.select("source_file", "row_no", "league", "home_team", "away_team", "match_date",
                        F.col("_new.row_no").alias("new_row_no"), F.col("_new.match_date").alias("new_match_date"),
                        F.col("_new.played").alias("new_played"))
