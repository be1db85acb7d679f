"""Predictions for pending rows and graded history for played rows.

The plan reads the match rows twice: once, pruned to four columns, to count
every team's results, and once to score rows. Ratings are reduced to one row
per key before they are joined back, so the only wide shuffles are the
partial aggregation and the two many-to-one lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.labels import score_text
from matchcast.functions.poisson import MAX_GOALS
from matchcast.operators.matches import team_appearances
from matchcast.operators.model import double_chance, market_probabilities
from matchcast.operators.ratings import attach_units, cumulative_strength, team_strength

SCOPES = ("cumulative", "league", "global")

PREDICTION_COLUMNS = ["source_file", "row_no", "date", "match_date", "time", "matchday",
                      "league", "home_team", "away_team", "match", "pick", "p_1x", "p_x2",
                      "p_over15", "p_over25", "p_btts", "grid_mass"]

HISTORY_COLUMNS = ["source_file", "row_no", "date", "match_date", "matchday", "league",
                   "home_team", "away_team", "result", "home_goals", "away_goals", "pick",
                   "p_pick", "p_over15", "p_over25", "p_btts", "hit_pick", "hit_over15",
                   "hit_over25", "hit_btts"]


def ratings_for(matches: DataFrame, scope: str = "cumulative") -> tuple[DataFrame, tuple]:
    """The rating table of a scope and the keys it is looked up by.

    cumulative: per file, counting that file and every earlier one (the
    dashboard's rule); league: per league, all of its files; global: over all
    files. The last two do not depend on file order.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    keep = ("league",) if scope == "league" else ()
    appearances = team_appearances(
        matches.select("source_file", "row_no", "league", "home_team", "away_team",
                       "home_goals", "away_goals"), keep=keep)
    if scope == "cumulative":
        return cumulative_strength(appearances), ("source_file",)
    if scope == "league":
        return team_strength(appearances, by=("league",)), ("league",)
    return team_strength(appearances), ()


def rate(matches: DataFrame, scope: str = "cumulative", rows: DataFrame | None = None,
         salt_hot_keys: bool = False) -> DataFrame:
    """Attach home_units and away_units to `rows` (default: all matches).

    salt_hot_keys spreads the rows of the heaviest teams over many tasks
    explicitly (see attach_units); leave it off unless the rating table is
    known to be far too large to broadcast.
    """
    table, by = ratings_for(matches, scope)
    return attach_units(matches if rows is None else rows, table, by,
                        salt_hot_keys=salt_hot_keys)


def score(rated: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Markets and the double-chance pick for rated rows."""
    return double_chance(market_probabilities(rated, max_goals))


def predict_fixtures(matches: DataFrame, scope: str = "cumulative",
                     max_goals: int = MAX_GOALS, pending: DataFrame | None = None) -> DataFrame:
    """The predictions table: every row without a parsed score, scored.

    Placeholder, postponed, cancelled and repeated rows are all included.
    pending may narrow the rows to score; ratings always come from all matches.
    """
    if pending is None:
        pending = matches.where(~F.col("played"))
    return as_predictions(score(rate(matches, scope, pending), max_goals))


def as_predictions(scored: DataFrame) -> DataFrame:
    """Scored pending rows in the columns of the predictions table."""
    return scored.withColumn(
        "match", F.concat(F.col("home_team"), F.lit(" vs "), F.col("away_team"))
    ).select(*PREDICTION_COLUMNS)


def grade(scored: DataFrame) -> DataFrame:
    """Whether the pick and each goal market came true (goals beyond the grid count)."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    total = hg + ag
    return scored.withColumns({
        "hit_pick": F.when(F.col("pick") == "1X", hg >= ag).otherwise(ag >= hg),
        "hit_over15": total >= 2,
        "hit_over25": total >= 3,
        "hit_btts": (hg >= 1) & (ag >= 1),
    })


def grade_history(matches: DataFrame, scope: str = "cumulative",
                  max_goals: int = MAX_GOALS) -> DataFrame:
    """The history table: every played row with its pick, markets and hits.

    Ratings are those of the row's file, which already include this row's own
    result and later rows of its file, so this is not a true backtest; see
    point-in-time grading for one.
    """
    played = matches.where(F.col("played"))
    return as_history(grade(score(rate(matches, scope, played), max_goals)))


def as_history(graded: DataFrame) -> DataFrame:
    """Graded rows in the columns of the history table."""
    return graded.withColumn("result", score_text(F.col("home_goals"), F.col("away_goals"))).select(*HISTORY_COLUMNS)


LOAD_COLUMNS = ["source_file", "row_no", "league", "route", "home_units", "away_units",
                "p_1x", "p_x2", "p_over15", "p_over25", "p_btts", "pick", "p_pick",
                "hit_pick", "hit_over15", "hit_over25", "hit_btts"]


def match_tables(matches: DataFrame, scope: str = "cumulative",
                 max_goals: int = MAX_GOALS) -> DataFrame:
    """Every row scored once; pending rows carry no hits.

    This is the single pass behind the dashboard load: both the predictions
    and the history come out of it by route.
    """
    scored = grade(score(rate(matches, scope), max_goals))
    pending = ~F.col("played")
    for c in ("hit_pick", "hit_over15", "hit_over25", "hit_btts"):
        scored = scored.withColumn(c, F.when(pending, F.lit(None)).otherwise(F.col(c)))
    return scored.withColumn(
        "route", F.when(F.col("played"), F.lit("history")).otherwise(F.lit("pending")))


def store_scored(matches: DataFrame, path: str, scope: str = "cumulative") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score every row once, store the result by route and read from it.

    Returns all scored rows, the predictions and the history. The last two scan only
    the rows of their route.
    """
    match_tables(matches, scope).write.mode("overwrite").partitionBy("route").parquet(path)
    scored = matches.sparkSession.read.schema(match_tables(matches, scope).schema).parquet(path)
    return (scored, as_predictions(scored.where("route = 'pending'")),
            as_history(scored.where("route = 'history'")))


def write_match_tables(matches: DataFrame, out_dir: str, scope: str = "cumulative",
                       files: DataFrame | None = None) -> DataFrame:
    """Store the dashboard's tables: predictions, history and the league list.

    files, when given, lists every league file that was read (source_file),
    so a league whose file holds no rows is still offered. Each table is
    written whole with overwrite, so rerunning the load replaces it. Returns
    all scored rows, which are stored beside the tables.
    """
    from matchcast.operators.matches import tag_league
    from matchcast.operators.profiling import list_leagues

    scored, predictions, history = store_scored(matches, f"{out_dir}/scored", scope)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    history.write.mode("overwrite").parquet(f"{out_dir}/history")
    names = scored.select("league")
    if files is not None:
        names = names.unionByName(tag_league(files.select("source_file")).select("league"))
    list_leagues(names).write.mode("overwrite").parquet(f"{out_dir}/leagues")
    return scored
