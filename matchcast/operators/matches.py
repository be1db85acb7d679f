"""Typed match rows and their per-side view.

Row order inside a league file matters to the rating (files are counted in
path order) and to the form window (last loaded first), so every row keeps the
key (source_file, row_no) from ingest onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.parsing import goals_pair, league_date, league_of, lenient_matchday

MATCH_COLUMNS = ["source_file", "row_no", "league", "matchday", "date", "match_date", "time",
                 "home_team", "away_team", "result", "status", "home_goals", "away_goals",
                 "played"]


def tag_league(rows: DataFrame) -> DataFrame:
    """Add the league name derived from source_file."""
    return rows.withColumn("league", league_of(F.col("source_file")))


def type_matches(rows: DataFrame) -> DataFrame:
    """Type matchday (bad or blank is 0) and add match_date (bad is null).

    The text date is kept; only a real day-first calendar date is typed.
    """
    return rows.withColumns({
        "matchday": lenient_matchday(F.col("matchday")),
        "match_date": league_date(F.col("date")),
    })


def parse_scores(rows: DataFrame) -> DataFrame:
    """Add home_goals and away_goals from the first two digit runs of result."""
    home, away = goals_pair(F.col("result"))
    return rows.withColumns({"home_goals": home, "away_goals": away})


def load_fixtures(fixtures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per league-file row; repeats and duplicate paths kept.

    keep names further columns to hand on.

    A row is played exactly when its score parses: status and date play no
    part, so a live match with a score is played and a 'Final' without one is
    not.
    """
    typed = parse_scores(type_matches(tag_league(fixtures)))
    typed = typed.withColumn("played", F.col("home_goals").isNotNull())
    return typed.select(*MATCH_COLUMNS, *keep)


def split_played(matches: DataFrame) -> DataFrame:
    """Add route: 'history' for played rows, 'pending' for the rest."""
    return matches.withColumn(
        "route", F.when(F.col("played"), F.lit("history")).otherwise(F.lit("pending")))


def team_appearances(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one per side, with goals for and against and won.

    Pending rows are included (goals and won null) so a team without results
    still exists. A team playing itself gives both rows.
    """
    def side(venue: str, team: str, gf: str, ga: str):
        return F.struct(
            F.lit(venue).alias("venue"), F.col(team).alias("team"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
            (F.col(gf) > F.col(ga)).alias("won"))

    sides = F.array(side("home", "home_team", "home_goals", "away_goals"),
                    side("away", "away_team", "away_goals", "home_goals"))
    return matches.select("source_file", "row_no", *keep, F.inline(sides))
