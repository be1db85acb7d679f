"""Lenient typing of league-file text: league names, matchdays, dates, scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A matchday that reads as a plain decimal number ("3", "3.7", "-2", ".5").
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Runs of ASCII digits in free score text.
DIGIT_RUN = r"[0-9]+"
# The first two maximal digit runs of a score text, whatever separates them.
FIRST_TWO_RUNS = r"^[^0-9]*([0-9]+)[^0-9]+([0-9]+)"
# League files store dates day first, with one- or two-digit day and month.
LEAGUE_DATE_FORMAT = "d/M/yyyy"


def league_of(source_file: Column) -> Column:
    """League name: the path's base name with every '.csv' removed."""
    base = F.substring_index(source_file, "/", -1)
    return F.replace(base, F.lit(".csv"), F.lit(""))


def lenient_matchday(text: Column) -> Column:
    """Matchday as int: decimal text truncated toward zero; anything else 0."""
    trimmed = F.trim(text)
    as_int = trimmed.try_cast("double").try_cast("int")
    return F.when(trimmed.rlike(DECIMAL_TEXT), F.coalesce(as_int, F.lit(0))).otherwise(F.lit(0))


def league_date(text: Column) -> Column:
    """Day-first date of a league row; null when not a real calendar day."""
    return F.try_to_date(text, LEAGUE_DATE_FORMAT)


def score_runs(result: Column) -> Column:
    """All digit runs of a score text, as strings."""
    return F.regexp_extract_all(result, F.lit(DIGIT_RUN), F.lit(0))


def goals_pair(result: Column) -> tuple[Column, Column]:
    """Home and away goals: the first two digit runs, or both null.

    One anchored pattern with two groups finds both runs in a single pass; a
    text with fewer than two runs does not match and both goals are null.
    """
    home = F.regexp_extract(result, FIRST_TWO_RUNS, 1).try_cast("int")
    away = F.regexp_extract(result, FIRST_TWO_RUNS, 2).try_cast("int")
    both = home.isNotNull() & away.isNotNull()
    return F.when(both, home), F.when(both, away)
