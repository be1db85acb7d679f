"""Helpers that build small league tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.matches import load_fixtures

FIXTURE_SCHEMA = ("source_file string, row_no long, matchday string, date string, time string, "
                  "home_team string, away_team string, result string, status string")


def fixtures(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FIXTURE_SCHEMA)


def matches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return load_fixtures(fixtures(spark, rows))


# Two small invented leagues: A.csv counts before B.csv, so B sees A's result
# but not the reverse.
TWO_LEAGUES = [
    ("A.csv", 1, "1", "01/03/2026", "18:00", "Alfa", "Beta", "2-0", "Final"),
    ("A.csv", 2, "2", "04/04/2026", "18:00", "Alfa", "Beta", None, None),
    ("A.csv", 3, "2", "04/04/2026", None, "Gama", "Delta", None, None),
    ("B.csv", 1, "1", "08/03/2026", "20:00", "Beta", "Alfa", "0:0", "Final"),
    ("B.csv", 2, "2", "15/03/2026", "20:00", "Gama", "Alfa", "1-3 (0-1)", "Final"),
    ("B.csv", 3, "3", "04/04/2026", "21:00", "Beta", "Alfa", None, None),
]
