"""Running-total team ratings.

A team's rating starts at 1.20 and grows by 0.20 per win and 0.05 per draw or
loss; nothing is divided by matches played. Ratings are kept as integer
hundredths ("units") so that sums are exact whatever the partitioning, and
converted to a goal mean only at the model.

Aggregation runs on appearances (two per match) with map-side partial
aggregation, so a hot placeholder team that fills a large share of all rows
costs one partial count per input partition, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.skew import hot_keys, salted_lookup

BASE_UNITS = 120
WIN_UNITS = 20
OTHER_UNITS = 5


def _units(wins, non_wins):
    return F.lit(BASE_UNITS) + F.lit(WIN_UNITS) * wins + F.lit(OTHER_UNITS) * non_wins


def _counts(appearances: DataFrame, keys: list[str]) -> DataFrame:
    return appearances.groupBy(*keys).agg(
        F.count_if(F.col("won")).alias("wins"),
        F.count_if(~F.col("won")).alias("non_wins"),
        F.count(F.lit(1)).alias("appearances"))


def rated(df: DataFrame) -> DataFrame:
    """Add the rating of counted wins and non_wins, in units and as a mean of goals."""
    units = _units(F.col("wins"), F.col("non_wins"))
    return df.withColumns({"units": units, "strength": units / F.lit(100.0)})


def team_strength(appearances: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One rating per team (per `by` group and team) over all its results.

    Teams with only pending rows get the base rating. Repeated rows count
    every time; names are compared byte for byte.
    """
    return rated(_counts(appearances, [*by, "team"]))


def cumulative_strength(appearances: DataFrame) -> DataFrame:
    """Ratings as each league file sees them.

    Files are ordered by source_file; a file sees its own results in full and
    those of every earlier file, never a later one. Counts are first reduced
    to one row per (file, team), so the running sum per team only orders the
    files that team appears in.
    """
    per_file = _counts(appearances, ["team", "source_file"])
    upto = (Window.partitionBy("team").orderBy("source_file")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_file.select(
        "source_file", "team", "appearances",
        F.sum("wins").over(upto).alias("wins"),
        F.sum("non_wins").over(upto).alias("non_wins"))
    return rated(running)


def attach_units(matches: DataFrame, ratings: DataFrame, by: tuple[str, ...] = (),
                 row_key: tuple[str, ...] = ("source_file", "row_no"),
                 salt_hot_keys: bool = False) -> DataFrame:
    """Add home_units and away_units looked up by (*by, team).

    A team without an entry gets the base rating. The rating table has one
    row per key, so these are many-to-one lookups. By default adaptive
    execution picks the join from measured sizes: it broadcasts the table
    when small (the rows are then never shuffled) and otherwise sort-merge
    joins, splitting the partitions of hot keys such as a placeholder team.
    salt_hot_keys=True salts the heaviest keys explicitly instead, for rating
    tables known to be far too large to broadcast.
    """
    table = ratings.select(*by, "team", "units", "appearances")
    home = table.withColumnsRenamed({"team": "home_team", "units": "home_units"})
    away = table.withColumnsRenamed({"team": "away_team", "units": "away_units"})
    if salt_hot_keys:
        hot = hot_keys(table, [*by, "team"], "appearances")
        joined = salted_lookup(matches, home, [*by, "home_team"], "appearances", list(row_key),
                               hot=hot.withColumnRenamed("team", "home_team"))
        joined = salted_lookup(joined, away, [*by, "away_team"], "appearances", list(row_key),
                               hot=hot.withColumnRenamed("team", "away_team"))
    else:
        joined = (matches.join(home.drop("appearances"), [*by, "home_team"], "left")
                  .join(away.drop("appearances"), [*by, "away_team"], "left"))
    return joined.withColumns({
        "home_units": F.coalesce(F.col("home_units"), F.lit(BASE_UNITS).cast("long")),
        "away_units": F.coalesce(F.col("away_units"), F.lit(BASE_UNITS).cast("long")),
    })
