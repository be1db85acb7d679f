"""Reports over the predictions and history tables.

Top-k reports rank with row_number over a partitioned window and filter on
the rank, which Spark plans as a partial WindowGroupLimit before the shuffle:
each map task ships at most k rows per group, so a hot group never reaches
one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.labels import STAR, mark, whole_percent

TOP_K = 4
FORM_WINDOW = 10
# Probabilities are ranked on this many decimals, so values equal up to float
# noise (the goal markets are symmetric in the two ratings) tie and fall back
# to load order.
RANK_DECIMALS = 9

# Ranked markets of the top-pick report: name and the probability it ranks by.
# The double-chance market ranks by p_1x even when the pick is X2.
PICK_MARKETS = [("1X", "p_1x"), ("over15", "p_over15"), ("over25", "p_over25"),
                ("btts", "p_btts")]


def as_date(value) -> Column:
    """A date literal from a date, an ISO string, or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def next_slate(predictions: DataFrame, as_of=None) -> DataFrame:
    """Pending rows on the first match date on or after as_of, all leagues.

    The slate date is a one-row aggregate, joined back by equality (a
    broadcast of one row), so no row is compared with every other row.
    """
    dated = predictions.where(F.col("match_date").isNotNull())
    slate = (dated.where(F.col("match_date") >= as_date(as_of))
             .agg(F.min("match_date").alias("slate_date")))
    return (dated.join(F.broadcast(slate), F.col("match_date") == F.col("slate_date"))
            .drop("slate_date"))


def _unpivot_markets(rows: DataFrame, keep: list[str]) -> DataFrame:
    markets = F.array(*[F.struct(F.lit(m).alias("market"), F.col(c).alias("p"))
                        for m, c in PICK_MARKETS])
    return rows.select(*keep, F.inline(markets))


def ranked(rows: DataFrame, partition: list[str], k: int) -> DataFrame:
    """The k rows with the highest p of every partition, ties in load order."""
    order = Window.partitionBy(*partition).orderBy(
        F.round(F.col("p"), RANK_DECIMALS).desc(), F.col("source_file"), F.col("row_no"))
    return (rows.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def top_picks(predictions: DataFrame, as_of=None, k: int = TOP_K) -> DataFrame:
    """The k best fixtures of the next slate in each of the four markets."""
    return slate_picks(next_slate(predictions, as_of), k)


def slate_picks(slate: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best rows of one slate's predictions in each of the four markets."""
    keep = ["source_file", "row_no", "date", "time", "match_date", "league", "home_team",
            "away_team", "match", "pick", "p_1x", "p_x2"]
    return ranked(_unpivot_markets(slate, keep), ["market"], k)


def top_picks_by_date(predictions: DataFrame, as_of=None, k: int = TOP_K) -> DataFrame:
    """For every match date from as_of on, the k best rows of each market."""
    upcoming = predictions.where(F.col("match_date") >= as_date(as_of))
    rows = _unpivot_markets(upcoming, ["match_date", "source_file", "row_no"])
    return ranked(rows, ["match_date", "market"], k)


def pick_cards(picks: DataFrame) -> DataFrame:
    """Four-line text card per top pick: when, league, match, pick and percent."""
    label = F.when(F.col("market") == "1X", F.col("pick")).otherwise(F.lit("Prob"))
    when = F.concat(F.col("date"), F.lit(" "), F.coalesce(F.col("time"), F.lit("-")))
    card = F.concat_ws("\n", when, F.col("league"), F.col("match"),
                       F.concat(F.lit(STAR + " "), label, F.lit(": "),
                                whole_percent(F.col("p")).cast("string"), F.lit("%")))
    return picks.withColumn("card", card)


def filter_view(rows: DataFrame, league: str | None = None,
                matchday: int | None = None) -> DataFrame:
    """Optional equality filters of the dashboard (None means all)."""
    if league is not None:
        rows = rows.where(F.col("league") == F.lit(league))
    if matchday is not None:
        rows = rows.where(F.col("matchday") == F.lit(int(matchday)))
    return rows


def best_fixture(predictions: DataFrame, league: str | None = None,
                 matchday: int | None = None) -> DataFrame:
    """The one filtered row with the highest goal-market probability.

    No date filter is applied, so a stale pending row can win. Planned as a
    TakeOrderedAndProject: each task keeps its best row, one task merges them.
    """
    rows = filter_view(predictions, league, matchday).withColumn(
        "score", F.greatest("p_over15", "p_over25", "p_btts"))
    return rows.orderBy(F.round(F.col("score"), RANK_DECIMALS).desc(),
                        F.col("source_file"), F.col("row_no")).limit(1)


SPLIT_COUNTS = ["matches", "scored_1", "scored_2", "conceded_1", "unbeaten"]


def venue_splits(appearances: DataFrame) -> DataFrame:
    """Per league, team and venue: played matches and four outcome counts."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return (appearances.where(gf.isNotNull())
            .groupBy("league", "team", "venue")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(gf >= 1).alias("scored_1"),
                 F.count_if(gf >= 2).alias("scored_2"),
                 F.count_if(ga >= 1).alias("conceded_1"),
                 F.count_if(gf >= ga).alias("unbeaten")))


def _side_splits(splits: DataFrame, side: str, team_col: str) -> DataFrame:
    venue = "home" if side == "home" else "away"
    renamed = {c: f"{side}_{c}" for c in SPLIT_COUNTS}
    renamed["team"] = team_col
    return (splits.where(F.col("venue") == venue).drop("venue")
            .withColumnsRenamed(renamed))


def with_venue_records(fixtures: DataFrame, splits: DataFrame, how: str = "left") -> DataFrame:
    """Home team's home record and away team's away record in the same league."""
    out = (fixtures.join(_side_splits(splits, "home", "home_team"), ["league", "home_team"], how)
           .join(_side_splits(splits, "away", "away_team"), ["league", "away_team"], how))
    if how == "left":
        out = out.fillna(0, subset=[f"{s}_{c}" for s in ("home", "away") for c in SPLIT_COUNTS])
    return out


def history_sides(history: DataFrame) -> DataFrame:
    """Graded history seen from each side: team, venue, opponent and goals."""
    def side(venue, team, opp, gf, ga):
        return F.struct(F.lit(venue).alias("venue"), F.col(team).alias("team"),
                        F.col(opp).alias("opponent"), F.col(gf).alias("goals_for"),
                        F.col(ga).alias("goals_against"))
    sides = F.array(side("home", "home_team", "away_team", "home_goals", "away_goals"),
                    side("away", "away_team", "home_team", "away_goals", "home_goals"))
    return history.select("source_file", "row_no", "league", "date", "match_date", "p_pick",
                          "hit_over15", "hit_btts", F.inline(sides))


def last_n_by_venue(history: DataFrame, n: int = FORM_WINDOW, order: str = "load") -> DataFrame:
    """Each team's last n played home and away matches across leagues.

    order='load' ranks by reverse load order (source_file, then row_no,
    descending); order='date' by match date, undated rows last.
    """
    if order == "load":
        keys = [F.col("source_file").desc(), F.col("row_no").desc()]
    elif order == "date":
        keys = [F.col("match_date").desc_nulls_last(), F.col("source_file").desc(),
                F.col("row_no").desc()]
    else:
        raise ValueError("order must be 'load' or 'date'")
    w = Window.partitionBy("team", "venue").orderBy(*keys)
    return (history_sides(history).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def regrade_for_team(form: DataFrame) -> DataFrame:
    """Restate double chance from the team's side; keep the original percent."""
    side_pick = F.when(F.col("venue") == "home", F.lit("1X")).otherwise(F.lit("X2"))
    hit = F.col("goals_for") >= F.col("goals_against")
    pct = whole_percent(F.col("p_pick"))
    return form.withColumns({"side_pick": side_pick, "hit": hit, "pct": pct}).withColumn(
        "dc_label", F.concat(F.col("side_pick"), F.lit(" "), mark(F.col("hit")), F.lit(" ("),
                             F.col("pct").cast("string"), F.lit("%)")))


def form_hit_rates(form: DataFrame) -> DataFrame:
    """Share of the form window that was unbeaten, over 1.5 and both-score.

    The denominator is the number of matches found, at most the window size.
    """
    unbeaten = (F.col("goals_for") >= F.col("goals_against")).cast("double")
    return form.groupBy("team", "venue").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg(unbeaten).alias("unbeaten_rate"),
        F.avg(F.col("hit_over15").cast("double")).alias("over15_rate"),
        F.avg(F.col("hit_btts").cast("double")).alias("btts_rate"))


def fixture_form_rows(predictions: DataFrame, form: DataFrame) -> DataFrame:
    """For each pending fixture, its home side's home form and away side's away form."""
    hist = form.select(F.col("team"), F.col("venue"), F.col("rank"),
                       F.col("source_file").alias("hist_source_file"),
                       F.col("row_no").alias("hist_row_no"), "goals_for", "goals_against")
    fx = predictions.select("source_file", "row_no", "home_team", "away_team")
    home = (fx.join(hist.where(F.col("venue") == "home"),
                    fx["home_team"] == hist["team"]).withColumn("side", F.lit("home")))
    away = (fx.join(hist.where(F.col("venue") == "away"),
                    fx["away_team"] == hist["team"]).withColumn("side", F.lit("away")))
    cols = ["source_file", "row_no", "side", "rank", "hist_source_file", "hist_row_no",
            "goals_for", "goals_against"]
    return home.select(*cols).unionByName(away.select(*cols))
