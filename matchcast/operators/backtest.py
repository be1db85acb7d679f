"""How well the stated probabilities held up against results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.labels import tier
from matchcast.operators.matches import team_appearances
from matchcast.operators.ratings import BASE_UNITS, OTHER_UNITS, WIN_UNITS
from matchcast.operators.reports import PICK_MARKETS, TOP_K, ranked
from matchcast.plans.predictions import grade, score

# Graded markets: name, stated probability and the hit flag it is judged by.
GRADED_MARKETS = [("double_chance", "p_pick", "hit_pick"), ("over15", "p_over15", "hit_over15"),
                  ("over25", "p_over25", "hit_over25"), ("btts", "p_btts", "hit_btts")]


def graded_markets(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """History in long form: one row per graded row and market with p and hit."""
    rows = F.array(*[F.struct(F.lit(m).alias("market"), F.col(p).alias("p"),
                              F.col(h).alias("hit")) for m, p, h in GRADED_MARKETS])
    return history.select(*keep, F.inline(rows))


def pick_accuracy(history: DataFrame, by: tuple[str, ...] = ("league",)) -> DataFrame:
    """Per group and market: n, hits, hit rate, mean stated p and Brier score."""
    long = graded_markets(history, keep=by)
    h = F.col("hit").cast("double")
    return long.groupBy(*by, "market").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("hit")).alias("hits"),
        F.avg(h).alias("hit_rate"),
        F.avg("p").alias("mean_p"),
        F.avg(F.pow(F.col("p") - h, 2)).alias("brier"))


def calibration_by_tier(history: DataFrame) -> DataFrame:
    """Per market and confidence tier: n, mean stated p and the observed hit rate."""
    long = graded_markets(history).withColumn("tier", tier(F.col("p")))
    return long.groupBy("market", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_p"),
        F.avg(F.col("hit").cast("double")).alias("hit_rate"))


def dated_results(matches: DataFrame) -> DataFrame:
    """Played rows with a real date."""
    return matches.where(F.col("played") & F.col("match_date").isNotNull())


def counts_before(dated: DataFrame) -> DataFrame:
    """Per team and match day: wins and other results dated strictly before that day.

    Counts are reduced to one row per (team, day) before the running sum, so
    the window orders at most the days a team played.
    """
    apps = team_appearances(dated.select("source_file", "row_no", "match_date", "home_team",
                                         "away_team", "home_goals", "away_goals"),
                            keep=("match_date",))
    daily = apps.groupBy("team", "match_date").agg(
        F.count_if(F.col("won")).alias("wins"), F.count_if(~F.col("won")).alias("non_wins"))
    before = (Window.partitionBy("team").orderBy("match_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    return daily.select("team", "match_date", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("wins", "non_wins")])


def with_counts_before(dated: DataFrame) -> DataFrame:
    """Add home_wins, home_non_wins, away_wins and away_non_wins as of the day before each row."""
    counts = counts_before(dated)
    for side in ("home", "away"):
        own = counts.withColumnsRenamed({"team": f"{side}_team", "wins": f"{side}_wins", "non_wins": f"{side}_non_wins"})
        dated = dated.join(own, [f"{side}_team", "match_date"], "left")
    return dated


def _units(side: str, win: Column, other: Column) -> Column:
    return (F.lit(BASE_UNITS) + win * F.col(f"{side}_wins") + other * F.col(f"{side}_non_wins")).cast("long")


def point_in_time_grades(matches: DataFrame) -> DataFrame:
    """Grade each dated played row with ratings from earlier days only.

    Unlike the history table this is a true backtest: a row never sees its
    own result, same-day results or undated rows, and file order plays no
    part.
    """
    rated = with_counts_before(dated_results(matches)).withColumns(
        {f"{side}_units": _units(side, F.lit(WIN_UNITS), F.lit(OTHER_UNITS)) for side in ("home", "away")})
    return grade(score(rated))


def top_picks_record(graded: DataFrame, k: int = TOP_K) -> DataFrame:
    """How often the k best picks of every match day came true, by market, with running totals.

    graded: the result of point_in_time_grades. Rows are ranked as the report of top
    picks ranks them: by the chance of home or draw in the first market, although the
    pick may be the other side, and by the market's own probability elsewhere.
    """
    rows = F.array(*[F.struct(F.lit(m).alias("market"), F.col(p).alias("p"), F.col(stated).alias("stated"), F.col(hit).alias("hit"))
                     for (m, p), (_, stated, hit) in zip(PICK_MARKETS, GRADED_MARKETS)])
    best = ranked(graded.select("match_date", "source_file", "row_no", F.inline(rows)), ["match_date", "market"], k)
    days = best.groupBy("match_date", "market").agg(
        F.count(F.lit(1)).alias("picks"), F.count_if("hit").alias("hits"), F.avg("stated").alias("mean_p"))
    # One row per match day.
    so_far = Window.partitionBy("market").orderBy("match_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumns({"total_picks": F.sum("picks").over(so_far), "total_hits": F.sum("hits").over(so_far)})


def tune_weights(matches: DataFrame, win_weights: list[int], other_weights: list[int]) -> DataFrame:
    """Brier scores of the point-in-time backtest for every pair of rating weights, in hundredths.

    The teams' results before each match are counted once for all pairs. Rows with
    equal counts and outcomes score alike, so they are summed up before any
    probability is computed: the work per pair follows the number of different
    cases, not that of matches.
    """
    hg, ag = F.col("home_goals"), F.col("away_goals")
    counts = [f"{side}_{kind}" for side in ("home", "away") for kind in ("wins", "non_wins")]
    # The smallest goals with the same outcome in every market.
    most = 3
    shown = {"home_goals": F.least(hg, F.when(hg > ag, most).otherwise(most - 1)),
             "away_goals": F.least(ag, F.when(ag > hg, most).otherwise(most - 1))}
    cases = (with_counts_before(dated_results(matches)).withColumns(shown)
             .groupBy(*counts, "home_goals", "away_goals").agg(F.count(F.lit(1)).alias("n")))
    pairs = F.array(*[F.struct(F.lit(w).alias("win_weight"), F.lit(o).alias("other_weight"))
                      for w in win_weights for o in other_weights])
    graded = grade(score(cases.select("*", F.inline(pairs)).withColumns(
        {f"{side}_units": _units(side, F.col("win_weight"), F.col("other_weight")) for side in ("home", "away")})))
    names = ["brier_pick", "brier_over15", "brier_over25", "brier_btts"]
    errors = [(F.sum(F.col("n") * F.pow(F.col(p) - F.col(hit).cast("double"), 2)) / F.sum("n")).alias(name)
              for name, (_, p, hit) in zip(names, GRADED_MARKETS)]
    mean = sum((F.col(c) for c in names), F.lit(0.0)) / len(names)
    # One row per pair of weights.
    best = Window.orderBy(F.round("brier", 9), "win_weight", "other_weight")
    return (graded.groupBy("win_weight", "other_weight").agg(F.sum("n").alias("n"), *errors)
            .withColumn("brier", mean).withColumn("rank", F.row_number().over(best)))


def calibrate_markets(history: DataFrame, predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Map stated probabilities to observed hit rates and apply it to predictions.

    Per market, graded rows are pooled into equal-width probability bins and
    an isotonic (non-decreasing) fit of hit rate on mean stated probability,
    weighted by bin size, is learned with Spark ML; pending rows then get the
    fitted rate of their stated probability, between two bins in proportion. The
    fit sees only bin summaries, so its input is at most `bins` rows per market
    whatever the history size, and all four maps are applied in one pass. Without
    graded rows there is no map and p_calibrated is null.
    """
    from pyspark.ml.regression import IsotonicRegression

    long = graded_markets(history).where("p is not null and hit is not null")
    binned = long.withColumn("bin", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)))
    summary = binned.groupBy("market", "bin").agg(
        F.avg("p").alias("p"), F.avg(F.col("hit").cast("double")).alias("rate"),
        F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    fitted = {r["market"] for r in summary.select("market").distinct().collect()}

    stated = predictions.withColumn(
        "p_pick", F.when(F.col("pick") == "1X", F.col("p_1x")).otherwise(F.col("p_x2")))
    maps = []
    for market, p, _ in GRADED_MARKETS:
        rate = F.lit(None).cast("double")
        if market in fitted:
            model = IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="weight").fit(
                summary.where(F.col("market") == market))
            rate = _between(F.col(p), model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())
        maps.append(F.struct(F.lit(market).alias("market"), F.col(p).alias("p"), rate.alias("p_calibrated")))
    return stated.select("source_file", "row_no", F.inline(F.array(*maps)))


def _between(x: Column, xs: list[float], ys: list[float]) -> Column:
    """The value at x of the line through the points (xs, ys), flat beyond both ends."""
    value = F.when(x <= xs[0], F.lit(ys[0]))
    for x0, x1, y0, y1 in zip(xs, xs[1:], ys, ys[1:]):
        value = value.when(x <= x1, F.lit(y0) + (x - x0) * ((y1 - y0) / (x1 - x0) if x1 > x0 else 0.0))
    return value.when(x.isNotNull(), F.lit(ys[-1]))
