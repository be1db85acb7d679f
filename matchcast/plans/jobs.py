"""Runnable jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes (spark, data_dir) plus optional parameters, reads only the
tables it needs, and returns the result lazily; the caller decides whether to
show, write or count it. Reports that depend on "today" take as_of (None
means the current date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.labels import (score_text, tier, verdict_hit, verdict_label,
                                       verdict_percent)
from matchcast.functions.poisson import MARKETS, with_markets
from matchcast.operators import matches as M
from matchcast.operators import (backtest, cleaning, fitting, graph, model, names, postponed, profiling, ratings,
                                 reports, rest, runs, sketches, snapshots, standings)
from matchcast.plans import predictions as P
from matchcast.session import scratch_path, settled
from matchcast.sources import feeds, league_files
from matchcast.sources.tables import (TEXT_COLUMNS, read_drop_rows, read_drops, read_feed_lines,
                                     read_feed_names, read_fixtures)

KEY = ["source_file", "row_no"]


def _stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table and return it as stored. Jobs without an out_dir use a fresh shared folder."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.load_fixtures(read_fixtures(spark, data_dir))


# ---------------------------------------------------------------- loading

def load_fixtures(spark, data_dir):
    """All league rows, typed, with league, parsed goals and the played flag."""
    return _matches(spark, data_dir)


def tag_league(spark, data_dir):
    """League name and row count of every league file."""
    rows = M.tag_league(read_fixtures(spark, data_dir).select("source_file"))
    return rows.groupBy("source_file", "league").agg(F.count(F.lit(1)).alias("rows"))


def type_matches(spark, data_dir):
    """Typed matchday and match date, with the date text kept."""
    rows = M.type_matches(read_fixtures(spark, data_dir))
    return rows.select("source_file", "row_no", "matchday", "date", "match_date")


def parse_scores(spark, data_dir):
    """Home and away goals parsed from the free score text."""
    rows = M.parse_scores(read_fixtures(spark, data_dir))
    return rows.select("source_file", "row_no", "result", "home_goals", "away_goals")


def split_played(spark, data_dir):
    """Route of every row: history when its score parses, else pending."""
    return M.split_played(_matches(spark, data_dir)).select(*KEY, "status", "route")


def team_appearances(spark, data_dir):
    """Two rows per league row, one per side, pending rows included."""
    return M.team_appearances(_matches(spark, data_dir)).select(
        *KEY, "venue", "team", "goals_for", "goals_against", "won")


# ---------------------------------------------------------------- ratings

def team_strength(spark, data_dir):
    """Running-total rating of every team over all results."""
    apps = M.team_appearances(_matches(spark, data_dir))
    return ratings.team_strength(apps).select("team", "wins", "non_wins", "units", "strength")


def team_strength_by_league(spark, data_dir):
    """Running-total rating counted within each league."""
    apps = M.team_appearances(_matches(spark, data_dir), keep=("league",))
    return ratings.team_strength(apps, by=("league",)).select(
        "league", "team", "wins", "non_wins", "units", "strength")


def cumulative_strength(spark, data_dir):
    """Ratings as each league file sees them (that file and all earlier ones)."""
    apps = M.team_appearances(_matches(spark, data_dir))
    return ratings.cumulative_strength(apps).select(
        "source_file", "team", "wins", "non_wins", "units", "strength")


def attach_strengths(spark, data_dir):
    """Home and away units that each row's file sees."""
    rated = P.rate(_matches(spark, data_dir), "cumulative")
    return rated.select(*KEY, "home_team", "away_team", "home_units", "away_units")


# ---------------------------------------------------------------- model

def goal_distribution(spark, data_dir):
    """Per team, Poisson probabilities of 0..6 goals at its overall rating."""
    apps = M.team_appearances(_matches(spark, data_dir))
    return model.goal_distribution(ratings.team_strength(apps))


def score_grid(spark, data_dir):
    """The 49 scoreline probabilities of every row."""
    return model.score_grid(P.rate(_matches(spark, data_dir), "cumulative"))


def market_probabilities(spark, data_dir):
    """Six market sums and the grid mass for every row."""
    scored = model.market_probabilities(P.rate(_matches(spark, data_dir), "cumulative"))
    return scored.select(*KEY, "home_units", "away_units", *MARKETS, "grid_mass")


def market_probabilities_normalized(spark, data_dir):
    """The six markets divided by the grid mass."""
    scored = model.market_probabilities(P.rate(_matches(spark, data_dir), "cumulative"),
                                        normalize=True)
    return scored.select(*KEY, *MARKETS)


def double_chance(spark, data_dir):
    """Home-or-draw and away-or-draw probabilities and the pick."""
    scored = P.score(P.rate(_matches(spark, data_dir), "cumulative"))
    return scored.select(*KEY, "p_1x", "p_x2", "pick", "p_pick")


def most_likely_score(spark, data_dir):
    """Most likely scoreline of every pending fixture."""
    m = _matches(spark, data_dir)
    rated = P.rate(m, "cumulative", m.where(~F.col("played")))
    return model.most_likely_score(rated)


# ---------------------------------------------------------------- tables

def predict_fixtures(spark, data_dir, out_dir=None):
    """The predictions table (cumulative ratings), stored in out_dir and read from there."""
    pred = P.predict_fixtures(_matches(spark, data_dir))
    return _stored(pred, out_dir or scratch_path(spark, "predictions"))


def _scoped(spark, data_dir, scope):
    return P.predict_fixtures(_matches(spark, data_dir), scope).select(
        *KEY, "league", "match", "pick", "p_1x", "p_x2", "p_over15", "p_over25", "p_btts",
        "grid_mass")


def predict_fixtures_league_scope(spark, data_dir):
    """Predictions rated within each league only."""
    return _scoped(spark, data_dir, "league")


def predict_fixtures_global_scope(spark, data_dir):
    """Predictions rated from all results of all leagues."""
    return _scoped(spark, data_dir, "global")


def grade_history(spark, data_dir, out_dir=None):
    """The graded history table, stored in out_dir and read from there."""
    hist = P.grade_history(_matches(spark, data_dir))
    return _stored(hist, out_dir or scratch_path(spark, "history"))


def load_match_tables(spark, data_dir, out_dir=None):
    """Every row scored once: predictions and history side by side.

    The predictions, history and league list are stored below out_dir.
    """
    m = _matches(spark, data_dir)
    return P.write_match_tables(m, out_dir or scratch_path(spark, "match-tables")).select(*P.LOAD_COLUMNS)


def load_league_folder(spark, root, out_dir=None):
    """Typed matches of every league CSV file below root.

    Files that cannot be read are left out. Stores the matches and the report
    of every file below out_dir.
    """
    out_dir = out_dir or scratch_path(spark, "league-folder")
    rows, report = league_files.read_league_csvs(spark, root)
    matches = _stored(M.load_fixtures(rows), f"{out_dir}/matches")
    _load_report(matches, report).write.mode("overwrite").parquet(f"{out_dir}/load_report")
    return matches


def league_load_report(spark, root):
    """Per file of a league folder: loaded or dropped, why, its rows and how many were played."""
    rows, report = league_files.read_league_csvs(spark, root)
    return _load_report(M.load_fixtures(rows), report)


def _load_report(matches, report):
    played = matches.where("played").groupBy("source_file").agg(F.count(F.lit(1)).alias("played"))
    return M.tag_league(report.join(played, "source_file", "left")).select(
        "source_file", "league", "outcome", "reason", "rows",
        F.when(F.col("outcome") == "loaded", F.coalesce("played", F.lit(0))).alias("played"))


def load_folder_tables(spark, root, out_dir=None):
    """The dashboard load from a folder of league CSV files.

    Stores what load_league_folder does and the predictions, history and league
    list below out_dir; returns the rows as load_match_tables does.
    """
    out_dir = out_dir or scratch_path(spark, "folder-tables")
    m = load_league_folder(spark, root, out_dir)
    loaded = spark.read.parquet(f"{out_dir}/load_report").where(F.col("outcome") == "loaded")
    return P.write_match_tables(m, out_dir, files=loaded).select(*P.LOAD_COLUMNS)


# ---------------------------------------------------------------- reports

def _predicted_slate(spark, data_dir, as_of):
    """Predictions for the next slate; its date is found before anything is rated."""
    m = _matches(spark, data_dir)
    slate = reports.next_slate(m.where(~F.col("played")), as_of)
    return P.predict_fixtures(m, pending=slate)


def next_slate(spark, data_dir, as_of=None):
    """Pending fixtures on the first match date on or after as_of."""
    return _predicted_slate(spark, data_dir, as_of).select(*KEY, "match_date", "league", "match")


def top_picks(spark, data_dir, as_of=None):
    """Top four of the next slate in each market."""
    return reports.slate_picks(_predicted_slate(spark, data_dir, as_of)).select(
        "market", "rank", *KEY, "date", "time", "league", "match", "pick", "p_1x", "p_x2", "p")


def top_picks_by_date(spark, data_dir, as_of=None):
    """Top four per market for every upcoming match date."""
    pred = P.predict_fixtures(_matches(spark, data_dir))
    return reports.top_picks_by_date(pred, as_of).select(
        "match_date", "market", "rank", *KEY, "p")


def pick_cards(spark, data_dir, as_of=None):
    """Text card of every top pick."""
    picks = reports.slate_picks(_predicted_slate(spark, data_dir, as_of))
    return reports.pick_cards(picks).select("market", "rank", "card")


def browse_predictions(spark, data_dir, league=None, matchday=None):
    """Predictions filtered by optional league and matchday."""
    pred = reports.filter_view(P.predict_fixtures(_matches(spark, data_dir)), league, matchday)
    return pred.select(*KEY, "date", "time", "matchday", "league", "match", "p_1x", "p_x2",
                       "p_over15", "p_over25", "p_btts")


def _history_labels(hist: DataFrame) -> DataFrame:
    return hist.withColumns({
        "result_text": score_text(F.col("home_goals"), F.col("away_goals")),
        "dc_label": verdict_label(F.col("hit_pick"), F.col("p_pick"), F.col("pick")),
        "over15_label": verdict_label(F.col("hit_over15"), F.col("p_over15")),
        "over25_label": verdict_label(F.col("hit_over25"), F.col("p_over25")),
        "btts_label": verdict_label(F.col("hit_btts"), F.col("p_btts")),
    })


def history_labels(spark, data_dir):
    """Export text of graded history: score and four verdict labels."""
    return _history_labels(P.grade_history(_matches(spark, data_dir))).select(
        *KEY, "result_text", "dc_label", "over15_label", "over25_label", "btts_label")


def parse_verdicts(spark, data_dir):
    """Verdict labels read back into hit, miss or unknown and a whole percent."""
    labels = _history_labels(P.grade_history(_matches(spark, data_dir)))
    markets = F.array(*[F.struct(F.lit(m).alias("market"), F.col(c).alias("label"))
                        for m, c in (("double_chance", "dc_label"), ("over15", "over15_label"),
                                     ("over25", "over25_label"), ("btts", "btts_label"))])
    long = labels.select(*KEY, F.inline(markets))
    return long.select(*KEY, "market", verdict_hit(F.col("label")).alias("hit"),
                       verdict_percent(F.col("label")).alias("pct"))


def browse_history(spark, data_dir, league=None, matchday=None):
    """Graded history filtered by optional league and matchday, with labels."""
    hist = reports.filter_view(P.grade_history(_matches(spark, data_dir)), league, matchday)
    return _history_labels(hist).select(
        *KEY, "date", "matchday", "league", "home_team", "away_team",
        F.col("result_text").alias("result"), "dc_label", "over15_label", "over25_label",
        "btts_label")


def confidence_tiers(spark, data_dir):
    """High, medium or low tier of each of the five probabilities."""
    pred = P.predict_fixtures(_matches(spark, data_dir))
    names = {"1x": "p_1x", "x2": "p_x2", "over15": "p_over15", "over25": "p_over25",
             "btts": "p_btts"}
    return pred.select(*KEY, *[tier(F.col(c)).alias(f"tier_{n}") for n, c in names.items()])


def best_fixture(spark, data_dir, league=None, matchday=None):
    """The featured fixture: best goal-market probability after the filters."""
    pred = P.predict_fixtures(_matches(spark, data_dir))
    return reports.best_fixture(pred, league, matchday).select(
        *KEY, "league", "match", "score")


def venue_splits(spark, data_dir):
    """Per league, team and venue: matches and outcome counts."""
    apps = M.team_appearances(_matches(spark, data_dir), keep=("league",))
    return reports.venue_splits(apps)


def best_fixture_report(spark, data_dir, league=None, matchday=None):
    """The featured fixture with both sides' venue records in its league."""
    m = _matches(spark, data_dir)
    pred = P.predict_fixtures(m)
    best = reports.best_fixture(pred, league, matchday)
    splits = reports.venue_splits(M.team_appearances(m, keep=("league",)))
    out = reports.with_venue_records(best, splits, how="inner")
    out = out.withColumn("p_pick", F.when(F.col("pick") == "1X", F.col("p_1x"))
                         .otherwise(F.col("p_x2")))
    counts = [f"{s}_{c}" for s in ("home", "away") for c in reports.SPLIT_COUNTS]
    return out.select(*KEY, "league", "match", "pick", "p_pick", "p_over15", "p_over25",
                      "p_btts", *counts)


def fixture_context(spark, data_dir):
    """Every pending fixture with both sides' venue records in its league."""
    m = _matches(spark, data_dir)
    pred = P.predict_fixtures(m)
    splits = reports.venue_splits(M.team_appearances(m, keep=("league",)))
    counts = [f"{s}_{c}" for s in ("home", "away") for c in reports.SPLIT_COUNTS]
    return reports.with_venue_records(pred, splits).select(*KEY, *counts)


def _form(spark, data_dir, order="load"):
    hist = P.grade_history(_matches(spark, data_dir))
    return reports.last_n_by_venue(hist, order=order)


def last_n_by_venue(spark, data_dir):
    """Each team's last ten home and away matches, latest loaded first."""
    return _form(spark, data_dir).select(
        "team", "venue", "rank", *KEY, "league", "date", "opponent", "goals_for",
        "goals_against")


def last_n_by_date(spark, data_dir):
    """Each team's ten most recent home and away matches by match date."""
    return _form(spark, data_dir, "date").select(
        "team", "venue", "rank", *KEY, "match_date", "opponent", "goals_for", "goals_against")


def regrade_for_team(spark, data_dir):
    """Form-window verdicts restated from the team's own side."""
    return reports.regrade_for_team(_form(spark, data_dir)).select(
        "team", "venue", "rank", "side_pick", "hit", "pct", "dc_label")


def form_hit_rates(spark, data_dir):
    """Unbeaten, over 1.5 and both-score rates over each form window."""
    return reports.form_hit_rates(_form(spark, data_dir))


def fixture_form_rows(spark, data_dir):
    """For every pending fixture, the form rows of both sides."""
    m = _matches(spark, data_dir)
    pred = P.predict_fixtures(m)
    form = reports.last_n_by_venue(P.grade_history(m))
    return reports.fixture_form_rows(pred, form)


def team_form_report(spark, data_dir, as_of=None):
    """Form of both sides of every top pick, as the detail view shows it."""
    picks = reports.slate_picks(_predicted_slate(spark, data_dir, as_of))
    rates = reports.form_hit_rates(reports.last_n_by_venue(P.grade_history(_matches(spark, data_dir))))
    cols = ["n", "unbeaten_rate", "over15_rate", "btts_rate"]

    def side(venue, team_col):
        return (rates.where(F.col("venue") == venue).drop("venue")
                .withColumnsRenamed({"team": team_col, **{c: f"{venue}_{c}" for c in cols}}))

    out = (picks.join(side("home", "home_team"), "home_team", "left")
           .join(side("away", "away_team"), "away_team", "left"))
    return out.select("market", "rank", "match", *[f"home_{c}" for c in cols],
                      *[f"away_{c}" for c in cols])


def _with_text(fixtures):
    """Typed rows that also hold the matchday as stored."""
    return M.load_fixtures(fixtures.withColumn("matchday_text", F.col("matchday")), keep=("matchday_text",))


def _postponed(fixtures):
    return postponed.postponed_matches(_with_text(fixtures))


def _relisted(fixtures):
    """Keys of the postponed rows that a later row lists again."""
    return settled(_postponed(fixtures).where(F.col("new_row_no").isNotNull()).select(*KEY), "relisted")


def postponed_matches(spark, data_dir):
    """Postponed matches with the later row of the same file that lists them again."""
    return _postponed(read_fixtures(spark, data_dir))


def projected_standings(spark, data_dir):
    """Each league's table with the points expected from the matches still to play."""
    fixtures = read_fixtures(spark, data_dir)
    m = M.load_fixtures(fixtures)
    rows = M.load_fixtures(standings.listed_once(M.tag_league(fixtures)))
    open_ = rows.where(~F.col("played") & ~F.col("status").eqNullSafe(standings.CANCELLED)).join(_relisted(fixtures), KEY, "left_anti")
    # Repeats add no team.
    teams = M.team_appearances(m.where("home_team != away_team"), keep=("league",)).select("league", "team").distinct()
    return standings.projected_standings(rows.where("played"), P.rate(m, rows=open_), teams)


def match_rest(spark, data_dir):
    """Rest days and recent load of both teams before every pending match."""
    return rest.match_rest(_matches(spark, data_dir))


def clean_match_table(spark, data_dir, out_dir=None):
    """The match table without copied files, repeated lines, postponed listings and mixed-up names.

    The table is stored in out_dir and read from there.
    """
    fixtures = read_fixtures(spark, data_dir)
    rows = names.without_copies(_with_text(fixtures)).join(_relisted(fixtures), KEY, "left_anti")
    clean = names.with_countries(names.with_clean_names(rows))
    columns = ["source_file", "row_no", "league", "country", *M.MATCH_COLUMNS[3:]]
    return _stored(clean.select(*columns), out_dir or scratch_path(spark, "clean-matches"))


# ---------------------------------------------------------------- profiling

def list_leagues(spark, data_dir):
    """League names of the league filter, with their sorted position."""
    return profiling.list_leagues(_matches(spark, data_dir))


def list_matchdays(spark, data_dir):
    """Matchday values of each league's filter, per view, highest first."""
    return profiling.list_matchdays(_matches(spark, data_dir)).select(
        "view", "league", "matchday", "position")


def league_profile(spark, data_dir):
    """Per league: counts, teams, date range and dirty values of the load."""
    m = _matches(spark, data_dir)
    return profiling.league_profile(m, M.team_appearances(m, keep=("league",)))


def repeated_rows(spark, data_dir):
    """Lines repeated within a league file."""
    return profiling.repeated_rows(read_fixtures(spark, data_dir))


def date_order_breaks(spark, data_dir):
    """Rows listed after a later-dated row of the same file."""
    return profiling.date_order_breaks(_matches(spark, data_dir)).select(
        *KEY, "match_date", "prior_max")


def shared_team_names(spark, data_dir):
    """Exact team names found in more than one league."""
    apps = M.team_appearances(_matches(spark, data_dir), keep=("league",))
    return profiling.shared_team_names(apps).select(
        "team", "leagues", "n_leagues", "n_files", "appearances")


def unify_team_names(spark, data_dir, out_dir=None):
    """Clubs stored under several spellings, with their rating under one name.

    The match table with clean names is stored in out_dir.
    """
    fixtures = read_fixtures(spark, data_dir)
    names.with_clean_names(fixtures).write.mode("overwrite").parquet(out_dir or scratch_path(spark, "clean-names"))
    return names.merged_ratings(M.team_appearances(M.load_fixtures(fixtures)))


def team_records(spark, data_dir):
    """Per league and team: played, wins, draws, losses and goals."""
    apps = M.team_appearances(_matches(spark, data_dir), keep=("league",))
    return profiling.team_records(apps)


def head_to_head(spark, data_dir):
    """Record between every pair of clubs that has met, over all leagues."""
    return profiling.head_to_head(_matches(spark, data_dir))


# ---------------------------------------------------------------- backtests

def pick_accuracy_by_league(spark, data_dir):
    """Per league and market: hits, hit rate, mean stated probability, Brier score."""
    return backtest.pick_accuracy(P.grade_history(_matches(spark, data_dir))).select(
        "league", "market", "n", "hits", "hit_rate", "mean_p", "brier")


def hit_rate_by_month(spark, data_dir):
    """Per market and calendar month: graded matches, hits and mean stated probability."""
    history = P.grade_history(_matches(spark, data_dir)).where(F.col("match_date").isNotNull())
    return backtest.pick_accuracy(
        history.withColumn("month", F.trunc("match_date", "month")), by=("month",)).select(
        "market", "month", "n", "hits", "mean_p")


def unbeaten_runs(spark, data_dir):
    """Per team and venue: matches, and the current and longest run without defeat."""
    return runs.unbeaten_runs(_matches(spark, data_dir))


def calibration_by_tier(spark, data_dir):
    """Observed hit rate per market and confidence tier."""
    return backtest.calibration_by_tier(P.grade_history(_matches(spark, data_dir))).select(
        "market", "tier", "n", "mean_p", "hit_rate")


def point_in_time_grades(spark, data_dir):
    """True backtest: grades from ratings of strictly earlier days."""
    return backtest.point_in_time_grades(_matches(spark, data_dir)).select(
        *KEY, "match_date", "home_units", "away_units", "pick", "p_pick", "p_over15",
        "p_over25", "p_btts", "hit_pick", "hit_over15", "hit_over25", "hit_btts")


def top_picks_record(spark, data_dir):
    """How often the top picks of every past match day came true, by market."""
    return backtest.top_picks_record(backtest.point_in_time_grades(_matches(spark, data_dir)))


def tune_rating_weights(spark, data_dir, win_weights=(10, 20, 30, 40), other_weights=(0, 5, 10)):
    """How well the rating would predict with other weights for wins and other results."""
    return backtest.tune_weights(_matches(spark, data_dir), win_weights, other_weights)


def calibrate_market_probabilities(spark, data_dir):
    """Pending probabilities mapped to the hit rates observed at that level."""
    _, predictions, history = P.store_scored(_matches(spark, data_dir), scratch_path(spark, "scored-matches"))
    return backtest.calibrate_markets(history, predictions)


# ---------------------------------------------------------------- sketches

def approx_distinct_teams_by_league(spark, data_dir):
    """Estimated distinct team names per league."""
    apps = M.team_appearances(_matches(spark, data_dir), keep=("league",))
    return sketches.approx_distinct_teams(apps)


def approx_goal_quantiles(spark, data_dir):
    """Approximate quantiles of total goals per league."""
    return sketches.approx_goal_quantiles(_matches(spark, data_dir))


def approx_frequent_teams(spark, data_dir):
    """Team names holding a large share of all appearances."""
    return sketches.frequent_teams(M.team_appearances(_matches(spark, data_dir)))


# ---------------------------------------------------------------- models

def team_clusters(spark, data_dir):
    """Components of teams linked by having met."""
    m = _matches(spark, data_dir).select("home_team", "away_team")
    nodes = m.select(F.col("home_team").alias("node")).unionByName(
        m.select(F.col("away_team").alias("node"))).distinct()
    edges = m.select(F.col("home_team").alias("src"), F.col("away_team").alias("dst"))
    return graph.connected_components(nodes, edges).select(
        F.col("node").alias("team"), "cluster", "size")


def fit_team_goal_rates(spark, data_dir):
    """Attack and defence rates fitted by penalised Poisson likelihood."""
    return fitting.fit_goal_rates(_matches(spark, data_dir))


def predict_with_fitted_rates(spark, data_dir):
    """Pending fixtures scored with the fitted rates on the truncated grid."""
    m = _matches(spark, data_dir)
    fitted = fitting.fit_goal_rates(m).checkpoint()
    return fitted_markets(m.where(~F.col("played")).select(*KEY, "home_team", "away_team"), fitted)


def fitted_markets(fixtures, fitted):
    """Home and away means from fitted rates, and the six grid markets."""
    rates = fitted.select("team", "attack", "defence", "intercept", "home_adv")
    home = rates.withColumnsRenamed({"team": "home_team", "attack": "h_att", "defence": "h_def"})
    away = rates.select(F.col("team").alias("away_team"), F.col("attack").alias("a_att"),
                        F.col("defence").alias("a_def"))
    joined = fixtures.join(home, "home_team", "left").join(away, "away_team", "left")
    means = joined.withColumns({
        "home_mean": F.exp(F.col("intercept") + F.col("home_adv") + F.col("h_att") - F.col("a_def")),
        "away_mean": F.exp(F.col("intercept") + F.col("a_att") - F.col("h_def")),
    })
    return with_markets(means, F.col("home_mean"), F.col("away_mean")).select(
        *KEY, "home_mean", "away_mean", *MARKETS)


# ---------------------------------------------------------------- feeds

def decode_feed_files(spark, data_dir):
    """Every feed line decoded with its file's encoding."""
    return feeds.decode_lines(read_feed_lines(spark, data_dir)).select(
        "feed_name", "line_no", "encoding", "text")


def map_feed_names(spark, data_dir):
    """Feeds listed in the name map, with their canonical file and line count."""
    return cleaning.map_feed_names(read_feed_lines(spark, data_dir),
                                   read_feed_names(spark, data_dir))


def select_feed_columns(spark, data_dir):
    """Wanted columns present, missing and extra in each feed's header."""
    return cleaning.feed_columns(read_feed_lines(spark, data_dir))


def normalize_matchday(spark, data_dir):
    """Feed matchdays as whole numbers, with fractional values flagged."""
    return cleaning.matchday_rows(cleaning.feed_rows(read_feed_lines(spark, data_dir)))


def normalize_dates(spark, data_dir):
    """Feed dates rewritten as dd/mm/yyyy."""
    return cleaning.date_rows(cleaning.feed_rows(read_feed_lines(spark, data_dir)))


def clean_results(spark, data_dir):
    """Feed results without parenthesised extras or null words."""
    return cleaning.result_rows(cleaning.feed_rows(read_feed_lines(spark, data_dir)))


def normalize_status(spark, data_dir):
    """Feed statuses mapped to canonical ones."""
    return cleaning.status_rows(cleaning.feed_rows(read_feed_lines(spark, data_dir)))


def feed_ingest_report(spark, data_dir):
    """One status row per feed file: processed, skipped or failed."""
    return cleaning.feed_outcomes(read_feed_lines(spark, data_dir),
                                  read_feed_names(spark, data_dir))


def clean_feeds(spark, data_dir, out_dir=None):
    """Canonical league rows from the raw feeds.

    Stores the rows, the same as league CSV files, and the report of every feed
    below out_dir.
    """
    return _clean_and_store(spark, data_dir, out_dir or scratch_path(spark, "clean-feeds"))


def _clean_and_store(spark, data_dir, out_dir):
    rows, report = cleaning.clean_and_report(read_feed_lines(spark, data_dir),
                                             read_feed_names(spark, data_dir))
    report.write.mode("overwrite").parquet(f"{out_dir}/feed_report")
    rows = _stored(rows, f"{out_dir}/rows")
    league_files.write_league_files(cleaning.as_league_rows(rows), f"{out_dir}/league_files")
    return rows


def clean_feed_folder(spark, root, feed_names, out_dir=None):
    """Canonical league files from a folder of raw feed files, and their rows as read back.

    feed_names maps a feed's path below root to its league file. Each league file
    is written below out_dir/league_files, in place of an earlier one of its name;
    files of other names stay. The report of every feed goes to out_dir/feed_report.
    """
    out_dir = out_dir or scratch_path(spark, "feed-folder")
    lines, feeds_found = feeds.read_feed_folder(spark, root)
    rows, report = cleaning.clean_and_report(lines, feed_names, feeds_found)
    written = report.where("not superseded").select(F.col("canonical_name").alias("source_file"))
    league_files.write_canonical_files(cleaning.as_league_rows(rows), written, f"{out_dir}/league_files")
    report.write.mode("overwrite").parquet(f"{out_dir}/feed_report")
    return league_files.read_canonical_files(spark, f"{out_dir}/league_files")


def union_leagues(spark, data_dir):
    """League-file rows and freshly cleaned feed rows in one table, nothing dropped."""
    stored = read_fixtures(spark, data_dir).withColumn("origin", F.lit("fixtures"))
    fresh = cleaning.as_league_rows(cleaning.clean_feeds(
        read_feed_lines(spark, data_dir), read_feed_names(spark, data_dir))
    ).withColumn("origin", F.lit("feeds"))
    cols = ["origin", "source_file", "row_no", *TEXT_COLUMNS]
    return stored.select(*cols).unionByName(fresh.select(*cols))


def feeds_to_predictions(spark, data_dir, out_dir=None):
    """Clean feeds, lay them over the stored league files and predict.

    A cleaned feed replaces every stored row of its league file. The feed
    report, the cleaned rows and league files and the predictions table are
    written below out_dir, and the prediction reads the cleaned rows from there.
    """
    out_dir = out_dir or scratch_path(spark, "feeds-to-predictions")
    fresh = cleaning.as_league_rows(_clean_and_store(spark, data_dir, out_dir))
    merged = read_fixtures(spark, data_dir).join(
        fresh.select("source_file").distinct(), "source_file", "left_anti").unionByName(fresh)
    pred = _stored(P.predict_fixtures(M.load_fixtures(merged)), f"{out_dir}/predictions")
    return pred.select(*KEY, "league", "match", "pick", "p_1x", "p_x2", "p_over15", "p_over25",
                       "p_btts", "grid_mass")


def write_league_files(spark, data_dir, out_dir=None):
    """Write every league as one CSV folder and read the files back in order.

    Without out_dir the files go to a fresh folder below the shared checkpoint
    folder.
    """
    out_dir = out_dir or scratch_path(spark, "league-files")
    league_files.write_league_files(read_fixtures(spark, data_dir), out_dir)
    return league_files.read_league_files(spark, out_dir)


# ---------------------------------------------------------------- snapshots

def latest_league_snapshots(spark, data_dir):
    """Rows of each league file's newest delivered snapshot."""
    return snapshots.latest_league_snapshots(read_drops(spark, data_dir),
                                             read_drop_rows(spark, data_dir))


def merge_league_snapshots(spark, data_dir, out_dir=None):
    """League rows with delivered files replaced whole by their newest snapshot."""
    merged = snapshots.merge_league_snapshots(read_fixtures(spark, data_dir),
                                              read_drops(spark, data_dir),
                                              read_drop_rows(spark, data_dir))
    return _stored(merged, out_dir or scratch_path(spark, "merged-leagues"))


def changed_leagues(spark, data_dir):
    """Per delivered league file: rows its newest snapshot adds and removes."""
    return snapshots.changed_leagues(read_fixtures(spark, data_dir),
                                     read_drops(spark, data_dir),
                                     read_drop_rows(spark, data_dir))


def drop_audit(spark, data_dir):
    """One row per delivered snapshot: log entries, rows, late and superseded."""
    return snapshots.drop_audit(read_drops(spark, data_dir), read_drop_rows(spark, data_dir))


def revised_results(spark, data_dir):
    """Scores that a later snapshot of a league file changed or withdrew."""
    return snapshots.revised_results(read_fixtures(spark, data_dir), read_drops(spark, data_dir), read_drop_rows(spark, data_dir))


def reconcile_scores(spark, data_dir):
    """Matches whose score differs between the stored file, its newest snapshot and its cleaned feed."""
    fresh = cleaning.clean_feeds(read_feed_lines(spark, data_dir), read_feed_names(spark, data_dir))
    return snapshots.reconciled_scores({
        "stored": read_fixtures(spark, data_dir),
        "snapshot": snapshots.latest_league_snapshots(read_drops(spark, data_dir), read_drop_rows(spark, data_dir)),
        "feed": cleaning.as_league_rows(fresh)})
