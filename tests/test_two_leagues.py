"""A two-league example small enough to work by hand."""

import pytest
from pyspark.sql import functions as F

from matchcast.operators import reports
from matchcast.operators.matches import team_appearances
from matchcast.plans import predictions as P
from matchcast.plans.jobs import _history_labels
from tests.rows import TWO_LEAGUES, matches


@pytest.fixture
def two(spark):
    return matches(spark, TWO_LEAGUES)


def _by_key(df):
    return {(r["source_file"], r["row_no"]): r for r in df.collect()}


def test_cumulative_units_look_back_only(two):
    rated = _by_key(P.rate(two, "cumulative"))
    assert (rated[("A.csv", 2)]["home_units"], rated[("A.csv", 2)]["away_units"]) == (140, 125)
    assert (rated[("A.csv", 3)]["home_units"], rated[("A.csv", 3)]["away_units"]) == (120, 120)
    assert (rated[("B.csv", 1)]["home_units"], rated[("B.csv", 1)]["away_units"]) == (130, 165)
    assert (rated[("B.csv", 2)]["home_units"], rated[("B.csv", 2)]["away_units"]) == (125, 165)


def test_history_labels(two):
    labels = _by_key(_history_labels(P.grade_history(two)))
    a1, b1 = labels[("A.csv", 1)], labels[("B.csv", 1)]
    assert (a1["dc_label"], a1["over15_label"], a1["over25_label"], a1["btts_label"]) == (
        "1X ✅ (66%)", "✅ (74%)", "❌ (49%)", "❌ (54%)")
    assert (b1["dc_label"], b1["over15_label"], b1["over25_label"], b1["btts_label"]) == (
        "X2 ✅ (70%)", "❌ (79%)", "❌ (56%)", "❌ (59%)")
    b2 = labels[("B.csv", 2)]
    assert b2["dc_label"].startswith("X2 ✅") and all(
        b2[c].startswith("✅") for c in ("over15_label", "over25_label", "btts_label"))
    assert a1["result_text"] == "2 - 0"


def test_predictions(two):
    pred = _by_key(P.predict_fixtures(two))
    assert set(pred) == {("A.csv", 2), ("A.csv", 3), ("B.csv", 3)}
    assert pred[("A.csv", 2)]["pick"] == "1X" and round(pred[("A.csv", 2)]["p_1x"] * 100) == 66
    assert pred[("A.csv", 3)]["pick"] == "1X" and round(pred[("A.csv", 3)]["p_1x"] * 100) == 64
    b3 = pred[("B.csv", 3)]
    assert b3["pick"] == "X2" and (round(b3["p_1x"] * 100), round(b3["p_x2"] * 100)) == (54, 70)
    assert b3["match"] == "Beta vs Alfa" and pred[("A.csv", 3)]["time"] is None


def test_top_picks_order(two):
    picks = reports.top_picks(P.predict_fixtures(two), "2026-04-04").collect()
    order = {}
    for r in sorted(picks, key=lambda r: (r["market"], r["rank"])):
        order.setdefault(r["market"], []).append((r["source_file"], r["row_no"]))
    assert order["1X"] == [("A.csv", 2), ("A.csv", 3), ("B.csv", 3)]
    assert order["over15"] == [("B.csv", 3), ("A.csv", 2), ("A.csv", 3)]
    assert len(picks) == 12


def test_empty_slate_after_the_last_date(two):
    assert reports.top_picks(P.predict_fixtures(two), "2026-04-05").count() == 0


def test_best_fixture_report(two):
    pred = P.predict_fixtures(two)
    splits = reports.venue_splits(team_appearances(two, keep=("league",)))
    best = reports.best_fixture(pred)
    report = reports.with_venue_records(best, splits, how="inner").collect()
    assert len(report) == 1
    r = report[0]
    assert (r["source_file"], r["row_no"]) == ("B.csv", 3)
    assert (r["home_matches"], r["home_scored_1"], r["home_unbeaten"]) == (1, 0, 1)
    assert (r["away_matches"], r["away_scored_1"], r["away_unbeaten"]) == (2, 1, 2)
    only_a3 = reports.best_fixture(pred.where(F.col("home_team") == "Gama"))
    assert reports.with_venue_records(only_a3, splits, how="inner").count() == 0


def test_form_window_and_rates(two):
    form = reports.last_n_by_venue(P.grade_history(two))
    alfa_away = sorted((r["rank"], r["source_file"], r["row_no"]) for r in
                       form.where("team = 'Alfa' AND venue = 'away'").collect())
    assert alfa_away == [(1, "B.csv", 2), (2, "B.csv", 1)]
    rates = {(r["team"], r["venue"]): r for r in reports.form_hit_rates(form).collect()}
    alfa = rates[("Alfa", "away")]
    assert (alfa["n"], alfa["unbeaten_rate"], alfa["over15_rate"], alfa["btts_rate"]) == (
        2, 1.0, 0.5, 0.5)
    regraded = reports.regrade_for_team(form).where("team = 'Alfa' AND venue = 'away'")
    assert {r["dc_label"][:4] for r in regraded.collect()} == {"X2 ✅"}
