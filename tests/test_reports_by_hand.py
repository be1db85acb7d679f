"""Reports over the two-league example, with every expected value worked out by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from matchcast.plans import jobs
from tests.rows import TWO_LEAGUES, fixtures


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("two-leagues"))
    fixtures(spark, TWO_LEAGUES).write.parquet(f"{root}/fixtures.parquet")
    return root


def _rows(df):
    return {(r["source_file"], r["row_no"]): r for r in df.collect()}


def _home_or_draw(home, away):
    h, a = ([math.exp(-m) * m ** k / math.factorial(k) for k in range(7)] for m in (home, away))
    return sum(h[i] * a[j] for i in range(7) for j in range(i + 1))


def test_browsing_filters_by_league_and_matchday(spark, folder):
    def found(**filters):
        return set(_rows(jobs.browse_predictions(spark, folder, **filters)))
    assert found() == {("A.csv", 2), ("A.csv", 3), ("B.csv", 3)}
    assert found(league="A") == {("A.csv", 2), ("A.csv", 3)}
    assert found(matchday=3) == {("B.csv", 3)} and found(league="A", matchday=3) == found(league="a") == set()
    history = _rows(jobs.browse_history(spark, folder, league="B", matchday=1))
    assert list(history) == [("B.csv", 1)]
    row = history[("B.csv", 1)]
    assert (row["result"], row["dc_label"], row["over15_label"]) == ("0 - 0", "X2 ✅ (70%)", "❌ (79%)")
    assert set(_rows(jobs.browse_history(spark, folder, matchday=2))) == {("B.csv", 2)}


def test_ratings_within_leagues_and_over_all(spark, folder):
    # Alfa: a win in A (1.40), a draw and a win in B (1.45), 1.65 in all. Beta: 1.25, 1.25 and 1.30.
    league = _rows(jobs.predict_fixtures_league_scope(spark, folder))
    everywhere = _rows(jobs.predict_fixtures_global_scope(spark, folder))
    for rows, key, means in ((league, ("A.csv", 2), (1.40, 1.25)), (league, ("B.csv", 3), (1.25, 1.45)),
                             (everywhere, ("A.csv", 2), (1.65, 1.30)), (everywhere, ("A.csv", 3), (1.25, 1.20))):
        assert rows[key]["p_1x"] == pytest.approx(_home_or_draw(*means), rel=1e-9)


def test_matchdays_and_goal_chances(spark, folder):
    days = {(r["view"], r["league"], r["matchday"], r["position"]) for r in jobs.list_matchdays(spark, folder).collect()}
    assert days == {("predictions", "A", 2, 1), ("predictions", "B", 3, 1), ("history", "A", 1, 1),
                    ("history", "B", 2, 1), ("history", "B", 1, 2)}
    chances = {(r["team"], r["goals"]): r["p"] for r in jobs.goal_distribution(spark, folder).collect()}
    assert len(chances) == 4 * 7
    assert chances[("Delta", 0)] == pytest.approx(0.3011942, abs=1e-6)      # exp(-1.2)
    assert chances[("Alfa", 2)] == pytest.approx(0.2614279, abs=1e-6)       # exp(-1.65) * 1.65 ** 2 / 2


def test_form_of_both_sides(spark, folder):
    form = {(r["source_file"], r["row_no"], r["side"], r["rank"]): (r["hist_source_file"], r["hist_row_no"], r["goals_for"], r["goals_against"])
            for r in jobs.fixture_form_rows(spark, folder).collect()}
    assert form == {
        ("A.csv", 2, "home", 1): ("A.csv", 1, 2, 0), ("A.csv", 2, "away", 1): ("A.csv", 1, 0, 2),
        ("A.csv", 3, "home", 1): ("B.csv", 2, 1, 3), ("B.csv", 3, "home", 1): ("B.csv", 1, 0, 0),
        ("B.csv", 3, "away", 1): ("B.csv", 2, 3, 1), ("B.csv", 3, "away", 2): ("B.csv", 1, 0, 0)}
    by_date = {(r["team"], r["venue"], r["rank"]): r["match_date"] for r in jobs.last_n_by_date(spark, folder).collect()}
    assert by_date[("Alfa", "away", 1)] == date(2026, 3, 15) and by_date[("Alfa", "away", 2)] == date(2026, 3, 8)
    context = _rows(jobs.fixture_context(spark, folder))
    assert tuple(context[("B.csv", 3)])[2:] == (1, 0, 0, 0, 1, 2, 1, 1, 1, 2)
    assert tuple(context[("A.csv", 3)])[2:] == (0,) * 10


def test_picks_of_a_day(spark, folder):
    # Goals expected in all: 2.95 for B 3, 2.65 for A 2, 2.40 for A 3.
    picks = {(r["rank"], r["source_file"], r["row_no"]) for r in jobs.top_picks_by_date(spark, folder, as_of="2026-04-01").collect()
             if r["market"] == "over15"}
    assert picks == {(1, "B.csv", 3), (2, "A.csv", 2), (3, "A.csv", 3)}
    assert jobs.top_picks_by_date(spark, folder, as_of="2026-04-05").count() == 0
    cards = {(r["market"], r["rank"]): r["card"].split("\n") for r in jobs.pick_cards(spark, folder, as_of="2026-04-01").collect()}
    assert cards[("over15", 1)][:3] == ["04/04/2026 21:00", "B", "Beta vs Alfa"] and cards[("over15", 1)][3].endswith("Prob: 79%")
    assert cards[("over15", 3)][0] == "04/04/2026 -"
    report = {(r["market"], r["rank"]): tuple(r)[3:] for r in jobs.team_form_report(spark, folder, as_of="2026-04-01").collect()}
    assert report[("over15", 1)] == (1, 1.0, 0.0, 0.0, 2, 1.0, 0.5, 0.5)


def test_load_checks_and_hit_rates(spark, folder):
    profile = {r["league"]: tuple(r)[1:] for r in jobs.league_profile(spark, folder).collect()}
    assert profile["A"] == (1, 3, 1, 2, 4, date(2026, 3, 1), date(2026, 4, 4), 0, 0, 0, 0)
    shared = {r["team"]: tuple(r)[1:] for r in jobs.shared_team_names(spark, folder).collect()}
    assert shared == {"Alfa": (["A", "B"], 2, 2, 5), "Beta": (["A", "B"], 2, 2, 4), "Gama": (["A", "B"], 2, 2, 2)}
    records = {(r["league"], r["team"]): r for r in jobs.team_records(spark, folder).collect()}
    alfa = records[("B", "Alfa")]
    assert (alfa["played"], alfa["wins"], alfa["draws"], alfa["losses"], alfa["goals_for"], alfa["goals_against"]) == (2, 1, 1, 0, 3, 1)
    accuracy = {(r["league"], r["market"]): r for r in jobs.pick_accuracy_by_league(spark, folder).collect()}
    over = accuracy[("B", "over15")]
    assert (over["n"], over["hits"], over["hit_rate"]) == (2, 1, 0.5) and accuracy[("A", "over15")]["hits"] == 1
    # Over 1.5 goals was given 74 percent in A and came true; 79 percent or more in B, the upper tier, and came true once.
    tiers = {(r["market"], r["tier"]): (r["n"], r["hit_rate"]) for r in jobs.calibration_by_tier(spark, folder).collect()}
    assert tiers[("over15", "high")] == (2, 0.5) and tiers[("over15", "medium")] == (1, 1.0)
