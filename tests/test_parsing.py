"""Lenient typing of league rows: matchday, date, scores, league names."""

import datetime as dt

from pyspark.sql import functions as F

from matchcast.functions.labels import tier, whole_percent
from matchcast.operators.matches import load_fixtures, split_played
from tests.rows import fixtures


def _one(spark, **cols):
    base = dict(source_file="x/Liga-Ab_Cd.csv", row_no=1, matchday="1", date="01/01/2026",
                time="12:00", home_team="H", away_team="A", result=None, status=None)
    base.update(cols)
    order = ["source_file", "row_no", "matchday", "date", "time", "home_team", "away_team",
             "result", "status"]
    return fixtures(spark, [tuple(base[c] for c in order)])


def test_matchday_truncates_and_defaults_to_zero(spark):
    cases = {"3.7": 3, "132": 132, "Semifinal": 0, None: 0, "": 0, " 4 ": 4, "-2.9": -2}
    for text, want in cases.items():
        got = load_fixtures(_one(spark, matchday=text)).first()["matchday"]
        assert got == want, text


def test_dates_are_day_first_and_strict(spark):
    cases = {"04/05/2026": dt.date(2026, 5, 4), "4/5/2026": dt.date(2026, 5, 4),
             "31/02/2026": None, "TBD": None, None: None}
    for text, want in cases.items():
        row = load_fixtures(_one(spark, date=text)).first()
        assert row["match_date"] == want, text
        assert row["date"] == text


def test_scores_take_the_first_two_digit_runs(spark):
    cases = {"0-0": (0, 0), "2:1": (2, 1), "10 - 2": (10, 2), "1-1 (4-3)": (1, 1),
             "(4-3) 1-1": (4, 3), "3": (None, None), "-": (None, None), "nan": (None, None),
             "": (None, None), None: (None, None), "8-0": (8, 0)}
    for text, want in cases.items():
        row = load_fixtures(_one(spark, result=text)).first()
        assert (row["home_goals"], row["away_goals"]) == want, text
        assert row["played"] == (want[0] is not None)


def test_played_ignores_status(spark):
    # A live match with a score is played; a final without one is pending.
    rows = fixtures(spark, [
        ("L.csv", 1, "1", "01/01/2026", None, "A", "B", "0-0", "En vivo"),
        ("L.csv", 2, "1", "01/01/2026", None, "C", "D", None, "Final"),
        ("L.csv", 3, "1", "01/01/2026", None, "E", "F", None, "Cancelado"),
    ])
    routes = {r["row_no"]: r["route"] for r in split_played(load_fixtures(rows)).collect()}
    assert routes == {1: "history", 2: "pending", 3: "pending"}


def test_league_name_drops_every_csv(spark):
    for path, want in {"2.Serie-Ab_Cd.csv": "2.Serie-Ab_Cd",
                       "Procesados_Actualizados/Liga X.csv": "Liga X",
                       "a.csv.csv": "a"}.items():
        assert load_fixtures(_one(spark, source_file=path)).first()["league"] == want


def test_whole_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (0.665,), (None,)], "p double")
    got = [r[0] for r in df.select(whole_percent(F.col("p"))).collect()]
    assert got[:2] == [12, 38] and got[3] is None


def test_tiers_at_the_thresholds(spark):
    df = spark.createDataFrame([(0.75,), (0.7499,), (0.55,), (0.5499,), (None,)], "p double")
    got = [r[0] for r in df.select(tier(F.col("p"))).collect()]
    assert got == ["high", "medium", "medium", "low", "low"]


def test_verdict_labels_parse_back(spark):
    from matchcast.functions.labels import verdict_hit, verdict_label, verdict_percent
    df = spark.createDataFrame([(True, 0.665, "1X"), (False, 0.125, "X2"), (None, 0.5, "1X")],
                               "hit boolean, p double, pick string")
    labels = df.select(verdict_label(F.col("hit"), F.col("p"), F.col("pick")).alias("l"),
                       verdict_label(F.col("hit"), F.col("p")).alias("m"))
    back = labels.select(verdict_hit(F.col("l")).alias("h"), verdict_percent(F.col("l")).alias("p"),
                         verdict_hit(F.col("m")).alias("hm")).collect()
    assert [(r["h"], r["p"], r["hm"]) for r in back] == [(True, 66, True), (False, 12, False),
                                                         (False, 50, False)]
    odd = spark.createDataFrame([("plain text",), ("(7%)",)], "l string")
    got = odd.select(verdict_hit(F.col("l")), verdict_percent(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, 7)]
