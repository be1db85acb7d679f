"""Postponed matches, projected tables, merged names and tuned weights against plain code."""

from __future__ import annotations

import math
import os
import random
import unicodedata
from fractions import Fraction

import pytest

from matchcast.operators import backtest
from matchcast.operators.matches import load_fixtures, team_appearances
from matchcast.operators.postponed import postponed_matches
from matchcast.plans import jobs
from matchcast.sources.tables import read_fixtures
from tests.rows import fixtures


def _typed(spark, rows):
    return load_fixtures(fixtures(spark, rows).selectExpr("*", "matchday matchday_text"), keep=("matchday_text",))


def _stored(spark, scratch, rows):
    fixtures(spark, rows).write.parquet(os.path.join(scratch, "fixtures.parquet"))
    return scratch


def test_postponed_matches_equal_a_row_by_row_search(spark):
    rng = random.Random(8)
    # One undrawn pairing takes a third of all rows.
    rows = [(rng.choice(["A.csv", "B.csv"]), i, rng.choice(["1", "2", None]), f"0{rng.randint(1, 9)}/01/2026", None,
             *(("Por definir", "Por definir") if i % 3 == 0 else (rng.choice("XY"), rng.choice("XY"))),
             rng.choice([None, None, "1-0"]), rng.choice(["Aplazado", "Aplazado", "Final", None])) for i in range(400)]
    want = {}
    for r in rows:
        if r[8] == "Aplazado" and r[7] is None:
            later = [x for x in rows if x[1] > r[1] and (x[0], x[2], x[5], x[6]) == (r[0], r[2], r[5], r[6]) and x[8] != "Aplazado"]
            new = min(later, key=lambda x: x[1], default=None)
            want[r[1]] = (new[1], new[3], new[7] is not None) if new else (None, None, None)
    for block in (7, 1000):
        got = {r["row_no"]: (r["new_row_no"], r["new_match_date"] and r["new_match_date"].strftime("%d/%m/%Y"), r["new_played"])
               for r in postponed_matches(_typed(spark, rows), block).collect()}
        assert got == want and None in {v[0] for v in want.values()}


def test_projected_standings_worked_by_hand(spark, scratch):
    rows = [("A.csv", 1, "1", "01/01/2026", None, "X", "Y", "2-0", "Final"),
            ("A.csv", 2, "1", "01/01/2026", None, "X", "Y", "2-0", "Final"),      # repeated line
            ("A.csv", 3, "2", "08/01/2026", None, "Y", "X", None, "Aplazado"),    # listed again below
            ("A.csv", 4, "3", "09/01/2026", None, "Y", "Z", None, "Cancelado"),
            ("A.csv", 5, "2", "20/01/2026", None, "Y", "X", None, None),
            ("A.csv", 6, "4", "21/01/2026", None, "W", "W", None, None),          # against itself
            ("old/A.csv", 1, "2", "20/01/2026", None, "Y", "X", None, None)]      # copy of the file's row
    got = {r["team"]: r for r in jobs.projected_standings(spark, _stored(spark, scratch, rows)).collect()}
    assert set(got) == {"X", "Y", "Z"}
    # X has won twice (1.60), Y lost twice (1.30): repeated lines count for the rating.
    y, x = ([m ** k / math.factorial(k) for k in range(7)] for m in (1.3, 1.6))
    mass = sum(x) * sum(y)
    y_wins = sum(y[i] * x[j] for i in range(7) for j in range(i)) / mass
    draw = sum(a * b for a, b in zip(x, y)) / mass
    assert (got["X"]["played"], got["X"]["points"], got["X"]["remaining"], got["X"]["position"]) == (1, 3, 1, 1)
    assert got["Y"]["expected_points"] == pytest.approx(3 * y_wins + draw, rel=1e-12)
    assert got["X"]["projected"] == pytest.approx(3 + 3 * (1 - y_wins - draw) + draw, rel=1e-12)
    assert tuple(got["Z"])[2:] == (0, 0, 0, 0.0, 0.0, 3)


def test_expected_points_where_the_grid_has_no_mass_left(spark):
    from pyspark.sql import functions as F

    from matchcast.functions.poisson import outcome_shares
    for means in ((900.0, 700.0), (1200.0, 1.2), (1.2, 1.25), (5e6, 4e6)):
        h, a = ([Fraction(m) ** k / math.factorial(k) for k in range(7)] for m in means)
        want = [sum(h[i] * a[j] for i in range(7) for j in range(7) if (i > j) - (i < j) == s) / (sum(h) * sum(a)) for s in (1, 0, -1)]
        got = spark.range(1).select(*outcome_shares(F.lit(means[0]), F.lit(means[1]))).first()
        assert list(got) == pytest.approx([float(w) for w in want], rel=1e-12)


def test_tuned_weights_equal_the_graded_backtest(spark, small):
    m = load_fixtures(read_fixtures(spark, small))
    graded = backtest.point_in_time_grades(m).collect()
    rows = backtest.tune_weights(m, [10, 20], [5, 0]).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4] and {r["n"] for r in rows} == {len(graded)}
    assert [r["brier"] for r in rows] == sorted(r["brier"] for r in rows)
    usual = next(r for r in rows if (r["win_weight"], r["other_weight"]) == (20, 5))
    for name, p, hit in (("pick", "p_pick", "hit_pick"), ("over15", "p_over15", "hit_over15"),
                         ("over25", "p_over25", "hit_over25"), ("btts", "p_btts", "hit_btts")):
        want = sum((r[p] - r[hit]) ** 2 for r in graded) / len(graded)
        assert usual[f"brier_{name}"] == pytest.approx(want, rel=1e-9)


def test_rest_and_load_equal_a_plain_search(spark, small):
    from datetime import timedelta
    rows = load_fixtures(read_fixtures(spark, small)).collect()
    held = [r for r in rows if r["match_date"] and (r["played"] or r["status"] not in ("Aplazado", "Cancelado"))]
    days = {}
    for r in held:
        for team in (r["home_team"], r["away_team"]):
            days.setdefault(team, set()).add(r["match_date"])

    def known(team, day):
        before = [d for d in days[team] if d < day]
        return (day - max(before)).days if before else None, sum(d >= day - timedelta(14) for d in before)

    want = {}
    for r in held:
        if not r["played"]:
            (hr, hl), (ar, al) = (known(r[t], r["match_date"]) for t in ("home_team", "away_team"))
            want[(r["source_file"], r["row_no"])] = (hr, ar, hl, al)
    got = {(r["source_file"], r["row_no"]): tuple(r)[6:] for r in jobs.match_rest(spark, small).collect()}
    assert got == want


def test_record_of_top_picks_equals_plain_ranking(spark, small):
    graded = backtest.point_in_time_grades(load_fixtures(read_fixtures(spark, small))).collect()
    got = {(r["match_date"], r["market"]): r for r in jobs.top_picks_record(spark, small).collect()}
    total = {}
    for day in sorted({r["match_date"] for r in graded}):
        for market, p, hit in (("1X", "p_1x", "hit_pick"), ("over15", "p_over15", "hit_over15"), ("btts", "p_btts", "hit_btts")):
            best = sorted((r for r in graded if r["match_date"] == day),
                          key=lambda r: (-round(r[p], 9), r["source_file"].encode(), r["row_no"]))[:4]
            found = got[(day, market)]
            hits = sum(r[hit] for r in best)
            total[market] = tuple(a + b for a, b in zip(total.get(market, (0, 0)), (len(best), hits)))
            assert (found["picks"], found["hits"], found["total_picks"], found["total_hits"]) == (len(best), hits, *total[market])


def test_clean_match_table_worked_by_hand(spark, scratch):
    rows = [("Liga_ES.csv", 1, "1", "01/01/2026", None, "Racing ", "B", "2-0", None),
            ("Liga_ES.csv", 2, "1", "01/01/2026", None, "Racing ", "B", "2-0", None),     # repeated line
            ("Liga_ES.csv", 3, "2", "05/01/2026", None, "B", "Racing", None, "Aplazado"),  # listed again below
            ("Liga_ES.csv", 4, "2", "09/01/2026", None, "B", "Racing", None, None),
            ("a/Liga_ES.csv", 1, "1", "01/01/2026", None, "Racing", "B", None, None),      # copy with fewer results
            ("Liga_AR.csv", 1, "1", "01/01/2026", None, "Racing", "C", None, None),
            ("Copa.csv", 1, "1", "01/01/2026", None, "Racing", "B", None, None)]
    got = {(r["source_file"], r["row_no"]): (r["country"], r["home_team"], r["away_team"])
           for r in jobs.clean_match_table(spark, _stored(spark, scratch, rows)).collect()}
    assert got == {("Liga_ES.csv", 1): ("ES", "Racing (ES)", "B"), ("Liga_ES.csv", 4): ("ES", "B", "Racing (ES)"),
                   ("Liga_AR.csv", 1): ("AR", "Racing (AR)", "C"), ("Copa.csv", 1): (None, "Racing", "B")}


def test_expected_points_are_compiled(spark):
    import io
    import re
    from contextlib import redirect_stdout

    from matchcast.operators.standings import projected_standings
    due = spark.range(10).selectExpr("'L' as league", "string(id) as home_team", "'X' as away_team", "id + 120 as home_units", "id * 3 + 120 as away_units")
    played = spark.range(1).selectExpr("'L' as league", "'1' as home_team", "'X' as away_team", "1 as home_goals", "0 as away_goals")
    adaptive, text = spark.conf.get("spark.sql.adaptive.enabled"), io.StringIO()
    # An adaptive plan shows its code only once it has run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with redirect_stdout(text):
            projected_standings(played, due, played.selectExpr("league", "home_team as team")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(-?\d+)", text.getvalue())]
    # -1 stands for code that could not be compiled; the JVM only interprets methods of over 8000 bytes.
    assert sizes and all(0 < n < 8000 for n in sizes)
