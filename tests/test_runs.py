"""Unbeaten runs against a plain loop, and monthly hit rates worked by hand."""

import random

from matchcast.operators import runs
from tests.rows import matches


def test_runs_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_ROWS", 3)
    rng = random.Random(5)
    rows = [(f, i, "1", "01/01/2026", None, rng.choice("ABC"), rng.choice("ABC"),
             rng.choice([None, "0-0", "1-0", "0-1", "2-1"]), None)
            for f in ("x.csv", "B.csv", "a/c.csv") for i in range(1, 41)]
    rows += rows[:3]
    seen = {}
    for r in sorted(rows, key=lambda r: (r[0].encode(), r[1])):
        if r[7]:
            home, away = map(int, r[7].split("-"))
            seen.setdefault((r[5], "home"), []).append(home >= away)
            seen.setdefault((r[6], "away"), []).append(away >= home)
    expected = {}
    for key, unbeaten in seen.items():
        run = longest = 0
        for ok in unbeaten:
            run = run + 1 if ok else 0
            longest = max(longest, run)
        expected[key] = (len(unbeaten), run, longest)
    got = {(r["team"], r["venue"]): tuple(r)[2:] for r in runs.unbeaten_runs(matches(spark, rows)).collect()}
    assert got == expected


def test_hit_rate_by_month_covers_every_dated_match(spark, small):
    from matchcast.plans import jobs
    history = jobs.grade_history(spark, small).select("source_file", "row_no", "hit_over15", "p_over15")
    dated = jobs.load_fixtures(spark, small).select("source_file", "row_no", "match_date")
    rows = history.join(dated.dropDuplicates(["source_file", "row_no"]), ["source_file", "row_no"]).collect()
    expected = {}
    for r in rows:
        if r["match_date"]:
            expected.setdefault(r["match_date"].replace(day=1), []).append((r["hit_over15"], r["p_over15"]))
    got = jobs.hit_rate_by_month(spark, small).collect()
    for market in ("double_chance", "over15", "over25", "btts"):
        assert {r["month"]: r["n"] for r in got if r["market"] == market} == {
            m: len(v) for m, v in expected.items()}
    for r in got:
        if r["market"] == "over15":
            v = expected[r["month"]]
            assert r["hits"] == sum(h for h, _ in v)
            assert abs(r["mean_p"] - sum(p for _, p in v) / len(v)) < 1e-9
