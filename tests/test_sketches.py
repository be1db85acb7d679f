"""Approximate profiles stay within their stated error of the exact answers."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchcast.plans import jobs


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def _apps(mid):
    t = pq.read_table(os.path.join(mid, "fixtures.parquet")).to_pandas()
    t["league"] = t["source_file"].str.replace(r"^.*/", "", regex=True).str.replace(".csv", "")
    return t


def test_distinct_teams_within_five_percent(spark, mid):
    t = _apps(mid)
    exact = {lg: len(set(g["home_team"]) | set(g["away_team"])) for lg, g in t.groupby("league")}
    got = {r["league"]: r["teams_est"] for r in
           jobs.approx_distinct_teams_by_league(spark, mid).collect()}
    assert set(got) == set(exact)
    for lg, n in exact.items():
        assert abs(got[lg] - n) <= 0.05 * n


def test_goal_quantiles_within_rank_error(spark, mid):
    t = _apps(mid)
    runs = t["result"].fillna("").str.findall(r"[0-9]+")
    t = t[runs.str.len() >= 2].copy()
    runs = runs[runs.str.len() >= 2]
    t["tot"] = runs.map(lambda r: int(r[0]) + int(r[1]))
    for r in jobs.approx_goal_quantiles(spark, mid).collect():
        v = t.loc[t["league"] == r["league"], "tot"].to_numpy()
        assert r["n"] == len(v)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            x = r[col]
            assert np.mean(v < x) <= q + 0.01 and np.mean(v <= x) >= q - 0.01


def test_frequent_teams_bounds(spark, mid):
    t = _apps(mid)
    counts = t["home_team"].value_counts().add(t["away_team"].value_counts(), fill_value=0)
    n = 2 * len(t)
    got = {r["team"]: r["count_est"] for r in jobs.approx_frequent_teams(spark, mid).collect()}
    for team, c in counts.items():
        if c >= 0.005 * n:
            assert team in got
        if c < 0.0025 * n:
            assert team not in got
    for team, est in got.items():
        assert abs(est - counts[team]) <= 0.001 * n
