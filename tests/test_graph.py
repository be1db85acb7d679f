"""Connected components against a plain union-find."""

import os
import random

import pyarrow.parquet as pq

from matchcast.operators.graph import connected_components, links
from matchcast.plans import jobs


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_random_graphs(spark):
    rnd = random.Random(7)
    for size, n_edges in [(30, 20), (60, 45), (200, 120)]:
        nodes = [f"n{i:03d}" for i in range(size)]
        edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(n_edges)]
        # A long chain as well: diameter should not drive the number of rounds.
        edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
        nodes += [f"c{i:03d}" for i in range(41)]
        got = connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "src string, dst string")).collect()
        want = union_find(nodes, edges)
        assert {r["node"]: (r["cluster"], r["size"]) for r in got} == want


def test_a_link_is_held_once(spark):
    edges = spark.createDataFrame([("b", "a"), ("a", "b"), ("a", "b"), ("c", "c"), ("c", "b"), ("a", None)], "src string, dst string")
    assert sorted(map(tuple, links(edges).collect())) == [("a", "b"), ("b", "c")]


def test_team_clusters_on_the_small_tables(spark, small):
    t = pq.read_table(os.path.join(small, "fixtures.parquet"),
                      columns=["home_team", "away_team"]).to_pylist()
    nodes = {r["home_team"] for r in t} | {r["away_team"] for r in t}
    want = union_find(sorted(nodes), [(r["home_team"], r["away_team"]) for r in t])
    got = {r["team"]: (r["cluster"], r["size"]) for r in jobs.team_clusters(spark, small).collect()}
    assert got == want
