"""Clusters of small made-up vectors against plain k-means with whole numbers."""

from __future__ import annotations

import hashlib
import random

from matchcast.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, point int"


def plain(rows, k, rounds, salt):
    points = [(i, [int(256 * x // 1) for x in v]) for i, v in rows]
    seeds = sorted(points, key=lambda p: (hashlib.sha256(f"{salt}{p[0]}".encode()).hexdigest(), p[1]))[:k]
    centroids = [v for _, v in seeds]

    def away(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    def assign():
        return [min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c)) for _, v in points]

    for _ in range(rounds):
        own = assign()
        for c in set(own):
            mine = [v for (_, v), o in zip(points, own) if o == c]
            centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    own = assign()
    far = [away(v, centroids[c]) for (_, v), c in zip(points, own)]
    return sorted((i, c, d, sum(e for e, o in zip(far, own) if o == c), sum(far),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(points, own, far))


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(3)
    # Few different values, so that many distances tie.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [rows[5]]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]),
           (905, [float("inf"), 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "kept out", 2) for i, v in rows + odd], SCHEMA).repartition(4)
    for k, rounds in ((7, 3), (400, 1), (1, 0)):
        got = cluster_vectors(table, k=k, rounds=rounds, length=3, salt="s:")
        assert sorted(map(tuple, got.collect())) == plain(rows, k, rounds, "s:")


def test_no_vectors_and_vectors_without_id(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], 1, "", 1), (None, [1.0, 2.0], 1, "", 1)], SCHEMA)
    assert cluster_vectors(table.limit(0), length=2).count() == 0
    assert [tuple(r)[:5] for r in cluster_vectors(table, length=2).collect()] == [(None, 0, 0, 0, 0)] * 2
