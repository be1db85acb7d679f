"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from matchcast.llm import near_duplicates as N
from tests.llm.rows import documents, edited, words


def _shingles(text, n):
    found = (text or "").lower().split()
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if len(found) >= n else ({tuple(found)} if found else set())


def _brute_force(texts, n, threshold):
    sets, parent = {i: _shingles(t, n) for i, t in texts}, {i: i for i, _ in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def _texts():
    base = [words(120, s) for s in range(12)]
    texts = [*base, *[edited(base[0], k % 9, k) for k in range(40)], *[edited(base[1], 3, 50 + k) for k in range(10)],
             base[2].upper(), None, "", " \t\n", "one", "one", "ONE two", "one two", "one two three", words(4000, 99)]
    return [(3 * i + 5, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark, monkeypatch):
    texts = _texts()
    for block in (N.BLOCK_DOCS, 8):
        monkeypatch.setattr(N, "BLOCK_DOCS", block)
        got = N.near_duplicates(documents(spark, texts), words=3, threshold=85).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _brute_force(texts, 3, 85)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_repeated_and_null_ids(spark):
    text = words(50, 1)
    got = N.near_duplicates(documents(spark, [(4, text), (4, text), (None, text), (9, text)])).collect()
    assert sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in got) == [
        ("4", 4, True), ("4", 4, True), ("9", 4, False), ("None", None, True)]
    assert N.near_duplicates(documents(spark, [])).count() == 0


def test_signatures_agree_as_often_as_the_sets_are_alike():
    rng = np.random.default_rng(3)
    agree = []
    for _ in range(200):
        pool = rng.integers(0, 2**64, 60, dtype=np.uint64)
        a, b = np.unique(pool[:50]), np.unique(pool[10:])
        agree.append((N.signature(a) == N.signature(b)).mean())
    assert abs(np.mean(agree) - 40 / 60) < 0.03
