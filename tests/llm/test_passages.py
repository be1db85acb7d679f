"""Repeated passages against a count of all strings."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from matchcast.llm import passages as P
from tests.llm.rows import documents, words


def _brute_force(texts, least):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for (doc, _), d in zip(texts, data):
        covered = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - least + 1):
            if seen[d[i:i + least]] > 1:
                covered[i:i + least] = True
        spans = int(np.diff(np.concatenate([[0], covered.astype(int)])).clip(0).sum())
        kept = bytes(np.frombuffer(d, dtype=np.uint8)[~covered])
        out.append((str(doc), len(d), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _texts():
    passage, other = words(60, 1), words(45, 2)
    texts = [f"{words(20 + k, 10 + k)} {passage} {words(5, 40 + k)}" for k in range(15)]
    # Neighbours of a passage that differ behind 1 to 90 shared bytes.
    texts += [f"{words(9, 80 + k)}{words(40, 3)[:k]}{passage[:230]}{words(40, 4)[:90 - k]}{words(9, 200 + k)}" for k in range(1, 90, 8)]
    texts += [f"{other}é{words(30, 60)}", f"é {other}é{words(9, 61)}", "ab" * 300, "x" * 250, words(300, 5), words(300, 5),
              None, "", "short", passage[:199], passage[:200], "ünï" * 90, f"{words(3, 7)} {'ünï' * 80}", None]
    return list(enumerate(texts))


def test_removal_equals_brute_force(spark, monkeypatch):
    texts = _texts()
    # The second run settles every shared anchor string by string.
    for crowd in (P.ANCHOR_REGIONS, 1):
        monkeypatch.setattr(P, "ANCHOR_REGIONS", crowd)
        got = P.removal_report(documents(spark, texts), least=200).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == _brute_force(texts, 200)


def test_strings_are_compared_across_tasks_beside_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(P, "ANCHOR_REGIONS", 12)
    texts = list(enumerate([f"{words(5, 100 + k)} {words(60, 50 + k % 6)} {words(5, 300 + k)}" for k in range(120)]
                           + [f"{words(5, 500 + k)} {words(50, 2)} {words(5, 600 + k)}" for k in range(8)]))
    # Joins are planned as for large tables: by shuffling, and again once sizes are known.
    planned = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in planned}
    try:
        for name, value in planned.items():
            spark.conf.set(name, value)
        got = P.removal_report(documents(spark, texts).repartition(16, "doc_id"), least=200).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((str(r[0]), *r[1:]) for r in got) == _brute_force(texts, 200)


def test_removed_text_stays_text(spark):
    docs = documents(spark, _texts())
    got = {r["doc_id"]: r for r in P.remove_passages(docs).collect()}
    assert P.remove_passages(docs).columns == docs.columns
    assert got[0]["text"].startswith(words(20, 10)[:60]) and words(60, 1) not in got[0]["text"]
    assert got[27 + 6]["text"] is None and got[27 + 8]["text"] == "short"
    assert P.remove_passages(documents(spark, [])).count() == 0


def test_suffix_array_finds_repeated_starts():
    rng = np.random.default_rng(0)
    for least in (3, 9, 20):
        body = rng.integers(97, 99, 400).astype(np.uint8)
        text = np.concatenate([body, np.full(1, 255, np.uint8), np.full(least, 254, np.uint8)])
        found = P.repeated_starts(text, least)[:len(body) - least + 1]
        strings = [body[i:i + least].tobytes() for i in range(len(body) - least + 1)]
        counts = Counter(strings)
        assert found.tolist() == [counts[s] > 1 for s in strings]
