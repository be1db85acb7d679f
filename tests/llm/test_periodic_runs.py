"""Periodic runs against a plain search, and extensions of a grammar against a plain comparison."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from matchcast.llm.periodic_runs import collapse_runs, run_report
from matchcast.llm.recompression import Grammar
from tests.llm.rows import documents, words


def plain_runs(found, least=24):
    out = {}
    for p in range(1, len(found) // 3 + 1):
        i = 0
        while i + p < len(found):
            start = i
            while i + p < len(found) and found[i] == found[i + p]:
                i += 1
            if i + p - start >= max(least, 3 * p):
                out.setdefault((start, i + p - start), p)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in out.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "x " * 23, "x " * 24, " y\t" * 30, words(400, 1), " é " * 25,
             "a b " * 20 + "c " * 30 + "a b " * 20, words(6_000, 2), "spam " * 50_000]
    for _ in range(60):
        text = [rng.choice("ab") for _ in range(rng.randint(0, 90))]
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in text + text[-3:] * rng.randint(0, 12)))
    return texts + texts[-2:]


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = documents(spark, enumerate(texts))
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 50_000, 1)] if len(found) == 50_000 else plain_runs(found)
        dropped = {j for s, n, p in runs for j in range(s + p, s + n)}
        collapsed = " ".join(w for j, w in enumerate(found) if j not in dropped)
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["collapsed"] == collapsed
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(report[i])[1:] == (
            len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
    assert run_report(docs.limit(0)).count() == 0


def test_grammar_extends_like_a_plain_comparison():
    rng = random.Random(9)
    for letters in (1, 2, 3, 50):
        middle = [rng.randrange(letters) for _ in range(300)]
        symbols = np.array([letters, *middle, *middle[:100], letters + 1])
        a, b = (np.array(c) for c in zip(*((i, j) for i in range(1, 400, 7) for j in range(1, 400, 5) if i != j)))
        grammar = Grammar(symbols)
        on, back = grammar.extend(a, b), grammar.extend(a, b, back=True)
        for i, j, n, m in zip(a.tolist(), b.tolist(), on.tolist(), back.tolist()):
            assert (symbols[i:i + n] == symbols[j:j + n]).all() and symbols[i + n] != symbols[j + n]
            assert (symbols[i - m:i] == symbols[j - m:j]).all() and symbols[i - m - 1] != symbols[j - m - 1]
