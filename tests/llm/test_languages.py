"""Language of made-up texts, also mixed ones, and marginals against all labellings."""

from __future__ import annotations

import itertools
import random

import numpy as np

from matchcast.llm import languages
from matchcast.llm.chain_fields import marginals

# Syllables of two invented languages.
SYLLABLES = {"xa": ["ko", "ta", "mi", "ru", "sé"], "yb": ["str", "ung", "elk", "öch", "bran"]}


def text(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_of_plain_mixed_and_odd_texts(spark):
    rows = [(i, text(lang, 5 + i % 90, i), lang, "x", 1) for i, lang in enumerate(["xa", "yb", None] * 60) if lang]
    rows += [rows[0], (None, "ko ta", "xa", "x", 1), (500, None, "xa", "x", 1), (501, "", "yb", "x", 1)]
    schema = "doc_id long, text string, lang string, lang_pred string, score int"
    model = languages.train(spark.createDataFrame(rows, schema))
    assert model.languages == ["xa", "yb"]
    new = [text("xa", 30, 900), text("yb", 30, 901), text("xa", 9, 902) + " " + text("yb", 20, 903), None, "", "12 + 3!", "— €",
           text("yb", 3000, 904).upper(), "ko" * 50_000]
    docs = spark.createDataFrame([(i, t, None, "kept out", 0) for i, t in enumerate([*new, new[0]])], schema)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.predict(docs, model).collect()}
    assert [got[i][0] for i in range(10)] == ["xa", "yb", "yb", "und", "und", "und", "und", "yb", "xa", "xa"]
    assert all(0 <= s <= 1 for _, s in got.values()) and got[0] == got[9] and got[0][1] > 0.9 > got[2][1]
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in languages.language_spans(docs, model).collect()}
    assert spans[2] == [(0, 9, "xa"), (9, 20, "yb")] and spans[3] == spans[5] == []
    untaught = languages.train(docs)
    assert {tuple(r)[1:] for r in languages.predict(docs, untaught).collect()} == {("und", 0.0)}
    assert languages.predict(docs.limit(0), model).count() == 0


def test_held_out_documents_of_the_tables_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    found = languages.predict(docs, languages.train(docs)).join(
        docs.where(languages.fold(docs["doc_id"]) == languages.HELD_OUT_FOLD).select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 20 and sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    for lengths, k in (([1], 1), ([4, 1, 3], 2), ([5, 2], 3), ([1] * 7, 3)):
        n = sum(lengths)
        weights, follow = rng.normal(size=(n, k)) * 2, rng.normal(size=(k, k))
        opens, want, changes = np.zeros(n, bool), np.zeros((n, k)), np.zeros((k, k))
        at = 0
        for length in lengths:
            opens[at] = True
            total = 0.0
            own, moves = np.zeros((length, k)), np.zeros((k, k))
            for labels in itertools.product(range(k), repeat=length):
                p = np.exp(sum(weights[at + i, y] for i, y in enumerate(labels)) + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
                total += p
                own[range(length), labels] += p
                for a, b in zip(labels, labels[1:]):
                    moves[a, b] += p
            want[at:at + length] = own / total
            changes += moves / total
            at += length
        got, moved = marginals(weights, follow, opens)
        assert np.allclose(got, want) and np.allclose(moved, changes)
