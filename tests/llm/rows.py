"""Small made-up texts for the corpus tests."""

from __future__ import annotations

import random


def words(n: int, seed: int) -> str:
    """A text of n invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


def edited(text: str, changes: int, seed: int) -> str:
    """The text with some words replaced."""
    rng, out = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cluster string, _group int"


def documents(spark, texts):
    """Documents with extra columns whose names also occur inside the library."""
    return spark.createDataFrame(
        [(i, t, None, f"s{n % 2}" if n % 3 else None, len(t or ""), "x", 7) for n, (i, t) in enumerate(texts)], SCHEMA)
