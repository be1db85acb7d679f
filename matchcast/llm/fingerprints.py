"""Fingerprints of texts from their most improbable byte windows.

Every window of 64 bytes has an entropy. How rare each entropy level is in the
whole corpus ranks the windows, and a window that is the rarest in many runs of
neighbouring windows becomes a feature of its text. Features are hashed into a
chain of Bloom filters with a fixed number of features each. Two fingerprints
are alike as far as their filters share more bits than chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.hashing import RunHashes, first_minima
from matchcast.llm.streams import slices, text_buffers

WINDOW, LEVELS = 64, 1000
# Windows of lower entropy are nearly constant and tell nothing.
LEAST_LEVEL = 100
# A feature is the rarest window in at least this many of the runs that hold it.
LEAST_WINS = 16
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5

_counts = np.arange(WINDOW + 1, dtype=np.float64)
_TERMS = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 2**20).astype(np.int64)
_GAINS = np.concatenate([[0], np.diff(_TERMS)])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every window, scaled to 0..LEVELS.

    A window's sum over count * log(count) changes by one byte coming and one
    going; how often these occur in the window is counted for all at once, one
    distance after the other.
    """
    n = len(data)
    if n < WINDOW:
        return np.empty(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    change = _GAINS[before.astype(np.int64) + 1]
    change[WINDOW:] -= _GAINS[after[:-WINDOW].astype(np.int64) + 1]
    terms = np.cumsum(change)[WINDOW - 1:]
    return LEVELS - (terms * LEVELS) // _TERMS[WINDOW]


def _own_windows(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which windows lie within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(n) + WINDOW <= ends[:n]


def learn_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of every entropy level, the rarest level of all texts first.

    docs: text; other columns are ignored. At most LEVELS + 1 counts reach the
    driver. Levels that never occur share the first rank.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                data, offsets = text_buffers(part.column(0))
                levels = entropy_levels(data)
                total += np.bincount(levels[_own_windows(offsets, len(levels))], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total)], names=["level", "n"])

    seen = (docs.select(F.col("text").cast("string")).mapInArrow(run, "level long, n long")
            .groupBy("level").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in seen:
        counts[row["level"]] = row["n"]
    return np.unique(counts, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)


def features(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes and the text that each belongs to, in order.

    A non-empty text without any feature has the hash of the whole text as its
    only one.
    """
    texts = len(offsets) - 1
    levels = entropy_levels(data)
    hashes = RunHashes(data)
    # Masked windows around the first and last text, as between all others, so that a text's
    # features don't depend on where it stands.
    none = np.uint64(LEVELS + 2)
    rank = np.full(len(levels) + 2 * (WINDOW - 1), none)
    own = (levels >= LEAST_LEVEL) & _own_windows(offsets, len(levels))
    rank[WINDOW - 1:WINDOW - 1 + len(levels)][own] = rarity[levels[own]]
    wins = np.bincount(first_minima(rank << np.uint64(48), WINDOW), minlength=len(rank))
    chosen = np.flatnonzero((wins >= LEAST_WINS) & (rank != none)) - (WINDOW - 1)
    text = np.searchsorted(offsets, chosen, "right") - 1
    bare = np.flatnonzero((np.bincount(text, minlength=texts) == 0) & (np.diff(offsets) > 0))
    found = np.concatenate([hashes.runs(chosen, chosen + WINDOW), hashes.runs(offsets[bare], offsets[bare + 1])])
    text = np.concatenate([text, bare])
    order = np.argsort(text, kind="stable")
    return found[order], text[order]


def encode_filters(found: np.ndarray) -> str:
    """Chained Bloom filters of a text's features as text: filters in base 64."""
    n = -(-len(found) // FILTER_FEATURES)
    bits = np.zeros((n, FILTER_BITS), dtype=bool)
    chain = np.arange(len(found)) // FILTER_FEATURES
    for i in range(HASHES):
        bits[chain, (found >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return base64.b64encode(np.packbits(bits).tobytes()).decode()


def _decode(fingerprint: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint64)
    return data.reshape(-1, FILTER_BITS // 64)


def likeness(a: str, b: str) -> float:
    """0 (no more in common than by chance) to 1 (equal) for two fingerprints.

    Each filter of the shorter chain takes its best match in the longer one.
    Two empty texts are alike; an empty and a non-empty one are not.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = sorted((_decode(a), _decode(b)), key=len)
    ones = np.bitwise_count(short).sum(axis=1, dtype=np.int64)[:, None], np.bitwise_count(long).sum(axis=1, dtype=np.int64)
    common = np.stack([np.bitwise_count(long & f).sum(axis=1, dtype=np.int64) for f in short])
    chance = ones[0] * ones[1] / FILTER_BITS
    score = (common - chance) / np.maximum(np.minimum(*ones) - chance, 1)
    return float(np.clip(score, 0, 1).max(axis=1).mean())


def add_fingerprint(docs: DataFrame, rarity: np.ndarray, text: str = "text", name: str = "fingerprint",
                    like: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add the fingerprint of a text column. Null and empty texts have an empty one.

    like adds how alike two columns of fingerprints are, by name; the new one may be
    among them, and all is done in one pass. Earlier columns of the added names are
    replaced.
    """
    like = like or {}
    kept = [c for c in docs.columns if c != name and c not in like]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for part in slices(batch, len(kept)):
                data, offsets = text_buffers(part.column(len(kept)))
                found, owner = features(data, offsets, rarity)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                prints = [encode_filters(found[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                by_name = dict(zip([*kept, name], [*part.columns[:-1], pa.array(prints, pa.string())]))
                pairs = [zip(by_name[a].to_pylist(), by_name[b].to_pylist()) for a, b in like.values()]
                alike = [pa.array([likeness(a or "", b or "") for a, b in pair], pa.float64()) for pair in pairs]
                yield pa.RecordBatch.from_arrays([*by_name.values(), *alike], names=[*by_name, *like])

    schema = docs.select(*kept).schema.add(name, "string")
    for added in like:
        schema = schema.add(added, "double")
    return docs.select(*kept, F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """likeness() of two fingerprint columns; null counts as the fingerprint of an empty text."""
    @F.pandas_udf("double")
    def compare(left, right):
        import pandas as pd
        return pd.Series([likeness(x or "", y or "") for x, y in zip(left, right)], dtype="float64")
    return compare(a, b)
