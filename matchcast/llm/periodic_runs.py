"""Stretches of text that repeat the same words over and over, and texts without the repetitions.

A run is a stretch of words that equals itself shifted by its period, cannot be
made longer, and holds its period at least three times. Every long enough run of
period p covers a point of a grid with a spacing of about 2 p, together with the
word p places further on. So for each period the pairs (x, x + p) of a grid are the
only candidates: n log n pairs in all, most of which differ at once. How far the
others agree in both directions comes from a recompression grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.llm.recompression import Grammar
from matchcast.llm.streams import slices, text_buffers

LEAST_REPEATS = 3
# Candidate pairs that are compared together.
_PAIRS = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of every word (equal words alike), words before each text, and the first byte of every word."""
    import pyarrow as pa
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    opens = offsets[:-1][np.diff(offsets) > 0]
    first[opens] = solid[opens]
    letters = np.concatenate([[0], np.cumsum(solid)])
    starts = np.flatnonzero(first)
    ends = np.append(letters[starts], letters[-1])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[solid])])
    return words.dictionary_encode().indices.to_numpy(), np.searchsorted(starts, offsets), starts


def _grid(lengths: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of all grid points, in portions."""
    periods = np.where(lengths >= least, lengths // LEAST_REPEATS, 0)
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # The places x of a run where x + p still belongs to it number this many at least.
    step = np.maximum((LEAST_REPEATS - 1) * period, least - period)
    points = -(-(lengths[text] - period) // step)
    total = np.concatenate([[0], np.cumsum(points)])
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS, "right")) - 1)
        own = np.repeat(np.arange(at, end), points[at:end])
        yield text[own], (np.arange(total[at], total[end]) - total[own]) * step[own], period[own]
        at = end


def find_runs(words: np.ndarray, before: np.ndarray, least: int) -> np.ndarray:
    """Text, start, length and period of every run of `least` words or more, in order, one row each.

    words: word numbers of all texts; before: words before each text, and all.
    """
    lengths = np.diff(before)
    texts = len(lengths)
    # Every text stands between two symbols that occur nowhere else.
    place = before[:-1] + np.arange(texts) + 1
    symbols = np.empty(len(words) + texts + 1, dtype=np.int64)
    marks = np.append(place - 1, len(symbols) - 1)
    symbols[marks] = np.arange(texts + 1) + (int(words.max()) + 1 if len(words) else 0)
    inner = np.ones(len(symbols), dtype=bool)
    inner[marks] = False
    symbols[inner] = words
    grammar, found = None, []
    for text, x, period in _grid(lengths, least):
        a = place[text] + x
        alike = np.flatnonzero(symbols[a] == symbols[a + period])
        if not len(alike):
            continue
        grammar = grammar or Grammar(symbols)
        text, x, period, a = (c[alike] for c in (text, x, period, a))
        back, on = grammar.extend(a, a + period, back=True), grammar.extend(a, a + period)
        length = back + period + on
        runs = np.column_stack([text, x - back, length, period])
        found.append(np.unique(runs[length >= np.maximum(least, LEAST_REPEATS * period)], axis=0))
    if not found:
        return np.empty((0, 4), dtype=np.int64)
    # A stretch also has the multiples of its smallest period; in order, that one comes first.
    runs = np.unique(np.concatenate(found), axis=0)
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, dropped: np.ndarray) -> list[bytes]:
    """The words of every text that are not dropped, joined by single spaces."""
    solid = ~_SPACE[data]
    taken = solid.copy()
    taken[1:] |= solid[:-1]
    opens = offsets[:-1][np.diff(offsets) > 0]
    taken[opens] = solid[opens]
    if dropped.any():
        owner = np.searchsorted(starts, np.arange(len(data)), "right") - 1
        taken &= ~dropped[np.maximum(owner, 0)] | (owner < 0)
    text = np.where(solid, data, 0x20)[taken].tobytes()
    cuts = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return [text[a:b].rstrip(b" ") for a, b in zip(cuts[:-1], cuts[1:])]


def collapse_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Every run of each text, and the text with only the first period of each run.

    docs: doc_id and text; other columns are ignored, and repeated rows are each
    handled. Words are what stands between ASCII white space. Returns doc_id, runs
    (start in words from 0, length and smallest period, by start, then period; at
    least `least` words each) and collapsed, the words left, joined by one space. A
    word goes if it lies behind the first period of any run. Null and empty texts
    have no runs and an empty collapsed text.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = text_buffers(part.column(1))
                words, before, starts = _words(data, offsets)
                runs = find_runs(words, before, least)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                first = before[runs[:, 0]] + runs[:, 1]
                np.add.at(edges, first + runs[:, 3], 1)
                np.add.at(edges, first + runs[:, 2], -1)
                kept = _collapsed(data, offsets, starts, np.cumsum(edges)[:-1] > 0)
                spans = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"])
                ends = np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, spans), pa.array(kept, pa.binary()).view(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    found = StructType.fromDDL("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], *found]))


def run_report(docs: DataFrame, least: int = 24) -> DataFrame:
    """What collapse_runs finds, summed up in a row per document.

    Returns doc_id, n_runs, the run with the most repetitions (start, length, period
    and exponent_milli, its length in thousandths of its period; ties go to the
    smaller start, then period; null without runs), runs_sha256 over lines of all
    runs, and collapsed_sha256.
    """
    more = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
                    lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return collapse_runs(docs, least).withColumn("_best", more).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
