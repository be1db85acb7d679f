"""Toxicity of texts by two language models with Kneser-Ney smoothing.

One model learns from labelled toxic documents, one from ordinary ones. Their
expressions are runs of five bytes, counted once per document and once per
distinct text, so that copies don't lend weight. Each count is discounted, and
what that frees is dealt out by a backoff distribution that both models share. It
follows Kneser and Ney: the last four bytes of an expression count as often as
different bytes stand before them, over both classes. Both models give the same
weight to it, so an expression that neither has seen tells nothing, and a rare one
tells little if its ending is common.

A text's evidence is the difference of the two log-likelihoods per expression, with
some unseen expressions added, so that a few accidents in a short text don't decide.
The cut between toxic and ordinary is set on labelled documents that neither model
has counted. It is always above 0, the evidence of a text in an unknown language.

All counts are made by Spark over all labelled rows and kept by full expression,
however many there are. Up to BROADCAST_RUNS of them are sent to every executor
as a hash table; more stay a Spark table, to which the expressions of the scored
texts are joined. Both ways give the same evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.hashing import mix
from matchcast.llm.rows import ROW, store_rows
from matchcast.llm.streams import slices, text_buffers

ORDER, DISCOUNT = 5, 0.25
# Unseen expressions that every text is taken to have besides its own.
PADDING = 400
# An ordinary document called toxic is as bad as this many toxic ones that are missed.
FALSE_ALARM = 10
FOLDS, HELD_OUT_FOLD, CALIBRATION_FOLD = 5, 0, 4
# Evidence is counted in this many steps of this width, up and down.
_STEPS, _STEP = 8192, 0.0005
# Labels that may be sent to every executor; more are joined by shuffling.
BROADCAST_LABELS = 2_000_000
# Expressions that may be sent to every executor; more are joined by shuffling.
BROADCAST_RUNS = 1 << 22

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def fold(doc_id: Column) -> Column:
    """The fold of a document: crc32 of its id as text, modulo FOLDS."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ORDER bytes within a text, packed into an integer, and its text."""
    n = max(0, len(data) - ORDER + 1)
    low, packed = _LOWER[data], np.zeros(n, dtype=np.uint64)
    for i in range(ORDER):
        packed = (packed << np.uint64(8)) | low[i:n + i]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:n] == text[ORDER - 1:]
    return packed[inside], text[:n][inside]


class RunTable:
    """Values by expression in a hash table, where each is found by its full bytes."""

    _EMPTY = np.uint64(2**64 - 1)

    def __init__(self, runs: np.ndarray, values: np.ndarray):
        self._bits = max(4, (2 * len(runs)).bit_length())
        self._keys = np.full(1 << self._bits, self._EMPTY)
        self._values = np.zeros(1 << self._bits, dtype=np.float32)
        slot = self._slot(runs)
        while len(runs):
            free = np.flatnonzero(self._keys[slot] == self._EMPTY)
            self._keys[slot[free]] = runs[free]
            placed = self._keys[slot] == runs
            self._values[slot[placed]] = values[placed]
            runs, values, slot = runs[~placed], values[~placed], self._next(slot[~placed])

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return (mix(runs) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & (len(self._keys) - 1)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """The value of each run, 0 for unseen ones."""
        slot = self._slot(runs)
        key = self._keys[slot]
        left = np.flatnonzero((key != runs) & (key != self._EMPTY))
        while len(left):
            slot[left] = self._next(slot[left])
            key = self._keys[slot[left]]
            left = left[(key != runs[left]) & (key != self._EMPTY)]
        return self._values[slot]


def _count(batches: Iterator) -> Iterator:
    """In how many documents of each class an expression occurs, summed within slices of the input."""
    import pyarrow as pa
    for batch in batches:
        for part in slices(batch, 1, 1 << 19):
            packed, text = _grams(*text_buffers(part.column(1)))
            once = np.unique(text.astype(np.uint64) << np.uint64(8 * ORDER) | packed)
            toxic = part.column(0).to_numpy()[(once >> np.uint64(8 * ORDER)).astype(np.int64)] > 0
            runs, at = np.unique(once & np.uint64((1 << 8 * ORDER) - 1), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), pa.array(np.bincount(at[toxic], minlength=len(runs))),
                 pa.array(np.bincount(at[~toxic], minlength=len(runs)))], names=["run", "toxic", "ordinary"])


def _runs_by_row(batches: Iterator) -> Iterator:
    """How often each expression occurs in each numbered text."""
    import pyarrow as pa
    for batch in batches:
        for part in slices(batch, 1, 1 << 19):
            packed, text = _grams(*text_buffers(part.column(1)))
            found, n = np.unique(text.astype(np.uint64) << np.uint64(8 * ORDER) | packed, return_counts=True)
            row = part.column(0).to_numpy()[(found >> np.uint64(8 * ORDER)).astype(np.int64)]
            run = (found & np.uint64((1 << 8 * ORDER) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(run), pa.array(n)], names=[ROW, "run", "n"])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood difference of every counted expression, and the cut with its steepness.

    ratios has run and ratio; table holds the same if there are few enough.
    """

    ratios: DataFrame
    table: RunTable | None
    cut: float = 0.0
    slope: float = 1.0


def _model(counts: DataFrame) -> ToxicityModel:
    """Smoothed log-likelihood differences of expressions counted by class (run, toxic, ordinary)."""
    counts = counts.checkpoint()
    *sums, n = counts.agg(F.sum("toxic"), F.sum("ordinary"), F.count_if(F.col("toxic") > 0),
                          F.count_if(F.col("ordinary") > 0), F.count(F.lit(1))).first()
    total, types = [max(x or 0, 1) for x in sums[:2]], sums[2:]
    freed = max(sum(DISCOUNT * t / all_ for t, all_ in zip(types, total)) / 2, 1e-9)
    # An ending has 256 different bytes before it at most, so these groups are small.
    ending = Window.partitionBy(F.col("run").bitwiseAND((1 << 8 * (ORDER - 1)) - 1))
    backoff = freed * F.count(F.lit(1)).over(ending) / max(n, 1)
    toxic, ordinary = (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total[i] + F.col("backoff")
                       for i, c in enumerate(("toxic", "ordinary")))
    ratios = counts.withColumn("backoff", backoff).select("run", F.log(toxic / ordinary).alias("ratio"))
    if n > BROADCAST_RUNS:
        return ToxicityModel(ratios.checkpoint(), None)
    found = ratios.select("run", F.col("ratio").cast("float")).toArrow()
    return ToxicityModel(ratios, RunTable(found.column(0).to_numpy().astype(np.uint64), found.column(1).to_numpy()))


def _best_cut(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """The cut above 0 with the least harm on counted evidence, the highest of equals, and a slope.

    The slope gives the average ordinary document a probability of one in ten.
    """
    order = np.argsort(x)
    x, toxic, ordinary = x[order], toxic[order], FALSE_ALARM * ordinary[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + ordinary.sum() - np.concatenate([[0], np.cumsum(ordinary)])
    at = len(x) - int(np.argmin(errors[::-1]))
    edges = np.concatenate([[x[0] - _STEP], (x[1:] + x[:-1]) / 2, [x[-1] + _STEP]])
    usual = float((x * ordinary).sum() / max(ordinary.sum(), 1))
    cut = max(float(edges[at]), _STEP)
    return cut, float(np.log(9) / max(cut - usual, _STEP))


def _evidence(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """Replace the last column, a text, by its toxic minus ordinary log-likelihood per expression.

    Texts under ORDER bytes have 0.
    """
    *kept, text = docs.columns
    if model.table is None:
        return _joined_evidence(docs.select(F.struct(*kept).alias("_doc"), F.col(text).cast("string").alias("text")), model, name)
    shared = docs.sparkSession.sparkContext.broadcast(model.table)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for part in slices(batch, len(kept)):
                packed, owner = _grams(*text_buffers(part.column(len(kept))))
                found = (np.bincount(owner, shared.value.find(packed), len(part))
                         / (np.bincount(owner, minlength=len(part)) + PADDING))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found)], names=[*kept, name])

    return docs.mapInArrow(run, docs.select(*kept).schema.add(name, "double"))


def _joined_evidence(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """The evidence of _doc and text, by joining each text's expressions to the model."""
    rows = store_rows(docs)
    seen = (rows.select(ROW, "text").mapInArrow(_runs_by_row, f"{ROW} long, run long, n long").join(model.ratios, "run")
            .groupBy(ROW).agg(F.sum(F.col("n") * F.col("ratio")).alias("_sum")))
    n = F.greatest(F.octet_length("text") - (ORDER - 1), F.lit(0))
    found = F.coalesce(F.col("_sum") / (n + PADDING), F.lit(0.0))
    return rows.join(seen, ROW, "left").select("_doc.*", found.alias(name))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit both models and the cut on labelled documents outside the held-out fold.

    docs: doc_id and text. labels: doc_id and toxic (over 0 means toxic; null
    labels are ignored, and of repeated ones the highest counts). Without any
    labels the model gives every text the same score.
    """
    marks = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")).where(fold(F.col("doc_id")) != HELD_OUT_FOLD).checkpoint())
    if marks.count() <= BROADCAST_LABELS:
        marks = F.broadcast(marks)
    known = docs.select("doc_id", F.col("text").cast("string")).join(marks, "doc_id").select("doc_id", "toxic", "text")
    # Of equal texts with the same label, one is enough.
    single = (known.groupBy(F.xxhash64("text").alias("_text"), "toxic").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id").checkpoint())
    known = known.join(F.broadcast(single) if single.count() <= BROADCAST_LABELS else single, "doc_id", "left_semi")
    counts = (known.where(fold(F.col("doc_id")) != CALIBRATION_FOLD).select("toxic", "text")
              .mapInArrow(_count, "run long, toxic long, ordinary long")
              .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    model = _model(counts)
    scored = _evidence(known.where(fold(F.col("doc_id")) == CALIBRATION_FOLD).select("toxic", "text"), model, "evidence")
    step = F.least(F.greatest(F.round(F.col("evidence") / _STEP), F.lit(-_STEPS)), F.lit(_STEPS)).cast("int")
    seen = (scored.groupBy(step.alias("step")).agg(F.count_if(F.col("toxic") > 0).alias("toxic"),
                                                   F.count_if(F.col("toxic") <= 0).alias("ordinary")).collect())
    if not seen:
        return model
    x, toxic, ordinary = (np.array([r[i] for r in seen], dtype=float) for i in range(3))
    cut, slope = _best_cut(x * _STEP, toxic, ordinary)
    return replace(model, cut=cut, slope=slope)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score, the probability (0 to 1) that a text is toxic.

    docs: text as its last column, which is replaced; other columns stay, but for
    an earlier score. Null texts count as empty, and texts without evidence count as
    evidence 0.
    """
    steep = F.least(F.greatest(model.slope * (F.col("score") - model.cut), F.lit(-30.0)), F.lit(30.0))
    return _evidence(docs.select(*[c for c in docs.columns[:-1] if c != "score"], docs.columns[-1]), model, "score").withColumn("score", 1 / (1 + F.exp(-steep)))
