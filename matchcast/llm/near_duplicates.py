"""Near-duplicate documents by MinHash over word shingles.

Every document's set of shingles gets a one-permutation signature: one hash
per shingle, split into bins, the least of each bin kept. Empty bins borrow
from a bin drawn by a hash of their own number, which keeps the probability of
agreement equal to the similarity (optimal densification). Documents that agree
in a whole band of the signature become candidates, linked to the smallest id
of their bucket only, so that candidate links stay as few as the documents.

Buckets joined by such stars form candidate clusters. Within a cluster, links
are confirmed on the full sets: from each document found, the search goes on to
all that are not yet reached. Clusters too large for a task are cut into
blocks, and each pair of blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.hashing import BYTE_VALUES, RunHashes, mix
from matchcast.llm.streams import groups, slices, text_buffers
from matchcast.operators.graph import connected_components

BINS, BANDS = 256, 32
WORDS, THRESHOLD = 5, 80
# One block of a cluster: documents, and shingles in all.
BLOCK_DOCS, BLOCK_SHINGLES = 2048, 1 << 20
# Document ids that may be sent to every executor; more are joined by shuffling.
BROADCAST_IDS = 2_000_000

_random = np.random.default_rng(21)
_LETTERS = BYTE_VALUES.copy()
_LETTERS[65:91] = BYTE_VALUES[97:123]
_PLACES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_PLACES = _random.integers(0, 2**63, BINS // BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, *range(9, 14)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z in lower case, and the number of the text it stands in."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gap = _SEPARATOR[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[True], gap[:-1]])
    starts = np.flatnonzero(~gap & (before | first[:-1]))
    ends = np.flatnonzero(~gap & (np.concatenate([gap[1:], [True]]) | first[1:])) + 1
    return RunHashes(data, _LETTERS).runs(starts, ends), np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    hashes, text = word_hashes(data, offsets)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    ends = np.cumsum(counts)
    full = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        full += hashes[i:len(full) + i] * _PLACES[i]
    full = mix(full)
    out = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= words:
            part = np.sort(full[end - n:end - words + 1])
            out.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        elif n:
            own = hashes[end - n:end] * _PLACES[32:32 + n]
            out.append(mix(own.sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


_probes: list[np.ndarray] = []


def _probe(round_: int) -> np.ndarray:
    """For every bin, the next 64 bins that it tries to borrow from."""
    while len(_probes) <= round_:
        rng = np.random.default_rng(1000 + len(_probes))
        _probes.append(rng.integers(0, BINS, (BINS, 64)))
    return _probes[round_]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a non-empty sorted set."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    sign = np.zeros(BINS, dtype=np.uint64)
    full = np.zeros(BINS, dtype=bool)
    full[bins[first]] = True
    sign[bins[first]] = shingles[first]
    empty, round_ = np.flatnonzero(~full), 0
    while len(empty):
        tried = _probe(round_)[empty]
        hit = full[tried]
        found = hit.any(axis=1)
        sign[empty[found]] = sign[tried[found, hit[found].argmax(axis=1)]]
        empty, round_ = empty[~found], round_ + 1
    return sign


def _sign(words: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(*text_buffers(part.column(1)), words)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                sums = np.zeros(len(sets), dtype=np.uint64)
                for i, s in enumerate(sets):
                    if len(s):
                        bands[i] = (signature(s).reshape(BANDS, -1) * _BAND_PLACES).sum(axis=1)
                        sums[i] = mix(s).sum()
                bands = mix(bands).view(np.int64).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands))],
                    names=["doc_id", "n_shingles", "set_hash", "bands"])
    return run


def linked_groups(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """Group number of every set, where links chain: 100 * common >= threshold * union.

    The result is exact. Sets whose own share of repeated shingles is too small
    for any link stay out; from the others, each one reached is compared with
    all that are not reached yet, through lists of who holds a shingle.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    group = np.arange(n)
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.bincount(owner, weights=held_by[shingle] > 1, minlength=n)
    waiting = 100 * shared >= threshold * sizes
    of_set = np.concatenate([[0], np.cumsum(sizes)])
    fame = np.bincount(owner, weights=held_by[shingle], minlength=n) / np.maximum(sizes, 1)
    left, lists, starts, counts = -1, None, None, None
    for seed in np.argsort(-fame, kind="stable").tolist():
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            doc = reached.pop()
            now = int(waiting.sum())
            if not now:
                continue
            if left < 0 or 2 * now < left:
                open_ = np.flatnonzero(waiting[owner])
                order = open_[np.argsort(shingle[open_], kind="stable")]
                lists, left = owner[order], now
                counts = np.bincount(shingle[open_], minlength=len(held_by))
                starts = np.cumsum(counts) - counts
            own = shingle[of_set[doc]:of_set[doc + 1]]
            c = counts[own]
            at = np.repeat(starts[own] - np.cumsum(c) + c, c) + np.arange(c.sum())
            common = np.bincount(lists[at], minlength=n)
            near = np.flatnonzero(waiting & (100 * common >= threshold * (sizes[doc] + sizes - common)) & (common > 0))
            waiting[near] = False
            group[near] = group[seed]
            reached.extend(near.tolist())
    return group


def _link(threshold: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for table in groups(batches, 3):
            ids = table.column(3).to_numpy()
            if len(ids) < 2:
                continue
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column(4).to_pylist()]
            found = linked_groups(sets, threshold)
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, found, ids)
            far = least[found] != ids
            if far.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(least[found][far])], names=["src", "dst"])
    return run


def _components(edges: DataFrame) -> DataFrame:
    """node, cluster (smallest node) and size for every node that has a link."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, edges).checkpoint()


def _beside(rows: DataFrame, small: DataFrame, n: int, key: str, how: str = "inner") -> DataFrame:
    """Join n keyed rows to a large table, broadcast when few enough."""
    return rows.join(F.broadcast(small) if n <= BROADCAST_IDS else small, key, how)


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Group documents whose shingle sets have at least threshold percent in common.

    docs: doc_id and text, a stored table; other columns are ignored. Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    itself included) and kept (the document is that one), one row per input
    row. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows that share a doc_id count as one document. A null doc_id is
    linked with nothing, keeps a null component_id and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = docs.mapInArrow(_sign(words), "doc_id long, n_shingles long, set_hash long, bands array<long>").checkpoint()
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash", "n_shingles")
               .agg(F.min(F.struct("doc_id", "bands")).alias("_least"))
               .select("set_hash", "n_shingles", "_least.*").checkpoint())
    rows = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    hubs = (rows.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_most"))
            .where("hub <> _most").drop("_most"))
    stars = (rows.join(hubs, ["band", "key"]).where("doc_id <> hub")
             .select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct())
    clusters = _components(stars)

    members = clusters.select(F.col("node").alias("doc_id"), "cluster")
    n_members = members.count()
    weights = (_beside(classes.select("doc_id", "n_shingles"), members, n_members, "doc_id")
               .groupBy("cluster").agg(F.count(F.lit(1)).alias("_docs"), F.sum("n_shingles").alias("_sum"))
               .select("cluster", F.greatest(F.ceil(F.col("_docs") / BLOCK_DOCS),
                                             F.ceil(F.col("_sum") / BLOCK_SHINGLES)).alias("_blocks")))
    placed = members.join(weights, "cluster").withColumn(
        "_block", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")))

    def sets(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for part in slices(batch, 4):
                found = shingle_sets(*text_buffers(part.column(4)), words)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["cluster", "doc_id", "_block", "_blocks", "shingles"])

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    links = (_beside(docs, placed, n_members, "doc_id")
             .select("cluster", "doc_id", "_block", "_blocks", "text")
             .mapInArrow(sets, "cluster long, doc_id long, _block long, _blocks long, shingles binary")
             .withColumn("_other", other)
             .select("cluster", F.least("_block", "_other").alias("_a"), F.greatest("_block", "_other").alias("_b"),
                     "doc_id", "shingles")
             .repartition("cluster", "_a", "_b").sortWithinPartitions("cluster", "_a", "_b")
             .mapInArrow(_link(threshold), "src long, dst long").checkpoint())
    labels = _components(links).select(F.col("node").alias("_least"), "cluster")
    named = (classes.select("set_hash", "n_shingles", F.col("doc_id").alias("_least"))
             .join(labels, "_least", "left")
             .select("set_hash", "n_shingles", F.coalesce("cluster", "_least").alias("component_id")))
    out = (signed.drop("bands").join(named, ["set_hash", "n_shingles"], "left")
           .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
