"""Passages that occur more than once in a corpus, found through suffix arrays.

A repeated string of the least length contains an anchor: the byte run of
ANCHOR_BYTES with the smallest hash inside it, which is the same one wherever
the string stands. So strings only need comparing among documents that share an
anchor. Each anchor owns the strings in which it is the smallest; together they
cover a region around it.

Regions that are equal as a whole are repeated throughout and settled by their
hash. Of the others, those whose anchors repeat are cut out and brought
together by anchor. There a suffix array and its Burrows-Wheeler transform give
the common prefixes of neighbouring suffixes by backward extension, breadth
first: boundaries of common length n yield those of length n + 1, until the
least length is reached. Suffixes still not separated then are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.hashing import RunHashes, first_minima
from matchcast.llm.rows import ROW, store_documents, store_rows
from matchcast.llm.streams import groups, slices, text_buffers

LEAST_BYTES, ANCHOR_BYTES = 200, 50
# Text of one suffix array; an anchor with more regions is settled string by string.
BLOCK_BYTES, ANCHOR_REGIONS = 1 << 18, 2048
# Bytes beside such an anchor that are compared before its strings are.
CONTEXT = (8, 64)
# Rows that may be sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 2_000_000
_SPAN = "_row long, start long, size long"


def anchors(data: np.ndarray, offsets: np.ndarray, least: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor positions with the first and last start of the strings that each owns, and hashes.

    data holds texts back to back; no string crosses from one to the next.
    """
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    if len(data) < least:
        return none
    hashes = RunHashes(data)
    grams = hashes.windows(anchor)
    at = first_minima(grams, least - anchor + 1)
    lengths = np.diff(offsets)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = lengths >= least
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - least + 1] -= 1
    valid = np.flatnonzero(np.cumsum(inside[:len(at)], dtype=np.int8))
    if not len(valid):
        return none
    own = at[valid]
    change = np.flatnonzero((own[1:] != own[:-1]) | (valid[1:] != valid[:-1] + 1))
    first = valid[np.concatenate([[0], change + 1])]
    last = valid[np.concatenate([change, [len(valid) - 1]])]
    own = at[first]
    return own, first, last, grams[own], hashes.runs(first, last + least)


def _find_anchors(least: int, anchor: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            rows = batch.column(0).to_numpy()
            at = 0
            for part in slices(batch, 1):
                data, offsets = text_buffers(part.column(1))
                own, first, last, gram, region = anchors(data, offsets, least, anchor)
                text = np.searchsorted(offsets, own, "right") - 1
                # Regions are equal only with the anchor at the same place in them.
                region = region + (own - first).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[at + text]), pa.array((first - offsets[text]).astype(np.int32)),
                     pa.array((last - first + least).astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(region.view(np.int64))],
                    names=["_row", "start", "size", "anchor", "region"])
                at += len(part)
    return run


def _cut_regions(least: int, anchor: int):
    """Cut the open regions out of their texts, without strings that hold an unrepeated anchor."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            found = []
            for row, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = text.as_py()
                data = np.frombuffer(text, dtype=np.uint8)
                own, first, last, gram, _ = anchors(data, np.array([0, len(data)]), least, anchor)
                known = places.values
                at = np.searchsorted(first, known.field("start").to_numpy())
                a, b = first[at], last[at] + least
                use = known.field("open").to_numpy(zero_copy_only=False)
                found += [(int(gram[k]), row, int(x), text[x:y]) for k, x, y in
                          zip(at[use].tolist(), a[use].tolist(), b[use].tolist())]
            columns = list(zip(*[(int(np.uint64(g).astype(np.int64)), r, s, t) for g, r, s, t in found])) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["anchor", "_row", "start", "text"])
    return run


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first `depth` bytes or more (by doubling)."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    rank = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | padded[i:n + i]
    length = 8
    while True:
        order = np.argsort(rank, kind="stable")
        if length >= depth:
            return order
        ordered = rank[order]
        name = np.zeros(n, dtype=np.uint64)
        name[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        if int(name[order[-1]]) == n:
            return order
        rank = (name << np.uint64(32)) | np.concatenate([name[length:], np.zeros(min(length, n), np.uint64)])[:n]
        length *= 2


def repeated_starts(text: np.ndarray, least: int) -> np.ndarray:
    """Which starts have their next `least` bytes also at another start.

    text must end with `least` bytes or more that occur nowhere else.

    The transform holds the byte before each suffix, in suffix order. Rows with
    the same byte keep their order when that byte is put in front, so two
    neighbours among them stay neighbours, and differ one byte later than the
    earliest difference between them before.
    """
    n = len(text)
    order = suffix_order(text, least)
    transform = text[order - 1]
    target = np.empty(n, dtype=np.int64)
    by_byte = np.argsort(transform, kind="stable")
    target[by_byte] = np.arange(n)
    apart = np.zeros(n + 1, dtype=bool)
    counts = np.bincount(transform, minlength=256)
    heads = (np.cumsum(counts) - counts)[counts > 0]
    fresh = heads
    apart[heads] = True
    # Rows waiting for a boundary between the previous row of their byte and themselves.
    later = np.ones(n, dtype=bool)
    later[heads] = False
    row, previous = by_byte[later], by_byte[np.flatnonzero(later) - 1]
    for _ in range(least - 1):
        if not len(fresh) or not len(row):
            break
        mark = np.zeros(n, dtype=np.int32)
        mark[fresh] = 1
        np.cumsum(mark, out=mark)
        split = mark[row] != mark[previous]
        fresh = target[row[split]]
        apart[fresh] = True
        row, previous = row[~split], previous[~split]
    apart[n] = True
    shared = ~apart[:-1] | ~apart[1:]
    out = np.zeros(n, dtype=bool)
    out[order[shared]] = True
    return out


def _spans(rows: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive starts as covered spans."""
    if not len(rows):
        return rows, starts, starts
    new = np.flatnonzero((rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(rows)]]) - 1
    return rows[first], starts[first], starts[last] - starts[first] + least


def _search(least: int):
    """Find repeated strings in regions that arrive in order of their anchors."""
    def solve(held: list) -> Iterator:
        import pyarrow as pa
        stop = np.full(1, 255, dtype=np.uint8)
        texts = [np.frombuffer(t, dtype=np.uint8) for _, _, t in held]
        text = np.concatenate([x for t in texts for x in (t, stop)] + [np.full(least, 254, dtype=np.uint8)])
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        found = np.flatnonzero(repeated_starts(text, least))
        region = np.searchsorted(begins, found, "right") - 1
        ok = found - begins[region] <= sizes[region] - least
        found, region = found[ok], region[ok]
        rows = np.array([r for r, _, _ in held], dtype=np.int64)[region]
        starts = found - begins[region] + np.array([s for _, s, _ in held], dtype=np.int64)[region]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _spans(rows, starts, least)],
                                         names=["_row", "start", "size"])

    def run(batches: Iterator) -> Iterator:
        held, size = [], 0
        for table in groups(batches, 1):
            if len(table) < 2:
                continue
            held += zip(*(table.column(i).to_pylist() for i in (1, 2, 3)))
            size += sum(len(t) for t in table.column(3).to_pylist())
            if size >= BLOCK_BYTES:
                yield from solve(held)
                held, size = [], 0
        if held:
            yield from solve(held)
    return run


def _anchor_place(hashes: RunHashes, key: int, anchor: int) -> int:
    """Where a region's anchor stands: at its first occurrence there."""
    return int(np.argmax(hashes.windows(anchor).view(np.int64) == key))


def _contexts(anchor: int):
    """Hashes of a region's anchor with CONTEXT bytes before it (level 1, 2) and after it (level -1, -2)."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            out = []
            for key, row, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = RunHashes(np.frombuffer(text, dtype=np.uint8))
                at = _anchor_place(hashes, key, anchor)
                for level, size in enumerate(CONTEXT, 1):
                    for sign, a, b in ((1, at - size, at + anchor), (-1, at, at + anchor + size)):
                        if a >= 0 and b <= len(text):
                            out.append((row, start, sign * level, int(hashes.runs(np.array([a]), np.array([b])).view(np.int64)[0])))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                                             names=["_row", "start", "level", "context"])
    return run


def _possible_strings(least: int, anchor: int):
    """The hash of every string of a region that its shared contexts allow to occur again.

    before and after tell up to which level the context is shared. A string that takes
    more than that of either side is the only one of its kind.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        reach = [*(size - 1 for size in CONTEXT), 1 << 40]
        for batch in batches:
            for key, row, start, text, before, after in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = RunHashes(np.frombuffer(text, dtype=np.uint8))
                at = _anchor_place(hashes, key, anchor)
                first = max(0, at - reach[before])
                last = min(len(text) - least, at, at + anchor + reach[after] - least)
                begins = np.arange(first, last + 1)
                found = hashes.runs(begins, begins + least).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), row)), pa.array(begins + start)],
                                                 names=["string", "_row", "start"])
    return run


def _crowded_spans(regions: DataFrame, least: int, anchor: int) -> DataFrame:
    """Repeated strings of regions whose anchor has too many of them for one suffix array.

    Regions mostly differ right beside what they share. So the bytes next to the
    anchor are compared first, at two lengths on either side, and only strings within
    shared bytes are then counted one by one.
    """
    seen = regions.mapInArrow(_contexts(anchor), "_row long, start long, level int, context long").checkpoint()
    shared = seen.groupBy("level", "context").count().where("count > 1").select("level", "context")
    most = seen.join(shared, ["level", "context"], "left_semi").groupBy(ROW, "start").agg(
        F.greatest(F.max("level"), F.lit(0)).alias("before"), F.greatest(-F.min("level"), F.lit(0)).alias("after"))
    strings = (regions.join(most, [ROW, "start"], "left")
               .select("anchor", ROW, "start", "text", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after")])
               .mapInArrow(_possible_strings(least, anchor), "string long, _row long, start long").checkpoint())
    often = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(often, "string", "left_semi").select(ROW, "start", F.lit(least).cast("long").alias("size"))


def _merge(batches: Iterator) -> Iterator:
    """Union of the spans of each row, which arrive by row and start."""
    import pyarrow as pa
    for table in groups(batches, 1):
        start, size = table.column(1).to_numpy(), table.column(2).to_numpy()
        reach = np.maximum.accumulate(start + size)
        new = np.flatnonzero(start[1:] > reach[:-1]) + 1
        first, last = np.concatenate([[0], new]), np.concatenate([new, [len(start)]]) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([table.column(0)[0].as_py()], pa.int64()), pa.array([start[first].tolist()], pa.list_(pa.int64())),
             pa.array([reach[last].tolist()], pa.list_(pa.int64()))], names=["_row", "starts", "ends"])


def _beside(docs: DataFrame, small: DataFrame, n: int, how: str) -> DataFrame:
    return docs.join(F.broadcast(small) if n <= BROADCAST_ROWS else small, ROW, how)


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Byte spans covered by strings of `least` bytes that start more than once in the corpus.

    docs: _row and text, from store_rows. Texts are taken as UTF-8 bytes and
    never joined; a string may repeat within one text, also overlapping itself.
    Returns _row, starts and ends (maximal spans in order) for rows with any.
    """
    docs = docs.select(ROW, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    found = docs.mapInArrow(_find_anchors(least, anchor), "_row long, start int, size int, anchor long, region long")
    by_anchor = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "region")
    repeated = (found.withColumn("_n", F.count(F.lit(1)).over(by_anchor)).where("_n > 1")
                .withColumn("_same", F.count(F.lit(1)).over(same))
                .withColumn("_nth", F.row_number().over(same.orderBy(ROW, "start")))
                .select(ROW, "start", "size", (F.col("_same") > 1).alias("whole"),
                        ((F.col("_n") > F.col("_same")) & (F.col("_nth") == 1)).alias("open")).checkpoint())
    open_rows = repeated.groupBy(ROW).agg(F.max("open").alias("_any")).where("_any").drop("_any")
    places = (repeated.join(open_rows, ROW, "left_semi").groupBy(ROW)
              .agg(F.array_sort(F.collect_list(F.struct("start", "open"))).alias("places")))
    regions = (docs.join(places, ROW).select(ROW, "text", "places")
               .mapInArrow(_cut_regions(least, anchor), "anchor long, _row long, start long, text binary").checkpoint())
    crowded = regions.groupBy("anchor").count().where(F.col("count") > ANCHOR_REGIONS).select("anchor").checkpoint()
    # Broadcast, as a join by anchor would stand in for the repartitioning below and may then be
    # replanned without it, which parts an anchor's regions. There is one such anchor in ANCHOR_REGIONS regions at most.
    few = regions.join(F.broadcast(crowded), "anchor", "left_anti")
    spans = [repeated.where("whole").select(ROW, F.col("start").cast("long"), F.col("size").cast("long")),
             few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(least), _SPAN)]
    if not crowded.isEmpty():
        spans.append(_crowded_spans(regions.join(crowded, "anchor", "left_semi"), least, anchor))
    every = spans[0]
    for more in spans[1:]:
        every = every.unionByName(more)
    return (every.repartition(ROW).sortWithinPartitions(ROW, "start")
            .mapInArrow(_merge, "_row long, starts array<long>, ends array<long>").checkpoint())


def removal_report(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """What removing repeated passages leaves of each text.

    docs: doc_id and text; other columns are ignored. Returns
    doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes that
    remain, which may cut through a character), one row per input row. Null and
    empty texts have no bytes. Repeated rows remove each other.
    """
    rows = store_rows(docs.select("doc_id", "text"))

    def report(batches: Iterator) -> Iterator:
        import hashlib

        import pyarrow as pa
        for batch in batches:
            found = []
            for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
                text = (text.as_py() or "").encode()
                digest, at, cut = hashlib.sha256(), 0, list(zip(starts.as_py() or (), ends.as_py() or ()))
                for a, b in cut:
                    digest.update(text[at:a])
                    at = b
                digest.update(text[at:])
                found.append((len(text), sum(b - a for a, b in cut), len(cut), digest.hexdigest()))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.string())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = _beside(rows, spans := repeated_spans(rows, least), spans.count(), "left")
    return joined.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "starts", "ends").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_passages(docs: DataFrame, least: int = LEAST_BYTES, made: list[str] | None = None) -> DataFrame:
    """The documents without their repeated passages; all other columns stay.

    docs: text and any columns. Characters that a span covers
    only in part are kept, so that the result is text. Null texts stay null. made
    takes note of the stored rows that the result reads.
    """
    names = docs.columns
    rows = store_documents(docs, made)
    at = docs.columns.index("text")
    last = len(docs.columns)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            texts = []
            for text, starts, ends in zip(batch.column(at), batch.column(last), batch.column(last + 1)):
                text = text.as_py()
                if starts.is_valid and text:
                    data, kept, done = text.encode(), [], 0
                    for a, b in zip(starts.as_py(), ends.as_py()):
                        while a < b and data[a] & 0xC0 == 0x80:
                            a += 1
                        while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
                            b -= 1
                        kept.append(data[done:a])
                        done = b
                    text = b"".join([*kept, data[done:]]).decode()
                texts.append(text)
            columns = batch.columns[:last]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    joined = _beside(rows, spans := repeated_spans(rows, least), spans.count(), "left")
    return joined.select("_doc.*", "starts", "ends").mapInArrow(cut, docs.schema)
