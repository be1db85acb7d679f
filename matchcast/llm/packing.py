"""Packing documents into sequences of a fixed number of tokens.

Documents are encoded, longer ones cut into pieces, and the pieces dealt into
groups of bounded size. Within a group a best-fit start is improved by local
search: moving a piece, or exchanging one for one or two for one, between
underfull sequences, always towards the fuller one. That raises the sum of
squared fills until the emptiest sequence has nothing left. What remains in
the emptiest sequence of every group is packed again together.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.tokens import END_OF_TEXT_ID, encoder, vocabulary_path

CAPACITY = 4096
# Pieces packed together, and groups whose last sequences are packed together.
GROUP_PIECES = 16_384
GROUPS_MERGED = 256
_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")


def cut_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None,
                  with_ids: bool = False) -> DataFrame:
    """Encode documents, end each with the end-of-text id, and cut those over the capacity.

    docs: doc_id and text; other columns are ignored. Null and empty texts
    give one piece holding the end-of-text id alone. Repeated rows give their
    pieces each. with_ids adds the ids themselves as little-endian bytes.
    """
    path = vocabulary_path(vocabulary)
    end = np.array([END_OF_TEXT_ID], dtype="<u4").tobytes()
    step = 4 * capacity
    schema = _PIECES + (", ids binary" if with_ids else "")

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encode = encoder(path).encode
        names = [c.split()[0] for c in schema.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for i, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns[:len(names)], types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put the largest piece first into the fullest bin that holds it; returns piece numbers by bin.

    Open bins are kept by their free space, and a bit set of the occurring
    free spaces gives the tightest one at once.
    """
    bins: list[list[int]] = []
    by_free: dict[int, list[int]] = defaultdict(list)
    free_set = 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = free_set >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            b = by_free[free].pop()
            if not by_free[free]:
                free_set ^= 1 << free
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        left = free - size
        if left:
            if not by_free[left]:
                free_set |= 1 << left
            by_free[left].append(b)
    return bins


def _best_exchange(give: list[int], take: list[int], room: int) -> tuple[int, tuple, tuple]:
    """The exchange that fills `room` best: sizes given and sizes taken back.

    Considers giving one or two pieces for none or one, and one for two. Only
    distinct sizes matter, of which a sequence has few.
    """
    def choices(sizes: list[int]) -> dict[int, tuple]:
        counts = Counter(sizes)
        found = {a + b: (a, b) for a in counts for b in counts if a < b or a == b and counts[a] > 1}
        return found | {s: (s,) for s in counts}

    given = choices(give)
    taken = choices(take) | {0: ()}
    sums = np.array(sorted(given))
    best = (0, (), ())
    for back, parts in taken.items():
        at = int(np.searchsorted(sums, room + back, "right")) - 1
        for j in range(at, -1, -1):
            gain = int(sums[j]) - back
            if gain <= best[0]:
                break
            if len(given[int(sums[j])]) + len(parts) <= 3:
                best = (gain, given[int(sums[j])], parts)
                break
    return best


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Local search between underfull bins; every step raises the sum of squared fills.

    The emptiest bin gives to the others, fullest first, until it is empty or
    can give no more.
    """
    fill = {b: sum(sizes[i] for i in items) for b, items in enumerate(bins)}
    while len(fill) > 1:
        source = min(fill, key=lambda b: (fill[b], b))
        moved = False
        under = sorted((b for b in fill if b != source and fill[b] < capacity),
                       key=lambda b: (-fill[b], b))
        for target in under:
            gain, give, take = _best_exchange([sizes[i] for i in bins[source]],
                                              [sizes[i] for i in bins[target]], capacity - fill[target])
            if not gain:
                continue
            for sent, a, b in ((give, source, target), (take, target, source)):
                for size in sent:
                    i = next(i for i in bins[a] if sizes[i] == size)
                    bins[a].remove(i)
                    bins[b].append(i)
            fill[target] += gain
            fill[source] -= gain
            moved = True
            if not bins[source]:
                break
        if not bins[source]:
            del fill[source]
        elif not moved:
            break
    return [items for items in bins if items]


def _pack_groups(pieces: DataFrame, capacity: int, level: int) -> DataFrame:
    """Pack each group (column _group) by itself; _open marks its emptiest sequence."""
    kept = [c for c in pieces.columns if c not in ("_group", "sequence_id", "offset", "_open")]
    schema = pieces.select("_group", *kept).schema.add("sequence_id", "long").add("offset", "long")
    schema = schema.add("_open", "boolean")

    def pack(group):
        sizes = group["length"].tolist()
        bins = improve(best_fit(sizes, capacity), sizes, capacity)
        fills = [sum(sizes[i] for i in items) for items in bins]
        emptiest = fills.index(min(fills))
        order = [i for items in bins for i in items]
        out = group.iloc[order][["_group", *kept]].copy()
        base = (level << 58) + (int(group["_group"].iloc[0]) << 24)
        out["sequence_id"] = np.repeat(np.arange(len(bins)), [len(b) for b in bins]) + base
        ends = np.cumsum(out["length"].to_numpy())
        starts = np.cumsum([0, *fills[:-1]])
        out["offset"] = ends - out["length"].to_numpy() - np.repeat(starts, [len(b) for b in bins])
        out["_open"] = np.repeat(np.arange(len(bins)) == emptiest, [len(b) for b in bins])
        return out

    return pieces.select("_group", *kept).groupBy("_group").applyInPandas(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece a sequence_id and an offset in it.

    pieces: length (1 to capacity) and any other columns; earlier ones named
    sequence_id or offset are replaced. Sequences are gapless from offset 0 and never
    exceed the capacity. Neighbouring pieces are packed together, so an order of the
    input also holds for the sequences, roughly. No pieces give no rows.
    """
    rows = pieces.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    n_groups = max(1, -(-rows.count() // group_pieces))
    level, done = 0, []
    # A row's place is its number within its partition, behind all earlier partitions.
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first")))
    rows = (rows.withColumn("_part", part).join(F.broadcast(firsts), "_part")
            .withColumn("_group", F.floor((F.col("_first") + within) / group_pieces)).drop("_at", "_part", "_first"))
    while True:
        packed = _pack_groups(rows, capacity, level).checkpoint()
        if n_groups == 1:
            done.append(packed)
            break
        done.append(packed.where(~F.col("_open")))
        n_groups = -(-n_groups // GROUPS_MERGED)
        rows = packed.where("_open").withColumn("_group", F.pmod(F.col("_group"), F.lit(n_groups)))
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("_group", "_open")
