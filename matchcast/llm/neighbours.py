"""Nearest neighbours by a forest of sorted hash strings.

Every tree gives each vector a string of bits, one per random hyperplane, and
keeps the vectors in string order. Vectors that share a prefix with a query
then lie next to each other. A query starts at the longest prefixes found and
goes up one bit at a time in all trees together, until enough candidates share
a prefix with it in some tree. Those are compared exactly.

The vectors are dealt into shards with a forest each, the queries into blocks,
and each block visits each shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 24, 16
# Candidates over all trees, as a share of the shard's distinct vectors.
REACH = 2.5
SHARD_VECTORS, BLOCK_QUERIES = 8192, 4096


def _usable(vector: str):
    """Vectors with a direction: not null or zero, every component finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


class Forest:
    """Sorted hash strings of the distinct vectors of one shard."""

    def __init__(self, vectors, trees: int = TREES, bits: int = BITS):
        import numpy as np
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self._planes = np.random.default_rng(5).standard_normal((vectors.shape[1], trees * bits))
        self._shape = trees, bits
        strings = self._strings(self.vectors)
        self._order = np.argsort(strings, axis=0, kind="stable")
        self._sorted = np.take_along_axis(strings, self._order, axis=0)

    def _strings(self, vectors):
        import numpy as np
        trees, bits = self._shape
        side = (vectors @ self._planes > 0).reshape(len(vectors), trees, bits)
        return side @ (1 << np.arange(bits - 1, -1, -1))

    def candidates(self, queries, wanted: int):
        """For each query, a mask of the vectors met on the way up to `wanted` or more."""
        import numpy as np
        trees, bits = self._shape
        strings = self._strings(queries)
        low = np.zeros((bits + 1, len(queries), trees), dtype=np.int64)
        high = np.full_like(low, len(self.vectors))
        for length in range(1, bits + 1):
            rest = bits - length
            prefix = strings >> rest << rest
            for t in range(trees):
                low[length, :, t] = np.searchsorted(self._sorted[:, t], prefix[:, t])
                high[length, :, t] = np.searchsorted(self._sorted[:, t], prefix[:, t] + (1 << rest))
        enough = (high - low).sum(axis=2) >= wanted
        depth = bits - np.argmax(enough[::-1], axis=0)
        depth[~enough.any(axis=0)] = 0
        for q, d in enumerate(depth.tolist()):
            met = np.zeros(len(self.vectors), dtype=bool)
            for t in range(trees):
                met[self._order[low[d, q, t]:high[d, q, t], t]] = True
            yield met


def _search(k: int, reach: float):
    def run(table):
        import numpy as np
        import pyarrow as pa
        ids = table.column("vec_id").to_numpy()
        vectors = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        is_query = table.column("is_query").to_numpy()
        base, base_ids = vectors[~is_query], ids[~is_query]
        asked, asked_ids = vectors[is_query], ids[is_query]
        out = []
        if len(base) and len(asked):
            distinct, member = np.unique(base, axis=0, return_inverse=True)
            # Of equal vectors only the k + 1 smallest ids can be among the k nearest of another.
            order = np.lexsort((base_ids, member.reshape(-1)))
            starts = np.searchsorted(member.reshape(-1)[order], np.arange(len(distinct) + 1))
            norms = np.sqrt((distinct * distinct).sum(axis=1))
            forest = Forest(distinct)
            for query, own, met in zip(asked, asked_ids.tolist(), forest.candidates(asked, int(reach * len(distinct)))):
                at = np.flatnonzero(met)
                if len(at) <= k:
                    at = np.arange(len(distinct))
                rough = forest.vectors[at] @ query
                if len(at) > k + 1:
                    least = np.partition(rough, len(at) - k - 1)[len(at) - k - 1]
                    at = at[rough >= least - 1e-9 * abs(least) - 1e-12]
                scores = (distinct[at] * query).sum(axis=1) / (norms[at] * np.sqrt((query * query).sum()))
                near = [(-s, i) for s, v in zip(scores.tolist(), at.tolist())
                        for i in base_ids[order[starts[v]:min(starts[v + 1], starts[v] + k + 1)]].tolist() if i != own]
                out += [(own, i, -s) for s, i in sorted(near)[:k]]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, reach: float = REACH) -> DataFrame:
    """The k vectors of largest cosine found for each query, its own row left out.

    Both: vec_id and embedding, stored tables with unique ids; other columns are
    ignored. Returns query_id, rank (from 1), vec_id and score, ties by vec_id.
    Null and zero vectors and those with null or non-finite components take no
    part, and only vectors of equal length are compared. reach sets how many
    candidates are compared: more find more, at more cost.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), "embedding").where(
            F.col("vec_id").isNotNull() & _usable("embedding")).withColumn("_length", F.size("embedding"))

    base, asked = usable(vectors), usable(queries)
    shards = max(1, -(-base.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    own = F.xxhash64("vec_id")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = (base.withColumns({"_shard": F.pmod(own, F.lit(shards)).cast("int"), "is_query": F.lit(False)})
             .withColumn("_block", each(blocks))
             .unionByName(asked.withColumns({"_block": F.pmod(own, F.lit(blocks)).cast("int"), "is_query": F.lit(True)})
                          .withColumn("_shard", each(shards))))
    found = dealt.groupBy("_shard", "_block", "_length").applyInArrow(
        _search(k, reach), "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
