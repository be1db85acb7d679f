"""Nearest neighbours against all pairs, and web archives as exact round trips."""

from __future__ import annotations

import glob
import gzip
import hashlib

import numpy as np

from matchcast.llm import neighbours, web_archives


def test_neighbours_find_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1000, 16)).astype(np.float32)
    vectors[500:600] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 1000, 50)) and got[0] == [500, 501, 502, 503, 504]
    assert got[500] == [0, 501, 502, 503, 504]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q, ids in got.items():
        scores = unit @ unit[q]
        scores[q] = -2
        found += len(set(np.lexsort((np.arange(1000), -scores.round(6)))[:5]) & set(ids))
    assert found >= 0.9 * 5 * len(got)
    few = frame.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(few.limit(0), few).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "<p>same é\r\n\r\nWARC/1.1\r\n\r\n</p>\r\n" * 9
    pages = [(5, "http://a", long), (3, "http://b\r\nX: y", long), (9, None, long), (1, "c", "short"), (2, "d", "short"),
             (4, "e", None), (6, "f", ""), (None, "g", "x" * 200), (7, "h", "tail\r\n"), (8, "i", "\r\n\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archives.write_streams(web_archives.archive_records(frame), f"{scratch}/streams")
    web_archives.normalise(spark, f"{scratch}/streams", f"{scratch}/normal")
    got = {r["page_id"]: r for r in web_archives.read_pages(spark, f"{scratch}/normal").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        again = html == long and page != 3
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[page]["record_type"], got[page]["refers_to"]) == (("revisit", 3) if again else ("response", None))
        assert got[page]["payload"] == (None if again else data)
    # The index leads to single records of the plain files.
    for r in spark.read.parquet(f"{scratch}/normal/index").collect():
        path, = glob.glob(f"{scratch}/normal/archives/archive={r['archive']}/part-*")
        with open(path, "rb") as file:
            file.seek(r["offset"])
            record = gzip.decompress(file.read(r["length"]))
        assert web_archives.parse_record(record)[0]["warc-record-id"] == r["record_id"]
