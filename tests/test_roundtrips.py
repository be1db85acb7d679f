"""Jobs without a SQL statement, checked against plain Python or exact round trips."""

import os

import pyarrow.parquet as pq
from matchcast.operators.matches import load_fixtures
from matchcast.plans import jobs
from matchcast.plans.predictions import predict_fixtures


def test_decoding_matches_python(spark, small):
    lines = pq.read_table(os.path.join(small, "feed_lines.parquet")).to_pylist()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["feed_name"], []).append(r["line"])
    want = {}
    for name, raw in by_file.items():
        try:
            for b in raw:
                b.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        for r in lines:
            if r["feed_name"] == name:
                text = r["line"].decode(enc)
                want[(name, r["line_no"])] = (enc, text[:-1] if text.endswith("\r") else text)
    got = {(r["feed_name"], r["line_no"]): (r["encoding"], r["text"])
           for r in jobs.decode_feed_files(spark, small).collect()}
    assert got == want


def test_union_keeps_every_row(spark, small):
    union = jobs.union_leagues(spark, small)
    fixtures = spark.read.parquet(os.path.join(small, "fixtures.parquet")).count()
    cleaned = jobs.clean_feeds(spark, small).count()
    counts = {r["origin"]: r["count"] for r in union.groupBy("origin").count().collect()}
    assert counts == {"fixtures": fixtures, "feeds": cleaned}


def test_league_files_round_trip_the_whole_table(spark, small, scratch):
    back = jobs.write_league_files(spark, small, out_dir=os.path.join(scratch, "files"))
    rows = pq.read_table(os.path.join(small, "fixtures.parquet")).to_pylist()
    def league(path):
        return path.rsplit("/", 1)[-1].replace(".csv", "")

    ordered = sorted(rows, key=lambda r: (league(r["source_file"]), r["source_file"], r["row_no"]))
    want, pos = [], {}
    cols = ["matchday", "date", "time", "home_team", "away_team", "result", "status"]
    for r in ordered:
        lg = league(r["source_file"])
        pos[lg] = pos.get(lg, 0) + 1
        want.append((lg, pos[lg], *[r[c] if r[c] != "" else None for c in cols]))
    got = [tuple(r) for r in back.select("league", "row_no", *cols).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
