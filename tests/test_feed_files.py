"""Worked cases of feed headers, feed dates and stored league files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from matchcast.plans import jobs


def test_clean_feeds_stores_rows_files_and_report(spark, small, scratch):
    out = f"{scratch}/feeds"
    first = sorted(map(tuple, jobs.clean_feeds(spark, small, out).collect()), key=str)
    assert set(os.listdir(out)) == {"rows", "league_files", "feed_report"}
    report = spark.read.parquet(f"{out}/feed_report")
    assert sorted(map(tuple, report.collect()), key=str) == sorted(
        map(tuple, jobs.feed_ingest_report(spark, small).collect()), key=str)
    assert sorted(map(tuple, jobs.clean_feeds(spark, small, out).collect()), key=str) == first


def test_feed_folder_is_cleaned_into_league_files(spark, scratch):
    header = "home_team,away_team,date,matchday,result,extra\n"
    # File contents made up for this test, some damaged on purpose.
    files = {
        "a_2024.csv": (header + "Old,Older,2024-03-01,1,1-0,\n").encode(),
        "a_2025.csv": (header + 'León,"B, C",2025-03-01,3.0,2-1 (1-0),x\r\n\nD,E,13/01/2025,None,nan,\n').encode("latin-1"),
        "utf.csv": (header + "León, B \"x\",03/14/2025,2,,\n").encode(),
        "only_header.csv": header.encode(),
        "fraction.csv": (header + "A,B,2025-03-01,3.5,1-0,\n").encode(),
        "long.csv": (header + "A,B,2025-03-01,3,1-0,,,\n").encode(),
        "no_bytes.csv": b"", "unmapped.csv": header.encode(), "LONG.csv": header.encode(),
    }
    root, out = os.path.join(scratch, "feeds"), os.path.join(scratch, "out")
    os.makedirs(root)
    for name, content in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(content)
    names = spark.createDataFrame([("a_2024.csv", "A.csv"), ("a_2025.csv", "A.csv"), ("utf.csv", "Copa X.csv"), ("long.csv", "L.csv"),
                                   ("only_header.csv", "H.csv"), ("fraction.csv", "F.csv"), ("no_bytes.csv", "N.csv"),
                                   ("absent.csv", "Z.csv")], "feed_name string, canonical_name string")
    want = {("A.csv", 1, 3, "01/03/2025", None, "León", "B, C", "2-1", None),
            ("A.csv", 2, None, None, None, None, None, None, None),
            ("A.csv", 3, None, None, None, "D", "E", None, None),
            ("Copa X.csv", 1, 2, "14/03/2025", None, "León", " B \"x\"", None, None)}
    for _ in range(2):
        assert {tuple(r) for r in jobs.clean_feed_folder(spark, root, names, out).collect()} == want
    report = {r["feed_name"]: (r["outcome"], r["rows"], r["superseded"]) for r in spark.read.parquet(f"{out}/feed_report").collect()}
    assert report == {
        "a_2024.csv": ("processed", 1, True), "a_2025.csv": ("processed", 3, False), "utf.csv": ("processed", 1, False),
        "only_header.csv": ("processed", 0, False), "fraction.csv": ("failed", None, None), "long.csv": ("failed", None, None),
        "no_bytes.csv": ("failed", None, None), "unmapped.csv": ("skipped", None, None), "LONG.csv": ("skipped", None, None)}
    folder = os.path.join(out, "league_files", "source_file=H.csv")
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.endswith(".txt"))
    assert text == "matchday,date,time,home_team,away_team,result,status\n"
    # A later run replaces the files it writes, also by ones without rows, and leaves others.
    with open(os.path.join(root, "a_2025.csv"), "wb") as fh:
        fh.write(header.encode())
    os.remove(os.path.join(root, "utf.csv"))
    assert {r["source_file"] for r in jobs.clean_feed_folder(spark, root, names, out).collect()} == {"Copa X.csv"}
