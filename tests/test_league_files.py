"""League CSV output: one folder per league, in load order, read back intact."""

import os


def test_dashboard_load_from_a_folder(spark, scratch):
    from matchcast.plans import jobs
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    with open(os.path.join(root, "Liga-A.csv"), "w") as fh:
        fh.write("matchday,date,time,home_team,away_team,result,status\n"
                 "1,01/01/2026,12:00,A,B,1-0,Final\n2,08/01/2026,,B,A,,\n")
    with open(os.path.join(root, "Broken.csv"), "w") as fh:
        fh.write("home_team\nA\n")
    with open(os.path.join(root, "Liga-B.csv"), "w") as fh:
        fh.write("matchday,date,time,home_team,away_team,result,status\n")
    out = os.path.join(scratch, "out")
    rows = jobs.load_folder_tables(spark, root, out).collect()
    assert sorted(r["route"] for r in rows) == ["history", "pending"]
    assert spark.read.parquet(os.path.join(out, "predictions")).count() == 1
    assert spark.read.parquet(os.path.join(out, "history")).count() == 1
    leagues = spark.read.parquet(os.path.join(out, "leagues")).orderBy("position").collect()
    assert [(r["league"], r["position"]) for r in leagues] == [("Liga-A", 1), ("Liga-B", 2)]
    report = {r["source_file"]: r["outcome"] for r in
              spark.read.parquet(os.path.join(out, "load_report")).collect()}
    assert report == {"Liga-A.csv": "loaded", "Liga-B.csv": "loaded", "Broken.csv": "dropped"}


def test_unreadable_files_are_dropped_with_a_reason(spark, scratch):
    from matchcast.plans import jobs
    header = b"matchday,date,time,home_team,away_team,result,status\n"
    # File contents made up for this test, some damaged on purpose.
    files = {
        "good.csv": b"\xef\xbb\xbf" + header + b"\n1,01/01/2026,,A,B,2-1,nan\r\n  \n2,x,12:00,C,D,,\n",
        "header_only.csv": b"\n" + header,
        "latin.csv": header + "1,01/01/2026,,Le\u00f3n,B,1-0,\n".encode("latin-1"),
        "no_bytes.csv": b"",
        "blank.csv": b"\n \r\n",
        "no_teams.csv": b"matchday,date\n1,01/01/2026\n",
        "long_line.csv": header + b"1,01/01/2026,,A,B,1-0,Final,more\n",
    }
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    for name, content in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(content)
    got = {r["source_file"]: tuple(r)[2:] for r in jobs.league_load_report(spark, root).collect()}
    assert got == {
        "good.csv": ("loaded", None, 2, 1), "header_only.csv": ("loaded", None, 0, 0),
        "latin.csv": ("dropped", "encoding", None, None), "no_bytes.csv": ("dropped", "empty", None, None),
        "blank.csv": ("dropped", "empty", None, None), "no_teams.csv": ("dropped", "columns", None, None),
        "long_line.csv": ("dropped", "fields", None, None)}
    rows = jobs.load_league_folder(spark, root, os.path.join(scratch, "out")).orderBy("row_no").collect()
    assert [(r["row_no"], r["home_team"], r["home_goals"], r["time"], r["status"]) for r in rows] == [
        (1, "A", 2, None, None), (2, "C", None, "12:00", None)]
