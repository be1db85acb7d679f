"""Plan checks: the hot path stays in the JVM and every window is partitioned."""

import pytest

from matchcast.plans import jobs

AS_OF = "2026-04-04"
CASES = {
    "predict_fixtures": lambda s, d: jobs.predict_fixtures(s, d),
    "grade_history": lambda s, d: jobs.grade_history(s, d),
    "top_picks": lambda s, d: jobs.top_picks(s, d, as_of=AS_OF),
    "last_n_by_venue": lambda s, d: jobs.last_n_by_venue(s, d),
    "point_in_time_grades": lambda s, d: jobs.point_in_time_grades(s, d),
    "date_order_breaks": lambda s, d: jobs.date_order_breaks(s, d),
    "clean_feeds": lambda s, d: jobs.clean_feeds(s, d),
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_in_the_plan(spark, small, name):
    plan = _plan(CASES[name](spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["predict_fixtures", "top_picks", "last_n_by_venue",
                                  "point_in_time_grades", "date_order_breaks"])
def test_every_window_has_a_partition_key(spark, small, name):
    df = CASES[name](spark, small)
    plan = _plan(df)
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith("specifiedwindowframe"), line


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.team_strength(spark, small))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    read = {c.split(":")[0] for c in schema.split(",")}
    assert {"home_team", "away_team", "result"} <= read
    assert not read & {"matchday", "date", "time", "status"}


def test_load_scores_rows_once_and_returns_what_was_stored(spark, small, scratch):
    loaded = jobs.load_match_tables(spark, small, scratch)
    assert loaded.inputFiles() and all("/scored/" in f for f in loaded.inputFiles())
    routes = {r["route"]: r["count"] for r in loaded.groupBy("route").count().collect()}
    assert routes == {"pending": spark.read.parquet(f"{scratch}/predictions").count(),
                      "history": spark.read.parquet(f"{scratch}/history").count()}
