"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

import pytest

from tests.compare import duck, frames_differ
from tests.sql_pairs import PAIRS


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, small, name):
    job, sql, key = PAIRS[name]
    got = job(spark, small).toPandas()
    want = duck(small, sql)
    assert frames_differ(got, want, key) is None


@pytest.mark.parametrize("name", ["predict_fixtures", "grade_history", "top_picks",
                                  "repeated_rows", "changed_leagues", "drop_audit"])
def test_job_matches_sql_on_dirty_tables(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    job, sql, key = PAIRS[name]
    assert frames_differ(job(spark, odd).toPandas(), duck(odd, sql), key) is None
