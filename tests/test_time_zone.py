"""Jobs with date and time logic give the same rows whatever the session time zone."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from vidlake.plans import catalog
from vidlake.plans.sql import load

TIME_JOBS = ["late_arrivals", "upload_cadence", "launch_performance", "landing_row_validation",
             "malformed_published_at", "fetch_error_summary", "stage_narrow", "daily_view_deltas"]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_job_ignores_session_time_zone(spark, name):
    tables = os.path.join(data_dir(), "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")  # UTC+12:45/+13:45, with DST
    try:
        df = catalog.JOBS[name](spark, tables)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # Compare as collected under the other zone, against the SQL result.
    assert_same(spark.createDataFrame(rows, df.schema), duck(tables), load(name), name)
