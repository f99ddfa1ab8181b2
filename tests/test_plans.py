"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from tests.conftest import data_dir
from vidlake.operators import snapshots, staging
from vidlake.plans import landing_reports as lr
from vidlake.sources.tables import landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return os.path.join(data_dir(), "sf0.001")


def test_channel_aggregates_pre_aggregate_before_the_shuffle(spark):
    plan = _plan(lr.channel_daily_totals(spark, _tables()))
    # The channel aggregation runs partially in every task before its exchange.
    assert re.search(r"HashAggregate\(keys=\[channel_id#\d+, snapshot_date#\d+\], functions=\[partial_", plan)


def test_top_k_limits_before_the_shuffle(spark):
    for job in (lr.top_videos_per_channel, lr.channel_leaderboard, lr.trending_videos):
        plan = _plan(job(spark, _tables()))
        assert "WindowGroupLimit" in plan and "Partial" in plan, job.__name__


def test_per_video_history_shuffles_once(spark):
    plan = _plan(lr.daily_view_deltas(spark, _tables()))
    assert plan.count("Exchange") == 1


def test_staging_filter_reaches_the_scan(spark):
    plan = _plan(staging.stage_wide(landing(spark, _tables())))
    assert "StringStartsWith(duration,PT)" in plan
    assert "Exchange" not in plan


def test_latest_date_is_a_pushed_scan_filter(spark):
    plan = _plan(staging.stage_narrow(landing(spark, _tables())))
    assert "EqualTo(snapshot_date,ScalarSubquery" in plan


def test_dates_and_age_groups_are_broadcast(spark):
    """Joins on few values would otherwise put all rows into a few tasks."""
    land = landing(spark, _tables())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # leaves only the broadcasts asked for
    try:
        assert "BroadcastHashJoin [snapshot_date" in _plan(snapshots.snapshot_completeness(land))
        # Every point meets its age group twice: for the deviations, and for its score.
        assert len(re.findall(r"BroadcastHashJoin \[age_bucket#\d+\]", _plan(lr.growth_anomalies(spark, _tables())))) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
