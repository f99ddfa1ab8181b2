"""Incremental merges give the same tables as full rebuilds."""

import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from vidlake.operators import snapshots
from vidlake.sinks.release import read_release
from vidlake.sources.tables import landing


def _land(spark):
    return landing(spark, os.path.join(data_dir(), "odd"))


def test_latest_state_merged_date_by_date(spark):
    land = _land(spark)
    dates = sorted(r[0] for r in land.select("snapshot_date").distinct().collect())
    state = None
    for i in range(0, len(dates), 3):
        chunk = land.where(F.col("snapshot_date").isin(dates[i:i + 3]))
        state = snapshots.merge_latest_state(state, chunk).checkpoint()
    full = snapshots.upsert_latest_state(land)
    assert spark_rows(state) == spark_rows(full)
    again = snapshots.merge_latest_state(state, land.where(F.col("snapshot_date") == dates[-1]))
    assert spark_rows(again) == spark_rows(full)


def test_scd2_merge_equals_full_history(spark):
    land = _land(spark)
    dates = sorted(r[0] for r in land.select("snapshot_date").distinct().collect())
    cut = dates[len(dates) // 2]
    history = snapshots.scd2_history(land.where(F.col("snapshot_date") < cut))
    merged = snapshots.merge_scd2(history, land.where(F.col("snapshot_date") >= cut))
    full = snapshots.scd2_history(land)
    assert spark_rows(merged.select(*full.columns)) == spark_rows(full)


def _tables_with(spark, land, folder):
    land.write.mode("overwrite").parquet(os.path.join(folder, "landing_videos.parquet"))
    return folder


def test_history_table_merges_new_dates_and_rebuilds_after_late_loads(spark, tmp_out):
    from vidlake.plans import table_jobs

    land = _land(spark)
    dates = sorted(r[0] for r in land.select("snapshot_date").distinct().collect())
    cut = dates[len(dates) // 2]
    target = os.path.join(tmp_out, "history")
    full = spark_rows(snapshots.scd2_history(land))

    early = _tables_with(spark, land.where(F.col("snapshot_date") < cut), os.path.join(tmp_out, "t1"))
    table_jobs.scd2_video_history(spark, early, target)
    merged = table_jobs.scd2_video_history(spark, _tables_with(spark, land, os.path.join(tmp_out, "t2")), target)
    assert spark_rows(merged) == full

    # A day already merged is landed again later, with other titles (made-up rows for the test).
    late_day = dates[1]
    reloaded = land.where(F.col("snapshot_date") == late_day).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 30 DAYS")).withColumn(
        "title", F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" (renamed)")))
    with_late = land.unionByName(reloaded)
    rebuilt = table_jobs.scd2_video_history(
        spark, _tables_with(spark, with_late, os.path.join(tmp_out, "t3")), target)
    assert spark_rows(rebuilt) == spark_rows(snapshots.scd2_history(with_late))
    assert spark_rows(rebuilt) != full


def test_tables_absorb_late_loads(spark, tmp_out):
    """A channel landed late and a day landed again reach the tables of earlier runs."""
    from vidlake.plans import table_jobs

    land = _land(spark)
    channel = land.groupBy("channel_id").count().orderBy("count", "channel_id").first()[0]
    day = land.agg(F.min("snapshot_date")).first()[0]
    later = F.col("loaded_at") + F.expr("INTERVAL 40 DAYS")
    # Made-up loads for the test: one channel days late, and one day once more with other titles.
    late = land.where(F.col("channel_id") == channel).withColumn("loaded_at", later)
    again = land.where(F.col("snapshot_date") == day).withColumn("loaded_at", later).withColumn("title", F.lit("again"))
    before = _tables_with(spark, land.where(F.col("channel_id") != channel), os.path.join(tmp_out, "before"))
    after = _tables_with(spark, land.where(F.col("channel_id") != channel).unionByName(late).unionByName(again),
                         os.path.join(tmp_out, "after"))
    for job in (table_jobs.dedupe_landing, table_jobs.upsert_video_latest):
        target = os.path.join(tmp_out, job.__name__)
        first = spark_rows(job(spark, before, target))
        updated = spark_rows(job(spark, after, target))
        assert updated == spark_rows(job(spark, after)) != first
        assert spark_rows(job(spark, after, target)) == updated


def test_a_failed_run_leaves_the_staged_table(spark, tmp_out):
    import pytest

    from vidlake.plans import table_jobs

    land = _land(spark)
    target = os.path.join(tmp_out, "staged")
    staged = spark_rows(table_jobs.stage_narrow(spark, _tables_with(spark, land, os.path.join(tmp_out, "good")), target=target))
    # A made-up duration beyond BIGINT fails the job.
    bad = _tables_with(spark, land.withColumn("duration", F.lit("PT99999999999999999999H")), os.path.join(tmp_out, "bad"))
    with pytest.raises(Exception):
        table_jobs.stage_narrow(spark, bad, target=target)
    assert spark_rows(read_release(spark, target)) == staged
