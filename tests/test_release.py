"""Tables published as a whole: what a stop, a failure or a late file leaves behind."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from vidlake.operators import snapshots, staging
from vidlake.plans import file_jobs, table_jobs
from vidlake.sinks.files import HadoopFs
from vidlake.sinks.release import Release, read_release
from vidlake.sources.tables import landing


class Stopped(Exception):
    pass


def stop_before_write(monkeypatch, nth):
    """Let a run stop before its ``nth`` write to storage, publications included; returns the count of writes."""
    seen = []
    save, move = Release.write, HadoopFs.move
    save_partitions = Release.write_partitions

    def counted(step):
        def run(*args, **kwargs):
            seen.append(step)
            if len(seen) == nth:
                raise Stopped
            return step(*args, **kwargs)
        return run

    monkeypatch.setattr(Release, "write", counted(save))
    monkeypatch.setattr(Release, "write_partitions", counted(save_partitions))
    monkeypatch.setattr(HadoopFs, "move", counted(move))
    return seen


@pytest.fixture(scope="module")
def land(spark):
    return landing(spark, os.path.join(data_dir(), "odd")).cache()


def test_a_release_shows_all_its_parts_or_none(spark, tmp_out, monkeypatch):
    def numbers(n):
        return spark.range(n).withColumn("half", F.col("id") % 2)

    release = Release(spark, f"{tmp_out}/t")
    release.write("a", numbers(3))
    release.write_partitions(numbers(10), "half", [0, 1])
    release.publish(step=1)
    first = Release(spark, f"{tmp_out}/t")
    assert first.notes == {"step": 1} and first.unused_folders() == []

    next_one = Release(spark, f"{tmp_out}/t")
    next_one.write("a", numbers(7))
    next_one.write_partitions(numbers(4).where("half = 0"), "half", [0, 1])
    assert read_release(spark, f"{tmp_out}/t", "a").count() == 3  # not yet published
    next_one.publish(step=2)
    with pytest.raises(Exception, match="exist"):
        first.publish()  # another run was faster
    latest = Release(spark, f"{tmp_out}/t")
    assert latest.read("a").count() == 7 and latest.notes == {"step": 2}
    assert sorted(r.id for r in latest.read_partitions("half", numbers(1).schema).collect()) == [0, 2]
    assert len(latest.unused_folders()) == 2


@pytest.mark.parametrize("nth", [1, 2])
def test_stopped_staging_leaves_the_previous_table(spark, tmp_out, monkeypatch, nth):
    tables = os.path.join(data_dir(), "odd")
    before = spark_rows(table_jobs.stage_narrow(spark, tables, "2026-09-20", target=tmp_out))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_before_write(patch, nth)
        table_jobs.stage_narrow(spark, tables, target=tmp_out)
    assert spark_rows(read_release(spark, tmp_out)) == before
    after = spark_rows(table_jobs.stage_narrow(spark, tables, target=tmp_out))
    assert spark_rows(read_release(spark, tmp_out)) == after != before


def test_stopped_incremental_staging_loses_one_date_at_most(spark, land, tmp_out, monkeypatch):
    tables = os.path.join(data_dir(), "odd")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_before_write(patch, 8)  # each date is one write and one publication
        file_jobs.incremental_stage_by_date(spark, tables, tmp_out)
    assert len(Release(spark, tmp_out).notes["finished"]) == 3
    with monkeypatch.context() as patch:
        writes = stop_before_write(patch, 0)
        done = file_jobs.incremental_stage_by_date(spark, tables, tmp_out)
    assert len(writes) == 2 * (land.select("snapshot_date").distinct().count() - 3)
    assert spark_rows(done) == spark_rows(staging.stage_wide(land))


def _land_file(land, folder, condition):
    land.where(condition).coalesce(1).write.mode("append").parquet(f"{folder}/landing_videos.parquet")


@pytest.mark.parametrize("job, full", [
    (table_jobs.scd2_video_history, snapshots.scd2_history),
    (table_jobs.upsert_video_latest, snapshots.upsert_latest_state),
])
def test_merged_tables_equal_a_rebuild_in_any_order_of_loads(spark, land, tmp_out, monkeypatch, job, full):
    """Files land in an order that is neither that of dates nor of ``loaded_at``, and runs stop between writes."""
    tables, target = f"{tmp_out}/tables", f"{tmp_out}/target"
    day = F.dayofmonth("snapshot_date")
    late_channel = F.crc32(F.col("channel_id").cast("binary")) % 5 == 0
    loads = [(day < 24) & ~late_channel, day >= 27, (day < 27) & ~((day < 24) & ~late_channel)]
    for load, condition in enumerate(loads):
        _land_file(land, tables, condition)
        expected = spark_rows(full(landing(spark, tables)))
        for nth in range(1, 4) if load == 2 else ():
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                stop_before_write(patch, nth)
                job(spark, tables, target)
        assert spark_rows(job(spark, tables, target)) == expected
    with monkeypatch.context() as patch:
        published = stop_before_write(patch, 0)
        assert spark_rows(job(spark, tables, target)) == expected
    assert published == []  # nothing new, so nothing is written


def test_a_day_is_extracted_landed_and_staged(spark, tmp_out, monkeypatch):
    tables = os.path.join(data_dir(), "sf0.001")
    rows = table_jobs.extract_landing(spark, tables)
    staged = spark_rows(file_jobs.extract_and_stage_day(spark, tables, out_dir=tmp_out))
    narrow = staging.select_narrow(staging.stage_wide(rows))
    empty_as_null = narrow.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else c for c, t in narrow.dtypes])
    assert staged == spark_rows(empty_as_null) != []
    assert spark_rows(spark.read.parquet(f"{tmp_out}/failures")) != []
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_before_write(patch, 2)
        file_jobs.extract_and_stage_day(spark, tables, out_dir=tmp_out)
    assert spark_rows(file_jobs.staged_csv(spark, f"{tmp_out}/staged").read("staged")) == staged
    assert spark_rows(file_jobs.extract_and_stage_day(spark, tables, out_dir=tmp_out)) == staged

    for name in ("channel_handles", "channel_responses", "playlist_pages", "video_batches"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_out}/none/{name}.parquet")
    assert file_jobs.extract_and_stage_day(spark, f"{tmp_out}/none", out_dir=tmp_out).count() == 0
    latest = Release(spark, f"{tmp_out}/staged")._parts["staged"]["folder"]
    files = [f for f in os.listdir(f"{tmp_out}/staged/{latest}") if f.startswith("part-")]
    assert [open(f"{tmp_out}/staged/{latest}/{f}").read()[:15] for f in files] == ["video_id,title,"]
