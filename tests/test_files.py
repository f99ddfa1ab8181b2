"""Exports, CSV landing partitions, incremental staging and partition rewrites."""

import csv
import io
import os

import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from vidlake.operators import snapshots, staging, validation
from vidlake.plans import file_jobs, table_jobs
from vidlake.schemas import STAGED_NARROW_COLUMNS
from vidlake.sources.tables import landing


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_dir(), "odd")


def _read_csv(path):
    with open(path, encoding="utf-8", newline="") as f:
        return list(csv.reader(io.StringIO(f.read())))


def test_export_is_one_sorted_file_with_header(spark, tables, tmp_out):
    target = os.path.join(tmp_out, "new", "dir", "staged.csv")
    back = file_jobs.export_staged_csv(spark, tables, target_path=target)
    assert sorted(os.listdir(os.path.dirname(target))) == ["staged.csv"]
    rows = _read_csv(target)
    assert rows[0] == STAGED_NARROW_COLUMNS
    expected = staging.stage_narrow(landing(spark, tables))
    assert len(rows) - 1 == expected.count()
    assert spark_rows(back) == spark_rows(expected)
    raw = open(target, "rb").read()
    assert b"\r\n" not in raw
    ids = [r[0] for r in rows[1:]]
    assert ids == sorted(ids)


def test_export_replaces_file_and_rerun_is_identical(spark, tables, tmp_out):
    target = os.path.join(tmp_out, "staged.csv")
    with open(target, "w") as f:
        f.write("old content\n")
    file_jobs.export_staged_csv(spark, tables, target_path=target)
    first = open(target, "rb").read()
    file_jobs.export_staged_csv(spark, tables, target_path=target)
    assert open(target, "rb").read() == first
    assert not first.startswith(b"old")


def test_export_empty_gives_header_only(spark, tables, tmp_out):
    target = os.path.join(tmp_out, "empty.csv")
    file_jobs.export_staged_csv(spark, tables, snapshot_date="1999-01-01", target_path=target)
    assert open(target, encoding="utf-8").read() == ",".join(STAGED_NARROW_COLUMNS) + "\n"


def test_landing_csv_roundtrip_keeps_every_value(spark, tables, tmp_out):
    root = os.path.join(tmp_out, "landing")
    back = file_jobs.landing_csv_roundtrip(spark, tables, root)
    assert spark_rows(back) == spark_rows(landing(spark, tables))
    dates = sorted(os.listdir(root))
    assert all(d.startswith("snapshot_date=") for d in dates if not d.startswith(("_", ".")))


def test_incremental_staging_resumes_and_matches_full_staging(spark, tables, tmp_out):
    out = os.path.join(tmp_out, "inc")
    first = file_jobs.incremental_stage_by_date(spark, tables, out, max_dates=3)
    assert first.select("snapshot_date").distinct().count() == 3
    file_jobs.incremental_stage_by_date(spark, tables, out, max_dates=5)
    done = file_jobs.incremental_stage_by_date(spark, tables, out)
    expected = spark_rows(staging.stage_wide(landing(spark, tables)))
    assert spark_rows(done) == expected
    again = file_jobs.incremental_stage_by_date(spark, tables, out)
    assert spark_rows(again) == expected


def test_table_jobs_rerun_changes_nothing(spark, tables, tmp_out):
    land = landing(spark, tables)
    state = table_jobs.upsert_video_latest(spark, tables, os.path.join(tmp_out, "latest"))
    assert spark_rows(state) == spark_rows(snapshots.upsert_latest_state(land))
    again = table_jobs.upsert_video_latest(spark, tables, os.path.join(tmp_out, "latest"))
    assert spark_rows(again) == spark_rows(state)
    bulk = table_jobs.upsert_video_latest(spark, tables, os.path.join(tmp_out, "bulk"), dates_per_merge=5)
    assert spark_rows(bulk) == spark_rows(state)
    hist = table_jobs.scd2_video_history(spark, tables, os.path.join(tmp_out, "hist"))
    assert spark_rows(hist) == spark_rows(snapshots.scd2_history(land))
    assert spark_rows(table_jobs.scd2_video_history(spark, tables, os.path.join(tmp_out, "hist"))) == \
        spark_rows(hist)


def test_validation_writes_quarantine_and_clean_rows(spark, tables, tmp_out):
    out = os.path.join(tmp_out, "val")
    quarantine = table_jobs.landing_row_validation(spark, tables, out)
    clean = table_jobs.validated_rows(spark, out)
    assert quarantine.count() + clean.count() == landing(spark, tables).count()
    assert spark_rows(clean) == spark_rows(validation.clean_landing_rows(landing(spark, tables)))
    verdicts = table_jobs.response_validation(spark, tables, os.path.join(tmp_out, "rv"))
    bad = spark.read.parquet(os.path.join(tmp_out, "rv", "quarantine"))
    assert bad.count() == verdicts.where("NOT json_ok OR fields_ok = false").count()
    store = os.path.join(tmp_out, "chosen")
    chosen = table_jobs.latest_responses(spark, tables, store)
    stored = spark.read.parquet(f"{store}/store/video_batches")
    assert stored.count() == chosen.where("source = 'videos' AND ok").count()
