"""Jobs whose contract is what they write: exports, CSV landing, incremental staging.

Each takes an output location; when none is given a fresh folder under the
session's checkpoint folder is used.  Each returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions import duration_seconds
from vidlake.operators import staging
from vidlake.plans.table_jobs import RUN_DATE, extract_archived
from vidlake.schemas import RECORD_COLUMNS, RECORD_DDL, STAGED_NARROW_COLUMNS, STAGED_NARROW_DDL, STAGED_WIDE_COLUMNS
from vidlake.sinks import csv as csv_sink
from vidlake.sinks.release import Release
from vidlake.sinks.tables import write_table
from vidlake.sinks.workspace import work_dir
from vidlake.sources.tables import landing


def export_staged_csv(
    spark: SparkSession, tables_dir: str, snapshot_date=None, target_path: str | None = None
) -> DataFrame:
    """Export the narrow staging of one date (default: latest) as one named CSV file.

    Rows are sorted by every column in output order, nulls first, so reruns give
    identical bytes.  Returns the file read back.
    """
    target = target_path or f"{work_dir(spark, 'export')}/staged-narrow.csv"
    staged = staging.stage_narrow(landing(spark, tables_dir), snapshot_date)
    order = [F.col(c).asc_nulls_first() for c in STAGED_NARROW_COLUMNS]
    path = csv_sink.export_single_csv(staged, target, header=True, order_by=order)
    return spark.read.options(**csv_sink.READ_OPTIONS).schema(STAGED_NARROW_DDL).csv(path)


def landing_csv_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all landing rows as one CSV folder per date, then read them back."""
    out = root or work_dir(spark, "landing-csv")
    csv_sink.write_landing(landing(spark, tables_dir), out)
    return csv_sink.read_landing(spark, out)


def incremental_stage_by_date(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_dates: int | None = None
) -> DataFrame:
    """Stage landing date by date, skipping dates already finished.

    A date is pending when it is not recorded as finished, or when its landing
    rows now include a ``loaded_at`` later than the one recorded.  Each date is
    published with its record in one step before the next one starts, so a
    stopped run loses at most the date it was working on.  ``max_dates`` bounds how
    many dates one run takes (oldest first).
    """
    release = Release(spark, out_dir or work_dir(spark, "incremental-stage"))
    land = landing(spark, tables_dir)
    staged = staging.stage_wide(land)
    # One row per snapshot date: the driver sees partition values, not data.
    current = dict(land.groupBy("snapshot_date").agg(F.unix_micros(F.max("loaded_at"))).collect())
    finished = release.notes.get("finished", {})
    pending = sorted(d for d, latest in current.items() if latest > finished.get(str(d), latest - 1))
    for date in pending[:max_dates]:
        release.write_partitions(staged.where(F.col("snapshot_date") == F.lit(date)), "snapshot_date", [date])
        finished = finished | {str(date): current[date]}
        release.publish(finished=finished)
    return release.read_partitions("snapshot_date", staged.schema).select(*STAGED_WIDE_COLUMNS)


def extract_and_stage_day(
    spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Run one day end to end: extract all handles, land the day's CSV, stage it and replace the staged CSV table.

    Under ``out_dir``, ``landing/snapshot_date=D`` holds the run's rows in the seven
    extracted columns, ``failures/snapshot_date=D`` the handles and channels without
    rows and why, and ``staged`` the staged table.  Only the run's date is replaced in the
    first two.  Staging reads the landed file back; the staged table changes as a
    whole (see ``sinks.release``), so a run that fails leaves the previous one in place.  A day without
    rows leaves files with headers only.
    """
    out = (out_dir or work_dir(spark, "extract-and-stage")).rstrip("/")
    run = extract_archived(spark, tables_dir, run_date)
    csv_sink.write_landing_date(run.rows.select(*RECORD_COLUMNS), f"{out}/landing", run_date)
    write_table(run.failures, f"{out}/failures/snapshot_date={run_date}")
    landed = spark.read.options(**csv_sink.READ_OPTIONS).schema(RECORD_DDL).csv(f"{out}/landing/snapshot_date={run_date}")
    staged = staging.keep_time_only(landed).withColumn("duration_total_seconds", duration_seconds("duration"))
    release = staged_csv(spark, f"{out}/staged")
    release.write("staged", staging.select_narrow(staged))
    release.publish(run_date=run_date)
    return release.read("staged")


def staged_csv(spark: SparkSession, root: str) -> Release:
    """The staged table kept as CSV under ``root``."""
    return Release(spark, root, "csv", csv_sink.WRITE_OPTIONS, csv_sink.READ_OPTIONS)
