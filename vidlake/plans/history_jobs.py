"""Jobs that keep several tables of the landed history in step and publish them together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators import catalog, refresh, snapshots, star
from vidlake.plans.table_jobs import HISTORY_COLUMNS, RUN_DATE, extract_archived
from vidlake.schemas import LANDING_COLUMNS, RECORD_COLUMNS
from vidlake.sinks.release import Release
from vidlake.sinks.workspace import cut_lineage, work_dir
from vidlake.sources.tables import data_files, landing, read_table, table_path

_KEPT = ("latest", "history", "last_rows")


def _start_of_day(spark: SparkSession, tables_dir: str, release: Release, run_date: str) -> None:
    """Provide the kept tables as they were before ``run_date``, as parts named ``..._before``."""
    files = cut_lineage(data_files(spark, table_path(tables_dir, "landing_videos")))
    known = release.read("landed_files") if "landed_files" in release else None
    if known is not None and files.subtract(known).isEmpty() and known.subtract(files).isEmpty():
        if run_date > release.notes["run_date"]:
            for part in _KEPT:
                release.keep(part, f"{part}_before")
        return
    land = landing(spark, tables_dir)
    refreshed = [dt.date.fromisoformat(date) for date in release.notes.get("dates", [])]
    rows = land.where(~F.col("snapshot_date").isin(refreshed)).unionByName(release.read_partitions("snapshot_date", land.schema))
    # Reduced once, with a video's rows together, so that the tables built from the day rows shuffle little.
    before = rows.where(F.col("snapshot_date") < F.lit(run_date).cast("date"))
    days = cut_lineage(snapshots.day_rows(before, by_video_partitioning=True))
    release.write("latest_before", snapshots.upsert_latest_state(days, reduced=True))
    release.write("history_before", snapshots.scd2_history(days, reduced=True).select(*HISTORY_COLUMNS))
    release.write("last_rows_before", refresh.last_rows_per_channel(days).select(*LANDING_COLUMNS))
    release.write("landed_files", files)


def daily_refresh(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE, target: str | None = None) -> DataFrame:
    """Run one whole day and report what changed per channel.

    The archived run is extracted and landed as the partition of ``run_date``, on top
    of the landed history.  It is merged into the current state of each video
    (``latest``), the history of titles and durations (``history``) and each channel's last day
    rows (``last_rows``).  ``failures`` lists handles and channels without rows, with the reason.  All are
    published together with the report (see ``refresh.channel_changes``), so a stopped run leaves the day before.

    The tables as they were before the day are kept beside the new ones: a second run
    of a day starts from those and applies nothing twice.  An ordinary day reads only
    these tables; the whole history is read on the first day and after other files landed.
    Days are run in order; an earlier one than the last is refused.
    """
    release = Release(spark, target or work_dir(spark, "daily-refresh"))
    if run_date < release.notes.get("run_date", run_date):
        raise ValueError(f"{release.notes['run_date']} was refreshed already, so {run_date} comes too late")
    _start_of_day(spark, tables_dir, release, run_date)
    latest, history, last_rows = (release.read(f"{part}_before") for part in _KEPT)

    run = extract_archived(spark, tables_dir, run_date)
    loaded_at = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    release.write_partitions(
        run.rows.select(*RECORD_COLUMNS, "channel_id", "snapshot_date", loaded_at.alias("loaded_at")), "snapshot_date", [run_date])
    landed = release.read_partitions("snapshot_date", last_rows.schema).where(F.col("snapshot_date") == F.lit(run_date).cast("date"))
    today = cut_lineage(snapshots.day_rows(landed, by_video_partitioning=True))
    release.write("latest", snapshots.merge_latest_state(latest, today, reduced=True))
    release.write("history", snapshots.merge_scd2(history, today, reduced=True, stored=True).select(*HISTORY_COLUMNS))
    not_today = last_rows.join(today.select("channel_id").distinct(), "channel_id", "left_anti")
    release.write("last_rows", not_today.unionByName(today).select(*LANDING_COLUMNS))
    release.write("failures", run.failures)
    release.write("report", refresh.channel_changes(run.rows, run.channels, run.failures, last_rows, latest))
    release.publish(run_date=run_date, dates=sorted({*release.notes.get("dates", []), run_date}))
    return release.read("report")


def build_star_schema(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the landed history as linked tables for reporting tools, and return the facts joined to them.

    ``facts`` has one row per video and snapshot date.  Its keys lead to ``versions`` (a
    video's title and duration while they were valid), ``channels`` and ``categories``; a video whose
    category is unknown leads to the category without an id.  Keys once given stay when later
    days are added.  The tables are checked before they are published, all four together.
    """
    release = Release(spark, target or work_dir(spark, "star-schema"))
    land, archived = landing(spark, tables_dir), read_table(spark, tables_dir, "video_batches")
    days = cut_lineage(snapshots.day_rows(land, by_video_partitioning=True))
    category_of = cut_lineage(catalog.decode_video_items(archived).select("video_id", "category_id"))
    named = catalog.channel_directory(read_table(spark, tables_dir, "channel_responses"), archived, land).select("channel_id", "channel_title")
    listed = read_table(spark, tables_dir, "categories").select("category_id", "title")
    unlisted = category_of.select("category_id").union(spark.range(1).select(F.lit(None).cast("string"))).distinct()

    members = {
        "versions": (snapshots.scd2_history(days).select(*HISTORY_COLUMNS), ["video_id", "valid_from"]),
        "channels": (days.select("channel_id").distinct().join(named, "channel_id", "full_outer"), ["channel_id"]),
        "categories": (listed.join(unlisted, "category_id", "full_outer"), ["category_id"]),
    }
    tables = {}
    for name, (rows, identity) in members.items():
        given = release.read(name) if name in release else None
        release.write(name, star.with_keys(cut_lineage(rows), identity, star.KEYS[name], given))
        tables[name] = release.read(name)
    release.write("facts", star.daily_facts(days, category_of, **tables))
    facts = release.read("facts")
    star.check_links(facts, tables, days.count())
    release.publish()
    return star.joined(facts, tables)
