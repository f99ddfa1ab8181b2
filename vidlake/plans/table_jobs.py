"""Jobs that publish tables: staged tables, the deduplicated landing table,
quarantine and side tables, the chosen-response store, the type-2 history, the
current-state table and the landing partition of an archived run.

Each takes an output location (default: a fresh folder under the session's
checkpoint folder), performs its writes and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators import audit, extraction, snapshots, staging, validation
from vidlake.operators.responses import REQUEST_KEYS, latest_ok, unavailable_videos
from vidlake.schemas import ARCHIVE_TABLES, LANDING_COLUMNS, RECORD_COLUMNS, STAGED_NARROW_COLUMNS, STAGED_WIDE_COLUMNS
from vidlake.sinks.csv import write_landing_date
from vidlake.sinks.files import HadoopFs
from vidlake.sinks.release import Release
from vidlake.sinks.tables import rebalanced, replace_partitions, write_partitioned, write_table
from vidlake.sinks.workspace import cut_lineage, work_dir
from vidlake.sources.tables import data_files, landing, read_table, table_path

RUN_DATE = "2026-10-01"
HISTORY_COLUMNS = ["video_id", "valid_from", "title", "duration", "valid_to", "is_current", "days_seen"]


def _out(spark: SparkSession, given: str | None, name: str) -> str:
    return (given or work_dir(spark, name)).rstrip("/")


def _exists(spark: SparkSession, path: str) -> bool:
    return HadoopFs(spark, path).exists(path)


def stage_wide(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stage all landed rows (time-only durations, parts in seconds) as the staged table.

    The table is replaced as a whole (see ``sinks.release``).  Rows stay in the tasks that
    read them, so files keep landing's order by time and a filter on dates skips most of them.
    """
    release = Release(spark, _out(spark, target, "staged-wide"))
    release.write("staged", staging.stage_wide(landing(spark, tables_dir)))
    release.publish()
    return release.read("staged").select(*STAGED_WIDE_COLUMNS)


def stage_narrow(spark: SparkSession, tables_dir: str, snapshot_date=None, target: str | None = None) -> DataFrame:
    """Stage one date (default: latest) into the eight narrow columns, replacing the staged table.

    A run that fails or stops leaves the previous table in place.
    """
    release = Release(spark, _out(spark, target, "staged-narrow"))
    release.write("staged", staging.stage_narrow(landing(spark, tables_dir), snapshot_date))
    release.publish()
    return release.read("staged").select(*STAGED_NARROW_COLUMNS)


def dedupe_landing(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the date-partitioned landing table with one row per video and date.

    Only dates whose landed rows changed since the last run are rewritten: the
    number of rows and the greatest ``loaded_at`` of each date are kept beside
    the table and compared.  They are recorded after the dates are written, so
    a run that stops between repeats its work and loses nothing.
    """
    out = _out(spark, target, "landing-dedup")
    record = f"{out}/_landed_dates"
    land = landing(spark, tables_dir)
    per_date = land.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"), F.coalesce(F.max("loaded_at").cast("string"), F.lit("")).alias("loaded"))
    landed = cut_lineage(per_date)
    changed = landed
    if _exists(spark, record):
        changed = landed.join(spark.read.parquet(record), ["snapshot_date", "rows", "loaded"], "left_anti")
    # One small row per date, so its side is broadcast and landing is not shuffled by date.
    dates = F.broadcast(changed.select("snapshot_date"))
    replace_partitions(snapshots.day_rows(land.join(dates, "snapshot_date", "left_semi")), out)
    write_table(landed, record)
    return spark.read.parquet(out).select(*LANDING_COLUMNS)


def purge_unavailable_videos(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep a landing table without the videos that the archived run asked for and no longer got.

    The table is partitioned by date.  A date is written when rows landed on it or other
    videos became unavailable since the last run, so a second run deletes and
    writes nothing.  ``purged`` (see ``purged_videos``) names the deleted videos with their row counts; it is
    published together with the dates.
    """
    release = Release(spark, _out(spark, target, "landing-purged"))
    land = landing(spark, tables_dir)
    gone = cut_lineage(unavailable_videos(read_table(spark, tables_dir, "video_batches")))
    marked = land.join(gone.withColumn("gone", F.lit(True)), "video_id", "left")
    deleted = cut_lineage(marked.groupBy("snapshot_date", F.when(F.col("gone"), F.col("video_id")).alias("video_id")).agg(
        F.count("*").alias("rows"), F.unix_micros(F.max("loaded_at")).alias("loaded")))
    state = F.concat_ws(
        " ", F.sum("rows"), F.max("loaded"), F.coalesce(F.sum(F.when(F.col("video_id").isNotNull(), F.col("rows"))), F.lit(0)),
        F.bit_xor(F.xxhash64("video_id", "rows")))
    # One row per snapshot date: partition values, not data.
    current = {str(date): found for date, found in deleted.groupBy("snapshot_date").agg(state).collect()}
    dates = sorted(date for date, found in current.items() if release.notes.get("dates", {}).get(date) != found)
    dropped = sorted(set(release.notes.get("dates", {})) - set(current))
    if dates or dropped:
        chosen = land.where(F.col("snapshot_date").isin([dt.date.fromisoformat(date) for date in dates]))
        release.write_partitions(
            rebalanced(chosen.join(gone, "video_id", "left_anti"), "snapshot_date"), "snapshot_date", dates + dropped)
        release.write("purged", deleted.where("video_id is not null").groupBy("video_id").agg(F.sum("rows").alias("deleted_rows")))
        release.publish(dates=current)
    return release.read_partitions("snapshot_date", land.schema).select(*LANDING_COLUMNS)


def purged_videos(spark: SparkSession, target: str) -> DataFrame:
    """The videos deleted by ``purge_unavailable_videos``: ``video_id, deleted_rows``."""
    return Release(spark, target).read("purged")


def landing_row_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine landing rows that break format rules; pass the others on unchanged.

    One pass over landing, without a shuffle, writes ``checked``, partitioned by
    ``status``: ``status=quarantine`` holds the rows with the names of their broken
    rules, ``status=validated`` the clean rows, read back unchanged by
    ``validated_rows``.  Returns the quarantine.
    """
    out = _out(spark, out_dir, "landing-validation")
    checked = validation.landing_rule_checks(landing(spark, tables_dir)).withColumn(
        "status", F.when(F.size("failed") == 0, F.lit("validated")).otherwise(F.lit("quarantine")))
    checked.write.mode("overwrite").partitionBy("status").parquet(f"{out}/checked")
    rows = spark.read.parquet(f"{out}/checked")
    return rows.where(F.col("status") == "quarantine").select(
        "video_id", "channel_id", "snapshot_date", "loaded_at", "failed")


def validated_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean landing rows written by ``landing_row_validation``, unchanged."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/checked")
    return rows.where(F.col("status") == "validated").select(*LANDING_COLUMNS)


def malformed_published_at(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write landing rows with a missing or invalid publishedAt to a side table, and return it."""
    out = _out(spark, out_dir, "malformed-published-at")
    write_table(validation.malformed_published_at(landing(spark, tables_dir)), out)
    return spark.read.parquet(out)


def _archives(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {source: read_table(spark, tables_dir, table) for source, table in ARCHIVE_TABLES.items()}


def response_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A verdict per archived response; rows failing JSON or field checks go to ``quarantine``."""
    out = _out(spark, out_dir, "response-validation")
    write_table(audit.response_validation(_archives(spark, tables_dir)), f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    bad = ~F.col("json_ok") | ~F.coalesce(F.col("fields_ok"), F.lit(True))
    write_table(verdicts.where(bad), f"{out}/quarantine")
    return verdicts


def latest_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The response answering each archived request, written as the store reruns read.

    ``store/<table>`` holds the chosen rows (bodies included) in the archive's
    shape, so a rerun decodes from it without choosing again; ``requests``
    holds one row per request with its attempt count.
    """
    out = _out(spark, out_dir, "chosen-responses")
    archives = _archives(spark, tables_dir)
    for source, df in archives.items():
        write_table(latest_ok(df, REQUEST_KEYS[source]), f"{out}/store/{ARCHIVE_TABLES[source]}")
    write_table(audit.chosen_responses(archives), f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def _newly_landed(spark: SparkSession, tables_dir: str, release: Release) -> tuple[DataFrame, DataFrame | None]:
    """The files of landing, and the rows in those that the release does not know yet; None if it has to be built anew.

    Files are told by name, size and time of change, so neither the time stamps of
    rows nor the order in which files arrive matter.  A file that changed or is gone
    makes all earlier results doubtful.
    """
    files = cut_lineage(data_files(spark, table_path(tables_dir, "landing_videos")))
    known = release.read("landed_files") if "landed_files" in release else None
    if known is None or not known.join(files, files.columns, "left_anti").isEmpty():
        return files, None
    # Names of files that arrived since the last run: no more than the driver lists to read them.
    paths = [r["path"] for r in files.join(known, files.columns, "left_anti").select("path").collect()]
    rows = landing(spark, tables_dir)
    return files, spark.read.schema(rows.schema).parquet(*paths) if paths else rows.limit(0)


def _redone(land: DataFrame, fresh: DataFrame, through) -> DataFrame | None:
    """Videos with fresh rows for dates up to ``through``, which are computed anew from all their rows; None without any."""
    late = cut_lineage(fresh.where(F.col("snapshot_date") <= F.lit(through).cast("date")).select("video_id").distinct())
    return None if late.isEmpty() else late


def scd2_video_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the type-2 history table of each video's title and duration.

    Files landed since the last run are merged into the stored history, closing
    superseded versions.  Videos with new rows for dates merged before are computed
    anew from all their rows, so the table equals one built from scratch.  The history
    and the record of merged files are published together.
    """
    release = Release(spark, _out(spark, target, "scd2-history"))
    files, fresh = _newly_landed(spark, tables_dir, release)
    land = landing(spark, tables_dir)
    if fresh is not None and fresh.isEmpty():
        return release.read("history")
    if fresh is None or release.notes["merged_through"] is None:
        history = snapshots.scd2_history(land)
    else:
        history = release.read("history")
        late = _redone(land, fresh, release.notes["merged_through"])
        if late is None:
            history = snapshots.merge_scd2(history, fresh)
        else:
            merged = snapshots.merge_scd2(
                history.join(late, "video_id", "left_anti"), fresh.join(late, "video_id", "left_anti"))
            history = merged.unionByName(snapshots.scd2_history(land.join(late, "video_id", "left_semi")))
    release.write("history", history.select(*HISTORY_COLUMNS))
    release.write("landed_files", files)
    release.publish(merged_through=_latest_date(land))
    return release.read("history")


def _latest_date(land: DataFrame) -> str | None:
    return land.agg(F.max("snapshot_date").cast("string")).first()[0]


def upsert_video_latest(spark: SparkSession, tables_dir: str, target: str | None = None,
                        checkpoint_every: int = 7, dates_per_merge: int = 1) -> DataFrame:
    """Maintain the current-state table: one row per video, merged one snapshot date at a time.

    Only files landed since the last run are merged.  Their day rows are written by
    date, so each merge reads its own date; merges are chained in one plan, cut every
    ``checkpoint_every`` merges.  Videos with new rows for dates merged before are
    computed anew from all their rows.  State and record of merged files are published
    together.  A backfill may merge ``dates_per_merge`` dates at once; within a merge the
    dates still apply in ascending order per video, so the table is the same.
    """
    release = Release(spark, _out(spark, target, "video-latest"))
    files, fresh = _newly_landed(spark, tables_dir, release)
    land = landing(spark, tables_dir)
    if fresh is not None and fresh.isEmpty():
        return release.read("latest")
    state = anew = None
    if fresh is None or release.notes["merged_through"] is None:
        fresh = land
    else:
        state = release.read("latest")
        late = _redone(land, fresh, release.notes["merged_through"])
        if late is not None:
            anew = snapshots.upsert_latest_state(land.join(late, "video_id", "left_semi"))
            state, fresh = (df.join(late, "video_id", "left_anti") for df in (state, fresh))
    folder = work_dir(spark, "day-rows")
    write_partitioned(snapshots.day_rows(fresh), folder, "snapshot_date")
    days = spark.read.schema(land.schema).parquet(folder)
    # One row per snapshot date: partition values, not data.
    dates = sorted(r[0] for r in days.select("snapshot_date").distinct().collect())
    for i, start in enumerate(range(0, len(dates), dates_per_merge), 1):
        batch = days.where(F.col("snapshot_date").isin(dates[start:start + dates_per_merge]))
        state = snapshots.merge_latest_state(state, batch, reduced=True)
        if i % checkpoint_every == 0:
            state = cut_lineage(state)
    if state is None:
        state = spark.createDataFrame([], snapshots.STATE_DDL)
    release.write("latest", state if anew is None else state.unionByName(anew.select(*state.columns)))
    release.write("landed_files", files)
    release.publish(merged_through=_latest_date(land))
    return release.read("latest")


def extract_archived(spark: SparkSession, tables_dir: str, run_date: str) -> extraction.Extraction:
    """The extraction of every listed handle against the archived responses, with its rows computed once."""
    run = extraction.extract(
        read_table(spark, tables_dir, "channel_handles"),
        read_table(spark, tables_dir, "channel_responses"),
        read_table(spark, tables_dir, "playlist_pages"),
        read_table(spark, tables_dir, "video_batches"),
        run_date,
    )
    return replace(run, rows=cut_lineage(run.rows))


def _run(spark: SparkSession, tables_dir: str, run_date: str, landing_root: str | None):
    root = _out(spark, landing_root, "archived-run")
    run = extract_archived(spark, tables_dir, run_date)
    loaded_at = dt.datetime.now(dt.timezone.utc)
    landed = run.rows.select(
        *RECORD_COLUMNS, "channel_id", F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
    write_landing_date(landed, root, run_date)
    failures = f"{root}/_failures/snapshot_date={run_date}"
    write_table(run.failures, failures)
    return run.rows, spark.read.parquet(failures)


def extract_landing(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                    landing_root: str | None = None) -> DataFrame:
    """Extract every listed handle against the archived responses and land the run's rows.

    Writes the landing partition ``snapshot_date=run_date`` (replacing only that
    date) and the failed handles beside it; returns the run's rows.
    """
    rows, _ = _run(spark, tables_dir, run_date, landing_root)
    return rows


def extract_failures(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                     landing_root: str | None = None) -> DataFrame:
    """The same run; returns the handles that produced no rows, with stage and reason."""
    _, failures = _run(spark, tables_dir, run_date, landing_root)
    return failures
