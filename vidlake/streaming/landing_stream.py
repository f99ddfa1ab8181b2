"""Streaming jobs over landing files as they arrive.

Sources are parquet file streams (new files in a landing folder).  Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off, and every sink is idempotent per micro-batch:

* staging appends through the file sink, whose metadata log makes each
  batch's files visible exactly once;
* deduplication keeps one row per video and date, partitioned by date.  A batch
  merges its rows into the partitions of its dates and publishes them in one
  step; merging a batch again changes nothing, so a replay after a crash is
  harmless, and the rows a batch reads grow with its dates, not with the
  number of batches before;
* per-channel totals keep the same table of rows landed in time, and compute the
  totals of a batch's dates from it;
* first-seen videos are written per batch id after an anti-join with the
  videos of earlier batches, so a video is emitted once, also across restarts;
* view milestones keep the first row of each video and milestone.

What the last two know about videos is stored in buckets by a hash of the video id,
and a batch reads and writes only the buckets of its own videos.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlake.functions import day_start_micros
from vidlake.operators.snapshots import COUNTERS, day_rows, first_rows, milestone_rows, with_counts
from vidlake.operators.staging import stage_wide
from vidlake.schemas import LANDING_DDL, STAGED_WIDE_COLUMNS
from vidlake.sinks.release import Release
from vidlake.sinks.tables import rebalanced

FIRST_SEEN_COLUMNS = ["video_id", "channel_id", "snapshot_date", "loaded_at", "title", "publishedAt",
                      "duration", "viewCount"]
MICROS_PER_DAY = 86_400_000_000
BUCKETS = 64
MILESTONE_DDL = f"{LANDING_DDL}, milestone BIGINT"
SEEN_DDL = "video_id STRING, batch_id BIGINT"


def read_landing_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing rows as a stream of parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(LANDING_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, available_now: bool):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def stage_landing_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each kept landing row, staged wide, to the parquet table at ``out`` exactly once."""
    writer = (stage_wide(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, available_now)


def _merge_days(batch: DataFrame, table: Release) -> tuple[DataFrame, list]:
    """Merge a batch into a table of day rows; returns the partitions it touched, and their dates."""
    reduced = day_rows(batch)
    # One value per snapshot date in the batch: partition values, not data.
    dates = sorted(r[0] for r in batch.select("snapshot_date").distinct().collect())
    touched = F.col("snapshot_date").isin(dates)
    if dates:
        known = table.read_partitions("snapshot_date", batch.schema).where(touched)
        table.write_partitions(rebalanced(day_rows(known.unionByName(reduced)), "snapshot_date"), "snapshot_date", dates)
        table.publish()
    return table.read_partitions("snapshot_date", batch.schema).where(touched), dates


def dedupe_landing_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep one row per (video_id, snapshot_date) in ``out/table``, upserted batch by batch."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _merge_days(batch, Release(batch.sparkSession, f"{out}/table"))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def channel_totals_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Per channel and date: counts and counter sums of rows landed within two days."""
    on_time = stream.where(F.unix_micros("loaded_at") < day_start_micros("snapshot_date") + 2 * MICROS_PER_DAY)

    def update(batch: DataFrame, batch_id: int) -> None:
        days, dates = _merge_days(batch, Release(batch.sparkSession, f"{out}/days"))
        if dates:
            totals = with_counts(days).groupBy("channel_id", "snapshot_date").agg(
                F.count("*").alias("videos"),
                *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS],
            )
            table = Release(batch.sparkSession, f"{out}/table")
            table.write_partitions(totals, "snapshot_date", dates)
            table.publish()

    writer = on_time.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _known_videos(rows: DataFrame, table: Release, schema: str) -> tuple[DataFrame, list]:
    """What ``table`` holds in the buckets of these rows' videos, and the numbers of those buckets."""
    buckets = sorted(r[0] for r in rows.select(_bucket()).distinct().collect())  # at most BUCKETS numbers
    known = table.read_partitions("bucket", StructType.fromDDL(f"{schema}, bucket INT"))
    return known.where(F.col("bucket").isin(buckets)).drop("bucket"), buckets


def _bucket() -> Column:
    return F.pmod(F.xxhash64("video_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _store_videos(rows: DataFrame, table: Release, buckets: list) -> None:
    table.write_partitions(rebalanced(rows.select("*", _bucket()), "bucket"), "bucket", buckets)
    table.publish()


def milestones_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep the first row of every video and view milestone in ``out/table``.

    Merging a batch again changes nothing, and neither does the order of the batches.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = Release(batch.sparkSession, f"{out}/table")
        rows = milestone_rows(batch)
        known, buckets = _known_videos(rows, table, MILESTONE_DDL)
        if buckets:
            _store_videos(first_rows(known.unionByName(first_rows(rows, "milestone")), "milestone"), table, buckets)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_milestones(spark: SparkSession, out: str) -> DataFrame:
    """The first row of every video and milestone so far."""
    return Release(spark, f"{out}/table").read_partitions("bucket", StructType.fromDDL(f"{MILESTONE_DDL}, bucket INT")).drop("bucket")


def first_seen_stream(stream: DataFrame, out: str, seen: str, checkpoint: str, available_now: bool = True):
    """Append each video's first row once, when the video first appears in the stream.

    Per micro-batch: each video's first row in the batch (smallest loaded_at,
    ties to the greatest values), minus videos emitted by earlier batches, is
    written to ``out/batch_id=N`` and then noted in ``seen``.  A replayed batch overwrites
    its own folder and only looks at earlier batches, so no video is emitted twice.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = Release(spark, seen)
        known, buckets = _known_videos(batch, table, SEEN_DDL)
        earlier = known.where(F.col("batch_id") < batch_id)
        firsts = first_rows(batch).select(*FIRST_SEEN_COLUMNS).join(earlier, "video_id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if buckets:
            emitted = spark.read.schema("video_id STRING").parquet(f"{out}/batch_id={batch_id}")
            _store_videos(earlier.unionByName(emitted.withColumn("batch_id", F.lit(batch_id).cast("bigint"))), table, buckets)

    writer = stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_staged(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*STAGED_WIDE_COLUMNS)


def read_result_table(spark: SparkSession, out: str, ddl: str) -> DataFrame:
    """The table a stream job keeps under ``out``, empty before its first batch."""
    return Release(spark, f"{out}/table").read_partitions("snapshot_date", StructType.fromDDL(ddl))
