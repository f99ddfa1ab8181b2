"""Staging: keep time-only durations and convert them to seconds.

Both stagings are one parallel stage: scan, filter, project.  The filter is a
``startswith`` that reaches the parquet or CSV scan as a pushed filter, and
every expression is a JVM built-in inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions import duration_seconds, is_time_only, with_duration_parts
from vidlake.schemas import STAGED_NARROW_COLUMNS


def keep_time_only(df: DataFrame, col: str = "duration") -> DataFrame:
    """Rows whose duration starts with 'PT' (exact case, untrimmed); nulls are dropped."""
    return df.where(is_time_only(col))


def stage_wide(landing: DataFrame) -> DataFrame:
    """Every input column plus ``hours, minutes, seconds, total_seconds``; repeats kept."""
    return with_duration_parts(keep_time_only(landing))


def select_narrow(staged: DataFrame) -> DataFrame:
    """The eight narrow columns, ``duration_total_seconds`` fifth."""
    if "duration_total_seconds" not in staged.columns:
        staged = staged.withColumnRenamed("total_seconds", "duration_total_seconds")
    return staged.select(*STAGED_NARROW_COLUMNS)


def stage_narrow(landing: DataFrame, snapshot_date=None) -> DataFrame:
    """One snapshot date (default: latest) in the eight narrow columns."""
    if snapshot_date is None:
        snapshot_date = landing.select(F.max("snapshot_date")).scalar()
    elif not hasattr(snapshot_date, "alias"):
        snapshot_date = F.lit(snapshot_date).cast("date")
    day = keep_time_only(landing.where(F.col("snapshot_date") == snapshot_date))
    return select_narrow(day.withColumn("duration_total_seconds", duration_seconds("duration")))


def duration_parts(landing: DataFrame) -> DataFrame:
    """Each distinct time-only duration text with its parts and how many rows carry it."""
    counted = keep_time_only(landing).groupBy("duration").agg(F.count("*").alias("rows"))
    return with_duration_parts(counted).select(
        "duration", "hours", "minutes", "seconds", "total_seconds", "rows")


def dropped_durations(landing: DataFrame) -> DataFrame:
    """Each duration value the time-only filter drops, with its kind, rows and videos."""
    dropped = landing.where(~F.coalesce(is_time_only("duration"), F.lit(False)))
    kind = (
        F.when(F.col("duration").isNull(), F.lit("null"))
        .when(F.col("duration") == "", F.lit("empty"))
        .when(F.col("duration").rlike(r"\AP[0-9]+D"), F.lit("days"))
        .otherwise(F.lit("other"))
    )
    return dropped.groupBy("duration").agg(
        F.count("*").alias("rows"), F.count_distinct("video_id").alias("videos")
    ).select("duration", kind.alias("kind"), "rows", "videos")


def landing_staging_reconcile(landing: DataFrame) -> DataFrame:
    """Per snapshot date: rows landed, staged and dropped, staged seconds, distinct counts."""
    kept = F.coalesce(is_time_only("duration"), F.lit(False))
    secs = F.when(kept, duration_seconds("duration"))
    return landing.groupBy("snapshot_date").agg(
        F.count("*").alias("landed"),
        F.count_if(kept).alias("staged"),
        F.count_if(~kept).alias("dropped"),
        F.coalesce(F.sum(secs), F.lit(0)).alias("seconds"),
        F.count_distinct("video_id").alias("distinct_videos"),
        F.count_distinct("channel_id").alias("channels"),
    )
