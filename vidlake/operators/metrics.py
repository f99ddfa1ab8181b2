"""Channel and video metrics over day rows and latest rows.

Channel aggregations are hash aggregations with a map-side partial step, so a
channel holding a large share of the rows is pre-aggregated in every task
before the shuffle.  Top-k rankings filter ``rank() <= k``; Spark then runs a
partial window-group limit before the exchange, so at most k rows (plus ties)
per partition and group cross the network, and a global ranking never pulls
the whole input into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions import (
    day_start_micros,
    duration_seconds,
    is_digits,
    is_time_only,
    monday_on_or_before,
    parse_utc_timestamp,
)
from vidlake.functions.timestamps import MICROS_PER_HOUR
from vidlake.operators.snapshots import COUNTERS, day_rows, latest_rows, with_counts


def _latest_date(landing: DataFrame) -> Column:
    return landing.select(F.max("snapshot_date")).scalar()


def _as_date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def _counter_sums() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS]


def channel_daily_totals(landing: DataFrame) -> DataFrame:
    """Per channel and date: day rows, counter sums and how many counters were null."""
    days = with_counts(day_rows(landing))
    return days.groupBy("channel_id", "snapshot_date").agg(
        F.count("*").alias("videos"),
        *_counter_sums(),
        *[F.count_if(F.col(name).isNull()).alias(f"null_{name}") for name in COUNTERS],
    )


def channel_leaderboard(landing: DataFrame, k: int = 100, date=None) -> DataFrame:
    """Channels ranked by total views of their day rows on one date (default: latest)."""
    d = _latest_date(landing) if date is None else _as_date(date)
    days = with_counts(day_rows(landing.where(F.col("snapshot_date") == d)))
    totals = days.groupBy("channel_id").agg(*_counter_sums(), F.count("*").alias("videos"))
    ranked = totals.withColumn("rank", F.rank().over(Window.orderBy(F.desc("views"))))
    return ranked.where(F.col("rank") <= k).select(
        "channel_id", "rank", "views", "likes", "comments", "videos")


def top_videos_per_channel(landing: DataFrame, k: int = 10) -> DataFrame:
    """Each channel's most viewed videos by their latest row; ties share a rank."""
    latest = with_counts(latest_rows(landing)).where(F.col("views").isNotNull())
    w = Window.partitionBy("channel_id").orderBy(F.desc("views"))
    ranked = latest.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "channel_id", "video_id", "rank", "views", "title", "snapshot_date")


def trending_videos(landing: DataFrame, k: int = 50, date=None) -> DataFrame:
    """Videos with the greatest view gain over the week before the latest date."""
    d = _latest_date(landing) if date is None else _as_date(date)
    week = landing.where((F.col("snapshot_date") >= F.date_sub(d, 7)) & (F.col("snapshot_date") <= d))
    days = with_counts(day_rows(week, by_video_partitioning=True))
    per_video = days.groupBy("video_id").agg(
        F.max(F.when(F.col("snapshot_date") == d, F.struct("views", "channel_id"))).alias("now"),
        F.min(F.when(F.col("snapshot_date") < d, F.struct("snapshot_date", "views"))).alias("base"),
    )
    gains = per_video.where(
        F.col("now.views").isNotNull() & F.col("base.views").isNotNull()
    ).select(
        "video_id", F.col("now.channel_id").alias("channel_id"),
        F.col("base.snapshot_date").alias("base_date"), F.col("base.views").alias("base_views"),
        F.col("now.views").alias("views"),
        (F.col("now.views") - F.col("base.views")).alias("gain"),
    ).withColumn("per_day", F.col("gain") / F.datediff(d, F.col("base_date")))
    ranked = gains.withColumn("rank", F.rank().over(Window.orderBy(F.desc("gain"))))
    return ranked.where(F.col("rank") <= k).select(
        "video_id", "channel_id", "rank", "base_date", "base_views", "views", "gain", "per_day")


def engagement_rates(landing: DataFrame) -> DataFrame:
    """Like and comment rates per video from its latest row."""
    latest = with_counts(latest_rows(landing))
    nonzero = F.col("views") != 0
    return latest.select(
        "video_id", "channel_id", "snapshot_date", "views", "likes", "comments",
        F.when(nonzero, F.col("likes") / F.col("views")).alias("like_rate"),
        F.when(nonzero, F.col("comments") / F.col("views")).alias("comment_rate"),
    )


def duration_profile_by_channel(landing: DataFrame) -> DataFrame:
    """Per channel: kept and dropped videos and statistics of their durations in seconds.

    The exact median is ``percentile_disc(0.5)``: the value at position
    ceil(n/2).  Its partial state is a value-to-count map, mergeable across
    tasks, and bounded by the number of distinct durations.
    """
    latest = latest_rows(landing)
    kept = F.coalesce(is_time_only("duration"), F.lit(False))
    with_secs = latest.select(
        "channel_id", kept.alias("kept"),
        F.when(kept, duration_seconds("duration")).alias("secs"),
    )
    return with_secs.groupBy("channel_id").agg(
        F.count("secs").alias("videos"),
        F.count_if(~F.col("kept")).alias("dropped"),
        F.sum("secs").alias("sum_seconds"),
        F.min("secs").alias("min_seconds"),
        F.max("secs").alias("max_seconds"),
        F.avg("secs").alias("avg_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY secs)").cast("bigint").alias("median_seconds"),
    )


def hidden_counters_report(landing: DataFrame) -> DataFrame:
    """Per channel: videos whose latest counters are hidden (null) or unreadable."""
    latest = latest_rows(landing)
    unreadable = F.lit(False)
    for src in COUNTERS.values():
        unreadable = unreadable | (F.col(src).isNotNull() & ~is_digits(src))
    return latest.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        *[F.count_if(F.col(src).isNull()).alias(f"hidden_{name}") for name, src in COUNTERS.items()],
        F.count_if(unreadable).alias("unreadable"),
    )


def channel_window_growth(landing: DataFrame) -> DataFrame:
    """Per channel: view totals on its first and last date, growth and ratio."""
    days = with_counts(day_rows(landing))
    per_day = days.groupBy("channel_id", "snapshot_date").agg(
        F.count("*").alias("videos"), F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
    day = F.struct("snapshot_date", "videos", "views")
    ends = per_day.groupBy("channel_id").agg(F.min(day).alias("f"), F.max(day).alias("l"))
    return ends.select(
        "channel_id",
        F.col("f.snapshot_date").alias("first_date"), F.col("l.snapshot_date").alias("last_date"),
        F.col("f.videos").alias("videos_first"), F.col("l.videos").alias("videos_last"),
        F.col("f.views").alias("views_first"), F.col("l.views").alias("views_last"),
        (F.col("l.views") - F.col("f.views")).alias("growth"),
        F.when(F.col("f.views") != 0, F.col("l.views") / F.col("f.views")).alias("ratio"),
    )


def upload_cadence(landing: DataFrame) -> DataFrame:
    """Per channel and publish week (Monday, UTC): videos published, by latest row."""
    latest = latest_rows(landing)
    valid = parse_utc_timestamp("publishedAt").isNotNull()
    week = monday_on_or_before(F.to_date(F.substring("publishedAt", 1, 10)))
    return (
        latest.where(valid)
        .groupBy("channel_id", week.alias("week_start"))
        .agg(F.count("*").alias("uploads"))
    )


def launch_performance(landing: DataFrame) -> DataFrame:
    """Views at first landing and at the latest snapshot, for videos published in the period."""
    start = landing.select(F.min("snapshot_date")).scalar()
    days = with_counts(day_rows(landing, by_video_partitioning=True))
    per_video = days.groupBy("video_id").agg(
        F.min(F.struct("snapshot_date", "publishedAt", "views", "loaded_at", "channel_id")).alias("f"),
        F.max(F.struct("snapshot_date", "views")).alias("l"),
    )
    published = parse_utc_timestamp(F.col("f.publishedAt"))
    return (
        per_video.withColumn("published_at", published)
        .where(F.unix_micros("published_at") >= day_start_micros(start))
        .select(
            "video_id", F.col("f.channel_id").alias("channel_id"), "published_at",
            F.col("f.snapshot_date").alias("first_date"), F.col("f.views").alias("first_views"),
            ((F.unix_micros("f.loaded_at") - F.unix_micros("published_at")) / F.lit(MICROS_PER_HOUR))
            .alias("hours_live"),
            F.col("l.snapshot_date").alias("latest_date"), F.col("l.views").alias("latest_views"),
        )
    )


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Per channel and date: how late the rows were landed after 00:00 UTC of the date.

    Two levels of plain aggregation: first per load (``loaded_at``), which
    collapses a day's rows to its few loads map-side, then per channel and date,
    where counting loads is a row count.  No distinct-aggregate expansion.
    """
    delay = F.unix_micros("loaded_at") - day_start_micros("snapshot_date")
    per_load = landing.groupBy("channel_id", "snapshot_date", "loaded_at").agg(
        F.count("*").alias("rows"), F.first(delay).alias("delay"))
    return per_load.groupBy("channel_id", "snapshot_date").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("delay") > F.lit(24 * MICROS_PER_HOUR), F.col("rows"))), F.lit(0))
        .alias("late_rows"),
        (F.max("delay") / F.lit(MICROS_PER_HOUR)).alias("max_delay_hours"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("loads"),
    )


def approx_distinct_videos_per_channel(landing: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per channel and date: exact rows and a HyperLogLog estimate of distinct videos.

    Repeated rows hash to the same register and cannot inflate the estimate.
    A sketch of few videos lists their hashes, so it is small and its count exact.
    """
    return landing.groupBy("channel_id", "snapshot_date").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("video_id", log2_registers)).cast("double").alias("approx_videos"),
    )


# Relative rank error 1/10000, well inside the 1% these reports allow.
QUANTILE_ACCURACY = 10000


def approx_duration_quantiles(landing: DataFrame) -> DataFrame:
    """Per channel: approximate median and 90th percentile of latest durations in seconds."""
    latest = latest_rows(landing).where(is_time_only("duration"))
    secs = latest.select("channel_id", duration_seconds("duration").alias("secs"))
    q = F.percentile_approx("secs", [0.5, 0.9], QUANTILE_ACCURACY)
    return secs.groupBy("channel_id").agg(F.count("*").alias("videos"), q.alias("q")).select(
        "channel_id", "videos", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_view_quantiles_by_date(landing: DataFrame) -> DataFrame:
    """Per date: approximate 50th, 90th and 99th percentile of day-row view counts."""
    days = with_counts(day_rows(landing)).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return days.groupBy("snapshot_date").agg(F.count("*").alias("videos"), q.alias("q")).select(
        "snapshot_date", "videos", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def channel_cohort_retention(landing: DataFrame) -> DataFrame:
    """Per channel, publish-week cohort and snapshot date: cohort videos landed that date.

    A video's cohort is the Monday (UTC) of its latest row's publishedAt (valid
    strict UTC text only) within the channel of that row.  For every snapshot
    date on which at least one cohort video was landed: cohort_videos (all
    videos of the cohort), present_videos (those with a row that date) and
    share = present / cohort.  Joins are on video_id and on the cohort key,
    so no channel is gathered into one task.
    """
    latest = latest_rows(landing).where(parse_utc_timestamp("publishedAt").isNotNull())
    cohorts = latest.select(
        "video_id", "channel_id",
        monday_on_or_before(F.to_date(F.substring("publishedAt", 1, 10))).alias("cohort_week"))
    sizes = cohorts.groupBy("channel_id", "cohort_week").agg(F.count("*").alias("cohort_videos"))
    seen = landing.select("video_id", "snapshot_date").distinct()
    present = seen.join(cohorts, "video_id").groupBy("channel_id", "cohort_week", "snapshot_date").agg(
        F.count("*").alias("present_videos"))
    return present.join(sizes, ["channel_id", "cohort_week"]).select(
        "channel_id", "cohort_week", "snapshot_date", "cohort_videos", "present_videos",
        (F.col("present_videos") / F.col("cohort_videos")).alias("share"))
