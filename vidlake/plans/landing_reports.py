"""Reports over the landed snapshot table (``landing_videos``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators import comparisons, drivers, forecast, metrics, snapshots, staging
from vidlake.sources.tables import landing


def channel_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and snapshot date: videos and counter sums, each video once."""
    return metrics.channel_daily_totals(landing(spark, tables_dir))


def top_videos_per_channel(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each channel's k most viewed videos by their latest snapshot."""
    return metrics.top_videos_per_channel(landing(spark, tables_dir), k)


def channel_leaderboard(spark: SparkSession, tables_dir: str, k: int = 100, date=None) -> DataFrame:
    """Channels ranked by total views on a date (default: the latest)."""
    return metrics.channel_leaderboard(landing(spark, tables_dir), k, date)


def trending_videos(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Videos with the greatest view gain over the last week of snapshots."""
    return metrics.trending_videos(landing(spark, tables_dir), k)


def engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like and comment rates per video from its latest snapshot."""
    return metrics.engagement_rates(landing(spark, tables_dir))


def duration_profile_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: duration statistics in seconds of its videos' latest rows."""
    return metrics.duration_profile_by_channel(landing(spark, tables_dir))


def upload_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: uploads per publish week."""
    return metrics.upload_cadence(landing(spark, tables_dir))


def hidden_counters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: videos with hidden or unreadable counters in their latest snapshot."""
    return metrics.hidden_counters_report(landing(spark, tables_dir))


def channel_window_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: view growth between its first and last snapshot date."""
    return metrics.channel_window_growth(landing(spark, tables_dir))


def daily_view_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and snapshot: counters and their change since the previous snapshot."""
    return snapshots.daily_deltas(landing(spark, tables_dir))


def counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots where a counter fell below the video's previous value."""
    return snapshots.counter_regressions(landing(spark, tables_dir))


def new_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and date: videos landed and videos seen for the first time."""
    return snapshots.new_videos_per_day(landing(spark, tables_dir))


def vanished_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos that stopped appearing while their channel kept being snapshotted."""
    return snapshots.vanished_videos(landing(spark, tables_dir))


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and channel: whether it was snapshotted and how much it landed."""
    return snapshots.snapshot_completeness(landing(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str, d1=None, d2=None) -> DataFrame:
    """Videos added, removed or changed between two dates (default: the two latest)."""
    return snapshots.snapshot_diff(landing(spark, tables_dir), d1, d2)


def launch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views at first landing and latest snapshot for videos published in the period."""
    return metrics.launch_performance(landing(spark, tables_dir))



def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and date: how late its snapshot rows were landed."""
    return metrics.late_arrivals(landing(spark, tables_dir))


def approx_distinct_videos_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and date: rows and an estimate of distinct videos (HyperLogLog++)."""
    return metrics.approx_distinct_videos_per_channel(landing(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: approximate median and 90th percentile of durations in seconds."""
    return metrics.approx_duration_quantiles(landing(spark, tables_dir))


def approx_view_quantiles_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: approximate 50th, 90th and 99th percentile of view counts."""
    return metrics.approx_view_quantiles_by_date(landing(spark, tables_dir))




def duration_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct time-only duration text decomposed into parts and seconds."""
    return staging.duration_parts(landing(spark, tables_dir))


def dropped_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration values the time-only filter drops, with rows and videos carrying each."""
    return staging.dropped_durations(landing(spark, tables_dir))


def landing_staging_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: rows landed, staged and dropped, and the staged seconds total."""
    return staging.landing_staging_reconcile(landing(spark, tables_dir))


def view_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's forecast view count at the next daily snapshot."""
    return forecast.view_forecast(landing(spark, tables_dir))


def growth_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day view growth far from what the video's channel and age predict."""
    return forecast.growth_anomalies(landing(spark, tables_dir))


def channel_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and publish-week cohort: share of the cohort landed on each snapshot date."""
    return metrics.channel_cohort_retention(landing(spark, tables_dir))


def upload_vs_previous_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new upload ranked by views among its channel's ten uploads before it, at the same age."""
    return comparisons.upload_vs_previous(landing(spark, tables_dir))


def retitle_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each changed title, the change of view growth beyond that of the channel's other videos."""
    return comparisons.retitle_effect(landing(spark, tables_dir))


def fill_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unbroken daily counter series per video, with missed days and hidden counters estimated."""
    return snapshots.fill_snapshot_gaps(landing(spark, tables_dir))


def view_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How publish weekday, publish hour and length relate to views, given a video's channel and age."""
    return drivers.view_drivers(landing(spark, tables_dir))
