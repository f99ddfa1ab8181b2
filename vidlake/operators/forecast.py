"""View forecasts and growth anomalies from each video's daily counters.

Both are grouped aggregations over day rows, so they scale with the number of
videos and never gather a channel into one task: the forecast fits a line per
video from sums (least squares needs only n, Σx, Σy, Σxy, Σx²), and the
anomaly model takes robust statistics (median, MAD) per channel and age bucket
with ``percentile_approx``, whose partial state merges across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions import parse_utc_timestamp
from vidlake.operators.snapshots import day_rows, with_counts
from vidlake.sinks.workspace import cut_lineage


def view_forecast(landing: DataFrame, horizon_days: int = 1, half_life_days: float = 2.0) -> DataFrame:
    """Forecast each video's views ``horizon_days`` after the table's latest snapshot.

    The trend is a least-squares line through all of the video's non-null view
    counts against the day.  A count's weight halves with every
    ``half_life_days`` before the video's last one.  Counters rarely fall, so
    the forecast never goes below the last observed value.  A video with one
    point is forecast flat.
    """
    days = with_counts(day_rows(landing, by_video_partitioning=True)).where(F.col("views").isNotNull())
    last_date = F.max("snapshot_date").over(Window.partitionBy("video_id"))
    x = F.datediff("snapshot_date", last_date).cast("double")
    weighted = days.withColumn("x", x).withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life_days))
    x, y, w = F.col("x"), F.col("views").cast("double"), F.col("w")
    fit = weighted.groupBy("video_id").agg(
        F.count("*").alias("n"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * y).alias("sxy"), F.sum(w * x * x).alias("sxx"),
        F.max(F.struct("snapshot_date", "views", "channel_id")).alias("last"),
    )
    slope = F.when(F.col("n") >= 2, F.try_divide(
        F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"), F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")))
    target = F.date_add(landing.agg(F.max("snapshot_date")).scalar(), horizon_days)
    ahead = F.datediff("forecast_date", "last.snapshot_date")
    raw = F.col("last.views") + F.col("slope_per_day") * ahead
    return fit.withColumns({"slope_per_day": F.coalesce(slope, F.lit(0.0)), "forecast_date": target}).select(
        "video_id",
        F.col("last.channel_id").alias("channel_id"),
        F.col("last.snapshot_date").alias("last_date"),
        F.col("last.views").alias("last_views"),
        "forecast_date",
        F.greatest(F.col("last.views").cast("double"), raw).cast("bigint").alias("forecast_views"),
        F.col("slope_per_day"),
        F.col("n").cast("int").alias("points"),
    )


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def growth_anomalies(landing: DataFrame, threshold: float = 3.5, prior_points: int = 20) -> DataFrame:
    """Flag day-over-day view growth far from what the channel and video age predict.

    Growth is views per day since the video's previous snapshot, on a signed
    log scale.  Expected growth and spread are the median and the scaled median
    absolute deviation of that channel's growth in the same age bucket (days
    since publish, doubling buckets; videos without a valid publish time share
    one), blended with those of all channels at that age, which weigh as much
    as ``prior_points`` of the channel's own observations.  A point is
    flagged when its robust z-score exceeds ``threshold``.
    """
    days = with_counts(day_rows(landing, by_video_partitioning=True))
    w = Window.partitionBy("video_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    growth = days.select(
        "video_id", "channel_id", "snapshot_date", "publishedAt", "views",
        ((F.col("views") - F.lag("views").over(w)) / F.datediff("snapshot_date", prev_date)).alias("per_day"),
    ).where(F.col("per_day").isNotNull())
    # The UTC date is the text's first ten characters (valid texts only), not
    # a conversion of the timestamp, which would follow the session zone.
    published_day = F.when(parse_utc_timestamp("publishedAt").isNotNull(),
                           F.to_date(F.substring("publishedAt", 1, 10)))
    age = F.datediff("snapshot_date", published_day)
    # Read by four aggregations and the scoring join: materialized once.
    points = cut_lineage(growth.withColumn("age_days", age).withColumns({
        "age_bucket": F.when(F.col("age_days").isNull(), -1).otherwise(
            F.floor(F.log2(F.greatest(F.col("age_days"), F.lit(0)) + 1)).cast("int")),
        "g": _signed_log(F.col("per_day")),
    }))

    def robust(df: DataFrame, keys: list[str], prefix: str, joined=lambda side: side) -> DataFrame:
        med = df.groupBy(*keys).agg(F.percentile_approx("g", 0.5, 10000).alias(f"{prefix}_med"),
                                    F.count("*").alias(f"{prefix}_n"))
        dev = df.join(joined(med), keys).withColumn("_d", F.abs(F.col("g") - F.col(f"{prefix}_med")))
        mad = dev.groupBy(*keys).agg(F.percentile_approx("_d", 0.5, 10000).alias(f"{prefix}_mad"))
        return med.join(mad, keys)

    by_channel = robust(points, ["channel_id", "age_bucket"], "c")
    # One row per age bucket: at most about 20 (doubling buckets of days), so it is broadcast.
    by_age = robust(points, ["age_bucket"], "a", F.broadcast)
    scored = points.join(by_channel, ["channel_id", "age_bucket"]).join(F.broadcast(by_age), "age_bucket")
    weight = F.col("c_n") / (F.col("c_n") + prior_points)
    center = weight * F.col("c_med") + (1 - weight) * F.col("a_med")
    spread = F.greatest((weight * F.col("c_mad") + (1 - weight) * F.col("a_mad")) * 1.4826, F.lit(1e-6))
    z = (F.col("g") - center) / spread
    expected = F.signum(center) * F.expm1(F.abs(center))
    return scored.withColumn("robust_z", z).where(F.abs(F.col("robust_z")) > threshold).select(
        "video_id", "snapshot_date", "channel_id", F.col("age_days").cast("int").alias("age_days"),
        F.col("per_day").alias("daily_growth"), expected.alias("expected_growth"), "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )
