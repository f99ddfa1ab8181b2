"""Videos compared with others of their channel at the same age or over the same dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions import count_value, parse_utc_timestamp
from vidlake.operators.snapshots import day_rows

_MICROS_PER_DAY = 86_400_000_000


def upload_vs_previous(landing: DataFrame, peers: int = 10) -> DataFrame:
    """Each new upload's views ranked among the ``peers`` uploads of its channel before it, at the same age.

    New uploads were published on or after the first snapshot date.  All points
    of one channel and age stand in order of publication, so a video's peers are the rows
    just before its own: one window, and no pairs of videos.  Such a group
    holds one age only, and ages beyond the span of the snapshots are left out before
    the shuffle, since no new upload reaches them.
    """
    first_date = landing.select(F.min("snapshot_date")).scalar()
    last_date = landing.select(F.max("snapshot_date")).scalar()
    days = day_rows(landing, by_video_partitioning=True).withColumn("views", count_value("viewCount"))
    video = Window.partitionBy("video_id")
    latest = F.max(F.struct("snapshot_date", "channel_id", "publishedAt")).over(video)
    points = (
        days.withColumn("latest", latest)
        .withColumn("last_point", F.max(F.when(F.col("views").isNotNull(), F.col("snapshot_date"))).over(video))
        .where(F.col("views").isNotNull())
        .withColumn("published", F.unix_micros(parse_utc_timestamp("latest.publishedAt")))
        .withColumn("published_date", F.date_from_unix_date(F.floor(F.col("published") / _MICROS_PER_DAY).cast("int")))
        .select(
            "video_id", F.col("latest.channel_id").alias("channel_id"), "published", "views",
            F.datediff("snapshot_date", "published_date").alias("age_days"),
            ((F.col("snapshot_date") == F.col("last_point")) & (F.col("published_date") >= first_date)).alias("asked"))
        .where(F.col("published").isNotNull() & (F.col("age_days") <= F.datediff(last_date, first_date)))
    )
    before = Window.partitionBy("channel_id", "age_days").orderBy("published", "video_id").rowsBetween(-peers, -1)
    ranked = points.withColumn("before", F.sort_array(F.collect_list("views").over(before))).where("asked")
    n = F.size("before")
    middle = F.get("before", F.floor((n - 1) / 2).cast("int")) + F.get("before", F.floor(n / 2).cast("int"))
    return ranked.select(
        "video_id", "channel_id", "age_days", "views", n.alias("peers"),
        (F.size(F.filter("before", lambda v: v > F.col("views"))) + 1).alias("rank"),
        F.when(n > 0, middle / F.lit(2.0)).alias("typical_views"),
    )


def _growth(first: Column, last: Column) -> Column:
    """Growth per day on a log scale between two points; null between a point and itself."""
    days = F.datediff(last["snapshot_date"], first["snapshot_date"])
    return F.when(days > 0, (F.log1p(last["views"]) - F.log1p(first["views"])) / days)


def retitle_effect(landing: DataFrame) -> DataFrame:
    """For each change of a title, how growth changed beyond that of the channel's unchanged videos.

    A video's points between two changes form a period.  Only the first and last
    dates of the periods around a change matter: each channel's distinct pairs of dates
    travel as one array to its unchanged videos, which add up their growth per pair
    before the shuffle.
    """
    points = (
        day_rows(landing, by_video_partitioning=True)
        .select("video_id", "snapshot_date", "channel_id", "title", count_value("viewCount").alias("views"))
        .where(F.col("title").isNotNull() & F.col("views").isNotNull()))
    by_date = Window.partitionBy("video_id").orderBy("snapshot_date")
    changed = F.coalesce(F.col("title") != F.lag("title").over(by_date), F.lit(False))
    points = points.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(by_date))
    edge = F.struct("snapshot_date", "views", "channel_id", "title")
    periods = points.groupBy("video_id", "period").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    by_period = Window.partitionBy("video_id").orderBy("period")
    changes = periods.select(
        "video_id", "period", "first", "last",
        F.lag("first").over(by_period).alias("first_before"), F.lag("last").over(by_period).alias("last_before"),
    ).where("period > 0").select(
        "video_id", F.col("first.snapshot_date").alias("change_date"), F.col("first.channel_id").alias("channel_id"),
        F.col("last_before.title").alias("old_title"), F.col("first.title").alias("new_title"),
        _growth(F.col("first_before"), F.col("last_before")).alias("before_growth"),
        _growth(F.col("first"), F.col("last")).alias("after_growth"),
        F.struct(F.col("first_before.snapshot_date").alias("start"), F.col("last_before.snapshot_date").alias("end")).alias("before"),
        F.struct(F.col("first.snapshot_date").alias("start"), F.col("last.snapshot_date").alias("end")).alias("after"),
    )

    spans = changes.select("channel_id", F.explode(F.array("before", "after")).alias("span")).where("span.start < span.end")
    spans = spans.groupBy("channel_id").agg(F.collect_set("span").alias("spans"))
    unchanged = points.withColumn("changes", F.sum("changed").over(Window.partitionBy("video_id"))).where("changes = 0")
    by_day = F.map_from_entries(F.collect_list(F.struct("snapshot_date", F.log1p("views"))))
    peers = (
        unchanged.groupBy("video_id", "channel_id").agg(by_day.alias("on"))
        .join(spans, "channel_id")
        .select("channel_id", "on", F.explode("spans").alias("span"))
        .select("channel_id", "span", (F.try_element_at("on", F.col("span.end")) - F.try_element_at("on", F.col("span.start"))).alias("gain"))
        .groupBy("channel_id", "span").agg((F.avg("gain") / F.datediff("span.end", "span.start")).alias("growth"))
    )
    for side in ("before", "after"):
        changes = changes.join(
            peers.select("channel_id", F.col("span").alias(side), F.col("growth").alias(f"peer_{side}")), ["channel_id", side], "left")
    effect = (F.col("after_growth") - F.col("before_growth")) - (F.col("peer_after") - F.col("peer_before"))
    return changes.select(
        "video_id", "change_date", "channel_id", "old_title", "new_title",
        "before_growth", "after_growth", "peer_before", "peer_after", effect.alias("effect"))
