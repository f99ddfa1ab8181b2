"""Dimensions and counts built from archived video items and channel lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions import canonical_handle, count_value, text_at
from vidlake.operators.responses import (
    channel_playlists,
    unique_video_items,
    uploads_playlists,
)
from vidlake.operators.snapshots import day_rows, with_counts


def decode_video_items(video_batches: DataFrame) -> DataFrame:
    """One row per archived video with typed columns beyond the landing fields."""
    it = F.col("item")
    fields = {
        "channel_id": text_at(it, "$.snippet.channelId"),
        "category_id": text_at(it, "$.snippet.categoryId"),
        "tags": F.try_variant_get(it, "$.snippet.tags", "array<string>"),
        "live": text_at(it, "$.snippet.liveBroadcastContent"),
        "audio_language": text_at(it, "$.snippet.defaultAudioLanguage"),
        "definition": text_at(it, "$.contentDetails.definition"),
        "caption": text_at(it, "$.contentDetails.caption"),
        "licensed": F.try_variant_get(it, "$.contentDetails.licensedContent", "boolean"),
        "thumbnail_url": text_at(it, "$.snippet.thumbnails.high.url"),
        "description_chars": F.length(text_at(it, "$.snippet.description")),
        "favorite_count": count_value(text_at(it, "$.statistics.favoriteCount")),
    }
    items = unique_video_items(video_batches, [expr.alias(name) for name, expr in fields.items()])
    return items.select("video_id", *fields)


def category_view_totals(video_batches: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category id: distinct archived videos, their views, and the category title.

    The category list has a fixed, small size, so it is broadcast.
    """
    items = unique_video_items(video_batches, [
        text_at(F.col("item"), "$.snippet.categoryId").alias("category_id"),
        count_value(text_at(F.col("item"), "$.statistics.viewCount")).alias("views"),
    ])
    totals = items.groupBy("category_id").agg(
        F.count_distinct("video_id").alias("videos"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
    )
    names = F.broadcast(categories.select("category_id", "title"))
    return totals.join(names, "category_id", "left").select("category_id", "title", "videos", "views")


def tag_frequency(video_batches: DataFrame) -> DataFrame:
    """Per normalized tag (trimmed, lower case): distinct videos and channels carrying it."""
    items = unique_video_items(video_batches, [
        text_at(F.col("item"), "$.snippet.channelId").alias("channel_id"),
        F.try_variant_get(F.col("item"), "$.snippet.tags", "array<string>").alias("tags"),
    ])
    norm = F.array_distinct(F.filter(
        F.transform("tags", lambda t: F.lower(F.regexp_replace(t, r"(?U)\A\s+|\s+\z", ""))),
        lambda t: t.isNotNull() & (t != ""),
    ))
    tagged = items.select("video_id", "channel_id", F.explode(norm).alias("tag"))
    return tagged.groupBy("tag").agg(
        F.count_distinct("video_id").alias("videos"), F.count_distinct("channel_id").alias("channels"))


def normalize_handles(channel_handles: DataFrame, channel_responses: DataFrame) -> DataFrame:
    """Listed handles grouped by canonical form, with the channels the group resolves to."""
    resolved = uploads_playlists(channel_responses).select(
        F.col("request_handle").alias("handle"), "channel_id")
    listed = channel_handles.withColumn("canonical", canonical_handle("handle"))
    per_text = listed.groupBy("canonical", "handle").agg(
        F.count("*").alias("rows"), F.min("added_at").alias("first_added"))
    with_ids = per_text.join(resolved, "handle", "left")
    return with_ids.groupBy("canonical").agg(
        F.count_distinct("handle").cast("int").alias("variants"),
        F.sum("rows").alias("rows"),
        F.min("first_added").alias("first_added"),
        F.array_sort(F.collect_set("channel_id")).alias("channel_ids"),
    ).withColumn("resolved", F.size("channel_ids") > 0)


def channel_directory(channel_responses: DataFrame, video_batches: DataFrame, landing: DataFrame) -> DataFrame:
    """Channel dimension: id, uploads playlist, handles, title, archived and landed videos."""
    channels = channel_playlists(uploads_playlists(channel_responses))
    items = unique_video_items(video_batches, [
        text_at(F.col("item"), "$.snippet.channelId").alias("channel_id"),
        text_at(F.col("item"), "$.snippet.channelTitle").alias("channel_title"),
    ])
    titled = items.groupBy("channel_id").agg(
        F.max(F.struct("fetched_at", "response_id", (-F.col("item_no")).alias("neg_item"), "channel_title"))
        .alias("_t"),
        F.count_distinct("video_id").alias("archived_videos"),
    )
    landed = landing.groupBy("channel_id").agg(F.count_distinct("video_id").alias("landed_videos"))
    return (
        channels.join(titled, "channel_id", "left")
        .join(landed, "channel_id", "left")
        .select(
            "channel_id", "playlist_id", "handles",
            F.col("_t.channel_title").alias("channel_title"),
            F.coalesce("archived_videos", F.lit(0)).alias("archived_videos"),
            F.coalesce("landed_videos", F.lit(0)).alias("landed_videos"),
        )
    )


def category_daily_views(landing: DataFrame, video_batches: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and snapshot date: landed videos (day rows) and their total views.

    A video's category is ``snippet.categoryId`` of its archived item; videos
    the archive never returned fall under a null category.  The join is on
    ``video_id`` (no hot key); the fixed-size category list is broadcast.
    """
    days = with_counts(day_rows(landing)).select("video_id", "snapshot_date", "views")
    category_of = unique_video_items(
        video_batches, [text_at(F.col("item"), "$.snippet.categoryId").alias("category_id")]
    ).select("video_id", "category_id")
    totals = days.join(category_of, "video_id", "left").groupBy("category_id", "snapshot_date").agg(
        F.count("*").alias("videos"), F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
    names = F.broadcast(categories.select("category_id", "title"))
    return totals.join(names, "category_id", "left").select(
        "category_id", "title", "snapshot_date", "videos", "views")
