"""Archived API responses: pick the one answering each request and decode it strictly.

An archive table holds one row per stored HTTP response, with retries and
repeats.  A request is answered by its latest status-200 row (greatest
``fetched_at``, then greatest ``response_id``); other statuses are ignored.
Bodies are decoded once to VARIANT so that malformed JSON and absent
required keys are detected instead of decoding silently to nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions import has_path, items_of, json_object, text_at

# Request key columns of each archive table.
REQUEST_KEYS = {
    "channels": ["request_handle"],
    "pages": ["playlist_id", "page_token"],
    "videos": ["request_ids"],
}

# Keys every video item must carry; JSON null counts as present.
VIDEO_REQUIRED = ["$.id", "$.snippet.title", "$.snippet.publishedAt", "$.contentDetails.duration", "$.statistics"]
PAGE_REQUIRED = ["$.contentDetails.videoId"]


def latest_ok(archive: DataFrame, keys: list[str]) -> DataFrame:
    """Per request key: its latest status-200 row, all columns kept.

    ``row_number() = 1`` lets Spark cut each partition to one row per key before
    the shuffle.  Request keys are near-unique, so the shuffle has no hot key.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return (
        archive.where(F.col("status") == 200)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def request_key(source: str) -> Column:
    """The request of a row as text: handle, 'playlist token' (null as ''), or the id list."""
    if source == "pages":
        return F.concat_ws(" ", F.col("playlist_id"), F.coalesce(F.col("page_token"), F.lit("")))
    return F.col(REQUEST_KEYS[source][0])


def latest_responses(archive: DataFrame, source: str) -> DataFrame:
    """Per request: attempts, and the id and time of the row that answers it."""
    keys = REQUEST_KEYS[source]
    ok = F.when(F.col("status") == 200, F.struct("fetched_at", "response_id"))
    per_request = archive.groupBy(*keys).agg(F.count("*").alias("attempts"), F.max(ok).alias("_ok"))
    return per_request.select(
        F.lit(source).alias("source"),
        request_key(source).alias("request_key"),
        "attempts",
        F.col("_ok.response_id").alias("response_id"),
        F.col("_ok.fetched_at").alias("fetched_at"),
        F.col("_ok").isNotNull().alias("ok"),
    )


def _all_have(items: Column, paths: list[str]) -> Column:
    def check(x):
        cond = F.lit(True)
        for p in paths:
            cond = cond & has_path(x, p)
        return cond

    return F.coalesce(F.forall(items, check), F.lit(True))


def with_decoded(df: DataFrame) -> DataFrame:
    """Add ``_v`` (body as VARIANT, null unless a JSON object) and ``_items``."""
    return df.withColumn("_v", json_object("body")).withColumn("_items", items_of(F.col("_v")))


def validate_responses(archive: DataFrame, source: str) -> DataFrame:
    """A verdict per archive row: JSON validity, required fields and item count."""
    d = with_decoded(archive)
    json_ok = F.col("_v").isNotNull()
    items = F.col("_items")
    if source == "channels":
        first = F.get(items, 0)
        fields = (F.size(items) > 0) & has_path(first, "$.contentDetails.relatedPlaylists.uploads")
    elif source == "pages":
        fields = _all_have(items, PAGE_REQUIRED)
    else:
        fields = _all_have(items, VIDEO_REQUIRED)
    fields = F.coalesce(fields, F.lit(False))
    return d.select(
        F.lit(source).alias("source"), "response_id", "status",
        json_ok.alias("json_ok"),
        F.when((F.col("status") == 200) & json_ok, fields).alias("fields_ok"),
        F.when(json_ok, F.coalesce(F.array_size(items), F.lit(0))).cast("int").alias("n_items"),
    )


def uploads_playlists(channel_responses: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per requested handle: channel id and uploads playlist of items[0], or an error.

    ``requests`` (column ``request_handle``) defaults to every handle in the archive.
    Errors, first that applies: no_response, malformed, no_items, missing_field.
    """
    if requests is None:
        requests = channel_responses.select("request_handle").distinct()
    chosen = with_decoded(latest_ok(channel_responses, ["request_handle"]))
    first = F.get(F.col("_items"), 0)
    decoded = chosen.select(
        "request_handle", "fetched_at", "response_id",
        F.col("_v").isNotNull().alias("_json"),
        F.coalesce(F.array_size("_items"), F.lit(0)).alias("_n"),
        text_at(first, "$.id").alias("_cid"),
        text_at(first, "$.contentDetails.relatedPlaylists.uploads").alias("_pid"),
    )
    error = (
        F.when(F.col("response_id").isNull(), F.lit("no_response"))
        .when(~F.col("_json"), F.lit("malformed"))
        .when(F.col("_n") == 0, F.lit("no_items"))
        .when(F.col("_cid").isNull() | F.col("_pid").isNull(), F.lit("missing_field"))
    )
    joined = requests.join(decoded, "request_handle", "left").withColumn("error", error)
    ok = F.col("error").isNull()
    return joined.select(
        "request_handle",
        F.when(ok, F.col("_cid")).alias("channel_id"),
        F.when(ok, F.col("_pid")).alias("playlist_id"),
        "error",
        F.col("fetched_at").alias("lookup_fetched_at"),
        F.col("response_id").alias("lookup_response_id"),
    )


def channel_playlists(resolved: DataFrame) -> DataFrame:
    """One row per resolved channel: its playlist from the latest resolving lookup, and handles."""
    ok = resolved.where(F.col("error").isNull())
    return ok.groupBy("channel_id").agg(
        F.max(F.struct("lookup_fetched_at", "lookup_response_id", "playlist_id")).alias("_l"),
        F.array_sort(F.collect_set("request_handle")).alias("handles"),
    ).select("channel_id", F.col("_l.playlist_id").alias("playlist_id"), "handles")


def decode_pages(playlist_pages: DataFrame) -> DataFrame:
    """The page answering each ``(playlist_id, page_token)`` request, decoded.

    Columns: playlist_id, page_token, response_id, malformed, missing_video_id,
    next_token (null on the last page), video_ids (item order, empty when no items),
    and page_no where the pages have it.
    """
    chosen = with_decoded(latest_ok(playlist_pages, ["playlist_id", "page_token"]))
    items = F.coalesce(F.col("_items"), F.array().cast("array<variant>"))
    return chosen.select(
        "playlist_id", "page_token", "response_id",
        F.col("_v").isNull().alias("malformed"),
        (~_all_have(items, PAGE_REQUIRED)).alias("missing_video_id"),
        text_at(F.col("_v"), "$.nextPageToken").alias("next_token"),
        F.transform(items, lambda x: text_at(x, "$.contentDetails.videoId")).alias("video_ids"),
        *(["page_no"] if "page_no" in playlist_pages.columns else []),
    )


def decode_video_responses(video_batches: DataFrame) -> DataFrame:
    """The response answering each ``request_ids``, with a usability verdict.

    Columns: request_ids, response_id, fetched_at, reason (null when usable,
    'malformed' or 'missing_field'), items (ARRAY<VARIANT>, empty when absent).
    """
    chosen = with_decoded(latest_ok(video_batches, ["request_ids"]))
    items = F.coalesce(F.col("_items"), F.array().cast("array<variant>"))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("malformed"))
        .when(~_all_have(items, VIDEO_REQUIRED), F.lit("missing_field"))
    )
    return chosen.select("request_ids", "response_id", "fetched_at", reason.alias("reason"), items.alias("items"))


LANDING_ITEM_FIELDS = {
    "video_id": "$.id",
    "title": "$.snippet.title",
    "publishedAt": "$.snippet.publishedAt",
    "duration": "$.contentDetails.duration",
    "viewCount": "$.statistics.viewCount",
    "likeCount": "$.statistics.likeCount",
    "commentCount": "$.statistics.commentCount",
}


def explode_items(responses: DataFrame, keep: list[str], usable_only: bool = False) -> DataFrame:
    """One row per item with 0-based ``item_no`` and the item as ``item`` (VARIANT).

    With ``usable_only`` the items of responses with a ``reason`` are dropped by
    the explode itself rather than by a filter: a filter on ``reason`` would be
    pushed below the decoding projection with the JSON parse inlined into it,
    parsing every body several times.
    """
    items = F.when(F.col("reason").isNull(), F.col("items")) if usable_only else F.col("items")
    return responses.select(*keep, F.posexplode(items).alias("item_no", "item")).withColumn(
        "item_no", F.col("item_no").cast("int"))


def landing_fields(item: Column) -> list[Column]:
    return [text_at(item, path).alias(name) for name, path in LANDING_ITEM_FIELDS.items()]


def require_usable(decoded: DataFrame) -> DataFrame:
    """Fail the job on the first response with a ``reason`` (malformed or missing field).

    The check is a filter, so it runs even when no column of it is selected
    (a check in a projected column would be pruned by ``count()``).  The error
    names the response id, never the request text.
    """
    message = F.concat(F.lit("unusable response "), F.col("response_id").cast("string"),
                       F.lit(": "), F.col("reason"))
    return decoded.where(F.assert_true(F.col("reason").isNull(), message).isNull())


def flatten_video_batches(video_batches: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Landing columns per returned item of usable responses, and the quarantined responses.

    With ``strict`` an unusable response fails the job instead of being quarantined.
    """
    decoded = decode_video_responses(video_batches)
    if strict:
        decoded = require_usable(decoded)
    rows = explode_items(decoded, ["request_ids"], usable_only=True).select(
        "request_ids", "item_no", *landing_fields(F.col("item")))
    quarantine = decoded.where(F.col("reason").isNotNull()).select("request_ids", "response_id", "reason")
    return rows, quarantine


def unique_video_items(video_batches: DataFrame, columns: list[Column] | None = None) -> DataFrame:
    """One item per video_id over all usable responses.

    The item comes from the response with the greatest fetched_at, then
    response_id (then the first item of that response).  ``columns``, built
    on ``F.col("item")``, are extracted before the shuffle and replace the
    item, so only the needed fields travel (not descriptions and thumbnails).
    """
    decoded = decode_video_responses(video_batches)
    items = explode_items(decoded, ["response_id", "fetched_at"], usable_only=True).withColumn(
        "video_id", text_at(F.col("item"), "$.id"))
    if columns is not None:
        items = items.select("video_id", "response_id", "fetched_at", "item_no", *columns)
    w = Window.partitionBy("video_id").orderBy(
        F.desc("fetched_at"), F.desc("response_id"), F.asc("item_no"))
    return items.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unavailable_videos(video_batches: DataFrame) -> DataFrame:
    """Ids that were asked for and that no answer returned: ``video_id``, once each.

    An answer counts if its body is a JSON object with an array of items, also an
    empty one; a request without such an answer proves nothing about its ids.
    """
    answers = with_decoded(latest_ok(video_batches, ["request_ids"])).select(
        "request_ids", F.transform("_items", lambda x: text_at(x, "$.id")).alias("returned"))
    # Both sides are exploded from the decoded answers in one pass.
    ids = answers.select(F.explode(F.when(F.col("returned").isNotNull(), F.concat(
        F.transform(F.split("request_ids", ","), lambda x: F.struct(x.alias("video_id"), F.lit(False).alias("returned"))),
        F.transform("returned", lambda x: F.struct(x.alias("video_id"), F.lit(True).alias("returned"))),
    ))).alias("id")).select("id.*")
    return ids.groupBy("video_id").agg(F.max("returned").alias("returned")).where("not returned").select("video_id")
