"""Audits of the response archive: outcomes per hour, verdicts per row, chosen responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions import json_object
from vidlake.operators.responses import REQUEST_KEYS, latest_responses, validate_responses

_MICROS_PER_HOUR = 3_600_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fetch_error_summary(archives: dict[str, DataFrame]) -> DataFrame:
    """Per source, UTC hour and HTTP status: rows, distinct requests, malformed bodies."""
    frames = []
    for source, df in archives.items():
        keys = REQUEST_KEYS[source]
        frames.append(df.select(
            F.lit(source).alias("source"),
            F.timestamp_micros(
                F.unix_micros("fetched_at") - F.pmod(F.unix_micros("fetched_at"), F.lit(_MICROS_PER_HOUR))
            ).alias("hour"),
            "status",
            F.struct(*[F.col(k).cast("string").alias(f"k{i}") for i, k in enumerate(keys)],
                     *[F.lit(None).cast("string").alias(f"k{i}") for i in range(len(keys), 2)]).alias("request"),
            json_object("body").isNull().alias("malformed"),
        ))
    return _union(frames).groupBy("source", "hour", "status").agg(
        F.count("*").alias("responses"),
        F.count_distinct("request").alias("requests"),
        F.count_if("malformed").alias("malformed"),
    )


def response_validation(archives: dict[str, DataFrame]) -> DataFrame:
    """A verdict for every archive row: json_ok, fields_ok, n_items."""
    return _union([validate_responses(df, source) for source, df in archives.items()]).select(
        F.when(F.col("source") == "channels", F.lit("channel_responses"))
        .when(F.col("source") == "pages", F.lit("playlist_pages"))
        .otherwise(F.lit("video_batches")).alias("source"),
        "response_id", "status", "json_ok", "fields_ok", "n_items",
    )


def chosen_responses(archives: dict[str, DataFrame]) -> DataFrame:
    """Per request of every source: attempts and the response that answers it."""
    return _union([latest_responses(df, source) for source, df in archives.items()])
