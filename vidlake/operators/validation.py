"""Row-level format checks on landing rows, with named rules for quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions import day_start_micros, is_digits, parse_utc_timestamp

_ID_CHARS = "A-Za-z0-9_-"
VIDEO_ID = rf"\A[{_ID_CHARS}]{{11}}\z"
CHANNEL_ID = rf"\AUC[{_ID_CHARS}]{{22}}\z"


def failed_rules():
    """ARRAY of the names of the rules a landing row breaks, in rule order.

    Rules: video_id (11 id characters), channel_id ('UC' and 22 id characters),
    counters (a non-null counter not all ASCII digits), published_at (null or not
    a strict UTC timestamp), duration (null), loaded_at (before 00:00 UTC of the
    snapshot date).
    """
    bad_counter = F.lit(False)
    for c in ("viewCount", "likeCount", "commentCount"):
        bad_counter = bad_counter | (F.col(c).isNotNull() & ~is_digits(c))
    rules = [
        ("video_id", ~F.coalesce(F.col("video_id").rlike(VIDEO_ID), F.lit(False))),
        ("channel_id", ~F.coalesce(F.col("channel_id").rlike(CHANNEL_ID), F.lit(False))),
        ("counters", bad_counter),
        ("published_at", parse_utc_timestamp("publishedAt").isNull()),
        ("duration", F.col("duration").isNull()),
        ("loaded_at", F.unix_micros("loaded_at") < day_start_micros("snapshot_date")),
    ]
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(none) for name, cond in rules])


def landing_rule_checks(landing: DataFrame) -> DataFrame:
    """Add ``failed``: names of broken rules, in rule order, empty when the row is clean."""
    return landing.withColumn("failed", failed_rules())


def clean_landing_rows(landing: DataFrame) -> DataFrame:
    """Landing rows that pass every rule, unchanged."""
    return landing.where(F.size(failed_rules()) == 0)


def malformed_published_at(landing: DataFrame) -> DataFrame:
    """Rows whose publishedAt is null ('null') or not a strict UTC timestamp ('invalid')."""
    reason = (
        F.when(F.col("publishedAt").isNull(), F.lit("null"))
        .when(parse_utc_timestamp("publishedAt").isNull(), F.lit("invalid"))
    )
    # Exploding a one-element array keeps only flagged rows without a filter, which
    # would be pushed below the projection and parse every timestamp twice.
    return landing.select(
        "video_id", "channel_id", "snapshot_date", "loaded_at", "publishedAt",
        F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"),
    )
