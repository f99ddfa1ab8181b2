"""What one day's run changed per channel, compared with the landed history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions import count_value


def last_rows_per_channel(days: DataFrame) -> DataFrame:
    """The day rows of each channel's greatest snapshot date."""
    last = days.groupBy("channel_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    # One small row per channel, so its side is broadcast and the day rows stay where they are.
    return days.join(F.broadcast(last), ["channel_id", "snapshot_date"], "left_semi")


def channel_changes(run_rows: DataFrame, channels: DataFrame, failures: DataFrame,
                    last_rows: DataFrame, known_videos: DataFrame) -> DataFrame:
    """One row per channel of the run (``channels``) or of the landed history.

    ``last_rows`` are the day rows of each channel's latest date before the run, and
    ``known_videos`` all videos landed before it.  ``status`` is ``unresolved`` for a channel
    that the run did not reach, ``failed`` for one whose extraction failed, else
    ``ok``; only then are the counts given.  A video that the run returned several times
    counts once, by its first item.  ``view_gain`` covers the videos with both counters readable.
    """
    item = F.struct("batch_no", "item_no", "title", count_value("viewCount").alias("views"))
    now = run_rows.groupBy("channel_id", "video_id").agg(F.min(item).alias("now"))
    then = last_rows.select("channel_id", "video_id", F.struct("title", count_value("viewCount").alias("views")).alias("then"))
    known = known_videos.select("video_id", F.lit(True).alias("known"))
    both = F.col("now").isNotNull() & F.col("then").isNotNull()
    counts = {
        "videos": F.count("now"),
        "new_videos": F.count_if(F.col("now").isNotNull() & F.col("known").isNull()),
        "gone_videos": F.count_if(F.col("now").isNull()),
        "retitled": F.count_if(both & ~F.col("now.title").eqNullSafe(F.col("then.title"))),
        "view_gain": F.sum(F.col("now.views") - F.col("then.views")),
    }
    changes = now.join(then, ["channel_id", "video_id"], "full_outer").join(known, "video_id", "left").groupBy("channel_id").agg(
        *[count.alias(name) for name, count in counts.items()])

    reached = channels.select("channel_id", F.lit(True).alias("reached"))
    failed = failures.where("channel_id is not null").select("channel_id", F.lit(True).alias("failed")).distinct()
    dates = last_rows.groupBy("channel_id").agg(F.max("snapshot_date").alias("prev_date"))
    status = F.when(F.col("reached").isNull(), "unresolved").when(F.col("failed"), "failed").otherwise("ok")
    return (
        reached.join(dates, "channel_id", "full_outer").join(failed, "channel_id", "left").join(changes, "channel_id", "left")
        .withColumn("status", status)
        .select("channel_id", "status", "prev_date",
                *[F.when(F.col("status") == "ok", F.coalesce(name, F.lit(0))).alias(name) for name in counts])
    )
