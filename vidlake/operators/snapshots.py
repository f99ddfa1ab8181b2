"""One row per video and snapshot date, and the histories built on it.

Landing may hold a video twice on a date: repeated rows, and a day's run
landed again hours later with other counters.  The *day row* of a
``(video_id, snapshot_date)`` is its row with the greatest ``loaded_at``;
remaining ties go to the row greatest in its other values compared left to
right in table order (code-point order, nulls lowest).  It is picked with
``row_number() = 1`` over that order, which Spark limits map-side, so
repeated rows collapse before the shuffle.

Per-video steps that follow a day-row reduction ask for ``by_video=True``:
the landing rows are hash-partitioned on ``video_id`` once, and both the
reduction and any per-video window reuse that partitioning with no second
exchange.  ``video_id`` groups are small (one row per date), so this
partitioning has no hot key even when one channel holds a large share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions import count_value
from vidlake.schemas import LANDING_COLUMNS
from vidlake.sinks.workspace import cut_lineage

# Columns after loaded_at that break remaining ties, in table order.
TIE_COLUMNS = ["title", "publishedAt", "duration", "viewCount", "likeCount", "commentCount", "channel_id"]
COUNTERS = {"views": "viewCount", "likes": "likeCount", "comments": "commentCount"}


def _first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``.

    ``row_number() = 1`` lets Spark cut every partition to one row per group
    before the shuffle (a partial window-group limit), so repeated rows and
    superseded loads collapse map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        *LANDING_COLUMNS, *[key for key in keys if key not in LANDING_COLUMNS])


def _ties_desc() -> list[Column]:
    # Greatest values first, nulls lowest (so last), compared left to right.
    return [F.col(c).desc_nulls_last() for c in TIE_COLUMNS]


def by_video(landing: DataFrame) -> DataFrame:
    """Hash-partition landing rows on ``video_id`` for per-video work."""
    return landing.repartition("video_id")


def day_rows(landing: DataFrame, by_video_partitioning: bool = False, per_channel: bool = False) -> DataFrame:
    """Reduce landing to its day rows: one per ``(video_id, snapshot_date)``, ten columns.

    With ``per_channel`` a video landed under several channels has one row for each.
    """
    src = by_video(landing) if by_video_partitioning else landing
    keys = ["video_id", "snapshot_date", *(["channel_id"] if per_channel else [])]
    return _first_by(src, keys, [F.col("loaded_at").desc(), *_ties_desc()])


def latest_rows(landing: DataFrame) -> DataFrame:
    """Each video's day row on its greatest snapshot date: one row per ``video_id``."""
    order = [F.col("snapshot_date").desc(), F.col("loaded_at").desc(), *_ties_desc()]
    return _first_by(landing, ["video_id"], order)


def first_rows(landing: DataFrame, *per: str) -> DataFrame:
    """Each video's row with the smallest ``loaded_at``; ties to the greatest values.

    With further columns to group by, a video has one such row for each of their values.

    Remaining ties compare the values left to right in table order, which puts
    ``snapshot_date`` after ``channel_id``.
    """
    order = [F.col("loaded_at").asc(), *_ties_desc(), F.col("snapshot_date").desc()]
    return _first_by(landing, ["video_id", *per], order)


def milestone_rows(landing: DataFrame) -> DataFrame:
    """Each row once for every ``milestone`` that its views reach: 0, 1,000, 10,000 and so on.

    Rows whose views are hidden or unreadable reach none.
    """
    powers = F.array(*[F.lit(0 if k == 2 else 10**k).cast("bigint") for k in range(2, 19)])
    reached = F.filter(powers, lambda power: power <= count_value("viewCount"))
    return landing.withColumn("milestone", F.explode(reached))


def view_milestones(passing: DataFrame) -> DataFrame:
    """Report when videos passed each power of ten from 1,000 views on.

    ``passing`` holds the first row of every video and milestone.  The row of milestone 0 is
    the video's first landing, by which time it may have passed others long before.
    """
    first_landing = F.min("loaded_at").over(Window.partitionBy("video_id"))
    return passing.withColumn("at_first_landing", F.col("loaded_at") == first_landing).where("milestone > 0").select(
        "video_id", "milestone", "channel_id", "title", "snapshot_date", "loaded_at",
        count_value("viewCount").alias("views"), "at_first_landing")


def fill_snapshot_gaps(landing: DataFrame) -> DataFrame:
    """Each video's counters on every snapshot date of the table from its first to its last.

    A day row also stands for the dates up to the video's next one.  A counter missing on a
    date is read off the straight line between the video's known values around it, and
    is null before the first or after the last of them.
    """
    # One array with the distinct dates of the table: calendar days, however many rows there are.
    dates = landing.select(F.array_sort(F.collect_set("snapshot_date"))).scalar()
    days = with_counts(day_rows(landing, by_video_partitioning=True))
    by_date = Window.partitionBy("video_id").orderBy("snapshot_date")
    so_far, later = (by_date.rowsBetween(*span) for span in ((Window.unboundedPreceding, 0), (1, Window.unboundedFollowing)))
    known = {name: F.when(F.col(name).isNotNull(), F.struct("snapshot_date", F.col(name).cast("double").alias("value")))
             for name in COUNTERS}
    gaps = days.select(
        "video_id", "channel_id", F.col("snapshot_date").alias("day"),
        F.lead("snapshot_date").over(by_date).alias("next_day"),
        *[F.last(point, ignorenulls=True).over(so_far).alias(f"{name}_before") for name, point in known.items()],
        *[F.first(point, ignorenulls=True).over(later).alias(f"{name}_after") for name, point in known.items()],
    ).withColumn("dates", dates)
    covered = F.filter("dates", lambda d: (d == F.col("day")) | ((d > F.col("day")) & (d < F.col("next_day"))))

    def on_line(name: str) -> Column:
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        passed = F.datediff("snapshot_date", before["snapshot_date"])
        rise = (after["value"] - before["value"]) / F.datediff(after["snapshot_date"], before["snapshot_date"])
        return F.when(passed == 0, before["value"]).otherwise(before["value"] + rise * passed)

    return gaps.withColumn("snapshot_date", F.explode(covered)).select(
        "video_id", "snapshot_date", "channel_id", (F.col("snapshot_date") == F.col("day")).alias("observed"),
        *[on_line(name).alias(name) for name in COUNTERS])


def with_counts(df: DataFrame) -> DataFrame:
    """Add ``views, likes, comments`` read as BIGINT (null when hidden or unreadable)."""
    return df.withColumns({name: count_value(src) for name, src in COUNTERS.items()})


def daily_deltas(landing: DataFrame) -> DataFrame:
    """Per video and date: counters and their change since the video's previous date."""
    days = with_counts(day_rows(landing, by_video_partitioning=True))
    w = Window.partitionBy("video_id").orderBy("snapshot_date")
    prev = {name: F.lag(name).over(w) for name in COUNTERS}
    prev_date = F.lag("snapshot_date").over(w)
    return days.select(
        "video_id", "snapshot_date", "channel_id",
        prev_date.alias("prev_date"),
        F.datediff("snapshot_date", prev_date).alias("days_between"),
        "views", "likes", "comments",
        (F.col("views") - prev["views"]).alias("view_delta"),
        (F.col("likes") - prev["likes"]).alias("like_delta"),
        (F.col("comments") - prev["comments"]).alias("comment_delta"),
    )


def counter_regressions(landing: DataFrame) -> DataFrame:
    """Snapshots where a counter fell below the video's previous snapshot value."""
    days = with_counts(day_rows(landing, by_video_partitioning=True))
    w = Window.partitionBy("video_id").orderBy("snapshot_date")
    lagged = days.select(
        "video_id", "snapshot_date", "channel_id",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        *[F.col(name) for name in COUNTERS],
        *[F.lag(name).over(w).alias(f"prev_{name}") for name in COUNTERS],
    )
    stacked = lagged.select(
        "video_id", "snapshot_date", "channel_id", "prev_date",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("counter"), F.col(f"prev_{name}").alias("prev_value"),
                     F.col(name).alias("value"))
            for name in COUNTERS
        ])).alias("c"),
    )
    return stacked.where(F.col("c.value") < F.col("c.prev_value")).select(
        "video_id", "snapshot_date", F.col("c.counter").alias("counter"), "channel_id", "prev_date",
        F.col("c.prev_value").alias("prev_value"), F.col("c.value").alias("value"),
        (F.col("c.prev_value") - F.col("c.value")).alias("drop"),
    )


def new_videos_per_day(landing: DataFrame) -> DataFrame:
    """Per channel and date: distinct videos landed, and those seen for the first time."""
    seen = by_video(landing).select("video_id", "channel_id", "snapshot_date").distinct()
    first = F.min("snapshot_date").over(Window.partitionBy("video_id"))
    return (
        seen.withColumn("first_date", first)
        .groupBy("channel_id", "snapshot_date")
        .agg(
            F.count("*").alias("total_videos"),
            F.count_if(F.col("snapshot_date") == F.col("first_date")).alias("new_videos"),
        )
    )


def channel_dates(landing: DataFrame) -> DataFrame:
    """Per channel: its snapshot dates (ascending), first and last date."""
    return (
        landing.groupBy("channel_id", "snapshot_date").agg(
            F.count("*").alias("rows"), F.count_distinct("video_id").alias("videos")
        )
    )


def vanished_videos(landing: DataFrame) -> DataFrame:
    """Videos whose channel was snapshotted again after the video's last date.

    The channel side is one row per channel holding its sorted date list, so the
    join is an equi-join on ``channel_id`` with no row explosion; a hot channel
    is split by adaptive skew-join handling.
    """
    latest = with_counts(latest_rows(landing)).select(
        "video_id", "channel_id", F.col("snapshot_date").alias("last_date"), F.col("views").alias("last_views")
    )
    dates = (
        landing.select("channel_id", "snapshot_date").distinct()
        .groupBy("channel_id").agg(F.array_sort(F.collect_list("snapshot_date")).alias("dates"))
    )
    later = F.filter("dates", lambda d: d > F.col("last_date"))
    return (
        latest.join(dates, "channel_id")
        .withColumn("later", later)
        .where(F.size("later") > 0)
        .select(
            "video_id", "channel_id", "last_date",
            F.array_min("later").alias("next_channel_date"),
            F.size("later").alias("later_snapshots"),
            "last_views",
        )
    )


def snapshot_completeness(landing: DataFrame) -> DataFrame:
    """Per snapshot date and channel (from its first date on): present, rows, videos.

    Each channel expands only the calendar days from its first date to the last
    date of the table, then an equi-join on the date keeps the dates that exist.
    """
    last = landing.select(F.max("snapshot_date")).scalar()
    per_day = channel_dates(landing)
    firsts = per_day.groupBy("channel_id").agg(F.min("snapshot_date").alias("first_date"))
    calendar = firsts.select(
        "channel_id", F.explode(F.sequence("first_date", last)).alias("snapshot_date")
    )
    existing = landing.select("snapshot_date").distinct()  # one small row per date, so it is broadcast
    grid = calendar.join(F.broadcast(existing), "snapshot_date")
    return (
        grid.join(per_day, ["channel_id", "snapshot_date"], "left")
        .select(
            "snapshot_date", "channel_id",
            F.col("rows").isNotNull().alias("present"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("videos", F.lit(0)).alias("videos"),
        )
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def snapshot_diff(landing: DataFrame, d1=None, d2=None) -> DataFrame:
    """Videos added, removed or changed (title or duration) between two dates.

    By default ``d2`` is the latest snapshot date and ``d1`` the one before it.
    """
    if d2 is None:
        d2 = landing.select(F.max("snapshot_date")).scalar()
    if d1 is None:
        d1 = landing.where(F.col("snapshot_date") < d2).select(F.max("snapshot_date")).scalar()
    d1c, d2c = F.lit(d1) if not isinstance(d1, Column) else d1, F.lit(d2) if not isinstance(d2, Column) else d2
    two = landing.where((F.col("snapshot_date") == d1c) | (F.col("snapshot_date") == d2c))
    days = day_rows(two, by_video_partitioning=True)
    side = F.struct("title", "duration", "channel_id")
    per_video = days.groupBy("video_id").agg(
        F.max(F.when(F.col("snapshot_date") == d1c, side)).alias("old"),
        F.max(F.when(F.col("snapshot_date") == d2c, side)).alias("new"),
    )
    status = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~(_same(F.col("old.title"), F.col("new.title")) & _same(F.col("old.duration"), F.col("new.duration"))),
              F.lit("changed"))
    )
    return per_video.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "video_id", "status",
        F.coalesce(F.col("new.channel_id"), F.col("old.channel_id")).alias("channel_id"),
        F.col("old.title").alias("old_title"), F.col("new.title").alias("new_title"),
        F.col("old.duration").alias("old_duration"), F.col("new.duration").alias("new_duration"),
    )


def _versions(rows: DataFrame) -> DataFrame:
    """Group date-ordered ``(video_id, snapshot_date, title, duration, weight)`` rows into versions."""
    w = Window.partitionBy("video_id").orderBy("snapshot_date")
    changed = ~(
        _same(F.col("title"), F.lag("title").over(w))
        & _same(F.col("duration"), F.lag("duration").over(w))
    ) | F.lag("snapshot_date").over(w).isNull()
    numbered = rows.withColumn("_start", changed.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = numbered.groupBy("video_id", "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.min_by("title", "snapshot_date").alias("title"),
        F.min_by("duration", "snapshot_date").alias("duration"),
        F.sum("weight").cast("int").alias("days_seen"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("video_id").orderBy("valid_from"))
    return versions.select(
        "video_id", "valid_from", "title", "duration",
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"), "days_seen",
    )


def scd2_history(landing: DataFrame, reduced: bool = False) -> DataFrame:
    """Type-2 history of each video's (title, duration) across its day rows; with ``reduced`` these are given."""
    days = landing if reduced else day_rows(landing, by_video_partitioning=True)
    return _versions(days.select("video_id", "snapshot_date", "title", "duration", F.lit(1).alias("weight")))


def merge_scd2(history: DataFrame, new_landing: DataFrame, reduced: bool = False, stored: bool = False) -> DataFrame:
    """Merge landing rows of dates later than the history into it.

    Each video's current version is replayed as one weighted row ahead of the new
    day rows, so an unchanged value extends it and a change closes it.  Closed
    versions are carried over untouched.  With ``reduced`` the new rows are already day
    rows, with ``stored`` the history is read from files and not copied first.
    """
    # The history is read by two branches that are joined and unioned again;
    # a materialized input keeps the optimizer from mixing up their columns
    # when the history is itself a computed (windowed) DataFrame.
    history = history if stored else cut_lineage(history)
    new_days = (new_landing if reduced else day_rows(new_landing, by_video_partitioning=True)).select(
        "video_id", "snapshot_date", "title", "duration", F.lit(1).alias("weight"))
    touched = new_days.select("video_id").distinct()
    current = history.where("is_current").join(touched, "video_id", "left_semi")
    replay = current.select(
        "video_id", F.col("valid_from").alias("snapshot_date"), "title", "duration",
        F.col("days_seen").alias("weight"))
    rebuilt = _versions(replay.unionByName(new_days))
    kept = history.join(
        current.select("video_id", "valid_from"), ["video_id", "valid_from"], "left_anti"
    )
    # A video's closed versions end where its first rebuilt version starts.
    return kept.unionByName(rebuilt)


def _state_from_days(days: DataFrame) -> DataFrame:
    best = F.max(F.struct("snapshot_date", "loaded_at", *TIE_COLUMNS)).alias("_b")
    agg = days.groupBy("video_id").agg(
        best, F.min("snapshot_date").alias("first_seen"), F.count("*").cast("int").alias("snapshots")
    )
    return agg.select(
        "video_id", *[F.col(f"_b.{c}").alias(c) for c in TIE_COLUMNS],
        F.col("_b.loaded_at").alias("loaded_at"),
        F.col("_b.snapshot_date").alias("last_date"), "first_seen", "snapshots",
    )


def upsert_latest_state(landing: DataFrame, reduced: bool = False) -> DataFrame:
    """Current state: per video its latest day row, first and last date, dates seen; with ``reduced`` day rows are given."""
    return _state_from_days(landing if reduced else day_rows(landing, by_video_partitioning=True))


STATE_COLUMNS = TIE_COLUMNS + ["loaded_at", "last_date"]
STATE_DDL = (
    "video_id STRING, title STRING, publishedAt STRING, duration STRING, viewCount STRING, "
    "likeCount STRING, commentCount STRING, channel_id STRING, loaded_at TIMESTAMP, last_date DATE, "
    "first_seen DATE, snapshots INT"
)


def merge_latest_state(current: DataFrame | None, landing_batch: DataFrame, reduced: bool = False) -> DataFrame:
    """Merge landing rows of one or more dates into a current-state table by ``video_id``.

    Only batch dates later than a video's stored ``last_date`` are applied; dates
    at or before it were merged already, so re-applying a date changes nothing.
    A video present in the batch takes its latest new day row, nulls included.

    The stored state is read once (one full outer join with each video's batch
    day rows, gathered into an array of at most one entry per batch date), so
    chained merges grow the plan linearly.  With ``reduced`` the batch is
    already day rows (one per video and date).
    """
    spark = landing_batch.sparkSession
    if current is None:
        current = spark.createDataFrame([], STATE_DDL)
    days = landing_batch if reduced else day_rows(landing_batch, by_video_partitioning=True)
    batch = days.groupBy("video_id").agg(
        F.collect_list(F.struct("snapshot_date", "loaded_at", *TIE_COLUMNS)).alias("_days"))
    stored = current.select(
        "video_id", F.struct(*STATE_COLUMNS, "first_seen", "snapshots").alias("_st"))
    joined = stored.join(batch, "video_id", "full_outer")
    fresh = F.filter("_days", lambda d: F.col("_st").isNull() | (d["snapshot_date"] > F.col("_st.last_date")))
    joined = joined.withColumn("_fresh", fresh).withColumn("_n", F.coalesce(F.array_size("_fresh"), F.lit(0)))
    best = F.array_max("_fresh")
    take_new = F.col("_n") > 0
    new_values = {c: best[c] for c in TIE_COLUMNS + ["loaded_at"]}
    new_values["last_date"] = best["snapshot_date"]
    return joined.select(
        "video_id",
        *[F.when(take_new, new_values[c]).otherwise(F.col(f"_st.{c}")).alias(c) for c in STATE_COLUMNS],
        F.least(F.col("_st.first_seen"), F.array_min(F.transform("_fresh", lambda d: d["snapshot_date"])))
        .alias("first_seen"),
        (F.coalesce(F.col("_st.snapshots"), F.lit(0)) + F.col("_n")).cast("int").alias("snapshots"),
    )
