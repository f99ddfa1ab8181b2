"""A star schema of the landed history: daily facts linked to dimensions by integer keys."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.operators.snapshots import with_counts
from vidlake.sinks.workspace import cut_lineage

#: The dimension tables with their keys.
KEYS = {"versions": "version_key", "channels": "channel_key", "categories": "category_key"}


def with_keys(members: DataFrame, identity: list[str], key: str, given: DataFrame | None = None, bits: int = 63) -> DataFrame:
    """Add an integer ``key`` to members, which are told apart by the columns ``identity``.

    Members of ``given``, an earlier result, keep their keys.  A new member's key is a
    hash of its identity, of ``bits`` bits; where another member has it already, the next hash
    is tried.  A null is a value like others.
    """
    member = F.struct(*identity).alias("member")
    rows = members.select(member, F.struct("*").alias("row"))
    new = rows.select("member")
    taken = None
    if given is not None:
        taken = given.select(member, key)
        new = new.join(taken, "member", "left_anti")
    for attempt in count():
        tried = new.withColumn(key, F.shiftrightunsigned(F.xxhash64("member", F.lit(attempt)), 64 - bits))
        if taken is not None:
            tried = tried.join(taken.select(key), key, "left_anti")
        first = F.row_number().over(Window.partitionBy(key).orderBy("member"))
        chosen = cut_lineage(tried.withColumn("nth", first).where("nth = 1").select("member", key))
        taken = chosen if taken is None else taken.unionByName(chosen)
        new = cut_lineage(new.join(chosen, "member", "left_anti"))
        if new.isEmpty():
            return rows.join(taken, "member").select(key, "row.*")


def daily_facts(days: DataFrame, category_of: DataFrame, versions: DataFrame, channels: DataFrame, categories: DataFrame) -> DataFrame:
    """One fact per day row: the keys of its video's version, its channel and its category, and its counters."""
    valid = (F.col("snapshot_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("snapshot_date") < F.col("valid_to")))
    facts = with_counts(days).join(category_of.select("video_id", "category_id"), "video_id", "left")
    facts = facts.join(versions.select("video_id", "version_key", "valid_from", "valid_to"), "video_id").where(valid)
    for table, column in ((channels, "channel_id"), (categories, "category_id")):
        keys = table.select(F.col(column).alias("same"), table.columns[0])
        facts = facts.join(keys, F.col(column).eqNullSafe(F.col("same"))).drop("same")
    return facts.select("video_id", "snapshot_date", *KEYS.values(), "views", "likes", "comments")


def check_links(facts: DataFrame, dimensions: dict[str, DataFrame], days: int) -> None:
    """Fail unless there is a fact for each of the ``days`` and every key finds exactly one row."""
    if (found := facts.count()) != days:
        raise ValueError(f"{found} facts for {days} day rows")
    for name, table in dimensions.items():
        single = table.groupBy(KEYS[name]).count().where("count = 1")
        if not facts.select(KEYS[name]).distinct().join(single, KEYS[name], "left_anti").isEmpty():
            raise ValueError(f"facts have keys that do not find exactly one row of {name}")


def joined(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The facts with the columns of their dimensions, as a report reads them."""
    columns: dict[str, list[Column | str]] = {
        "versions": ["valid_from", "title", "duration"],
        "channels": ["channel_id", "channel_title"],
        "categories": [F.col("title").alias("category_title")],
    }
    linked = reduce(lambda rows, name: rows.join(dimensions[name].select(KEYS[name], *columns[name]), KEYS[name]), columns, facts)
    return linked.select(
        "video_id", "snapshot_date", "version_key", "valid_from", "title", "duration", "channel_key", "channel_id",
        "channel_title", "category_title", "views", "likes", "comments")
