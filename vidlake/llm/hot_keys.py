"""Work per key that no single task has to do for a key with very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHARES = 64


def _share(column: str) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(7)), F.lit(_SHARES))


def with_totals(rows: DataFrame, key: str, spread_by: str, **totals: Column) -> DataFrame:
    """Add aggregates over all rows of the same ``key`` to each row, as a window would.

    Tasks aggregate their own rows first.  The totals then go to up to 64 shares of
    the key's rows, dealt by ``spread_by``.  Rows without a key are left out.
    """
    dealt = rows.withColumn("share", _share(spread_by))
    found = dealt.groupBy(key).agg(F.collect_set("share").alias("shares"), *[total.alias(name) for name, total in totals.items()])
    found = found.select(key, F.explode("shares").alias("share"), *totals)
    return dealt.join(found, [key, "share"]).drop("share")


def ties_within(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Edges ``(a, b)`` that connect all values of a key, fewer than the key has rows.

    Values are tied to the least of their share, and the least ones of the shares to each other.
    """
    least = F.min(value).over(Window.partitionBy(key, "share"))
    shares = rows.select(key, value, _share(value).alias("share")).withColumn("least", least)
    heads = shares.where(F.col(value) == F.col("least")).select(value, F.min(value).over(Window.partitionBy(key)).alias("least"))
    return shares.select(value, "least").union(heads).toDF("a", "b").where("a <> b")
