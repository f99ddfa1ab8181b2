"""What goes with many views: a linear model fitted from sums that Spark adds up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions import duration_seconds, is_digits, is_time_only, parse_utc_timestamp
from vidlake.operators.snapshots import latest_rows

_LEVELS = {"age": [0], "length": [0], "weekday": range(1, 8), "hour": range(24)}
_TERMS = [(factor, level) for factor, levels in _LEVELS.items() for level in levels]


def _products(rows: DataFrame) -> np.ndarray:
    """Sums over all rows of the products of every two columns.

    Each task multiplies its own rows, so one small matrix for each batch is shuffled.
    """
    size = len(rows.columns)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            total += values @ values.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros(size * size)
    for cell, value in cells:
        out[cell] = value
    return out.reshape(size, size)


def view_drivers(landing: DataFrame) -> DataFrame:
    """Effects of age, length, publish weekday and publish hour on ``ln(1 + views)``.

    Each channel has a constant of its own; slopes and effects are drawn towards zero by the
    sum of their squares.  Taking the channel means out of all products leaves a system
    of 33 equations, whatever the number of channels and videos.  A table without
    usable videos gives no rows.
    """
    published = F.unix_micros(parse_utc_timestamp("publishedAt"))
    hours = F.floor(published / 3_600_000_000)
    day = F.floor(hours / 24).cast("int")
    videos = (
        latest_rows(landing)
        .where(is_digits("viewCount") & is_time_only("duration") & published.isNotNull())
        .select(
            "channel_id", F.log1p(F.col("viewCount").cast("double")).alias("views"),
            F.log1p(F.greatest(F.unix_date("snapshot_date") - day, F.lit(0))).alias("age"),
            F.log1p(duration_seconds("duration")).alias("length"),
            (F.pmod(day + 3, F.lit(7)) + 1).alias("weekday"), F.pmod(hours, F.lit(24)).alias("hour"))
    )
    terms = [F.col(factor) if factor in ("age", "length") else (F.col(factor) == level).cast("double") for factor, level in _TERMS]
    names = [f"{factor}_{level}" for factor, level in _TERMS] + ["views"]
    design = videos.select("channel_id", *[term.alias(name) for term, name in zip([*terms, F.col("views")], names, strict=True)])
    # A channel's sums divided by the root of its videos: their products are those of its means.
    means = design.groupBy("channel_id").agg(*[(F.sum(name) / F.sqrt(F.count("*"))).alias(name) for name in names])
    products = _products(design.select(names))
    within = products - _products(means.select(names))
    effects = np.linalg.solve(within[:-1, :-1] + np.eye(len(_TERMS)), within[:-1, -1])
    count = np.rint(np.diag(products)).astype(int)
    total = int(sum(n for (factor, _), n in zip(_TERMS, count) if factor == "weekday"))
    found = []
    for (factor, level), effect, n in zip(_TERMS, effects, count):
        n = total if factor in ("age", "length") else int(n)
        if n:
            found.append((factor, level, float(effect), n))
    return landing.sparkSession.createDataFrame(found, "factor STRING, level INT, effect DOUBLE, videos BIGINT")
