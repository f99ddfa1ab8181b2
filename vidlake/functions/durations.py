"""Reduce ISO-8601 time-only duration text to whole seconds.

This is deliberately not an ISO-8601 parser.  Each of hours, minutes and
seconds is the first maximal run of ASCII digits directly followed by 'H',
'M' or 'S' anywhere in the text, 0 when there is none.  So ``PT90M`` keeps
90 minutes, ``PT1.5S`` gives 5 seconds, ``PT-5S`` gives 5, ``PT5S3M`` gives
185 and ``PT1M2M`` gives 60.  Only values starting with ``PT`` (exact case,
no trimming) are staged; ``P0D``, ``P1DT2H``, ``pt3m`` and `` PT3M`` are not.

All parts are BIGINT.  A digit run that does not fit BIGINT fails the job
instead of turning into a silent 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.functions._col import as_col

_UNITS = {"hours": "H", "minutes": "M", "seconds": "S"}


def is_time_only(c: Column | str) -> Column:
    """The staging filter: the text starts with 'PT'; null never passes.

    ``startswith`` reaches a file scan as a pushed ``StringStartsWith`` filter.
    """
    return as_col(c).startswith("PT")


def duration_part(c: Column | str, unit: str) -> Column:
    """First digit run directly before ``unit`` ('H', 'M' or 'S') as BIGINT, else 0."""
    col = as_col(c)
    digits = F.regexp_extract(col, f"([0-9]+){unit}", 1)
    too_big = F.raise_error(F.concat(F.lit(f"duration {unit} part exceeds BIGINT: "), col))
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(
        F.coalesce(digits.try_cast("bigint"), too_big)
    )


def _total(h: Column, m: Column, s: Column) -> Column:
    # try_* arithmetic gives null on overflow whatever the session's ANSI setting;
    # an overflow then fails the job like a digit run beyond BIGINT does.
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.coalesce(total, F.raise_error(F.lit("duration total exceeds BIGINT")))


def duration_seconds(c: Column | str) -> Column:
    """hours * 3600 + minutes * 60 + seconds of a duration text."""
    col = as_col(c)
    return _total(duration_part(col, "H"), duration_part(col, "M"), duration_part(col, "S"))


def with_duration_parts(df: DataFrame, col: str = "duration") -> DataFrame:
    """Append ``hours, minutes, seconds, total_seconds`` computed from ``col``."""
    parts = {name: duration_part(col, unit) for name, unit in _UNITS.items()}
    return df.withColumns(parts).withColumn(
        "total_seconds", _total(F.col("hours"), F.col("minutes"), F.col("seconds"))
    )
