"""Counters arrive as decimal text; these read them as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.functions._col import as_col

# Whole-string match: \A and \z, because '$' would also accept a trailing newline.
_DIGITS = r"\A[0-9]+\z"


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return as_col(c).rlike(_DIGITS)


def count_value(c: Column | str) -> Column:
    """Counter text as BIGINT; null when null or not all ASCII digits.

    Text that is all digits but too large for BIGINT also reads as null.
    """
    col = as_col(c)
    return F.when(is_digits(col), col.try_cast("bigint"))
