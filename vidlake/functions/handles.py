"""Canonical form of a channel handle as a person typed it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.functions._col import as_col


def canonical_handle(c: Column | str) -> Column:
    """Outer white space trimmed, one leading '@' removed, Unicode lower case."""
    trimmed = F.regexp_replace(as_col(c), r"(?U)\A\s+|\s+\z", "")
    return F.lower(F.regexp_replace(trimmed, r"\A@", ""))
