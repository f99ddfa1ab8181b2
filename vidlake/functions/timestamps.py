"""UTC timestamp text and date arithmetic that ignores the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.functions._col import as_col

# 'YYYY-MM-DDTHH:MM:SS', an optional '.' with 1 to 6 digits, then 'Z'.
_UTC_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
_MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_utc_timestamp(c: Column | str) -> Column:
    """Timestamp of a strict UTC text; null when null, malformed or not a real instant.

    The regular expression fixes the shape, so the fields sit at fixed offsets
    and are assembled with ``try_make_timestamp`` in UTC (no formatter, no
    session zone).  A date that does not exist (30 February) gives null; second
    60, which the assembly would roll over, is refused explicitly.
    """
    col = as_col(c)

    def field(pos: int, length: int) -> Column:
        return F.substring(col, pos, length).cast("int")

    seconds = F.regexp_extract(col, r"T[0-9]{2}:[0-9]{2}:([0-9]{2}(\.[0-9]{1,6})?)Z", 1).cast("decimal(8,6)")
    assembled = F.call_function(
        "try_make_timestamp",
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds, F.lit("UTC"),
    )
    return F.when(col.rlike(_UTC_TEXT) & (field(18, 2) < 60), assembled)


def valid_utc_timestamp_text(c: Column | str) -> Column:
    """True when the text is a strict UTC timestamp naming a real date and time."""
    return parse_utc_timestamp(c).isNotNull()


def day_start_micros(d: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(as_col(d)).cast("bigint") * F.lit(_MICROS_PER_DAY)


def monday_on_or_before(d: Column | str) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    col = as_col(d)
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))
