"""Column expressions: ``Column -> Column`` building blocks, all JVM-side."""

from vidlake.functions.counters import count_value, is_digits
from vidlake.functions.durations import (
    duration_part,
    duration_seconds,
    is_time_only,
    with_duration_parts,
)
from vidlake.functions.handles import canonical_handle
from vidlake.functions.json import has_path, items_of, json_object, text_at
from vidlake.functions.timestamps import (
    day_start_micros,
    monday_on_or_before,
    parse_utc_timestamp,
    valid_utc_timestamp_text,
)

__all__ = [
    "count_value", "is_digits", "duration_part", "duration_seconds", "is_time_only",
    "with_duration_parts", "canonical_handle", "has_path", "items_of", "json_object",
    "text_at", "day_start_micros", "monday_on_or_before", "parse_utc_timestamp",
    "valid_utc_timestamp_text",
]
