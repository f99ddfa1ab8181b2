"""Strict JSON decoding of archived response bodies.

Bodies are parsed once into a VARIANT.  Unlike ``from_json`` this keeps
"key present with JSON null" apart from "key absent", which the required-field
rules need: ``try_variant_get(v, path)`` without a target type returns a
variant null for the first and SQL NULL for the second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.functions._col import as_col

# JSON allows space, tab, CR and LF before the first token.
_OBJECT_START = r"\A[ \t\r\n]*\{"
# Spark's parsers ignore what follows the first value.  In an array of the body
# and this mark, the mark is the second element only if nothing follows the object.
_END = "end of body"


def json_object(body: Column | str) -> Column:
    """The body as a VARIANT when it parses as a single JSON object, else null."""
    col = as_col(body)
    marked = F.concat(F.lit("["), col, F.lit(f',"{_END}"]'))
    single = F.get_json_object(marked, "$[1]") == _END
    return F.when(col.rlike(_OBJECT_START) & single, F.try_parse_json(col))


def has_path(v: Column, path: str) -> Column:
    """True when ``path`` exists in the variant; a JSON null counts as present."""
    return F.call_function("try_variant_get", v, F.lit(path)).isNotNull()


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text, unchanged for JSON strings; null when absent or null."""
    return F.try_variant_get(v, path, "string")


def items_of(v: Column, path: str = "$.items") -> Column:
    """The ``items`` array as ARRAY<VARIANT>; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
