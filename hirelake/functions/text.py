"""Text rules shared by loaders and checks, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.dates import _STRIP_WS

# An integer year text: optional white space around an optional sign and
# ASCII digits. The value must also fit a 32-bit signed integer.
_INT_TEXT = r"(?U)^[\s\x{1c}-\x{1f}]*([+-]?[0-9]+)[\s\x{1c}-\x{1f}]*\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _STRIP_WS, "")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other spaces stay)."""
    return F.regexp_replace(col, r"^ +| +$", "")


def int_text_value(col: Column) -> Column:
    """The integer a year text denotes; NULL when NULL or not a valid integer."""
    digits = F.regexp_extract(col, _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def normalize_email(col: Column) -> Column:
    """Trimmed, lower-cased email; NULL when absent or lacking '@'."""
    e = F.lower(strip_ws(col))
    return F.when(e.contains("@"), e)


def json_text(col: Column) -> Column:
    """JSON text of a value kept as text; absent values become JSON null."""
    return F.coalesce(col, F.lit("null"))


def skill_names(skills_json: Column) -> Column:
    """Array of cleaned skill names from JSON text.

    Only JSON arrays count; string elements are stripped of white space and
    lower-cased, and empty results and non-string elements are dropped.
    """
    items = F.try_variant_get(F.try_parse_json(skills_json), "$", "array<variant>")
    strings = F.filter(items, lambda v: F.schema_of_variant(v) == F.lit("STRING"))
    names = F.transform(strings, lambda v: F.lower(strip_ws(F.variant_get(v, "$", "string"))))
    return F.filter(names, lambda s: s != F.lit(""))
