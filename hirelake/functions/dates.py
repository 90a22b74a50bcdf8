"""The date rule: mixed-format date and time text to typed values.

Everything here returns a Column built from built-in Spark expressions, so it
runs inside whole-stage codegen on the executors with no Python per row.

The rule, applied to one text value:

* NULL or '' gives NULL.
* Otherwise strip leading and trailing white space, then every leading and
  trailing double quote, then every leading and trailing single quote.
* The first reading below that takes the whole remaining text wins:

  1. ISO 8601: ``yyyy-MM-dd`` or ``yyyyMMdd``, optionally followed by ``T``
     or one space and ``HH[:mm[:ss[.f]]]`` (up to six fraction digits) and an
     optional ``Z`` or ``+HH:mm`` / ``-HH:mm`` offset.
  2. ``y-M-d``  3. ``y/M/d``  4. ``y.M.d``
  5. ``d-Mon-y`` with a three-letter English month abbreviation
  6. full English month name, day, comma, year
  7. three-letter month abbreviation, day, comma, year
  8. ``d-M-y`` (day first)

  In readings 2-8 the year has four digits and month and day one or two;
  month names ignore case and a space matches a run of spaces.
* Impossible dates, year 0 and anything else give NULL. Offsets are
  converted to UTC and dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names as the date rule reads them, January to December.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
# Readings 5 and 7 use the first three letters of each name.
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

# White space as str.strip() removes it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_WS = rf"(?U)^{_WS}+|{_WS}+$"

_ISO = (
    r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
# ISO 8601 without an offset, as most systems write it: the cast of such text gives the same value at a fraction of the
# cost. The rule has no year 0.
_PLAIN_ISO = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"
_PLAIN_DATE = r"^(?!0000)[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}\z"
# The other readings in texts that need no cleaning; each is put in ISO order with plain text functions and cast as well.
_MONTHS = "|".join(MONTH_ABBREVIATIONS)
_PLAIN_D_MON_Y = rf"^[0-9]{{1,2}}-(?i:{_MONTHS})-(?!0000)[0-9]{{4}}\z"
_PLAIN_MONTH_D_Y = rf"^(?i:{'|'.join(MONTH_NAMES)}|{_MONTHS}) +[0-9]{{1,2}}, +(?!0000)[0-9]{{4}}\z"
_PLAIN_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
# Times with an offset, in years that no offset moves out of the calendar.
_PLAIN_OFFSET = (r"^[12][0-9]{3}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
                 r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z")
_YMD = r"^([0-9]{4})([-/.])([0-9]{1,2})\2([0-9]{1,2})\z"
_D_MON_Y = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z"
_MONTH_D_Y = r"^([A-Za-z]+) +([0-9]{1,2}), +([0-9]{4})\z"
_DMY = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"

# Each reading as (pattern, template). The template rewrites a match into
# the common layout "year|month|day|hour|minute|second|fraction|offset", so
# a single regex pass extracts every part; missing parts stay empty.
# Readings 6 and 7 share one pattern: the month lookup takes both spellings.
_READINGS = [
    (_ISO, "$1|$3|$4|$5|$6|$7|$8|$9"),
    (_YMD, "$1|$3|$4|||||"),
    (_D_MON_Y, "$3|$2|$1|||||"),
    (_MONTH_D_Y, "$3|$1|$2|||||"),
    (_DMY, "$3|$2|$1|||||"),
]


def plain_iso(col: Column) -> Column:
    """The date or time of a text as ISO text that a cast reads by the rule, for texts without offset; else NULL."""
    year, day = F.right(col, F.lit(4)), F.substring_index(col, "-", 1)

    def month(name: Column) -> Column:
        return F.find_in_set(F.lower(name), F.lit(",".join(MONTH_ABBREVIATIONS)))

    day_after_name = F.substring_index(F.substring_index(col, ",", 1), " ", -1)
    second = F.substring_index(F.substring_index(col, "-", 2), "-", -1)
    return (F.when(col.rlike(_PLAIN_ISO), col).when(col.rlike(_PLAIN_DATE), F.translate(col, "/.", "--"))
            .when(col.rlike(_PLAIN_MONTH_D_Y), F.concat_ws("-", year, month(F.left(col, F.lit(3))), day_after_name))
            .when(col.rlike(_PLAIN_D_MON_Y), F.concat_ws("-", year, month(second), day))
            .when(col.rlike(_PLAIN_DMY), F.concat_ws("-", year, second, day)))


def _plain_with_offset(col: Column) -> Column:
    """The UTC time of a text in plain ISO form with an offset; else NULL."""
    utc = F.right(col, F.lit(1)) == "Z"
    local = F.left(col, F.length(col) - F.when(utc, 1).otherwise(6)).try_cast("timestamp_ntz")
    minutes = F.substring(col, -5, 2).try_cast("int") * 60 + F.right(col, F.lit(2)).try_cast("int")
    ahead = F.substring(col, -6, 1) == "+"
    shift = F.when(utc, 0).when(ahead, -minutes).otherwise(minutes)
    return F.when(col.rlike(_PLAIN_OFFSET), F.timestamp_add("MINUTE", shift, local))


def clean_text(col: Column) -> Column:
    """Strip white space, then double quotes, then single quotes, at both ends."""
    stripped = F.regexp_replace(col, _STRIP_WS, "")
    stripped = F.regexp_replace(stripped, r'^"+|"+$', "")
    return F.regexp_replace(stripped, r"^'+|'+$", "")


def _month_number() -> Column:
    """Map from lower-case English month name or abbreviation to its number."""
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(number)]
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        if name != MONTH_NAMES[number - 1]:
            pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def date_parts(col: Column) -> Column:
    """array<string> of the eight parts of a text; NULL if it is blank or no reading matches."""
    # Text that starts and ends with a letter or digit is clean. As a lambda's argument it is cleaned once, not per reading.
    clean = F.when(col.rlike(r"^[0-9A-Za-z].*[0-9A-Za-z]\z"), col).otherwise(clean_text(col))
    return F.when(col != "", F.element_at(F.transform(F.array(clean), _parts_of_clean), 1))


def _parts_of_clean(t: Column) -> Column:
    expr = None
    for pattern, template in _READINGS:
        value = F.split(F.regexp_replace(t, pattern, template), r"\|")
        expr = F.when(t.rlike(pattern), value) if expr is None else expr.when(t.rlike(pattern), value)
    return expr


def _int_part(parts: Column, i: int) -> Column:
    p = F.element_at(parts, i)
    return F.when(p == "", F.lit(0)).otherwise(p.try_cast("int"))


def timestamp_from_parts(parts: Column) -> Column:
    """Validated UTC timestamp from `date_parts`; NULL for impossible values."""
    year = F.element_at(parts, 1).try_cast("int")
    month_text = F.element_at(parts, 2)
    month = F.coalesce(month_text.try_cast("int"), F.element_at(_month_number(), F.lower(month_text)))
    day = F.element_at(parts, 3).try_cast("int")
    whole = F.coalesce(F.nullif(F.element_at(parts, 6), F.lit("")), F.lit("0"))
    seconds = F.concat(whole, F.lit("."), F.rpad(F.element_at(parts, 7), 6, "0")).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(year, month, day, _int_part(parts, 4), _int_part(parts, 5), seconds)
    offset = F.element_at(parts, 8)
    off_h = F.substring(offset, 2, 2).cast("int")
    off_m = F.substring(offset, 5, 2).cast("int")
    plain = offset.isin("", "Z")
    minutes = F.when(plain, F.lit(0)).otherwise(
        F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)) * (off_h * 60 + off_m))
    valid = (year >= 1) & (seconds < 60) & (plain | ((off_h < 24) & (off_m < 60)))
    utc = F.timestamp_add("MINUTE", -minutes, local)
    # An offset can move the first or last hours of the calendar out of it. The
    # lambda reads the shifted time twice but computes it once.
    in_calendar = F.transform(F.array(utc), lambda t: F.when(F.year(t).between(1, 9999), t))
    return F.when(valid, F.element_at(in_calendar, 1))


def parse_timestamp(col: Column) -> Column:
    """Read a date or date-time text by the date rule; UTC TimestampNTZ or NULL.

    Texts in plain form are cast. For others one regex pass splits the cleaned
    text into parts, then the value is built and validated from them, which
    takes many times as long. That step reads the parts through a single lambda
    argument, so that the regex pass isn't repeated for every use of a part.
    """
    parts = F.array(date_parts(col))
    return F.coalesce(plain_iso(col).try_cast("timestamp_ntz"), _plain_with_offset(col),
                      F.element_at(F.transform(parts, timestamp_from_parts), 1))


def with_parsed_timestamp(df: DataFrame, source: str, target: str, as_date: bool = False) -> DataFrame:
    """`df` with `target` set to `source` read by the date rule."""
    value = parse_timestamp(F.col(source))
    return df.withColumn(target, F.to_date(value) if as_date else value)


# Textual date shapes, in match order, as (name, pattern). Digits are any
# Unicode decimal digit, letters ASCII, spaces single. Because the full-month
# pattern also accepts three-letter names, the abbreviated-month comma shape
# only ever counts what the earlier shapes leave, which is nothing.
DATE_SHAPES = [
    ("YYYY-MM-DD (ISO standard)", r"^\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\z"),
    ("YYYY/MM/DD (slash)", r"^\p{Nd}{4}/\p{Nd}{2}/\p{Nd}{2}\z"),
    ("YYYY.MM.DD (dot)", r"^\p{Nd}{4}\.\p{Nd}{2}\.\p{Nd}{2}\z"),
    ("DD-Mon-YYYY (abbreviated month)", r"^\p{Nd}{2}-[A-Za-z]{3}-\p{Nd}{4}\z"),
    ("Month DD, YYYY (full month)", r"^[A-Za-z]+ \p{Nd}{1,2}, \p{Nd}{4}\z"),
    ("Mon DD, YYYY (abbreviated month)", r"^[A-Za-z]{3} \p{Nd}{1,2}, \p{Nd}{4}\z"),
    ("DD-MM-YYYY", r"^\p{Nd}{2}-\p{Nd}{2}-\p{Nd}{4}\z"),
    ("ISO timestamp", r"^\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}T\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2}\z"),
]
UNMATCHED = "UNMATCHED"


def date_shape(col: Column, shapes: Sequence[tuple[str, str]] = DATE_SHAPES) -> Column:
    """Name of the first shape the cleaned text matches; NULL when it is blank."""
    t = clean_text(col)
    expr = F.when(col.isNull() | (t == ""), F.lit(None).cast("string"))
    for name, pattern in shapes:
        expr = expr.when(t.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit(UNMATCHED))
