"""Parsing of the text fields that trade documents carry.

Producers write prices and times as text, and some of that text is junk. Spark's own casts
are lenient (they accept ``1.5d``, ``inf``, a space instead of ``T`` or a trailing zone), so
each parser first checks the text against the accepted form and only then casts it.
Everything stays a built-in column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, plain or with an exponent, optionally signed and padded with white
# space; NaN and (signed) Infinity are accepted too.
NUMBER_PATTERN = r"^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$"

# A local date-time without zone, with an optional fraction of one to six digits.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"

# Landing files are named trades_<yyyyMMddHHmmss>...; the first eight digits are the day.
LANDING_LABEL_PATTERN = r"trades_([0-9]{14})"
LANDING_DAY_PATTERN = r"trades_([0-9]{8})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Double value of a numeric text, or null when the text is not a number."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast("double"))


def text_value(value: Column) -> Column:
    """A JSON string's content, or the JSON text of any other non-null value (a variant)."""
    return F.variant_get(value, "$", "string")


def string_value(value: Column) -> Column:
    """A JSON string's content; null for any other value (a variant)."""
    return F.when(F.schema_of_variant(value) == "STRING", text_value(value))


def object_id(value: Column) -> Column:
    """The string ``$oid`` inside a document's ``_id`` (a variant), else null."""
    return string_value(F.try_variant_get(value, '$["$oid"]', "variant"))


def parse_local_time(text: Column | str) -> Column:
    """``timestamp_ntz`` of a ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` text, else null.

    Impossible dates such as February 30 are null as well.
    """
    t = _col(text)
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def landing_day(landed_file: Column | str) -> Column:
    """Landing day (a date) from the eight digits after ``trades_`` in a file path."""
    digits = F.regexp_extract(_col(landed_file), LANDING_DAY_PATTERN, 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def landing_label_time(landed_file: Column | str, last_segment_only: bool = False) -> Column:
    """Local time at which a landing file was opened, from the 14 digits in its name."""
    path = _col(landed_file)
    if last_segment_only:
        path = _file_name(path)
    digits = F.regexp_extract(path, LANDING_LABEL_PATTERN, 1)
    return F.when(
        digits != "",
        F.regexp_replace(digits, "(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6").try_cast("timestamp_ntz"),
    )
