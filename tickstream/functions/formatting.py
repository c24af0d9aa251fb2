"""Display texts and derived values of the price board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the board's time texts: always six fraction digits.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Texts the board shows in place of missing values.
MISSING_TEXT = "N/A"
MISSING_BASE_TEXT = "0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Magnitudes from which a double's spacing reaches 1/64 (2**46), and beyond which it no longer
# fits a long (2**63).
_COARSE_FROM = float(2**46)
_LONG_LIMIT = float(2**63)
# Long whole numbers are written in groups of this many digits, least first.
_GROUP_DIGITS = 15


def _coarse_price_text(v: Column) -> Column:
    """``%.2f`` of a double with ``2**46 <= |v| < 2**63``, from its exact binary value.

    Such a double is a whole number plus k/64; k/64 is exactly ``k * 15625`` millionths,
    which is rounded half to even to hundredths, as ``printf`` does.
    """
    a = F.abs(v)
    whole = F.floor(a)
    millionths = ((a - whole) * F.lit(64.0)).cast("int") * F.lit(15625)
    hundredths = F.floor(millionths / F.lit(10000)).cast("int")
    rest = millionths % F.lit(10000)
    round_up = (rest > 5000) | ((rest == 5000) & (hundredths % 2 == 1))
    hundredths = hundredths + round_up.cast("int")
    whole = whole.cast("long") + (hundredths == 100).cast("long")
    cents = F.lpad((hundredths % 100).cast("string"), 2, "0")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole.cast("string"), F.lit("."), cents)


def _digit_groups(value: Column) -> tuple[Column, Column]:
    """The lowest group of digits of a long, and the rest."""
    lowest = value % F.lit(10**_GROUP_DIGITS)
    return lowest, F.round((value - lowest) / F.lit(10**_GROUP_DIGITS)).cast("long")


def _times_power_of_two(groups: Column, exponent: Column) -> Column:
    """A number in groups of digits times 2 to an exponent of at most 10."""
    factor = F.pow(F.lit(2.0), exponent).cast("long")

    def add_group(state: Column, group: Column) -> Column:
        lowest, carry = _digit_groups(group * factor + state["carry"])
        return F.struct(carry.alias("carry"), F.concat(state["groups"], F.array(lowest)).alias("groups"))

    start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<bigint>").alias("groups"))
    return F.aggregate(groups, start, add_group, lambda state: F.concat(state["groups"], F.array(state["carry"])))


def _huge_price_text(v: Column) -> Column:
    """``%.2f`` of a double of ``2**63`` or more, from its exact value.

    Such a double is a whole number: a long times a power of two. The long is multiplied out in
    groups of decimal digits, ten doublings at a time.
    """
    a = F.abs(v)
    exponent = (F.floor(F.log2(a)) - 54).cast("int")
    whole = (a / F.pow(F.lit(2.0), exponent)).cast("long")
    steps = F.concat(F.array_repeat(F.lit(10), F.floor(exponent / 10).cast("int")), F.array(exponent % 10))
    groups = F.aggregate(steps, F.array(*_digit_groups(whole)), _times_power_of_two)
    digits = F.array_join(F.transform(F.reverse(groups), lambda g: F.lpad(g.cast("string"), _GROUP_DIGITS, "0")), "")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.ltrim(digits, F.lit("0")), F.lit(".00"))


def price_text(value: Column | str) -> Column:
    """Two-decimal text of a double, as C's ``%.2f`` writes it; null stays null.

    ``format_number`` rounds the exact binary value half to even (2.675 gives 2.67), like
    ``printf``, as long as the double's shortest digits reach the second decimal; it only
    adds thousands separators and spells non-finite values differently. From ``2**46`` up,
    where doubles lie 1/64 or more apart, it pads the shortest digits with zeros instead,
    so those are written from their exact value.
    """
    v = _col(value)
    digits = F.regexp_replace(F.format_number(v, 2), ",", "")
    a = F.abs(v)
    return (
        F.when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .when((a >= F.lit(_COARSE_FROM)) & (a < F.lit(_LONG_LIMIT)), _coarse_price_text(v))
        .when(a >= F.lit(_LONG_LIMIT), _huge_price_text(v))
        .otherwise(digits)
    )


def percent_change(current: Column | str, base: Column | str) -> Column:
    """``((current - base) / base) * 100`` when the current price exists and the base is a
    positive number; null otherwise."""
    c, b = _col(current), _col(base)
    defined = c.isNotNull() & (b > 0) & ~F.isnan(b)
    return F.when(defined, ((c - b) / b) * F.lit(100.0))


def percent_text(change: Column | str) -> Column:
    """Percent label: the two-decimal text followed by ``%``, null for null."""
    return F.concat(price_text(change), F.lit("%"))


def iso_micros_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` text of a ``timestamp_ntz``."""
    return F.date_format(_col(ts), ISO_MICROS_FORMAT)


# Label of a landing batch: its time to the second, as landing file names carry it.
LANDING_LABEL_FORMAT = "yyyyMMddHHmmss"


def landing_label_text(ts: Column | str) -> Column:
    """``yyyyMMddHHmmss`` label of a time (a landing batch's name, to the second)."""
    return F.date_format(_col(ts), LANDING_LABEL_FORMAT)


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall clock of an instant (``timestamp``), as a ``timestamp_ntz``.

    Counted from the epoch, so the session time zone and its clock changes play no part.
    """
    seconds = (F.unix_micros(_col(ts)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01T00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)
