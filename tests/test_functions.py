import datetime
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickstream.functions import (
    iso_micros_text,
    landing_day,
    landing_label_text,
    landing_label_time,
    parse_local_time,
    parse_number,
    percent_change,
    percent_text,
    price_text,
    utc_wall_clock,
)
from tickstream.operators.changes import json_string_literal


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5),
        ("1.25e2", 125.0),
        (" 7 ", 7.0),
        ("\t3\n", 3.0),
        ("-346.93", -346.93),
        ("0", 0.0),
        (".5", 0.5),
        ("Infinity", float("inf")),
        ("-Infinity", float("-inf")),
        ("12,50", None),
        ("1,234.50", None),
        ("$10", None),
        ("n/a", None),
        ("", None),
        ("4.5.1", None),
        ("1.5d", None),
        ("inf", None),
        ("0x10", None),
        (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number("s"), text, "s string") == expected


def test_parse_number_nan(spark):
    v = one(spark, parse_number("s"), "NaN", "s string")
    assert v != v


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2024-03-05T10:00:00", True),
        ("2024-03-05T10:00:00.1", True),
        ("2024-03-05T10:00:00.123456", True),
        ("2024-03-05T10:00:00.1234567", False),
        ("2024-03-05 10:00:00", False),
        ("2024-03-05", False),
        ("2024-03-05T10:00:00Z", False),
        ("2024-02-30T10:00:00", False),
        (None, False),
    ],
)
def test_parse_local_time(spark, text, ok):
    v = one(spark, parse_local_time("s"), text, "s string")
    assert (v is not None) == ok


@pytest.mark.parametrize(
    "value, text",
    [
        (2.645, "2.65"),
        (2.675, "2.67"),
        (0.125, "0.12"),
        (1.005, "1.00"),
        (-0.001, "-0.00"),
        (1234.5, "1234.50"),
        (-1234567.891, "-1234567.89"),
        (float("nan"), "nan"),
        (float("inf"), "inf"),
        (float("-inf"), "-inf"),
        (None, None),
    ],
)
def test_price_text_matches_printf(spark, value, text):
    assert one(spark, price_text("x"), value, "x double") == text
    if value is not None:
        assert text == "%.2f" % value


# Doubles a price column may hold: any magnitude up to 1e15 (and, less densely, up to
# the greatest double), values one thousandth apart
# (where the third decimal is a 5 and printf's rounding of the exact binary value decides),
# and values near zero on either side.
PRICES = st.one_of(
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False),
    st.floats(allow_nan=False),
    st.integers(min_value=-10**9, max_value=10**9).map(lambda k: k / 1000),
    st.floats(min_value=-0.01, max_value=0.01, allow_nan=False),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(PRICES, min_size=1, max_size=200))
def test_price_text_matches_printf_on_generated_prices(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["t"] for r in df.select("i", price_text("x").alias("t")).collect()}
    assert [got[i] for i in range(len(values))] == ["%.2f" % v for v in values]


def _number_or_none(text):
    """The value of a numeric text by the stated rule, else None; NaN as the text "nan"."""
    pad = " \t\n\x0b\f\r"
    body = r"(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)"
    if not re.fullmatch(f"[{pad}]*{body}[{pad}]*", text):
        return None
    v = float(text.strip(pad))
    return "nan" if v != v else v


# Signed decimals with optional fraction and exponent, the spelled-out specials, white-space
# padding and now and then a stray character that makes the text no number.
NUMBER_TEXTS = st.builds(
    lambda pad1, sign, body, pad2, junk: f"{pad1}{sign}{body}{pad2}{junk}",
    st.sampled_from(["", "", " ", "\t", " \n"]),
    st.sampled_from(["", "", "+", "-"]),
    st.one_of(
        st.builds(
            lambda i, f, e: f"{i}{f}{e}",
            st.text("0123456789", max_size=20),
            st.one_of(st.just(""), st.text("0123456789", max_size=20).map(lambda f: "." + f)),
            st.one_of(st.just(""), st.integers(-400, 400).map(lambda e: f"e{e}"), st.integers(0, 9).map(lambda e: f"E+{e}")),
        ),
        st.sampled_from(["Infinity", "NaN", "inf", "nan", "1.5d", "0x1F", "1,5", "--1", "1e", "."]),
    ),
    st.sampled_from(["", "", " ", "\r\n"]),
    st.sampled_from([""] * 8 + ["x", "%", "."]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(NUMBER_TEXTS, min_size=1, max_size=200))
def test_parse_number_matches_the_rule_on_generated_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    out = df.select("i", parse_number("s").alias("v")).collect()
    got = {r["i"]: ("nan" if r["v"] is not None and r["v"] != r["v"] else r["v"]) for r in out}
    assert [got[i] for i in range(len(texts))] == [_number_or_none(t) for t in texts]


def _local_time_or_none(text):
    """The accepted local time of a text by the stated rule, else None."""
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?", text)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or "").ljust(6, "0"))
    try:
        return datetime.datetime(y, mo, d, h, mi, sec, micros)
    except ValueError:
        return None


# Date-time texts near and past every field's limits, with either separator and up to
# seven fraction digits.
LOCAL_TIME_TEXTS = st.builds(
    lambda y, mo, d, h, mi, sec, frac, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{sec:02d}{frac}",
    st.integers(1, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=7).map(lambda f: "." + f)),
    st.sampled_from(["T", "T", "T", " "]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(LOCAL_TIME_TEXTS, min_size=1, max_size=200))
def test_parse_local_time_matches_the_rule_on_generated_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_local_time("s").alias("t")).collect()}
    assert [got[i] for i in range(len(texts))] == [_local_time_or_none(t) for t in texts]


def test_percent_change_rules(spark):
    rows = [(12.5, 9.0), (None, 4.0), (3.0, 0.0), (3.0, None), (0.125, -1.0), (1.0, float("nan")), (float("nan"), 2.0)]
    df = spark.createDataFrame(rows, "c double, b double")
    out = [r[0] for r in df.select(percent_change("c", "b")).collect()]
    assert out[0] == ((12.5 - 9.0) / 9.0) * 100
    assert out[1:6] == [None, None, None, None, None]
    assert out[6] != out[6]
    labels = df.select(percent_text(percent_change("c", "b"))).collect()
    assert labels[0][0] == "38.89%"


def _change(c, b):
    """The change by the stated rule: defined for a current price and a positive base."""
    if c is None or b is None or b != b or not b > 0:
        return None
    return ((c - b) / b) * 100


# Price pairs: ordinary prices, zero, negative and missing values.
PRICE_PAIRS = st.tuples(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
    st.one_of(st.none(), st.just(0.0), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(PRICE_PAIRS, min_size=1, max_size=200))
def test_change_label_matches_the_rule_on_generated_prices(spark, pairs):
    df = spark.createDataFrame([(i, c, b) for i, (c, b) in enumerate(pairs)], "i int, c double, b double")
    out = df.select("i", percent_text(percent_change("c", "b")).alias("t")).collect()
    got = {r["i"]: r["t"] for r in out}
    for i, (c, b) in enumerate(pairs):
        change = _change(c, b)
        if change is None:
            assert got[i] is None
        else:
            assert got[i] == "%.2f%%" % change


def test_time_text_has_six_digits(spark):
    df = spark.createDataFrame([("2024-03-04T09:15:04",)], "s string")
    assert df.select(iso_micros_text(parse_local_time("s"))).first()[0] == "2024-03-04T09:15:04.000000"


def test_landing_labels(spark):
    df = spark.createDataFrame(
        [("landing/trades_20240304091500_c00.json",), ("other/file.json",), ("x/trades_2024_c.json",)], "f string"
    )
    rows = df.select(landing_day("f").cast("string"), landing_label_time("f").cast("string")).collect()
    assert rows[0][0] == "2024-03-04" and rows[0][1] == "2024-03-04 09:15:00"
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][1] is None


def test_json_string_literal_round_trips(spark):
    # Made-up document texts with quotes, backslashes, control characters and non-ASCII.
    texts = ['{"a": "x\\"y"}', 'tab\there\nline', "back\\slash", "\x00\x01\x1f", 'bell\x07 "q" \\', "café €", "plain", "\x7f"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(json_string_literal(F.col("t"))).collect()]
    for t, lit in zip(texts, out):
        assert json.loads(lit) == t
    assert out[1] == '"tab\\u0009here\\u000aline"'
    assert out[4] == '"bell\\u0007 \\"q\\" \\\\"'
    assert out[-1] == '"\x7f"'


# Arbitrary texts, weighted towards the characters a JSON string literal must escape.
LITERAL_TEXTS = st.text(
    st.one_of(st.sampled_from('"\\/\x00\x07\x08\t\n\x0c\r\x1f\x7f\x85\u2028'), st.characters(codec="utf-8")),
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(LITERAL_TEXTS, min_size=1, max_size=100))
def test_json_string_literal_round_trips_on_generated_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["lit"] for r in df.select("i", json_string_literal(F.col("t")).alias("lit")).collect()}
    for i, t in enumerate(texts):
        lit = got[i]
        assert json.loads(lit) == t
        # Only quotes, backslashes and U+0000 to U+001F are escaped; the rest is kept as is.
        inner = lit[1:-1]
        assert not re.search(r"[\x00-\x1f]", inner)
        assert len(inner) == len(t) + sum(1 if c in '"\\' else 5 if c < " " else 0 for c in t)


def test_landing_label_round_trips(spark):
    df = spark.createDataFrame([("landing/trades_20240304091500_c00.json",)], "f string")
    assert df.select(landing_label_text(landing_label_time("f"))).first()[0] == "20240304091500"


def _fixed_width_time(digits):
    """The date-time of ``yyyyMMdd[HHmmss]`` read field by field, else None."""
    widths = (4, 2, 2, 2, 2, 2)[: 3 if len(digits) == 8 else 6]
    fields, at = [], 0
    for w in widths:
        fields.append(int(digits[at : at + w]))
        at += w
    try:
        return datetime.datetime(*fields)
    except ValueError:
        return None


def _label_time_or_none(path):
    m = re.search(r"trades_([0-9]{14})", path)
    return _fixed_width_time(m.group(1)) if m else None


def _label_day_or_none(path):
    m = re.search(r"trades_([0-9]{8})", path)
    t = _fixed_width_time(m.group(1)) if m else None
    return t.date() if t else None


# Landing file paths whose 14-digit label runs past every field's limits, some without a
# label, some with a shorter one.
def _landing_path(folder, y, mo, d, h, mi, sec, digits):
    label = f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{sec:02d}"[:digits]
    return f"{folder}trades_{label}_c00.json"


LANDING_PATHS = st.builds(
    _landing_path,
    st.sampled_from(["", "landing/", "s3a://bucket/landing/received_date=2024-03-04/"]),
    st.integers(1000, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from([14, 14, 14, 8, 10]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(LANDING_PATHS, min_size=1, max_size=100))
def test_landing_labels_match_strptime_on_generated_paths(spark, paths):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, f string")
    out = df.select("i", landing_label_time("f").alias("t"), landing_day("f").alias("d")).collect()
    got = {r["i"]: (r["t"], r["d"]) for r in out}
    assert [got[i] for i in range(len(paths))] == [(_label_time_or_none(p), _label_day_or_none(p)) for p in paths]


def test_a_time_followed_by_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00",), ("2024-03-05T10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_local_time("t")).collect()] == [False, True]


def test_clock_changes_of_the_session_zone_shift_no_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            utc_wall_clock(F.timestamp_micros(F.lit(1730615400000001))).cast("string").alias("wall"),
            landing_label_time(F.lit("2024/trades_20240310023000.json")).cast("string").alias("label"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["wall"], row["label"]) == ("2024-11-03 06:30:00.000001", "2024-03-10 02:30:00")
