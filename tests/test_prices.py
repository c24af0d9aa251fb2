"""Charts and trends on made-up trades with gaps, ties, late rows and prices that are no numbers."""

import datetime as dt
import math

import pytest
from test_plans import plan_text

from tickstream.operators.prices import biggest_moves, candles, daily_trend

TRADES = "trade_id string, stock string, price double, previous_price double, received_ts timestamp_ntz"
NAN = float("nan")


def at(text):
    return dt.datetime.fromisoformat(text)


def trades(spark, rows):
    return spark.createDataFrame([(i, s, p, None, at(t) if t else None) for i, s, p, t in rows], TRADES)


def same(a, b):
    return [tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in a] == b


def test_candles_follow_time_id_and_price(spark):
    rows = [
        ("b", "ALFA", 4.0, "2024-03-04T09:17:00"),  # late: opens nothing, but is in the range
        ("b", "ALFA", 3.0, "2024-03-04T09:15:00"),
        (None, "ALFA", 5.0, "2024-03-04T09:15:00"),  # the same time: no id comes first
        ("c", "ALFA", 1.0, "2024-03-04T09:19:59.999999"),
        ("c", "ALFA", NAN, "2024-03-04T09:19:59.999999"),  # the same id too: NaN comes last
        ("d", "ALFA", 7.0, "2024-03-04T09:20:00"),  # the border belongs to the next interval
        ("e", "ALFA", None, "2024-03-04T09:21:00"),
        ("f", "ALFA", 9.0, None),
        ("g", "alfa", 2.0, "2024-03-05T00:00:00"),
    ]
    got = candles(trades(spark, rows), dt.timedelta(minutes=5)).orderBy("interval_start").collect()
    assert same(
        got,
        [
            ("ALFA", at("2024-03-04T09:15"), 5.0, "nan", 1.0, "nan", 5),
            ("ALFA", at("2024-03-04T09:20"), 7.0, 7.0, 7.0, 7.0, 1),
            ("alfa", at("2024-03-05T00:00"), 2.0, 2.0, 2.0, 2.0, 1),
        ],
    )


def test_intervals_start_at_midnight_whatever_their_length(spark):
    rows = [("a", "ALFA", 1.0, "2024-03-04T23:59:59"), ("a", "ALFA", 1.0, "2024-03-05T00:06:59"), ("a", "ALFA", 1.0, "2024-03-05T00:07:00")]
    starts = candles(trades(spark, rows), dt.timedelta(minutes=7)).select("interval_start").orderBy("interval_start").collect()
    assert [r[0] for r in starts] == [at("2024-03-04T23:55"), at("2024-03-05T00:00"), at("2024-03-05T00:07")]
    with pytest.raises(ValueError):
        candles(trades(spark, rows), dt.timedelta(0))


def test_trend_skips_days_without_a_price(spark):
    closes = [("2024-03-04", 10.0), ("2024-03-05", None), ("2024-03-08", 15.0), ("2024-03-11", 0.0), ("2024-03-12", 3.0), ("2024-03-13", NAN), ("2024-03-14", 6.0)]
    rows = [("a", "ALFA", price, f"{day}T15:00:00") for day, price in closes] + [("z", "ALFA", 1.0, "2024-03-04T14:00:00"), ("a", "BRVO", 2.0, "2024-03-08T10:00:00")]
    got = daily_trend(trades(spark, rows), days=2).orderBy("stock", "day").select("close_price", "previous_close", "change_percent", "average_close").collect()
    assert same(
        got,
        [
            (10.0, None, None, 10.0),
            (15.0, 10.0, 50.0, 12.5),
            (0.0, 15.0, -100.0, 7.5),
            (3.0, 0.0, None, 1.5),
            ("nan", 3.0, "nan", "nan"),
            (6.0, "nan", None, "nan"),
            (2.0, None, None, 2.0),
        ],
    )


SUMMARY = "day date, stock string, most_recent_price double, last_day_price double"


def test_movers_are_cut_by_change_and_then_by_stock(spark):
    day, other = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    prices = {"D": 12.0, "B": 12.0, "a": 12.0, "C": 15.0, "E": 9.0, "F": 5.0, "G": 10.0, "H": NAN, "I": None}
    rows = [(day, stock, price, 10.0) for stock, price in prices.items()]
    rows += [(day, "J", 9.0, 0.0), (day, "K", 9.0, -1.0), (day, "L", 9.0, NAN), (day, "M", 9.0, None), (other, "D", 11.0, 10.0)]
    got = biggest_moves(spark.createDataFrame(rows, SUMMARY), k=3).orderBy("day", "direction", "position").collect()
    assert [(r["day"], r["direction"], r["position"], r["stock"], round(r["change_percent"])) for r in got] == [
        (day, "gainer", 1, "C", 50),
        (day, "gainer", 2, "B", 20),
        (day, "gainer", 3, "D", 20),
        (day, "loser", 1, "F", -50),
        (day, "loser", 2, "E", -10),
        (other, "gainer", 1, "D", 10),
    ]


def test_movers_are_cut_before_the_shuffle(spark):
    plan = plan_text(biggest_moves(spark.createDataFrame([], SUMMARY), k=3))
    assert plan.count("WindowGroupLimit") == 2 and "Partial" in plan[plan.index("Exchange") :]
