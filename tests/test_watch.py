"""Alerts, market breadth, suspect prices and silences on made-up trades."""

import datetime as dt
import random

import pytest

from tickstream.operators.watch import breadth, far_from_typical, price_moves, silences
from tickstream.sources.landing import land_records
from tickstream.sources.schemas import TRADE_RECORD_SCHEMA
from tickstream.streaming.alerts import AlertJob

TRADES = "trade_id string, stock string, price double, previous_price double, received_ts timestamp_ntz, landed_file string"
NAN, INF = float("nan"), float("inf")
DAY = dt.datetime(2024, 3, 4)


def at(clock, day=4):
    return dt.datetime.fromisoformat(f"2024-03-{day:02}T{clock}")


def trades(spark, rows):
    return spark.createDataFrame([(*row, "made-up") for row in rows], TRADES)


def record(trade_id, price, clock):
    return ({"$oid": trade_id}, "100", "ALFA", "buy", price, f"2024-03-04T{clock}", "landing/trades_20240304091500.json")


def test_a_late_trade_makes_an_alert_earlier(spark, tmp_path):
    job = AlertJob(str(tmp_path / "landing"), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    expected = [
        ([record("c", "106", "10:00:00"), record("d", "104.99", "09:00:00")], [("up", "10:00", 106.0, 1)]),
        ([record("b", "105", "09:30:00"), record("e", "50", "11:00:00")], [("down", "11:00", 50.0, 1), ("up", "09:30", 105.0, 2)]),
        ([record("a", "107", "09:30:00"), record("f", "junk", "08:00:00")], [("down", "11:00", 50.0, 1), ("up", "09:30", 107.0, 3)]),
    ]
    for rows, alerts in expected:
        land_records(spark.createDataFrame(rows, TRADE_RECORD_SCHEMA), job.landing_dir)
        job.run_available(spark)
        got = job.alerts(spark).current().orderBy("direction").collect()
        assert [(r["direction"], r["alert_time"].strftime("%H:%M"), r["price"], r["moves"]) for r in got] == alerts
    # Each batch holds only what it made or corrected.
    assert [r[0] for r in job.alerts(spark).history().groupBy("batch_id").count().orderBy("batch_id").select("count").collect()] == [1, 2, 1]


def test_moves_need_a_price_and_a_base(spark):
    odd = [(None, 9.0), (9.0, None), (9.0, 0.0), (9.0, -1.0), (NAN, 1.0), (9.0, NAN), (INF, INF)]
    rows = [("a", "ALFA", price, base, at("09:00")) for price, base in odd] + [("a", "BRVO", 9.0, 1.0, None), ("a", "CHAR", INF, 1.0, at("09:00"))]
    assert [(r["stock"], r["change_percent"]) for r in price_moves(trades(spark, rows), 5).collect()] == [("CHAR", INF)]


def test_a_stock_keeps_its_side_until_its_next_trade_of_the_day(spark):
    rows = [
        ("a", "ALFA", 11.0, 10.0, at("09:01")),
        ("a", "BRVO", 9.0, 10.0, at("09:02")),
        ("a", "ALFA", 9.0, 10.0, at("09:16")),
        ("b", "ALFA", 10.0, 10.0, at("09:16")),  # the same time: the greater id comes last
        ("a", "CHAR", NAN, 10.0, at("09:30")),
        ("a", "BRVO", 12.0, 10.0, at("09:31")),
        ("a", "BRVO", 12.0, 10.0, at("09:00", day=5)),
    ]
    got = breadth(trades(spark, rows), dt.timedelta(minutes=5)).orderBy("interval_start").collect()
    assert [tuple(r) for r in got] == [
        (at("09:00"), 1, 1, 0),
        (at("09:15"), 0, 1, 1),
        (at("09:30"), 1, 0, 1),
        (at("09:00", day=5), 1, 0, 0),
    ]


def test_suspect_prices_are_judged_by_the_median_of_the_day(spark):
    prices = {"ALFA": [1.0, 2.0, 4.0, 4.0, 8.0, 8.1, 0.0, -1.0, NAN, INF], "BRVO": [10.0, 20.0, 50.0, 50.0], "CHAR": [0.0], "alfa": [900.0]}
    rows = [("a", stock, price, None, at("09:00")) for stock, listed in prices.items() for price in listed]
    got = far_from_typical(trades(spark, [*rows, ("a", "ALFA", 99.0, None, None)]), 2).collect()
    assert sorted((r["stock"], str(r["price"]), r["typical_price"]) for r in got) == [
        ("ALFA", "-1.0", 4.0), ("ALFA", "0.0", 4.0), ("ALFA", "1.0", 4.0), ("ALFA", "8.1", 4.0), ("ALFA", "inf", 4.0), ("ALFA", "nan", 4.0),
        ("BRVO", "10.0", 35.0), ("CHAR", "0.0", None),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_silences_match_the_sorted_times(spark, seed):
    dice = random.Random(seed)
    times = [DAY + dt.timedelta(seconds=dice.choice([60, 3600, 10**6]) * dice.randrange(300), microseconds=dice.randrange(2)) for _ in range(200)]
    limit = dt.timedelta(seconds=60)
    got = silences(trades(spark, [(None, None, None, None, t) for t in [*times, None]]), limit).collect()
    ordered = sorted(set(times))
    expected = [(a, b, (b - a).total_seconds()) for a, b in zip(ordered, ordered[1:]) if b - a > limit]
    assert sorted(map(tuple, got)) == expected


def test_nothing_to_watch(spark):
    none = trades(spark, [])
    for result in (price_moves(none, 5), breadth(none, dt.timedelta(minutes=5)), far_from_typical(none, 2), silences(none, dt.timedelta(seconds=1))):
        assert result.isEmpty()
