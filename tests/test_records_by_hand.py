"""Reports over landed records and change events on made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from fixtures import write_tables

from tickstream.plans import changes, history, records
from tickstream.sources.schemas import CHANGE_EVENT_SCHEMA, TRADE_RECORD_SCHEMA


def record(oid, stock, side, price, time, label, previous="10"):
    return ({"$oid": oid}, previous, stock, side, price, time, f"landing/trades_{label}_c00.json")


ROWS = [
    record("a", "ALFA", "buy", "10", "2024-03-04T09:15:00", "20240304091530"),
    record("a", "ALFA", "buy", "10", "2024-03-04T09:15:10", "20240304091530"),  # repeated in the same file
    record("a", "ALFA", "buy", "10", "2024-03-04T11:00:00", "20240304110030"),  # a replay on the same day
    record("a", "ALFA", "buy", "10", "2024-03-05T09:00:00", "20240305090000"),  # and on the next
    record("a", "ALFA", "buy", "11", "2024-03-05T09:00:01", "20240305090000"),  # an edit is no replay
    record("b", "ALFA", "Sell", "12", "2024-03-04T09:15:00", "20240304091701"),  # lands 121 s late
    record("c", "ALFA", None, "junk", None, "20240304091701"),
    record("d", None, "buy", "1", "2024-03-04T09:16:01", "20240304091701"),  # 60 s is in time
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("records"), trade_records=spark.createDataFrame(ROWS, TRADE_RECORD_SCHEMA))


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_side_summary(spark, tables):
    got = rows_of(records.stock_side_summary(spark, tables), "side")
    assert got == [("ALFA", "buy", 5, 10.0, 11.0), ("ALFA", "other", 1, None, None), ("ALFA", "sell", 1, 12.0, 12.0)]


def test_replays_come_from_an_earlier_file(spark, tables):
    got = rows_of(records.replayed_records(spark, tables), "landing_day")
    assert got == [(dt.date(2024, 3, 4), 6, 1, 1), (dt.date(2024, 3, 5), 2, 1, 1)]


def test_landing_delays_and_file_stats(spark, tables):
    delays = rows_of(records.landing_delay_report(spark, tables), "landing_day")
    assert delays == [(dt.date(2024, 3, 4), 6, 5, 1, 121.0), (dt.date(2024, 3, 5), 2, 2, 0, 0.0)]
    third = rows_of(records.landing_file_stats(spark, tables), "landed_file")[1]
    assert third[1:] == (3, 1, dt.datetime(2024, 3, 4, 9, 15), dt.datetime(2024, 3, 4, 9, 16, 1), dt.datetime(2024, 3, 4, 9, 17, 1))


def test_retention_replaces_an_older_version(spark, tables):
    kept = records.retained_trades(spark, tables, cutoff="2024-03-05")
    assert sorted(r["price"] for r in kept.collect()) == ["10", "11"]
    assert "/v=1/" in kept.inputFiles()[0]


def test_late_rows_of_closed_days_are_dropped(spark, tmp_path):
    rows = [
        record("a", "ALFA", "buy", "1", "2024-03-04T15:00:00", "20240304150000"),
        record("b", "ALFA", "buy", "2", "2024-03-05T09:00:00", "20240305090000"),
        record("c", "ALFA", "buy", "3", "2024-03-04T15:10:00", "20240306090000"),  # its day closed two batches ago
        record("d", "ALFA", "buy", "4", "2024-03-05T15:10:00", "20240306090000"),  # its day is still open
    ]
    tables = write_tables(tmp_path, trade_records=spark.createDataFrame(rows, TRADE_RECORD_SCHEMA))
    got = history.stream_daily_summary(spark, tables).select("day", "total_transactions", "max_price")
    assert rows_of(got, "day") == [(dt.date(2024, 3, 4), 1, 1.0), (dt.date(2024, 3, 5), 2, 4.0)]


def test_routes_count_events_and_documents(spark, tmp_path):
    time = dt.datetime(2024, 3, 4, 9)
    rows = [("1", "insert", ("bourse", "fills"), None, time, "{}"), ("2", "delete", ("bourse", "fills"), None, time + dt.timedelta(1), None), ("3", "invalidate", ("bourse", None), None, time, None)]
    tables = write_tables(tmp_path, change_events=spark.createDataFrame(rows, CHANGE_EVENT_SCHEMA))
    assert rows_of(changes.namespace_topic_routes(spark, tables), "db") == [("bourse", "fills", "tradecap.bourse.fills", 2, 1, time, time + dt.timedelta(1))]
