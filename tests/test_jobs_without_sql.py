"""Jobs whose output is not fixed exactly, checked against brute-force counts."""

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from tickstream.operators.messages import TRADE_TOPIC, decode, decoded_trades, field_report, received_date
from tickstream.plans import history, topic
from tickstream.sources.tables import read_topic_messages


def test_rolled_landing_files_respect_the_cap(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    cap = 7
    got = {r["received_date"]: r for r in topic.roll_landing_files(spark, tables, cap=cap).collect()}
    trades = decoded_trades(read_topic_messages(spark, tables))
    expected = {
        r["d"]: r["n"]
        for r in trades.groupBy(received_date(F.col("received_ts")).alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert set(got) == set(expected)
    for day, n in expected.items():
        row = got[day]
        assert row["records"] == n
        assert row["files"] >= math.ceil(n / cap)
        assert 1 <= row["largest_file"] <= cap


def test_concurrent_reads_see_whole_batches(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    reads = history.concurrent_board_reads(spark, tables).collect()
    final = {r["stock"]: r["total_transactions"] for r in reads if r["read_id"] == -1}
    snapshot = {r["stock"]: r["total_transactions"] for r in history.stream_summary_snapshot(spark, tables).collect()}
    assert final == snapshot
    groups = {}
    for r in reads:
        groups.setdefault(r["read_id"], []).append(r)
    for rows in groups.values():
        # One row per stock in every read, and counts never above the final ones.
        assert len({r["stock"] for r in rows}) == len(rows)
        assert all(r["total_transactions"] <= final[r["stock"]] for r in rows)


def test_field_report_counts_every_field_by_kind(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    times = {}
    documents = topic.decode_topic_values(spark, tables).where("document is not null")
    messages = read_topic_messages(spark, tables).where(F.col("topic") == TRADE_TOPIC).select("partition", "offset", "timestamp")
    rows = documents.join(messages.distinct(), ["partition", "offset"]).select("document", "timestamp").collect()
    for document, time in rows:
        for name, value in json.loads(document).items():
            times.setdefault((name, kinds[type(value)]), []).append(time)
    got = {(r["field"], r["kind"]): r for r in topic.document_field_report(spark, tables).collect()}
    assert {key: (r["messages"], r["first_time"], r["last_time"]) for key, r in got.items()} == {k: (len(t), min(t), max(t)) for k, t in times.items()}
    assert got["_id", "object"]["expected"] and got["price", "string"]["expected"]
    assert not got["price", "number"]["expected"] and not got["Stock", "string"]["expected"]


def test_every_kind_of_value_is_told_apart(spark):
    values = '{"a":"x","b":1,"c":1.5e300,"d":true,"e":{},"f":[],"g":null,"h":123456789012345678901234567890123456789012,"b":"last"}'
    decoded = decode(spark.createDataFrame([(values, dt.datetime(2024, 3, 4))], "value string, timestamp timestamp"))
    got = {r["field"]: r["kind"] for r in field_report(decoded).collect()}
    assert got == dict(a="string", b="string", c="number", d="boolean", e="object", f="array", g="null", h="number")
