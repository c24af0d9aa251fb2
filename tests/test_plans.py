"""Shape of the physical plans: no Python in the hot path, one shuffle for the summary,
pruned and pushed-down scans."""

import os

from fixtures import edge_record_rows

from tickstream.operators.messages import decode, decoded_trades, quarantined
from tickstream.plans import records, topic
from tickstream.sources.landing import land_records
from tickstream.sources.schemas import TRADE_RECORD_SCHEMA
from tickstream.sources.snapshot import SnapshotStore
from tickstream.sources.tables import read_topic_messages
from tickstream.streaming.summary import SummaryJob, Trigger


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_has_one_exchange_and_no_python(spark, data_root):
    df = records.stock_summary(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = records.stock_price_range(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = plan_text(df)
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "stock" in read_schema and "price" in read_schema
    assert "previousPrice" not in read_schema and "received_time" not in read_schema
    assert "landed_file" not in read_schema


def test_topic_filter_is_pushed_to_the_scan(spark, data_root):
    df = topic.decoded_trade_rows(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,tradecap.bourse.fills)]" in plan
    assert "Python" not in plan


def test_each_message_value_is_parsed_once_per_operator(spark, data_root):
    # The document expression holds two parses (plain, then doubly encoded, which runs only
    # when the first gives no object). The filter Spark pushes below the projection may hold
    # one copy of it and the projection another; more copies would parse every value again.
    messages = read_topic_messages(spark, os.path.join(data_root, "sf0.001"))
    for df in (decoded_trades(messages), quarantined(decode(messages))):
        # The scan node only lists the filter it was handed; it evaluates nothing.
        operators = [line for line in plan_text(df).split("\n") if "FileScan" not in line]
        assert sum(line.count("from_json(") for line in operators) <= 4


def test_running_summary_combines_before_its_shuffle_and_state(spark, tmp_path):
    # A stock holding a large share of the rows must reach the state store as partial rows,
    # one per task and micro-batch, not as its raw rows.
    landing = str(tmp_path / "landing")
    land_records(spark.createDataFrame(edge_record_rows(), TRADE_RECORD_SCHEMA), landing)
    job = SummaryJob(landing, SnapshotStore(spark, str(tmp_path / "snapshot")), str(tmp_path / "ckpt"))
    (query,) = job.start(spark, Trigger(available_now=True))
    query.awaitTermination()
    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert "StateStoreSave" in plan and "StateStoreRestore" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    below_shuffle = plan[plan.index("Exchange hashpartitioning"):]
    assert "partial_count" in below_shuffle and "partial_min" in below_shuffle
    assert "Python" not in plan and "ArrowEval" not in plan
