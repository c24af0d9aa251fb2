"""Jobs over tables without a row return their columns and no rows."""

import pytest

from tickstream.plans import changes, history, records, topic
from tickstream.sources.tables import table_path

TABLES = ("trade_records", "topic_messages", "change_events")


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(table_path(f"{data_root}/sf0.001", name)).limit(0).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize(
    "job",
    [
        records.trades_for_landing_day,
        topic.land_topic_messages,
        topic.drain_landing_on_stop,
        topic.roll_landing_files,
        topic.landing_roundtrip,
        topic.topic_stream_price_board,
        changes.land_change_documents,
        history.landing_stream_scan,
        history.current_snapshot_read,
        history.concurrent_board_reads,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    result = job(spark, empty_tables)
    assert result.columns and result.count() == 0
