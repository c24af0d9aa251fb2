"""The landing table of a stream: purges while it lands, repeated batches, and one parse."""

import datetime as dt
import json

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from test_plans import plan_text

from tickstream.operators.messages import landed_messages, landing_lines
from tickstream.operators.trades import rejected_records
from tickstream.plans import topic
from tickstream.session import apply_job_settings
from tickstream.sources.landing import LandingTable, land_records, read_landing
from tickstream.sources.schemas import TOPIC_MESSAGE_SCHEMA, TRADE_RECORD_SCHEMA
from tickstream.sources.topics import MessageTable
from tickstream.streaming.landing import LandingJob

TOPIC = "tradecap.bourse.fills"


def made_up_messages(spark, days, start=0):
    """One accepted message for each day of March given, and one rejected."""
    rows = [
        (None, bytearray(json.dumps({"stock": "ALFA"}).encode() if n < len(days) else b"{bad"), TOPIC, 0, start + n, dt.datetime(2024, 3, day, 12), 0)
        for n, day in enumerate([*days, 28])
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def days_of(df):
    return sorted(r[0].day for r in df.select("received_date").collect())


def drained(spark, table, checkpoint):
    """Days of the lines that a stream over the table gives now."""
    days = []
    query = (
        table.read_stream()
        .writeStream.foreachBatch(lambda batch, _: days.extend(days_of(batch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sorted(days)


def test_purges_while_messages_keep_landing(spark, tmp_path):
    source = MessageTable(str(tmp_path / "topic"))
    table = LandingTable(spark, str(tmp_path / "landing"))
    job = LandingJob(source, table, str(tmp_path / "checkpoint"))
    reader = str(tmp_path / "reader")

    source.publish(made_up_messages(spark, [1, 2, 20, 26]))
    job.run_available(spark)
    assert days_of(table.read()) == drained(spark, table, reader) == [1, 2, 20, 26]

    older = table.read()
    table.purge_before("2024-03-20")
    assert days_of(table.read()) == [20, 26]
    assert days_of(older) == [1, 2, 20, 26]  # a reader that had listed the files can finish

    # A purged day that arrives late stays away; the writer and the old stream go on.
    source.publish(made_up_messages(spark, [2, 21, 27], start=10))
    job.run_available(spark)
    assert days_of(table.read()) == [20, 21, 26, 27]
    assert drained(spark, table, reader) == [21, 27]
    assert drained(spark, table, str(tmp_path / "new-reader")) == [20, 21, 26, 27]

    table.purge_before("2024-03-26")
    assert days_of(table.read()) == [26, 27]
    assert not list((tmp_path / "landing").glob("batches/*/*/received_date=2024-03-0*"))
    assert table.rejects().count() == 2

    # After a restart the same table is read and purged by a new object.
    again = LandingTable(spark, str(tmp_path / "landing"))
    assert days_of(again.read()) == [26, 27]
    again.purge_before("2024-03-27")
    assert days_of(table.read()) == [27]


def test_a_repeated_batch_lands_once(spark, tmp_path):
    table = LandingTable(spark, str(tmp_path / "landing"))
    lines = landing_lines(made_up_messages(spark, [4, 5]))
    assert table.append(lines, 0)
    assert not table.append(lines, 0)
    assert landed_messages(table.read()).count() == 2


def test_landing_reads_and_parses_each_message_once(spark, data_root):
    messages = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    plan = plan_text(landing_lines(messages))
    assert plan.count("FileScan") == 1
    # The value, a string's content, and the own digits of long numbers, which are rare.
    assert plan.count("from_json(") == 3


def test_retention_keeps_what_landed_since_the_cutoff(spark, data_root):
    tables = f"{data_root}/sf0.001"
    landed = {(r["partition"], r["offset"]): r for r in topic.land_topic_messages(spark, tables).collect()}
    kept = topic.live_landing_retention(spark, tables).collect()
    assert {(r["partition"], r["offset"]) for r in kept} == {k for k, r in landed.items() if r["received_date"] >= dt.date(2024, 3, 25)}
    for r in kept:
        whole = landed[r["partition"], r["offset"]]
        assert (r["received_time"], json.loads(r["document"])) == (whole["received_time"], json.loads(whole["document"]))
        assert r["landing_label"] == "".join(c for c in whole["received_time"][:19] if c.isdigit())
    assert len(kept) == len({(r["partition"], r["offset"]) for r in kept})


def test_restored_messages_decode_to_the_same_trades(spark, data_root):
    from tickstream.operators.messages import decoded_trades
    from tickstream.plans import records

    tables = f"{data_root}/odd"
    columns = ["trade_id", "stock", "type", "price", "previous_price"]
    messages = topic.restore_topic_from_landing(spark, tables)
    numbered = messages.withColumns({"partition": F.lit(0), "offset": F.lit(0)})
    got = decoded_trades(numbered).select(*columns).collect()
    expected = records.typed_trade_rows(spark, tables).select(*columns).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    times = messages.select("timestamp", F.get_json_object(F.get_json_object("value", "$"), "$.received_time").alias("t")).where("timestamp is not null")
    assert messages.count() == spark.read.parquet(f"{tables}/trade_records.parquet").count()
    assert times.count() > 0


def test_restored_times_are_instants(spark):
    from tickstream.operators.messages import restored_messages
    from tickstream.sources.schemas import TRADE_RECORD_SCHEMA

    rows = [(None, None, "ALFA", None, None, time, "f") for time in ("2024-03-04T09:15:00.000001", "junk", None)]
    out = restored_messages(spark.createDataFrame(rows, TRADE_RECORD_SCHEMA))
    assert [r[0] for r in out.select(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()] == ["2024-03-04 03:45:00.000001", None, None]


def test_rows_go_to_their_day_without_a_sort(spark, tmp_path):
    apply_job_settings(spark)
    spark.sql(f"create table landed_lines (value string, day string) using text partitioned by (day) location '{tmp_path}/lines'")
    try:
        plan = spark.sql("explain insert into landed_lines select cast(id as string), cast(id % 9 as string) from range(100)").first()[0]
    finally:
        spark.sql("drop table landed_lines")
    assert "Sort" not in plan


def test_tasks_put_the_files_of_a_batch_in_place(spark, tmp_path, monkeypatch):
    options, option = {}, DataFrameWriter.option

    def recorded(writer, key, value):
        options[key] = value
        return option(writer, key, value)

    monkeypatch.setattr(DataFrameWriter, "option", recorded)
    table = LandingTable(spark, str(tmp_path / "landing"))
    table.append(landing_lines(made_up_messages(spark, [4, 5]), TOPIC), 0, max_records_per_file=1)
    assert options["mapreduce.fileoutputcommitter.algorithm.version"] == 2
    assert days_of(table.read()) == [4, 5]


def test_resumed_landing_takes_many_files_in_few_batches(spark, tmp_path, monkeypatch):
    made_up_messages(spark, range(1, 25)).repartition(12).write.parquet(f"{tmp_path}/topic_messages.parquet")
    batches, append = [], LandingTable.append

    def counted(table, lines, batch_id, *rest):
        batches.append(batch_id)
        return append(table, lines, batch_id, *rest)

    monkeypatch.setattr(LandingTable, "append", counted)
    # Every slice of the topic is published in as many files as the table has.
    monkeypatch.setattr(MessageTable, "publish", lambda table, rows: rows.repartition(12).write.mode("append").parquet(table.path))
    landed = topic.resume_topic_landing(spark, str(tmp_path))
    assert days_of(landed) == list(range(1, 25))
    assert len(set(batches)) < 15


def test_text_lines_read_alike_without_variants(spark, tmp_path):
    # Made-up texts that look like other kinds of JSON, or need escapes.
    texts = ["", " ", "1.50", "null", '{"stock":"X"}', 'a"b\\c\n\u00e9\U0001f600\x01', None]
    rows = [(None if n == 2 else (t,), t, t, t, t, t, "landing/trades_20240304091500_c00.json") for n, t in enumerate(texts)]
    land_records(spark.createDataFrame(rows, TRADE_RECORD_SCHEMA), str(tmp_path))
    text, general = (read_landing(spark, str(tmp_path), text_only=t) for t in (True, False))
    assert text.columns == general.columns
    assert sorted(map(repr, text.collect())) == sorted(map(repr, general.collect()))
    assert sorted(repr(r["stock"]) for r in text.collect()) == sorted(map(repr, texts))
    plan = plan_text(rejected_records(text))
    assert "variant" not in plan and "PushedFilters: [IsNull(stock)]" in plan
