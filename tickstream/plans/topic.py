"""Jobs over the trade topic: decoding, quality, landing and the topic's price board.

Streaming jobs read a message table; the stored topic table is published into it in
offset order, in as many slices as a job asks for, the way a producer appends to a topic.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions import landing_label_text, parse_local_time
from tickstream.operators.board import to_board
from tickstream.operators.messages import (
    ACCEPTED,
    OTHER_TOPIC,
    TRADE_TOPIC,
    decode,
    decoded_trades,
    field_report,
    landed_messages,
    on_topic,
    quarantined,
    restored_messages,
)
from tickstream.operators.summary import freshness, summarize
from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.session import job, job_workspace
from tickstream.sources.landing import LandingTable
from tickstream.sources.snapshot import SnapshotStore, summary_schema
from tickstream.sources.tables import read_topic_messages, read_trade_records
from tickstream.sources.topics import MessageTable
from tickstream.streaming.landing import LandingJob
from tickstream.streaming.replay import replay_groups
from tickstream.streaming.summary import TOPIC_TIE_BREAK, SummaryJob, Trigger, await_batches

# Topic positions order a stock's messages when their times tie.
POSITION_TIE_BREAK = ("partition", "offset")
# First landing day that end-of-day retention keeps.
DEFAULT_RETENTION_CUTOFF = "2024-03-25"
LANDED_COLUMNS = ["partition", "offset", "received_time", "received_date", "document"]


@job
def decode_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade-topic message with its encoding (double, plain or null) and document."""
    dec = decode(on_topic(read_topic_messages(spark, tables_dir)))
    return dec.select("partition", "offset", "encoding", F.col("doc_text").alias("document"))


@job
def decoded_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_trades(read_topic_messages(spark, tables_dir))


@job
def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-topic messages that cannot be landed, written to a quarantine table."""
    out = f"{job_workspace(spark, 'topic-quarantine')}/quarantine"
    quarantined(decode(on_topic(read_topic_messages(spark, tables_dir)))).write.parquet(out)
    return spark.read.parquet(out)


@job
def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per partition and outcome (accepted, a rejection reason, or another topic)."""
    dec = decode(read_topic_messages(spark, tables_dir))
    on_trade_topic = F.col("topic") == F.lit(TRADE_TOPIC)
    outcome = F.when(on_trade_topic, F.col("outcome")).otherwise(F.lit(OTHER_TOPIC))
    return (
        dec.select("partition", outcome.alias("outcome"), F.coalesce(on_trade_topic, F.lit(False)).alias("topic_ok"))
        .groupBy("partition", "outcome", "topic_ok")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


@job
def document_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and kinds of value the topic's trade documents carry, and which of them the
    reader's schema does not expect."""
    return field_report(decode(on_topic(read_topic_messages(spark, tables_dir))))


@job
def topic_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the trade topic: messages, first and last offsets and times, and
    how many messages are accepted."""
    dec = decode(on_topic(read_topic_messages(spark, tables_dir)))
    return dec.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("outcome") == F.lit(ACCEPTED)).alias("accepted"),
    )


@job
def topic_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock summary straight from the topic, timed by broker time, ties by position."""
    trades = decoded_trades(read_topic_messages(spark, tables_dir))
    return summarize(trades, time_col="received_ts", tie_break=POSITION_TIE_BREAK)


# --- publishing the stored topic into a message table -------------------------------------


def offset_slices(messages: DataFrame, slices: int) -> list[DataFrame]:
    """The messages cut into ``slices`` consecutive offset ranges (per partition)."""
    if slices <= 1:
        return [messages]
    bounds = messages.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return [messages]
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, (hi - lo + slices) // slices)
    piece = F.floor((F.col("offset") - F.lit(lo)) / F.lit(width))
    return [messages.where(piece == i) for i in range(slices)]


def _landing_parts(spark: SparkSession, job: str, **options):
    """The working folder of one run, its message table and the job that lands it."""
    ws = job_workspace(spark, job)
    topic = MessageTable(f"{ws}/topic")
    return ws, topic, LandingJob(topic, LandingTable(spark, f"{ws}/landing"), f"{ws}/checkpoints/landing", **options)


def read_landed(table: LandingTable) -> DataFrame:
    """The landing table as landed messages: position, arrival stamp, date and document."""
    return landed_messages(table.read()).select(*LANDED_COLUMNS)


@job
def land_topic_messages(spark: SparkSession, tables_dir: str, max_records_per_file: int | None = None) -> DataFrame:
    """Land every accepted trade message as a stamped JSON document, partitioned by arrival
    date, quarantining the rest; returns the landing table."""
    _, topic, landing = _landing_parts(spark, "land-topic", max_records_per_file=max_records_per_file)
    topic.publish(read_topic_messages(spark, tables_dir))
    landing.run_available(spark)
    return read_landed(landing.table)


@job
def drain_landing_on_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land everything pending and stop; a second run on the same checkpoint adds nothing."""
    _, topic, landing = _landing_parts(spark, "drain-landing")
    topic.publish(read_topic_messages(spark, tables_dir))
    landing.run_available(spark)
    landing.run_available(spark)
    return read_landed(landing.table)


@job
def timed_landing_flush(
    spark: SparkSession, tables_dir: str, interval: str = "5 seconds", slices: int = 3
) -> DataFrame:
    """Land continuously on an interval trigger while messages keep arriving."""
    _, topic, landing = _landing_parts(spark, "timed-landing")
    parts = offset_slices(read_topic_messages(spark, tables_dir), slices)
    topic.publish(parts[0])
    query = landing.start(spark, Trigger(interval=interval))
    try:
        # Messages keep arriving while the job runs; each interval lands what came since.
        for part in parts[1:]:
            topic.publish(part)
        query.processAllAvailable()
    finally:
        query.stop()
    return read_landed(landing.table)


def _run_then_stop_midway(spark: SparkSession, job: LandingJob) -> None:
    """Start the job, let it commit at least one micro-batch, and stop it wherever it is."""
    query = job.start(spark, Trigger(interval="0 seconds"))
    try:
        await_batches([query])
    finally:
        query.stop()


@job
def resume_topic_landing(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """Land the topic over several runs on one checkpoint: each run continues from the saved
    positions, one run is stopped mid-way, and the last run drains the rest."""
    _, topic, landing = _landing_parts(spark, "resume-landing")
    # Small batches let the stop fall between two of them; the other runs take all there is at once.
    stopped = replace(landing, source=replace(topic, max_files_per_trigger=1))
    for i, part in enumerate(offset_slices(read_topic_messages(spark, tables_dir), slices)):
        topic.publish(part)
        if i == 1:
            _run_then_stop_midway(spark, stopped)
        else:
            landing.run_available(spark)
    landing.run_available(spark)
    return read_landed(landing.table)


@job
def live_landing_retention(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_RETENTION_CUTOFF, slices: int = 3
) -> DataFrame:
    """Purge landing days before ``cutoff`` from the live table, once between two micro-batches
    of the landing stream and once after the last; returns what the table then holds."""
    _, topic, landing = _landing_parts(spark, "live-retention")
    parts = offset_slices(read_topic_messages(spark, tables_dir), slices)
    topic.publish(parts[0])
    query = landing.start(spark, Trigger(interval="0 seconds"))
    try:
        for part in parts[1:]:
            query.processAllAvailable()
            landing.table.purge_before(cutoff)
            topic.publish(part)
        query.processAllAvailable()
    finally:
        query.stop()
    landing.table.purge_before(cutoff)
    label = landing_label_text(parse_local_time("received_time"))
    return read_landed(landing.table).select("partition", "offset", label.alias("landing_label"), "received_time", "document")


@job
def landing_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land accepted messages and read the landing table back as typed trades."""
    _, topic, landing = _landing_parts(spark, "landing-roundtrip")
    topic.publish(read_topic_messages(spark, tables_dir))
    landing.run_available(spark)
    return accepted_trades(typed_trades(landing.table.read_records(), keep=["received_partition", "received_offset"])).select(
        F.col("received_partition").alias("partition"),
        F.col("received_offset").alias("offset"),
        "trade_id",
        "stock",
        "type",
        "price",
        "previous_price",
        "received_ts",
    )


@job
def roll_landing_files(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Land with at most ``cap`` records per file; per arrival date, the records and files
    written and the largest file."""
    _, topic, landing = _landing_parts(spark, "roll-landing", max_records_per_file=cap)
    topic.publish(read_topic_messages(spark, tables_dir))
    landing.run_available(spark)
    lines = landing.table.read().select("received_date", F.input_file_name().alias("file"))
    per_file = lines.groupBy("received_date", "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("received_date").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"), F.max("n").alias("largest_file")
    )


def _topic_summary_stream(spark: SparkSession, topic: MessageTable, ws: str) -> tuple[SnapshotStore, list]:
    """Streaming summary straight off the topic into a snapshot, plus the quarantine."""
    store = SnapshotStore(spark, f"{ws}/snapshot", schema=summary_schema(time_type=T.TimestampType()))
    msgs = topic.read_stream(spark)
    trades = decoded_trades(msgs)
    summary = summarize(trades, time_col="received_ts", tie_break=POSITION_TIE_BREAK)
    q1 = (
        summary.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: store.upsert(df, bid))
        .option("checkpointLocation", f"{ws}/checkpoints/summary")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        quarantined(decode(on_topic(msgs)))
        .writeStream.format("parquet")
        .option("path", f"{ws}/quarantine")
        .option("checkpointLocation", f"{ws}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return store, [q1, q2]


@job
def topic_price_board(spark: SparkSession, tables_dir: str, slices: int = 2) -> DataFrame:
    """Price board straight from the topic: a streaming summary subscribed from the earliest
    position, restarted between slices, upserting the snapshot; board from the snapshot."""
    ws = job_workspace(spark, "topic-board")
    topic = MessageTable(f"{ws}/topic")
    store = None
    for part in offset_slices(read_topic_messages(spark, tables_dir), slices):
        topic.publish(part)
        store, queries = _topic_summary_stream(spark, topic, ws)
        for q in queries:
            q.awaitTermination()
    current = store.current()
    freshness(current).write.mode("overwrite").parquet(f"{ws}/freshness")
    return to_board(current)


@job
def topic_stream_price_board(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """The streaming chain topic -> landing table -> running summary -> snapshot -> board."""
    ws, topic, landing = _landing_parts(spark, "topic-stream-board")
    store = SnapshotStore(spark, f"{ws}/snapshot")
    summary_job = SummaryJob(landing.table.accepted_path, store, f"{ws}/checkpoints/summary", tie_break=TOPIC_TIE_BREAK)

    def run() -> None:
        landing.run_available(spark)
        summary_job.run_available(spark)

    replay_groups(offset_slices(read_topic_messages(spark, tables_dir), slices), topic.publish, run)
    current = store.current()
    freshness(current).write.mode("overwrite").parquet(f"{ws}/freshness")
    return to_board(current)


@job
def restore_topic_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refill a lost topic from the landed records, its redundant copy; returns the messages."""
    messages = restored_messages(read_trade_records(spark, tables_dir))
    topic = MessageTable(f"{job_workspace(spark, 'restore-topic')}/topic", messages.schema)
    topic.publish(messages)
    return topic.read(spark).select("topic", "value", "timestamp", "landed_file")
