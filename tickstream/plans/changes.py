"""Jobs over the exported change events of the trade collection.

Streaming jobs read a folder of change-event files; the stored export is published into it
in slices ordered by wall time (equivalently, resume token), as a change stream delivers
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.board import to_board
from tickstream.operators.changes import (
    TOPIC_PREFIX,
    TRADE_COLL,
    TRADE_DB,
    capture_messages,
    change_documents,
    change_landing_lines,
    change_trades,
    rejected_documents,
    topic_name,
)
from tickstream.operators.collection import document_versions, token_ranges
from tickstream.operators.messages import landed_messages
from tickstream.operators.summary import freshness, summarize
from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.session import job, job_workspace
from tickstream.sources.landing import LandingTable
from tickstream.sources.schemas import CAPTURED_MESSAGE_SCHEMA
from tickstream.sources.snapshot import SnapshotStore
from tickstream.sources.tables import read_change_events
from tickstream.sources.topics import MessageTable
from tickstream.streaming.capture import CaptureJob
from tickstream.streaming.collection import CollectionSummary, ReplicaJob
from tickstream.streaming.landing import LandingJob
from tickstream.streaming.replay import replay_groups
from tickstream.streaming.summary import CHANGE_TIE_BREAK, SummaryJob

CAPTURE_COLUMNS = ["token", "topic", "key", "value", "timestamp"]


@job
def change_document_rows(spark: SparkSession, tables_dir: str, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    return change_documents(read_change_events(spark, tables_dir), db, coll)


@job
def rejected_change_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-collection documents that cannot be summarised, written to a quarantine table."""
    out = f"{job_workspace(spark, 'change-quarantine')}/quarantine"
    rejected_documents(read_change_events(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


@job
def namespace_topic_routes(spark: SparkSession, tables_dir: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Every captured namespace with its topic, events, documents and time span."""
    ev = read_change_events(spark, tables_dir).where(F.col("ns.db").isNotNull() & F.col("ns.coll").isNotNull())
    per_ns = ev.groupBy(F.col("ns.db").alias("db"), F.col("ns.coll").alias("coll")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("fullDocument").alias("documents"),
        F.min("wallTime").alias("first_time"),
        F.max("wallTime").alias("last_time"),
    )
    return per_ns.select(
        "db", "coll", topic_name(prefix, F.col("db"), F.col("coll")).alias("topic"),
        "events", "documents", "first_time", "last_time",
    )


@job
def capture_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages of the trade collection's documents, written to a message table."""
    table = MessageTable(f"{job_workspace(spark, 'capture')}/topic", CAPTURED_MESSAGE_SCHEMA)
    table.publish(capture_messages(read_change_events(spark, tables_dir)))
    return table.read(spark).select(*CAPTURE_COLUMNS)


@job
def land_change_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the trade collection's object documents stamped with the change time,
    partitioned by date; documents that are not objects go to the quarantine."""
    table = LandingTable(spark, f"{job_workspace(spark, 'land-changes')}/landing")
    table.append(change_landing_lines(read_change_events(spark, tables_dir)), 0)
    return landed_messages(table.read()).select("token", "received_date", "document")


@job
def change_feed_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock summary straight from the change documents, timed by change time."""
    trades = change_trades(read_change_events(spark, tables_dir))
    return summarize(trades, time_col="received_ts", tie_break=("token",))


@job
def change_feed_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch chain from change events to the board: namespace filter, documents, stamped
    landing table, summary snapshot, board and freshness."""
    ws = job_workspace(spark, "change-board")
    table = LandingTable(spark, f"{ws}/landing")
    table.append(change_landing_lines(read_change_events(spark, tables_dir), need_stock=True), 0)
    trades = accepted_trades(typed_trades(table.read_records(), keep=["received_token"]))
    store = SnapshotStore(spark, f"{ws}/snapshot")
    store.upsert(summarize(trades, tie_break=CHANGE_TIE_BREAK), 0)
    current = store.current()
    freshness(current).write.parquet(f"{ws}/freshness")
    return to_board(current)


# --- streaming capture ---------------------------------------------------------------------


def time_slices(events: DataFrame, slices: int, order_col: str = "wallTime") -> list[DataFrame]:
    """The events cut into ``slices`` consecutive ranges of ``order_col``."""
    if slices <= 1:
        return [events]
    if order_col == "token":
        # Tokens are fixed-width upper-case hex rising with wall time; cut on the text.
        qs = events.agg(F.percentile_approx(F.conv(F.substring("token", 1, 15), 16, 10).cast("double"),
                                            [i / slices for i in range(1, slices)]).alias("q")).first()["q"]
        key = F.conv(F.substring("token", 1, 15), 16, 10).cast("double")
    else:
        key = F.unix_micros(F.col(order_col)).cast("double")
        qs = events.agg(F.percentile_approx(key, [i / slices for i in range(1, slices)]).alias("q")).first()["q"]
    if not qs:
        return [events]
    cuts = [None, *qs, None]
    out = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > F.lit(lo))
        if hi is not None:
            cond = cond & (key <= F.lit(hi))
        out.append(events.where(cond | (key.isNull() & F.lit(lo is None))))
    return out


def _capture_parts(spark: SparkSession, job: str):
    ws = job_workspace(spark, job)
    events_dir = f"{ws}/events"
    topic = MessageTable(f"{ws}/topic", CAPTURED_MESSAGE_SCHEMA)
    return ws, events_dir, topic


def _publish_events(events_dir: str):
    return lambda part: part.write.mode("append").parquet(events_dir)


@job
def change_feed_stream_capture(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """Capture change events as a stream, slice by slice, publishing each document once."""
    ws, events_dir, topic = _capture_parts(spark, "stream-capture")
    job = CaptureJob(events_dir, topic, f"{ws}/checkpoints")
    parts = time_slices(read_change_events(spark, tables_dir), slices)
    replay_groups(parts, _publish_events(events_dir), lambda: job.run_available(spark))
    return topic.read(spark).select(*CAPTURE_COLUMNS)


@job
def resume_change_capture(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Capture in token order over several runs with a stop between them; each run resumes
    from the position the previous one saved."""
    ws, events_dir, topic = _capture_parts(spark, "resume-capture")
    parts = time_slices(read_change_events(spark, tables_dir), runs, order_col="token")
    replay_groups(
        parts,
        _publish_events(events_dir),
        lambda: CaptureJob(events_dir, topic, f"{ws}/checkpoints").run_available(spark),
    )
    return topic.read(spark).select(*CAPTURE_COLUMNS)


@job
def change_feed_stream_board(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """The whole streaming chain: change events -> topic -> landing table -> running summary
    -> snapshot -> board, every stage resuming from its own checkpoint."""
    ws, events_dir, topic = _capture_parts(spark, "change-stream-board")
    table = LandingTable(spark, f"{ws}/landing")
    store = SnapshotStore(spark, f"{ws}/snapshot")
    capture = CaptureJob(events_dir, topic, f"{ws}/checkpoints/capture")
    land = LandingJob(topic, table, f"{ws}/checkpoints/landing", topic=None, position={"token": "token"})
    summary = SummaryJob(table.accepted_path, store, f"{ws}/checkpoints/summary", tie_break=CHANGE_TIE_BREAK)

    def run() -> None:
        capture.run_available(spark)
        land.run_available(spark)
        summary.run_available(spark)

    replay_groups(time_slices(read_change_events(spark, tables_dir), slices), _publish_events(events_dir), run)
    current = store.current()
    freshness(current).write.mode("overwrite").parquet(f"{ws}/freshness")
    return to_board(current)


# --- the collection itself -----------------------------------------------------------------


@job
def mirror_trade_collection(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """The documents that the trade collection holds after all of its changes, from a replica that
    takes them in as they arrive, over several runs on one checkpoint."""
    ws, events_dir, _ = _capture_parts(spark, "mirror-collection")
    replica = ReplicaJob(events_dir, f"{ws}/replica", f"{ws}/checkpoints/replica")
    parts = time_slices(read_change_events(spark, tables_dir), slices, order_col="token")
    replay_groups(parts, _publish_events(events_dir), lambda: replica.run_available(spark))
    return replica.documents(spark)


@job
def live_collection_summary(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """The per-stock summary over the trades that the collection holds now: an edit replaces a
    trade's old price, and a deleted trade no longer counts."""
    ws, events_dir, _ = _capture_parts(spark, "live-summary")
    summary = CollectionSummary(spark, f"{ws}/summary")
    replica = ReplicaJob(events_dir, f"{ws}/replica", f"{ws}/checkpoints/replica", publishers=[summary])
    parts = time_slices(read_change_events(spark, tables_dir), slices, order_col="token")
    replay_groups(parts, _publish_events(events_dir), lambda: replica.run_available(spark))
    return summary.current()


@job
def trade_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every trade document with the period in which it was valid."""
    ordered = f"{job_workspace(spark, 'version-history')}/events"
    token_ranges(read_change_events(spark, tables_dir)).write.parquet(ordered)
    return document_versions(spark.read.parquet(ordered))
