"""Jobs of the running summary over the landing table read as a stream.

Jobs whose answer is defined per batch replay the landed trade records into a landing table
one landing day per micro-batch (batch 0 is the earliest day), so that every batch boundary
is reproducible: the snapshot's history, the changelog and the summary as of a given batch
are all defined by landing day. Jobs that only need the final snapshot start on the whole
landing table and read it as a backlog in bounded micro-batches.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.board import to_board
from tickstream.operators.summary import freshness, summarize
from tickstream.operators.trades import TYPED_TRADE_COLUMNS, accepted_trades, rejected_records, typed_trades
from tickstream.session import job, job_workspace
from tickstream.sources.batches import BatchTable
from tickstream.sources.landing import land_records, read_landing, read_landing_stream
from tickstream.sources.snapshot import SnapshotStore
from tickstream.sources.tables import read_trade_records
from tickstream.sources.versions import VersionedTable
from tickstream.streaming.daily import DAILY_KEYS, DailySummaryJob, daily_schema
from tickstream.streaming.publish import SummaryTopicPublisher, summary_from_messages
from tickstream.streaming.replay import LandingReplay
from tickstream.streaming.summary import AS_FILES_ARRIVE, SummaryJob, Trigger, await_batches, changed_rows, state_per_batch

DEFAULT_AS_OF_BATCH = 9
DEFAULT_RETENTION_CUTOFF = "2024-03-25"
DEFAULT_REFRESH_INTERVAL = "50 seconds"
# Files per micro-batch when a stream catches up on a backlog: with landing files of about
# 128 MB, one batch is about 128 GB, one task per file.
BACKLOG_FILES_PER_BATCH = 1000


class DayReplayRun:
    """One run of the streaming summary over landing days replayed in order."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, publish_messages: bool = False):
        self.spark = spark
        self.ws = job_workspace(spark, job)
        self.replay = LandingReplay(spark, read_trade_records(spark, tables_dir), self.ws)
        self.store = SnapshotStore(spark, f"{self.ws}/snapshot")
        self.messages = SummaryTopicPublisher(spark, f"{self.ws}/summary_topic") if publish_messages else None
        self.job = SummaryJob(
            self.replay.landing_dir,
            self.store,
            f"{self.ws}/checkpoints/summary",
            quarantine_dir=f"{self.ws}/quarantine",
            publishers=[self.messages] if self.messages else [],
            text_only=True,
        )

    def run_days(self, days=None) -> list[str]:
        return self.replay.run(lambda: self.job.start(self.spark, AS_FILES_ARRIVE), days)


@job
def stream_summary_snapshot(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int = BACKLOG_FILES_PER_BATCH
) -> DataFrame:
    """The durable snapshot after the streaming summary has taken in the whole landing table;
    equals the batch summary.

    The landing table is already there when the query starts, as after an outage or on a
    first run, so the query reads the backlog in micro-batches of at most
    ``max_files_per_trigger`` files and stops when it has caught up.
    """
    ws = job_workspace(spark, "stream-snapshot")
    landing = f"{ws}/landing"
    land_records(read_trade_records(spark, tables_dir), landing)
    store = SnapshotStore(spark, f"{ws}/snapshot")
    SummaryJob(
        landing,
        store,
        f"{ws}/checkpoints/summary",
        quarantine_dir=f"{ws}/quarantine",
        max_files_per_trigger=max_files_per_trigger,
        text_only=True,
    ).run_available(spark)
    return store.current()


@job
def late_trade_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running summary over landing days in file order, where replays and late files
    arrive after newer rows; state is kept for every stock without expiry."""
    run = DayReplayRun(spark, tables_dir, "late-trades")
    run.run_days()
    return run.store.current()


@job
def stream_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, the cumulative rows of only the stocks that batch touched."""
    run = DayReplayRun(spark, tables_dir, "changelog")
    run.run_days()
    return changed_rows(run.store)


@job
def upsert_summary_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot as it stood after each batch: every stock seen so far, per batch."""
    run = DayReplayRun(spark, tables_dir, "upsert-snapshot")
    run.run_days()
    return state_per_batch(run.store)


@job
def current_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's row from the newest committed batch that touched it."""
    run = DayReplayRun(spark, tables_dir, "snapshot-read")
    run.run_days()
    return run.store.current()


@job
def compact_snapshot_batches(spark: SparkSession, tables_dir: str, n: int = DEFAULT_AS_OF_BATCH) -> DataFrame:
    """Fold batches 0..n into a base snapshot; the current snapshot read is unchanged."""
    run = DayReplayRun(spark, tables_dir, "compact-snapshot")
    run.run_days()
    run.store.compact(n)
    return run.store.current()


@job
def summary_as_of(spark: SparkSession, tables_dir: str, n: int = DEFAULT_AS_OF_BATCH) -> DataFrame:
    """The per-stock summary as it stood after batch ``n``, from the snapshot history."""
    run = DayReplayRun(spark, tables_dir, "summary-as-of")
    run.run_days()
    return run.store.current(as_of=n)


@job
def summary_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON messages of each batch's changed stocks, as published to the summary topic."""
    run = DayReplayRun(spark, tables_dir, "summary-messages", publish_messages=True)
    run.run_days()
    return run.messages.read()


@job
def board_from_summary_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current board rebuilt from the published summary messages alone."""
    run = DayReplayRun(spark, tables_dir, "board-from-messages", publish_messages=True)
    run.run_days()
    return to_board(summary_from_messages(run.messages.read()))


@job
def serve_board_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The displayed board and its freshness from the committed snapshot, without
    rescanning trades."""
    run = DayReplayRun(spark, tables_dir, "serve-board")
    run.run_days()
    current = run.store.current()
    freshness(current).write.parquet(f"{run.ws}/freshness")
    return to_board(current)


@job
def periodic_summary_refresh(spark: SparkSession, tables_dir: str, interval: str = DEFAULT_REFRESH_INTERVAL) -> DataFrame:
    """The summary on a fixed refresh interval until stopped; returns the final snapshot.

    Landing files keep arriving while it runs: half of the days are there at the start, the rest
    come after the first refresh and are taken in by the next one.
    """
    run = DayReplayRun(spark, tables_dir, "periodic-refresh")
    days = run.replay.days()
    half = (len(days) + 1) // 2
    for day in days[:half]:
        run.replay.publish(day)
    queries = run.job.start(spark, Trigger(interval=interval))
    try:
        await_batches(queries)
        for day in days[half:]:
            run.replay.publish(day)
        if days[half:]:
            await_batches(queries, 2)
    finally:
        for query in queries:
            query.stop()
    # A refresh may have started while days were still arriving.
    run.job.run_available(spark)
    return run.store.current()


@job
def stream_restart_summary(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """The running summary over several runs on one checkpoint, each of which takes in the days that
    arrived since the last, with a run between them that finds nothing new."""
    run = DayReplayRun(spark, tables_dir, "restart-summary")
    days = run.replay.days()
    size = max(1, -(-len(days) // runs))
    for start in range(0, len(days), size):
        run.run_days(days[start : start + size])
        run.job.run_available(spark)
    return run.store.current()


@job
def landing_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New landing files picked up as they appear (here in reverse day order) and read into
    typed trades under the declared schema; records without a stock go to the rejects.

    One query reads each file once: every micro-batch is kept for the two writes, typed
    trades and rejects, each into its own committed batch folder, so a batch that runs
    again after a failure rewrites only what it had not committed.
    """
    ws = job_workspace(spark, "landing-scan")
    replay = LandingReplay(spark, read_trade_records(spark, tables_dir), ws)
    trades_out = BatchTable(spark, f"{ws}/trades")
    rejects_out = BatchTable(spark, f"{ws}/rejects")

    def trades_of(raw: DataFrame) -> DataFrame:
        return accepted_trades(typed_trades(raw)).select(*TYPED_TRADE_COLUMNS)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trades_out.write(trades_of(batch), batch_id)
            rejects_out.write(rejected_records(batch), batch_id)
        finally:
            batch.unpersist()

    def start() -> list[StreamingQuery]:
        writer = (
            read_landing_stream(spark, replay.landing_dir, text_only=True)
            .writeStream.foreachBatch(write_both)
            .option("checkpointLocation", f"{ws}/checkpoints/scan")
        )
        return [AS_FILES_ARRIVE.apply(writer).start()]

    replay.run(start, list(reversed(replay.days())))
    return trades_out.read(trades_of(read_landing_stream(spark, replay.landing_dir, text_only=True)).schema)


@job
def rebuild_summary_from_landing(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int = BACKLOG_FILES_PER_BATCH
) -> DataFrame:
    """Rebuild the snapshot from the whole landing table under a new versioned checkpoint,
    reading it in micro-batches of at most ``max_files_per_trigger`` files, then publish it
    in one step."""
    ws = job_workspace(spark, "rebuild-summary")
    landing = f"{ws}/landing"
    land_records(read_trade_records(spark, tables_dir), landing)
    # The snapshot in service, which the rebuilt one replaces.
    published = VersionedTable(spark, f"{ws}/published_snapshot")
    version = published.commit(summarize(accepted_trades(typed_trades(read_landing(spark, landing, text_only=True))))) + 1
    store = SnapshotStore(spark, f"{ws}/summary/v{version}/snapshot")
    SummaryJob(
        landing,
        store,
        f"{ws}/summary/v{version}/checkpoint",
        quarantine_dir=f"{ws}/quarantine",
        max_files_per_trigger=max_files_per_trigger,
        text_only=True,
    ).run_available(spark)
    published.commit(store.current())
    return published.read()


@job
def summary_after_retention(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    """The running summary while old landing days are purged: state keeps every record seen
    before the purge, and the stream goes on over the retained days."""
    run = DayReplayRun(spark, tables_dir, "retention-summary")
    cut = dt.date.fromisoformat(cutoff).isoformat()
    days = run.replay.days()
    run.run_days([d for d in days if d < cut and not d.startswith("__")])
    run.replay.purge_before(cut)
    run.run_days([d for d in days if d >= cut or d.startswith("__")])
    return run.store.current()


@job
def stream_daily_summary(spark: SparkSession, tables_dir: str, delay: str = "2 hours") -> DataFrame:
    """Per-day, per-stock summary as a stream with a watermark ``delay`` behind the newest
    arrival; closed days are evicted and their late rows dropped."""
    ws = job_workspace(spark, "daily-stream")
    replay = LandingReplay(spark, read_trade_records(spark, tables_dir), ws)
    store = SnapshotStore(spark, f"{ws}/snapshot", schema=daily_schema(), keys=DAILY_KEYS)
    job = DailySummaryJob(replay.landing_dir, store, f"{ws}/checkpoints", delay, text_only=True)
    replay.run(lambda: [job.start(spark, AS_FILES_ARRIVE)])
    return store.current()


@job
def concurrent_board_reads(spark: SparkSession, tables_dir: str, interval: str = "1 second") -> DataFrame:
    """Readers take the board while the summary keeps writing. Each read sees whole
    committed batches only; returns every read's board with the batch it reflects."""
    run = DayReplayRun(spark, tables_dir, "concurrent-reads")
    days = run.replay.days()
    for day in days[:1]:
        run.replay.publish(day)
    days = days[1:]
    queries = run.job.start(spark, Trigger(interval=interval))
    reads: list[DataFrame] = []
    stop = threading.Event()

    def reader() -> None:
        n = 0
        while not stop.is_set():
            ids = run.store.committed_batch_ids()
            if ids:
                board = to_board(run.store.current(as_of=ids[-1]), ordered=False)
                path = f"{run.ws}/reads/read_id={n}"
                board.withColumn("through_batch", F.lit(ids[-1]).cast("long")).write.parquet(path)
                reads.append(path)
                n += 1
            stop.wait(0.5)

    t = threading.Thread(target=reader, daemon=True)
    t.start()
    try:
        for day in days:
            run.replay.publish(day)
        for q in queries:
            q.processAllAvailable()
    finally:
        stop.set()
        t.join()
        for q in queries:
            q.stop()
    final = to_board(run.store.current(), ordered=False).withColumn("through_batch", F.lit(-1).cast("long"))
    out = spark.read.option("basePath", f"{run.ws}/reads").parquet(*reads) if reads else None
    final = final.withColumn("read_id", F.lit(-1))
    return final if out is None else out.unionByName(final)
