"""The running per-stock summary over the landing table, read as a stream.

The aggregate's state lives in the query's checkpoint and is never evicted: totals keep
every record seen, even after old landing files are purged. Each micro-batch emits, in
update mode, the cumulative rows of only the stocks it touched; ``foreachBatch`` upserts
them into the durable snapshot, and optional publishers send them on (for example to the
summary topic). Rows without a stock go to a quarantine table by a second query on the
same files.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.summary import RECORD_TIE_BREAK, summarize
from tickstream.operators.trades import accepted_trades, rejected_records, typed_trades
from tickstream.sources.landing import read_landing_stream
from tickstream.sources.snapshot import SnapshotStore

# Tie-break of the latest row for documents landed from the topic: topic position.
TOPIC_TIE_BREAK = ("received_partition", "received_offset")
# Tie-break for documents landed from change events: the change's resume token.
CHANGE_TIE_BREAK = ("received_token",)

BatchPublisher = Callable[[SnapshotStore, int], None]


@dataclass
class Trigger:
    """How a streaming query runs: ``available_now`` processes what is there and stops;
    ``interval`` runs one micro-batch per interval until stopped."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


# One micro-batch after another as files arrive, until stopped.
AS_FILES_ARRIVE = Trigger(available_now=False, interval="0 seconds")


@dataclass
class SummaryJob:
    """The streaming summary of one landing table into one snapshot.

    ``checkpoint`` holds the source progress and aggregate state; it must be versioned
    together with the summary's definition (a new definition needs a new checkpoint and a
    replay of the landing table). ``compact_every`` folds older snapshot batches into a
    base every that many batches. ``text_only`` says that the landing table was written from
    trade records.
    """

    landing_dir: str
    snapshot: SnapshotStore
    checkpoint: str
    tie_break: Sequence[str] = RECORD_TIE_BREAK
    quarantine_dir: str | None = None
    publishers: list[BatchPublisher] = field(default_factory=list)
    max_files_per_trigger: int | None = None
    compact_every: int | None = None
    text_only: bool = False

    def _trades(self, spark: SparkSession) -> DataFrame:
        return read_landing_stream(spark, self.landing_dir, self.max_files_per_trigger, self.text_only)

    def start(self, spark: SparkSession, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
        raw = self._trades(spark)
        extra = [c for c in self.tie_break if c not in ("trade_id", "price", "received_ts")]
        trades = typed_trades(raw, keep=extra)
        summary = summarize(accepted_trades(trades), tie_break=self.tie_break)
        store = self.snapshot
        publishers = list(self.publishers)
        compact_every = self.compact_every

        def upsert(changed: DataFrame, batch_id: int) -> None:
            store.upsert(changed, batch_id)
            for publish in publishers:
                publish(store, batch_id)
            # Fold the batches before this one into a base now and then, so that reading
            # the current snapshot never has to merge more than ``compact_every`` batches.
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                store.compact(batch_id - 1)

        writer = (
            summary.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", f"{self.checkpoint}/summary")
        )
        writers = [trigger.apply(writer)]
        if self.quarantine_dir:
            rejects = (
                rejected_records(raw)
                .writeStream.format("parquet")
                .outputMode("append")
                .option("path", self.quarantine_dir)
                .option("checkpointLocation", f"{self.checkpoint}/quarantine")
            )
            writers.append(trigger.apply(rejects))
        return [w.start() for w in writers]

    def run_available(self, spark: SparkSession) -> None:
        """Process every landing file not yet processed, then stop."""
        for q in self.start(spark, Trigger(available_now=True)):
            q.awaitTermination()


def changed_rows(store: SnapshotStore) -> DataFrame:
    """The changelog: every committed batch's rows, that is, per batch the cumulative rows
    of the stocks it touched."""
    return store.history()


def state_per_batch(store: SnapshotStore) -> DataFrame:
    """The whole snapshot as it stood after each committed batch: one row per batch and
    per stock seen so far.

    Each changelog row is valid from its batch until the stock's next change (or the last
    committed batch); expanding those ranges needs no join between batches and stocks.
    """
    from pyspark.sql import Window

    ids = store.committed_batch_ids()
    hist = store.history()
    if not ids:
        return hist
    w = Window.partitionBy(*store.keys).orderBy("batch_id")
    ranged = hist.withColumn("next_batch", F.lead("batch_id").over(w))
    until = F.coalesce(F.col("next_batch") - 1, F.lit(int(ids[-1])).cast("long"))
    expanded = ranged.withColumn("batch_id", F.explode(F.sequence(F.col("batch_id"), until)))
    return expanded.select("batch_id", *store.schema.fieldNames())


def await_batches(queries: Sequence[StreamingQuery], count: int = 1) -> None:
    """Block until every query has completed ``count`` micro-batches since its checkpoint began,
    however long it takes."""
    for q in queries:
        while q.lastProgress is None or q.lastProgress["batchId"] + 1 < count:
            if q.exception() is not None:
                raise RuntimeError(f"streaming query failed: {q.exception()}")
            if not q.isActive:
                raise RuntimeError(f"streaming query stopped before micro-batch {count}")
            time.sleep(0.1)
