"""The replica of the trade collection, kept up to date from its change events as a stream.

Each micro-batch is reduced to one row per document and written as one committed batch of the
replica's table; readers merge the batches. A repeated batch changes nothing, and a restart goes on
after the last committed one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from tickstream.operators.changes import TRADE_COLL, TRADE_DB
from tickstream.operators.collection import REPLICA_SCHEMA, collection_changes, corrected_summary, held_documents, merge_changes
from tickstream.sources.snapshot import SnapshotStore, summary_schema
from tickstream.streaming.capture import read_change_stream
from tickstream.streaming.summary import Trigger


@dataclass
class ReplicaJob:
    """Change events under ``events_dir`` into a replica under ``replica_dir``.

    ``compact_every`` folds older batches into a base every that many batches. ``publishers`` are
    called with the replica's table and the batch id after each batch.
    """

    events_dir: str
    replica_dir: str
    checkpoint: str
    db: str = TRADE_DB
    coll: str = TRADE_COLL
    max_files_per_trigger: int | None = None
    compact_every: int | None = 50
    publishers: list[Callable[[SnapshotStore, int], None]] = field(default_factory=list)

    def store(self, spark: SparkSession) -> SnapshotStore:
        return SnapshotStore(spark, self.replica_dir, REPLICA_SCHEMA, keys=("doc_id",), merge=merge_changes)

    def start(self, spark: SparkSession, trigger: Trigger = Trigger()) -> StreamingQuery:
        store = self.store(spark)

        def apply(events: DataFrame, batch_id: int) -> None:
            store.upsert(collection_changes(events, self.db, self.coll), batch_id)
            for publish in self.publishers:
                publish(store, batch_id)
            if self.compact_every and batch_id and batch_id % self.compact_every == 0:
                store.compact(batch_id - 1)

        events = read_change_stream(spark, self.events_dir, self.max_files_per_trigger)
        writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", self.checkpoint)
        return trigger.apply(writer).start()

    def run_available(self, spark: SparkSession) -> None:
        self.start(spark, Trigger(available_now=True)).awaitTermination()

    def documents(self, spark: SparkSession) -> DataFrame:
        """The documents that the collection holds after the last committed batch."""
        return held_documents(self.store(spark).current())


class CollectionSummary:
    """The per-stock summary over the documents that the replica holds, as a durable table.

    A publisher for :class:`ReplicaJob`: after each batch it writes the rows of the stocks whose
    documents came, changed or went. Each batch reads the replica twice, so on a large collection
    the trigger's interval should be long.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotStore(spark, root, summary_schema(time_type=TimestampType()))

    def __call__(self, replica: SnapshotStore, batch_id: int) -> None:
        before, after = (held_documents(replica.current(as_of=n)) for n in (batch_id - 1, batch_id))
        self.table.upsert(corrected_summary(before, after), batch_id)

    def current(self) -> DataFrame:
        """One row per stock that has a document now."""
        return self.table.current().where(F.col("total_transactions") > 0)
