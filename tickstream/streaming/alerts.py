"""Price alerts over the landing table, read as a stream.

Each micro-batch publishes the alerts that are new or that its trades corrected, as whole rows: a
late trade can make an alert earlier. Alerts of all days stay in the query's state, since a trade
can be late by any time. A repeated batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.operators.watch import ALERT_KEYS, ALERT_SCHEMA, price_moves
from tickstream.sources.landing import read_landing_stream
from tickstream.sources.snapshot import SnapshotStore
from tickstream.streaming.summary import Trigger


@dataclass
class AlertJob:
    """Alerts for moves of ``limit`` percent in ``landing_dir``, published under ``alerts_dir``."""

    landing_dir: str
    alerts_dir: str
    checkpoint: str
    limit: float = 5.0
    max_files_per_trigger: int | None = None
    text_only: bool = False

    def alerts(self, spark: SparkSession) -> SnapshotStore:
        return SnapshotStore(spark, self.alerts_dir, StructType.fromDDL(ALERT_SCHEMA), keys=ALERT_KEYS)

    def start(self, spark: SparkSession, trigger: Trigger = Trigger()) -> StreamingQuery:
        records = read_landing_stream(spark, self.landing_dir, self.max_files_per_trigger, self.text_only)
        moves = price_moves(accepted_trades(typed_trades(records)), self.limit)
        store = self.alerts(spark)
        writer = moves.writeStream.outputMode("update").foreachBatch(lambda changed, batch_id: store.upsert(changed, batch_id))
        return trigger.apply(writer.option("checkpointLocation", self.checkpoint)).start()

    def run_available(self, spark: SparkSession) -> None:
        self.start(spark, Trigger(available_now=True)).awaitTermination()
