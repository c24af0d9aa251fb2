"""The landing job: trade-topic messages to the landing table, as a stream.

Each message is read and parsed once. Accepted ones are stamped with their arrival time and
position, rejected ones get their reason, and both are written together, so ingestion never stops
on a bad message. A micro-batch appears in the table as a whole and a repeated one changes
nothing: a restart on the same checkpoint continues from the saved positions, lands nothing
twice and loses nothing. ``available_now`` drains what is pending and stops; an interval trigger
flushes pending messages once per interval, and without messages there is no batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.messages import TOPIC_POSITION, TRADE_TOPIC, landing_lines
from tickstream.sources.landing import LandingTable
from tickstream.streaming.summary import Trigger


@dataclass
class LandingJob:
    source: object  # a MessageTable or KafkaTopic
    table: LandingTable
    checkpoint: str
    topic: str | None = TRADE_TOPIC
    position: dict[str, str] = field(default_factory=lambda: dict(TOPIC_POSITION))
    max_records_per_file: int | None = None

    def start(self, spark: SparkSession, trigger: Trigger = Trigger()) -> StreamingQuery:
        def land(batch, batch_id: int) -> None:
            self.table.append(landing_lines(batch, self.topic, self.position), batch_id, self.max_records_per_file)

        writer = self.source.read_stream(spark).writeStream.foreachBatch(land)
        return trigger.apply(writer.option("checkpointLocation", self.checkpoint)).start()

    def run_available(self, spark: SparkSession) -> None:
        """Land everything pending, then stop (the drain on shutdown)."""
        self.start(spark, Trigger(available_now=True)).awaitTermination()
