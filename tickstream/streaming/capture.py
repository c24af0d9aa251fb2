"""Change capture: change events of the trade collection to the trade topic, as a stream.

The events of one namespace that carry a document become topic messages (see
:func:`tickstream.operators.changes.capture_messages`). The sink is a message table written
by Spark's file sink, or Kafka when brokers are configured; with the checkpoint, a restart
continues after the last published event and publishes nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.changes import TOPIC_PREFIX, TRADE_COLL, TRADE_DB, capture_messages
from tickstream.sources.schemas import CHANGE_EVENT_SCHEMA
from tickstream.sources.topics import KafkaTopic, as_kafka_records
from tickstream.streaming.summary import Trigger


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New exported change-event files under ``path``, read under the declared schema."""
    reader = spark.readStream.schema(CHANGE_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


@dataclass
class CaptureJob:
    events_dir: str
    sink: object  # a MessageTable or KafkaTopic
    checkpoint: str
    db: str = TRADE_DB
    coll: str = TRADE_COLL
    prefix: str = TOPIC_PREFIX
    max_files_per_trigger: int | None = None

    def start(self, spark: SparkSession, trigger: Trigger = Trigger()) -> StreamingQuery:
        events = read_change_stream(spark, self.events_dir, self.max_files_per_trigger)
        msgs = capture_messages(events, self.db, self.coll, self.prefix)
        if isinstance(self.sink, KafkaTopic):
            out = as_kafka_records(msgs, F.col("topic"), token=F.col("token"))
            writer = out.writeStream.format("kafka").options(**self.sink.writer_options())
        else:
            writer = msgs.writeStream.format("parquet").option("path", self.sink.path)
        writer = writer.outputMode("append").option("checkpointLocation", f"{self.checkpoint}/capture")
        return trigger.apply(writer).start()

    def run_available(self, spark: SparkSession) -> None:
        self.start(spark, Trigger(available_now=True)).awaitTermination()
