"""Topic sources and sinks.

A live deployment reads and writes Kafka through Spark's Kafka connector. Where no broker
is reachable, a *message table* stands in for a topic: a folder of Parquet files with the
Kafka source's columns. Publishing appends files; a streaming read picks up new files and
its checkpoint records which were read, the way a consumer's saved offsets do.

What identifies a message beyond its key, such as a change's resume token or a summary's batch
id, travels in Kafka's message headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.schemas import TOPIC_MESSAGE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; read from its earliest offsets on first use, then from the checkpoint.

    ``max_offsets_per_trigger`` bounds a micro-batch, so that a consumer that was down for long
    works off its backlog in pieces. ``headers`` names the message headers to read as columns.
    """

    brokers: str
    topic: str
    max_offsets_per_trigger: int | None = None
    headers: tuple[str, ...] = ()

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "includeHeaders": str(bool(self.headers)).lower(),
        }
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        return options

    def writer_options(self) -> dict[str, str]:
        """Options of the sink; every record names its own topic."""
        return {"kafka.bootstrap.servers": self.brokers}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return with_headers(spark.readStream.format("kafka").options(**self.reader_options()).load(), self.headers)

    def read(self, spark: SparkSession) -> DataFrame:
        options = {k: v for k, v in self.reader_options().items() if k != "maxOffsetsPerTrigger"}
        return with_headers(spark.read.format("kafka").options(**options, endingOffsets="latest").load(), self.headers)


@dataclass(frozen=True)
class MessageTable:
    """A folder of Parquet files holding topic messages in the Kafka source's columns."""

    path: str
    schema: object = TOPIC_MESSAGE_SCHEMA
    max_files_per_trigger: int | None = None

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(self.max_files_per_trigger))
        return reader.parquet(self.path)


def with_headers(messages: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The named headers of Kafka messages as text columns; null where a message lacks one."""
    for name in names:
        own = F.get(F.filter("headers", lambda header: header["key"] == F.lit(name)), 0)
        messages = messages.withColumn(name, own["value"].cast("string"))
    return messages


def as_kafka_records(messages: DataFrame, topic: Column, **headers: Column) -> DataFrame:
    """Messages with ``key`` and ``value`` in the columns that Kafka's sink takes."""
    packed = [F.struct(F.lit(name).alias("key"), c.cast("string").cast("binary").alias("value")) for name, c in headers.items()]
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        topic.alias("topic"),
        F.array(*packed).alias("headers"),
    )
