"""Publishing of the summary changelog to the summary topic.

After each committed snapshot batch, the batch's rows become keyed JSON messages: the stock
as key, the summary row as a JSON object with the time as text. A message-table batch is
committed by its marker, so publishing a batch twice is harmless; with Kafka the same rows
go through Spark's Kafka sink with the batch id as a header, by which a reader tells repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import iso_micros_text, parse_local_time
from tickstream.sources import fs
from tickstream.sources.snapshot import BATCH_ID, SnapshotStore
from tickstream.sources.topics import KafkaTopic, as_kafka_records

# Fields of a summary message's JSON value, and the type each is read back as.
MESSAGE_VALUE_SCHEMA = (
    "stock string, total_transactions bigint, min_price double, max_price double, "
    "last_day_price double, most_recent_price double, last_updated_time string"
)


def summary_messages(summary: DataFrame) -> DataFrame:
    """Keyed messages of summary rows; doubles stay JSON numbers (NaN and infinities as
    the strings NaN, Infinity, -Infinity), missing values are JSON null and the time is
    ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    value = F.to_json(
        F.struct(
            "stock",
            "total_transactions",
            "min_price",
            "max_price",
            "last_day_price",
            "most_recent_price",
            iso_micros_text("last_updated_time").alias("last_updated_time"),
        ),
        {"ignoreNullFields": "false"},
    )
    return summary.select(F.col("stock").alias("key"), value.alias("value"))


def summary_from_messages(messages: DataFrame) -> DataFrame:
    """The current summary from keyed summary messages: per key, the message of the
    greatest batch holds the stock's cumulative row."""
    latest = messages.groupBy("key").agg(F.max_by("value", BATCH_ID).alias("value"))
    parsed = latest.select("key", F.from_json("value", MESSAGE_VALUE_SCHEMA).alias("v"))
    return parsed.select(
        F.col("key").alias("stock"),
        "v.total_transactions",
        "v.min_price",
        "v.max_price",
        "v.last_day_price",
        "v.most_recent_price",
        parse_local_time(F.col("v.last_updated_time")).alias("last_updated_time"),
    )


class SummaryTopicPublisher:
    """Publishes each committed snapshot batch to the summary topic or a message table."""

    def __init__(self, spark: SparkSession, target: str | KafkaTopic):
        self.spark = spark
        self.target = target

    def __call__(self, store: SnapshotStore, batch_id: int) -> None:
        rows = self.spark.read.schema(store.schema).parquet(store.batch_dir(batch_id))
        msgs = summary_messages(rows)
        if isinstance(self.target, KafkaTopic):
            out = as_kafka_records(msgs, F.lit(self.target.topic), **{BATCH_ID: F.lit(int(batch_id))})
            out.write.format("kafka").options(**self.target.writer_options()).save()
            return
        folder = f"{self.target}/{BATCH_ID}={int(batch_id)}"
        if not fs.is_committed(self.spark, folder):
            msgs.write.mode("overwrite").parquet(folder)

    def read(self) -> DataFrame:
        """The committed published messages with their batch id (message-table target)."""
        prefix = f"{BATCH_ID}="
        paths = [
            f"{self.target}/{name}"
            for name in fs.list_subdirectories(self.spark, self.target)
            if name.startswith(prefix) and fs.is_committed(self.spark, f"{self.target}/{name}")
        ]
        if not paths:
            return self.spark.createDataFrame([], f"{BATCH_ID} bigint, key string, value string")
        df = self.spark.read.option("basePath", self.target).parquet(*paths)
        return df.select(F.col(BATCH_ID).cast("long").alias(BATCH_ID), "key", "value")
