"""The per-day, per-stock summary as a stream, closing each day once arrival time has
moved past it.

Arrival times are local wall-clock times; they are treated as instants in UTC so that
one-day windows line up with local trading days whatever the session time zone. The
watermark trails the greatest arrival time seen in earlier micro-batches by ``delay``; a
day whose end is at or before the watermark is closed, its state evicted and its late rows
dropped. Each micro-batch upserts the changed (day, stock) rows into a snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions import utc_wall_clock
from tickstream.operators.summary import summary_aggregates
from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.sources.landing import read_landing_stream
from tickstream.sources.snapshot import SnapshotStore, summary_schema
from tickstream.streaming.summary import Trigger

DAILY_KEYS = ("day", "stock")


def daily_schema() -> T.StructType:
    base = summary_schema()
    return T.StructType([T.StructField("day", T.DateType(), True)] + list(base.fields))


def as_utc_instant(ts_ntz: Column) -> Column:
    """The instant whose UTC wall clock is ``ts_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts_ntz).cast("timestamp")


def daily_summary_stream(trades: DataFrame, delay: str) -> DataFrame:
    timed = trades.where(F.col("received_ts").isNotNull()).withColumn("event_time", as_utc_instant(F.col("received_ts")))
    windowed = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day").alias("w"), "stock")
        .agg(*summary_aggregates())
    )
    return windowed.select(
        utc_wall_clock(F.col("w.start")).cast("date").alias("day"),
        "stock",
        "total_transactions",
        "min_price",
        "max_price",
        "last_day_price",
        "most_recent_price",
        "last_updated_time",
    )


@dataclass
class DailySummaryJob:
    landing_dir: str
    snapshot: SnapshotStore
    checkpoint: str
    delay: str = "2 hours"
    text_only: bool = False

    def start(self, spark: SparkSession, trigger: Trigger = Trigger()):
        trades = accepted_trades(typed_trades(read_landing_stream(spark, self.landing_dir, text_only=self.text_only)))
        store = self.snapshot
        writer = (
            daily_summary_stream(trades, self.delay)
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: store.upsert(df, bid))
            .option("checkpointLocation", f"{self.checkpoint}/daily")
        )
        return trigger.apply(writer).start()

    def run_available(self, spark: SparkSession) -> None:
        self.start(spark, Trigger(available_now=True)).awaitTermination()
