"""Price charts and trends: candles of short intervals, closing prices from day to day, and
each day's biggest moves.

Everything starts with one aggregation per stock and interval or day, combined before its shuffle,
so windows and rankings only see one row per stock and day, however often a stock trades.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import percent_change
from tickstream.operators.summary import RECORD_TIE_BREAK, latest_key

DAY_MICROS = 86_400_000_000


def priced(trades: DataFrame) -> DataFrame:
    """Trades that a chart can show: those with a price and a time."""
    return trades.where(F.col("price").isNotNull() & F.col("received_ts").isNotNull())


def interval_start(ts: Column, length: dt.timedelta) -> Column:
    """First moment of the interval that holds ``ts``; intervals follow each other from midnight."""
    micros = length // dt.timedelta(microseconds=1)
    if not 0 < micros <= DAY_MICROS:
        raise ValueError("an interval lasts longer than nothing and at most a day")
    midnight = ts.cast("date").cast("timestamp_ntz")
    whole = F.floor(F.timestamp_diff("MICROSECOND", midnight, ts) / F.lit(micros)) * F.lit(micros)
    seconds = (whole.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def candles(trades: DataFrame, length: dt.timedelta) -> DataFrame:
    """Opening, highest, lowest and closing price per stock and interval with a priced trade.

    First and last follow the time, ties the document id and then the price, so late rows correct
    their own interval whatever the order in which rows arrive.
    """
    order = latest_key("received_ts", RECORD_TIE_BREAK)
    return (
        priced(trades)
        .groupBy("stock", interval_start(F.col("received_ts"), length).alias("interval_start"))
        .agg(
            F.min_by("price", order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", order).alias("close_price"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def daily_trend(trades: DataFrame, days: int) -> DataFrame:
    """Closing price per stock and trading day, with the stock's close on its trading day before,
    the change since then and the mean of its last ``days`` closes, this one included.

    Days without a priced trade are skipped, not filled.
    """
    close = F.max_by("price", latest_key("received_ts", RECORD_TIE_BREAK)).alias("close_price")
    closes = priced(trades).groupBy("stock", F.to_date("received_ts").alias("day")).agg(close)
    by_day = Window.partitionBy("stock").orderBy("day")
    previous = F.lag("close_price").over(by_day)
    average = F.avg("close_price").over(by_day.rowsBetween(1 - days, 0))
    trend = closes.withColumns({"previous_close": previous, "average_close": average})
    change = percent_change("close_price", "previous_close")
    return trend.select("stock", "day", "close_price", "previous_close", change.alias("change_percent"), "average_close")


def biggest_moves(summary: DataFrame, k: int, keys: tuple[str, ...] = ("day",)) -> DataFrame:
    """The ``k`` greatest gains and the ``k`` greatest losses against the base price in each group
    of ``keys``, furthest first, equal changes by stock.

    Spark keeps the first ``k`` rows of each group in every task before the shuffle.
    """
    change = percent_change("most_recent_price", "last_day_price")
    moved = summary.withColumn("change_percent", change).where((F.col("change_percent") != 0) & ~F.isnan("change_percent"))
    moved = moved.withColumn("direction", F.when(F.col("change_percent") > 0, "gainer").otherwise("loser"))
    furthest = Window.partitionBy(*keys, "direction").orderBy(F.abs("change_percent").desc(), "stock")
    return (
        moved.withColumn("position", F.row_number().over(furthest))
        .where(F.col("position") <= k)
        .select(*keys, "direction", "position", "stock", "most_recent_price", "last_day_price", "change_percent")
    )
