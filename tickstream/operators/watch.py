"""What someone should look at: prices that moved far, the market's direction, prices that
look mistyped, and times at which nothing arrived.

Each starts with an aggregation that Spark combines before its shuffle, so a very busy stock
costs one row per task and group. Windows run over the few rows that are left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import percent_change
from tickstream.operators.prices import interval_start, priced

MICROSECOND = dt.timedelta(microseconds=1)
ALERT_KEYS = ("day", "stock", "direction")
ALERT_SCHEMA = (
    "day date, stock string, direction string, alert_time timestamp_ntz, price double, "
    "previous_price double, change_percent double, moves bigint"
)
# Silences are looked for within blocks of this many intervals, and then between blocks.
INTERVALS_PER_BLOCK = 1440


def price_moves(trades: DataFrame, limit: float) -> DataFrame:
    """Per day, stock and direction, the first trade at least ``limit`` percent away from its
    previous day's price, and how many there were; also over a stream of trades.

    Trades are ordered by time, document id, price and previous price.
    """
    change = percent_change("price", "previous_price")
    moved = priced(trades).withColumn("change_percent", change)
    moved = moved.where(~F.isnan("change_percent") & (F.abs("change_percent") >= F.lit(float(limit))))
    first = F.min(F.struct(F.col("received_ts").alias("alert_time"), "trade_id", "price", "previous_price", "change_percent"))
    direction = F.when(F.col("change_percent") > 0, "up").otherwise("down")
    return (
        moved.groupBy(F.to_date("received_ts").alias("day"), "stock", direction.alias("direction"))
        .agg(first.alias("first"), F.count(F.lit(1)).alias("moves"))
        .select(*ALERT_KEYS, *[f"first.{c}" for c in ("alert_time", "price", "previous_price", "change_percent")], "moves")
    )


def breadth(trades: DataFrame, length: dt.timedelta) -> DataFrame:
    """How many stocks stand above, below and at their previous day's price at the end of each
    interval with a trade. A stock keeps its place until its next trade of the same day.

    Only a stock's moves from one side to another are added up, so quiet stocks cost nothing.
    """
    price, previous = F.col("price"), F.col("previous_price")
    counted = priced(trades).where((previous > 0) & ~F.isnan(previous) & ~F.isnan(price))
    last = F.max(F.struct("received_ts", "trade_id", "price", "previous_price")).alias("last")
    start = interval_start(F.col("received_ts"), length).alias("interval_start")
    ends = counted.groupBy("stock", F.to_date("received_ts").alias("day"), start).agg(last)
    side = F.when(F.col("last.price") > F.col("last.previous_price"), "advances")
    side = side.when(F.col("last.price") < F.col("last.previous_price"), "declines").otherwise("unchanged")
    before = F.lag("side").over(Window.partitionBy("stock", "day").orderBy("interval_start"))
    sides = ends.withColumn("side", side).withColumn("before", before)

    names = ("advances", "declines", "unchanged")
    steps = sides.groupBy("day", "interval_start").agg(
        *[(F.count_if(F.col("side") == name) - F.count_if(F.col("before") == name)).alias(name) for name in names]
    )
    so_far = Window.partitionBy("day").orderBy("interval_start").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("interval_start", *[F.sum(name).over(so_far).alias(name) for name in names])


def typical_prices(trades: DataFrame) -> DataFrame:
    """The exact median price per stock and day, over finite prices above zero.

    Equal prices are counted before the shuffle; the median is where the running count passes
    half of the total.
    """
    price = F.col("price")
    usable = priced(trades).where((price > 0) & (price < float("inf")))
    counts = usable.groupBy("stock", F.to_date("received_ts").alias("day"), "price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("stock", "day")
    upto = F.sum("n").over(group.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto).withColumn("total", F.sum("n").over(group))
    middle = ranked.where((2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("n")) <= F.col("total")))
    return middle.groupBy("stock", "day").agg(((F.min("price") + F.max("price")) / 2).alias("typical_price"))


def far_from_typical(trades: DataFrame, factor: float) -> DataFrame:
    """Trades whose price is no usable number, or more than ``factor`` times above or below what
    is typical for the stock that day; a day without a usable price has no typical one."""
    typical = typical_prices(trades)
    rows = priced(trades).withColumn("day", F.to_date("received_ts")).join(typical, ["stock", "day"], "left")
    price, usual = F.col("price"), F.col("typical_price")
    unusable = F.isnan(price) | (price <= 0) | (price == float("inf"))
    far = unusable | (price < usual / factor) | (price > usual * factor)
    return rows.where(far).select("trade_id", "stock", "received_ts", "price", "typical_price", "landed_file")


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)


def silences(trades: DataFrame, limit: dt.timedelta) -> DataFrame:
    """The periods longer than ``limit`` between two arrival times that follow each other.

    Two times in one interval as long as the limit are never further apart than that. So only
    the first and last time of each interval count, and then those of each block of intervals;
    the one window over all blocks sees about a row per day, however many trades there are.
    """
    width = limit // MICROSECOND
    if width <= 0:
        raise ValueError("a silence lasts longer than nothing")
    interval = F.floor(_micros(F.col("received_ts")) / F.lit(width)).alias("interval")
    span = (F.min("received_ts").alias("first"), F.max("received_ts").alias("last"))
    intervals = trades.where(F.col("received_ts").isNotNull()).groupBy(interval).agg(*span)
    intervals = intervals.withColumn("block", F.floor(F.col("interval") / INTERVALS_PER_BLOCK))
    blocks = intervals.groupBy("block").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    within = F.lag("last").over(Window.partitionBy("block").orderBy("interval"))
    between = F.lag("last").over(Window.orderBy("block"))
    gaps = [rows.select(before.alias("silence_start"), F.col("first").alias("silence_end")) for rows, before in ((intervals, within), (blocks, between))]
    length = _micros(F.col("silence_end")) - _micros(F.col("silence_start"))
    return gaps[0].unionByName(gaps[1]).where(length > width).withColumn("seconds", length / 1_000_000)
