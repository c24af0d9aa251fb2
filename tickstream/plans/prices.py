"""Jobs that chart prices over time, from the landed trade records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.prices import biggest_moves, candles, daily_trend
from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.plans.records import daily_summary
from tickstream.sources.tables import read_trade_records


def price_candles(spark: SparkSession, tables_dir: str, interval: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """The price chart behind the board: open, high, low and close per stock and interval."""
    return candles(accepted_trades(typed_trades(read_trade_records(spark, tables_dir))), interval)


def daily_price_trend(spark: SparkSession, tables_dir: str, days: int = 5) -> DataFrame:
    """Each stock's closing price from day to day, its change and its moving average."""
    return daily_trend(accepted_trades(typed_trades(read_trade_records(spark, tables_dir))), days)


def daily_market_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each trading day's top gainers and losers against their base price."""
    return biggest_moves(daily_summary(spark, tables_dir), k)
