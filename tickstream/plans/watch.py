"""Jobs that watch prices and the feed, over the landed trade records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.operators.watch import breadth, far_from_typical, silences
from tickstream.session import job, job_workspace
from tickstream.sources.landing import land_records
from tickstream.sources.tables import read_trade_records
from tickstream.streaming.alerts import AlertJob


@job
def price_move_alerts(spark: SparkSession, tables_dir: str, limit: float = 5.0, max_files_per_trigger: int = 1000) -> DataFrame:
    """One alert per day, stock and direction for prices that moved ``limit`` percent or more from
    their previous day's, raised as the records arrive."""
    ws = job_workspace(spark, "price-alerts")
    land_records(read_trade_records(spark, tables_dir), f"{ws}/landing")
    alerts = AlertJob(f"{ws}/landing", f"{ws}/alerts", f"{ws}/checkpoint", limit, max_files_per_trigger, text_only=True)
    alerts.run_available(spark)
    return alerts.alerts(spark).current()


def market_breadth(spark: SparkSession, tables_dir: str, interval: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """How many stocks stand above, below or at their previous day's price through each day."""
    return breadth(accepted_trades(typed_trades(read_trade_records(spark, tables_dir))), interval)


def suspect_prices(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Trades whose price lies far from the stock's usual level that day."""
    return far_from_typical(accepted_trades(typed_trades(read_trade_records(spark, tables_dir))), factor)


def feed_silences(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """The periods in which no record arrived at all, with or without a stock."""
    return silences(typed_trades(read_trade_records(spark, tables_dir)), limit)
