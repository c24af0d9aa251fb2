"""The price board: display texts of the summary, in stock order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import iso_micros_text, percent_change, percent_text, price_text, utc_wall_clock
from tickstream.functions.formatting import MISSING_BASE_TEXT, MISSING_TEXT


def board_texts(summary: DataFrame, keys: Sequence[str] = ("stock",)) -> DataFrame:
    """Display texts of each row's values: two-decimal prices, percent label, defaults."""
    change = percent_change("most_recent_price", "last_day_price")
    return summary.select(
        *keys,
        F.coalesce(price_text("min_price"), F.lit(MISSING_TEXT)).alias("min_text"),
        F.coalesce(price_text("max_price"), F.lit(MISSING_TEXT)).alias("max_text"),
        F.coalesce(price_text("most_recent_price"), F.lit(MISSING_TEXT)).alias("current_text"),
        F.coalesce(price_text("last_day_price"), F.lit(MISSING_BASE_TEXT)).alias("base_text"),
        F.coalesce(percent_text(change), F.lit(MISSING_TEXT)).alias("change_text"),
    )


def to_board(summary: DataFrame, keys: Sequence[str] = ("stock",), ordered: bool = True) -> DataFrame:
    """Board rows of a typed summary, sorted by key (code-point order for stocks).

    The summary's ``last_updated_time`` may be a ``timestamp_ntz`` or, for summaries timed by
    broker or change time, a UTC ``timestamp``; both are written as their UTC wall clock.
    """
    ts = F.col("last_updated_time")
    if dict(summary.dtypes).get("last_updated_time") == "timestamp":
        ts = utc_wall_clock(ts)
    change = percent_change("most_recent_price", "last_day_price")
    board = summary.select(
        *keys,
        F.coalesce(price_text("last_day_price"), F.lit(MISSING_BASE_TEXT)).alias("last_day_price"),
        F.coalesce(price_text("most_recent_price"), F.lit(MISSING_TEXT)).alias("most_recent_price"),
        F.coalesce(price_text("min_price"), F.lit(MISSING_TEXT)).alias("min_price"),
        F.coalesce(price_text("max_price"), F.lit(MISSING_TEXT)).alias("max_price"),
        F.coalesce(percent_text(change), F.lit(MISSING_TEXT)).alias("change_percent"),
        F.col("total_transactions"),
        F.coalesce(iso_micros_text(ts), F.lit(MISSING_TEXT)).alias("last_updated_time"),
    )
    return board.orderBy(*keys) if ordered else board
