"""The per-stock trade summary, and the values derived from it.

One aggregation computes every column, so Spark combines partial results before the
shuffle on the key: a stock that holds a third of all rows costs one partial row per input
partition, not a hot reducer.

The current price is the price on the latest row. "Latest" is the greatest non-null time,
ties broken by a job-specific order (document id and price for landed records, topic
position for messages, change token for change events), so the result never depends on
input order or on how the input was split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import iso_micros_text, percent_change
from tickstream.sources.schemas import SUMMARY_COLUMNS

# Tie-break of the latest row for landed trade records: document id, then price.
RECORD_TIE_BREAK = ("trade_id", "price")


def latest_key(time_col: str, tie_break: Sequence[str]) -> Column:
    """Ordering key of the latest row; null for rows without a time, which never win."""
    t = F.col(time_col)
    return F.when(t.isNotNull(), F.struct(t.alias("t"), *[F.col(c) for c in tie_break]))


def summary_aggregates(time_col: str = "received_ts", tie_break: Sequence[str] = RECORD_TIE_BREAK) -> list[Column]:
    """The aggregate columns of the summary, for use in ``groupBy(...).agg``."""
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("previous_price").alias("last_day_price"),
        F.max_by("price", latest_key(time_col, tie_break)).alias("most_recent_price"),
        F.max(time_col).alias("last_updated_time"),
    ]


def summarize(
    trades: DataFrame,
    keys: Sequence[str | Column] = ("stock",),
    time_col: str = "received_ts",
    tie_break: Sequence[str] = RECORD_TIE_BREAK,
) -> DataFrame:
    """Per-key summary of typed trades: count, low, high, base, current price and time.

    ``trades`` must already exclude rows without a stock.
    """
    return trades.groupBy(*keys).agg(*summary_aggregates(time_col, tie_break))


def with_percent_change(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "change_percent", percent_change("most_recent_price", "last_day_price")
    )


def latest_rows(
    trades: DataFrame,
    value_cols: Sequence[str],
    time_col: str = "received_ts",
    tie_break: Sequence[str] = RECORD_TIE_BREAK,
    keys: Sequence[str] = ("stock",),
) -> DataFrame:
    """For each key, the given columns of its latest row (all null if no row has a time)."""
    key = latest_key(time_col, tie_break)
    packed = F.struct(*[F.col(c) for c in value_cols])
    out = trades.groupBy(*keys).agg(F.max_by(packed, key).alias("_latest"))
    return out.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in value_cols])


def freshness(summary: DataFrame) -> DataFrame:
    """One row, also for an empty summary: the newest time as text (``N/A`` when none) and
    the number of stocks."""
    return summary.agg(
        F.coalesce(iso_micros_text(F.max("last_updated_time")), F.lit("N/A")).alias("last_updated"),
        F.count(F.lit(1)).alias("stocks"),
    )


def select_summary(df: DataFrame) -> DataFrame:
    return df.select(*SUMMARY_COLUMNS)
