"""Typed trades from landed records, and the quarantine of records without a stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import parse_local_time, parse_number

NO_STOCK = "no_stock"

TYPED_TRADE_COLUMNS = [
    "trade_id",
    "stock",
    "type",
    "price",
    "previous_price",
    "received_ts",
    "landed_file",
]


def trade_id_of(records: DataFrame) -> Column:
    """``_id.$oid`` of a landed record; null if either level is missing."""
    return F.col("_id").getField("$oid")


def typed_trades(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cast landed records into typed trade rows.

    ``stock`` and ``type`` are kept exactly as written. Prices become doubles (junk text is
    null) and ``received_time`` becomes a ``timestamp_ntz`` (null when malformed). Rows
    without a stock are kept here; :func:`accepted_trades` and :func:`rejected_records`
    split them. ``keep`` names extra input columns to carry along.
    """
    extra = [F.col(c) for c in (keep or [])]
    return records.select(
        trade_id_of(records).alias("trade_id"),
        F.col("stock"),
        F.col("type"),
        parse_number("price").alias("price"),
        parse_number("previousPrice").alias("previous_price"),
        parse_local_time("received_time").alias("received_ts"),
        F.col("landed_file"),
        *extra,
    )


def accepted_trades(trades: DataFrame) -> DataFrame:
    """Trades that can be summarised: those with a stock (an empty stock is a stock)."""
    return trades.where(F.col("stock").isNotNull())


def rejected_records(records: DataFrame) -> DataFrame:
    """Landed records that have no stock, with enough to trace them and a reason."""
    return records.where(F.col("stock").isNull()).select(
        trade_id_of(records).alias("trade_id"),
        F.col("price"),
        F.col("received_time"),
        F.col("landed_file"),
        F.lit(NO_STOCK).alias("reason"),
    )
