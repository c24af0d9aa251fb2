"""Batch jobs over the landed trade records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import landing_day, landing_label_time, parse_local_time
from tickstream.operators.board import board_texts, to_board
from tickstream.operators.summary import freshness, latest_key, summarize, with_percent_change
from tickstream.operators.trades import TYPED_TRADE_COLUMNS, accepted_trades, rejected_records, typed_trades
from tickstream.session import job_workspace
from tickstream.sources.landing import land_records, read_landing
from tickstream.sources.snapshot import SnapshotStore
from tickstream.sources.tables import read_trade_records
from tickstream.sources.versions import VersionedTable

# End-of-day retention keeps landing days from this day on, unless told otherwise.
DEFAULT_RETENTION_CUTOFF = "2024-03-25"
DEFAULT_LANDING_DAY = "2024-03-15"


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_trades(typed_trades(read_trade_records(spark, tables_dir)))


def typed_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records cast to typed trades; records without a stock are left out."""
    return _trades(spark, tables_dir).select(*TYPED_TRADE_COLUMNS)


def rejected_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records without a stock, written to a quarantine table and read back."""
    out = f"{job_workspace(spark, 'quarantine')}/rejected_trade_records"
    rejected_records(read_trade_records(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock summary of all landed records in one batch run.

    Records without a stock are written to a quarantine table first; the summary itself is
    one aggregation with a partial step before the shuffle on ``stock``.
    """
    records = read_trade_records(spark, tables_dir)
    quarantine = f"{job_workspace(spark, 'stock-summary')}/quarantine"
    rejected_records(records).write.parquet(quarantine)
    return summarize(accepted_trades(typed_trades(records)))


def landed_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted price board of all landed records.

    Writes the quarantine of records without a stock, the per-stock snapshot (a keyed
    table) and the board's freshness value, then returns the board read from the snapshot.
    """
    ws = job_workspace(spark, "landed-board")
    records = read_trade_records(spark, tables_dir)
    rejected_records(records).write.parquet(f"{ws}/quarantine")
    store = SnapshotStore(spark, f"{ws}/snapshot")
    store.upsert(summarize(accepted_trades(typed_trades(records))), 0)
    current = store.current()
    freshness(current).write.parquet(f"{ws}/freshness")
    return to_board(current)


def board_text_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return board_texts(summarize(_trades(spark, tables_dir)))


def board_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest arrival time over all stocks as text (``N/A`` when none), and the stock count."""
    return freshness(summarize(_trades(spark, tables_dir)))


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's price, id and time on its latest row (null price if unusable)."""
    trades = _trades(spark, tables_dir)
    row = F.struct("price", "trade_id", "received_ts")
    out = trades.groupBy("stock").agg(F.max_by(row, latest_key("received_ts", ("trade_id", "price"))).alias("r"))
    return out.select(
        "stock",
        F.col("r.price").alias("most_recent_price"),
        F.col("r.trade_id").alias("latest_trade_id"),
        F.col("r.received_ts").alias("last_updated_time"),
    )


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = with_percent_change(summarize(_trades(spark, tables_dir)))
    return s.select("stock", "most_recent_price", "last_day_price", "change_percent")


def stock_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trades(spark, tables_dir).groupBy("stock").agg(
        F.count(F.lit(1)).alias("total_transactions"), F.count("price").alias("usable_prices")
    )


def stock_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trades(spark, tables_dir).groupBy("stock").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def stock_side_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and price range per stock and side: buy, sell, or other for any other type."""
    side = F.lower("type")
    side = F.when(side.isin("buy", "sell"), side).otherwise(F.lit("other"))
    return _trades(spark, tables_dir).groupBy("stock", side.alias("side")).agg(
        F.count(F.lit(1)).alias("total_transactions"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def stock_base_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trades(spark, tables_dir).groupBy("stock").agg(F.max("previous_price").alias("last_day_price"))


def stock_last_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trades(spark, tables_dir).groupBy("stock").agg(
        F.max("received_ts").alias("last_updated_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_ts").isNull()).alias("untimed_rows"),
    )


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: records, records without a stock, and the span of arrival times."""
    records = read_trade_records(spark, tables_dir)
    ts = parse_local_time("received_time")
    per_file = records.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("stock").isNull()).alias("no_stock"),
        F.min(ts).alias("first_received"),
        F.max(ts).alias("last_received"),
    )
    return per_file.withColumn("label_time", landing_label_time("landed_file"))


# Records that land more than this many seconds after their stamp count as late.
LANDING_FLUSH_SECONDS = 60


def landing_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: records, timed records, records that landed late, worst delay."""
    records = read_trade_records(spark, tables_dir)
    label = landing_label_time("landed_file", last_segment_only=True)
    ts = parse_local_time("received_time")
    lag = F.timestamp_diff("MICROSECOND", ts, label) / F.lit(1e6)
    rows = records.select(label.cast("date").alias("landing_day"), lag.alias("lag"))
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("timed"),
        F.count_if(F.col("lag") > LANDING_FLUSH_SECONDS).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def _daily(trades: DataFrame) -> DataFrame:
    dated = trades.where(F.col("received_ts").isNotNull()).withColumn("day", F.to_date("received_ts"))
    return summarize(dated, keys=("day", "stock"))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary per trading day and stock: each day's base, range and price are its own."""
    return _daily(_trades(spark, tables_dir))


def daily_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_board(_daily(_trades(spark, tables_dir)), keys=("day", "stock"))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def retain_landing_days(records: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Records landed on or after ``cutoff`` (by file name); records whose file name has
    no day are kept."""
    day = landing_day("landed_file")
    return records.where(day.isNull() | (day >= F.lit(_as_date(cutoff))))


def retained_trades(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    """End-of-day retention as a new version of the landed table; the old version stays readable
    until the new one is committed, which replaces it in one step."""
    table = VersionedTable(spark, f"{job_workspace(spark, 'retention')}/trade_records")
    table.commit(read_trade_records(spark, tables_dir))
    table.commit(retain_landing_days(table.read(), cutoff))
    return table.read()


def trades_for_landing_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_LANDING_DAY) -> DataFrame:
    """Typed trades landed on one day; only that day's records are landed and read."""
    landing = f"{job_workspace(spark, 'landing-day')}/landing"
    records = read_trade_records(spark, tables_dir)
    land_records(records.where(landing_day("landed_file") == F.lit(_as_date(day))), landing)
    part = read_landing(spark, landing)
    return accepted_trades(typed_trades(part)).select(*TYPED_TRADE_COLUMNS)


# Fields that identify a landed document's content; a later landing of the same content is
# a replay. Records without an id cannot be matched and are never replays.
DOCUMENT_FIELDS = ("trade_id", "stock", "type", "price", "previousPrice")


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: records landed, records that replay a document (same id, stock, side,
    price and previous price) first landed in an earlier file, and how many documents those
    replays repeat.

    Replays are counted again by the summary, by design; this report sizes them. Records are
    reduced to one row per document and file before the document's first file is joined
    back; that side has one row per document, so adaptive execution can split a document
    that recurs in a large share of the files.
    """
    label = landing_label_time("landed_file")
    records = read_trade_records(spark, tables_dir).select(
        F.col("_id").getField("$oid").alias("trade_id"),
        "stock",
        "type",
        "price",
        "previousPrice",
        "landed_file",
        label.alias("label"),
        landing_day("landed_file").alias("landing_day"),
    )
    per_doc_file = (
        records.where(F.col("trade_id").isNotNull())
        .groupBy(*DOCUMENT_FIELDS, "landed_file", "label", "landing_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first_file = per_doc_file.groupBy(*DOCUMENT_FIELDS).agg(
        F.min(F.struct("label", "landed_file")).alias("first")
    ).select([F.col(c).alias(f"first_{c}") for c in DOCUMENT_FIELDS] + ["first"])
    # Fields may be null (a missing side or previous price), so match them null-safely.
    same_document = None
    for c in DOCUMENT_FIELDS:
        cond = F.col(c).eqNullSafe(F.col(f"first_{c}"))
        same_document = cond if same_document is None else same_document & cond
    later = per_doc_file.join(first_file, same_document, "inner").where(
        F.struct("label", "landed_file") > F.col("first")
    )
    replays = later.select(
        "landing_day",
        F.lit(0).cast("long").alias("records"),
        F.col("n").alias("replays"),
        F.lit(1).cast("long").alias("replayed_documents"),
    )
    totals = records.select(
        "landing_day",
        F.lit(1).cast("long").alias("records"),
        F.lit(0).cast("long").alias("replays"),
        F.lit(0).cast("long").alias("replayed_documents"),
    )
    return totals.unionByName(replays).groupBy("landing_day").agg(
        F.sum("records").alias("records"),
        F.sum("replays").alias("replays"),
        F.sum("replayed_documents").alias("replayed_documents"),
    )
