"""Declared schemas. Inputs are never read with schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

# A trade document as the producer writes it: every field is text and may be missing.
TRADE_DOCUMENT_FIELDS = [
    T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType(), True)]), True),
    T.StructField("previousPrice", T.StringType(), True),
    T.StructField("stock", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("price", T.StringType(), True),
]

# One line of a landing file. Variants still tell a JSON string from any other value. The stamps
# identify the message or change event that carried the document, or the file of a replayed record.
_STAMPS = "received_time string, _landing struct<partition: int, offset: bigint, token: string, landed_file: string>"
LANDED_LINE_SCHEMA = f"_id variant, previousPrice variant, stock variant, type variant, price variant, {_STAMPS}"

# The same for lines written from trade records, whose fields are text or missing. This is cheaper to
# read, and the reader skips the rest of a line once a filter on its text has failed.
TEXT_LINE_SCHEMA = f"_id struct<`$oid`: string>, previousPrice string, stock string, type string, price string, {_STAMPS}"

# The stored trade_records table: landed documents with the file that held them.
TRADE_RECORD_SCHEMA = T.StructType(
    TRADE_DOCUMENT_FIELDS
    + [
        T.StructField("received_time", T.StringType(), True),
        T.StructField("landed_file", T.StringType(), True),
    ]
)

# The columns of Spark's Kafka source; a message table stores the same columns.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# An exported change event of a document collection.
CHANGE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType(), True),
        T.StructField("operationType", T.StringType(), True),
        T.StructField(
            "ns",
            T.StructType(
                [T.StructField("db", T.StringType(), True), T.StructField("coll", T.StringType(), True)]
            ),
            True,
        ),
        T.StructField("documentKey", T.StringType(), True),
        T.StructField("wallTime", T.TimestampType(), True),
        T.StructField("fullDocument", T.StringType(), True),
    ]
)

# Typed per-stock summary, the row type of the snapshot.
SUMMARY_COLUMNS = [
    "stock",
    "total_transactions",
    "min_price",
    "max_price",
    "last_day_price",
    "most_recent_price",
    "last_updated_time",
]

# Price board columns, in display order plus the per-stock time.
BOARD_COLUMNS = [
    "stock",
    "last_day_price",
    "most_recent_price",
    "min_price",
    "max_price",
    "change_percent",
    "total_transactions",
    "last_updated_time",
]

# Messages published by change capture: the Kafka record fields plus the change's resume
# token, which a broker would carry as a header.
CAPTURED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
