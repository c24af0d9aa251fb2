"""Change events of the trade collection: namespace filter, documents, routing, capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import object_id, text_value
from tickstream.operators.messages import (
    NO_STOCK,
    NOT_OBJECT,
    document_text,
    landed_line,
    parse_object,
    received_date,
    received_time_text,
    trade_fields,
    with_time,
)
from tickstream.sources.landing import ACCEPTED_LINE, OUTCOME, RECEIVED_DATE, REJECTED_LINE

# The captured namespace and the topic prefix of the capture connector.
TRADE_DB = "bourse"
TRADE_COLL = "fills"
TOPIC_PREFIX = "tradecap"


def in_namespace(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    """Events of one database and collection, matched exactly."""
    return events.where((F.col("ns.db") == F.lit(db)) & (F.col("ns.coll") == F.lit(coll)))


def with_document(events: DataFrame) -> DataFrame:
    """Events that carry a whole document (inserts, updates and replaces that kept it)."""
    return events.where(F.col("fullDocument").isNotNull())


def document_id(document_key: Column) -> Column:
    """The string ``$oid`` inside a ``documentKey`` JSON text, or null."""
    return object_id(F.try_variant_get(F.try_parse_json(document_key), "$._id", "variant"))


def change_documents(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    return with_document(in_namespace(events, db, coll)).select(
        "token",
        F.col("operationType").alias("operation_type"),
        document_id(F.col("documentKey")).alias("doc_id"),
        F.col("wallTime").alias("wall_time"),
        F.col("fullDocument").alias("document"),
    )


def topic_name(prefix: Column | str, db: Column, coll: Column) -> Column:
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat_ws(".", p, db, coll)


def json_string_literal(text: Column) -> Column:
    """``text`` written as one JSON string literal.

    Backslashes and double quotes get a backslash; control characters U+0000 to U+001F
    become ``\\u00xx`` with lower-case hex digits; nothing else changes.
    """
    out = F.regexp_replace(text, r"\\", r"\\\\")
    out = F.regexp_replace(out, '"', '\\\\"')
    escaped = out
    for code in range(0x20):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit("\\u%04x" % code))
    # Documents rarely hold control characters: one scan decides whether the 32 replacements
    # need to run at all.
    out = F.when(text.rlike(r"[\x00-\x1f]"), escaped).otherwise(out)
    return F.concat(F.lit('"'), out, F.lit('"'))


def capture_messages(
    events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Topic messages of the captured documents: routed by namespace, keyed by document
    key, the document wrapped as a JSON string, timed by the change's wall time."""
    docs = with_document(in_namespace(events, db, coll))
    return docs.select(
        "token",
        topic_name(prefix, F.col("ns.db"), F.col("ns.coll")).alias("topic"),
        F.col("documentKey").alias("key"),
        json_string_literal(F.col("fullDocument")).alias("value"),
        F.col("wallTime").alias("timestamp"),
    )


def parsed_documents(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    """Namespace events with a document, the document parsed as a map (null if not an object)."""
    docs = with_document(in_namespace(events, db, coll))
    return docs.withColumn("doc", parse_object(F.col("fullDocument")))


def rejected_documents(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    docs = parsed_documents(events, db, coll)
    stock = text_value(F.col("doc").getItem("stock"))
    reason = F.when(F.col("doc").isNull(), F.lit(NOT_OBJECT)).when(stock.isNull(), F.lit(NO_STOCK))
    # A reason exists exactly when there is no stock (a document that is no object has
    # none); filtering on the stock keeps the pushed-down condition to one parse.
    return docs.where(stock.isNull()).select(
        "token",
        F.col("operationType").alias("operation_type"),
        reason.alias("reason"),
        F.col("fullDocument").alias("document"),
    )


def change_trades(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    """Typed trades of the namespace's documents that have a stock, timed by wall time."""
    docs = parsed_documents(events, db, coll)
    doc = F.col("doc")
    return docs.select("token", *trade_fields(doc), F.col("wallTime").alias("received_ts")).where(
        F.col("stock").isNotNull()
    )


def change_landing_lines(
    events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL, need_stock: bool = False
) -> DataFrame:
    """One line (``value``) for every document of the namespace, for a landing table: objects,
    stamped with the change time and token, or the reason why a document is rejected. With
    ``need_stock`` objects without a stock are rejected too."""
    docs = parsed_documents(events, db, coll)
    doc, text = F.col("doc"), F.col("fullDocument")
    reason = F.when(doc.isNull(), NOT_OBJECT)
    if need_stock:
        reason = reason.when(text_value(doc.getItem("stock")).isNull(), NO_STOCK)
    document = document_text(with_time(doc, received_time_text(F.col("wallTime"))), text)
    reject = F.to_json(F.struct("token", F.col("reason"), text.alias("raw")))
    return docs.withColumn("reason", reason).select(
        F.when(F.col("reason").isNull(), landed_line(document, token=F.col("token"))).otherwise(reject).alias("value"),
        F.when(F.col("reason").isNull(), ACCEPTED_LINE).otherwise(REJECTED_LINE).alias(OUTCOME),
        received_date(F.col("wallTime")).alias(RECEIVED_DATE),
    )
