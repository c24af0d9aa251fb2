"""Decoding, acceptance and stamping of trade-topic messages.

A message value is UTF-8 JSON. The capture connector wraps each document as a JSON string
(so the object arrives doubly encoded); other producers send the object itself. Both are
accepted. Anything else is quarantined with a reason instead of stopping ingestion.

Each value is parsed once into variants, which tell JSON strings, objects and everything else
apart and keep every field with its type for the landed copy; only a string's content is parsed
again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.functions import iso_micros_text, object_id, parse_local_time, parse_number, string_value, text_value, utc_wall_clock
from tickstream.sources.landing import ACCEPTED_LINE, OUTCOME, RECEIVED_DATE, REJECTED_LINE, STAMPS
from tickstream.sources.schemas import TRADE_DOCUMENT_FIELDS

# The trade topic: <prefix>.<database>.<collection> of the captured trade collection.
TRADE_TOPIC = "tradecap.bourse.fills"

# Quarantine reasons, and the outcome of accepted messages.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_STOCK = "no_stock"
ACCEPTED = "accepted"
OTHER_TOPIC = "other_topic"

RECEIVED_TIME = "received_time"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Whole numbers of more digits do not fit a variant exactly.
LONG_NUMBER = "[0-9]{39}"


def on_topic(messages: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def value_text(value: Column) -> Column:
    """The value as text, or null when it is null or not valid UTF-8."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_json(text: Column) -> Column:
    """The text's one JSON value as a variant, or null when it holds junk, several values or none.

    The JSON reader stops at the end of the first value. So the text is read as the first
    element of an array that ends with the text's hash, which no text can close before.
    """
    end = F.xxhash64(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")), "array<variant>", STRICT_JSON)

    def only_element(elements: Column) -> Column:
        at_end = F.try_variant_get(F.get(elements, 1), "$", "bigint") == end
        return F.when((F.size(elements) == 2) & at_end, F.get(elements, 0))

    return _bind(parsed, only_element)


def _fields(value: Column) -> Column:
    """The fields of a variant that is an object as a map, else null."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def parse_object(text: Column) -> Column:
    """The fields of a JSON object as a map, or null when the text is not one valid object. Of
    a repeated key the last value counts."""
    return _fields(parse_json(text))


def _starts_as_string(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith('"')


def parse_value(text: Column) -> Column:
    """``(is_json, doc, doc_text)`` of a value: whether it is valid JSON, and the fields and the
    own text of the object it holds, plain or doubly encoded; null when it holds none."""
    is_string = _starts_as_string(text)

    def parts(value: Column) -> Column:
        own_text = F.when(is_string, text_value(value)).otherwise(text)
        doc = F.when(is_string, parse_object(text_value(value))).otherwise(_fields(value))
        return F.struct(value.isNotNull().alias("is_json"), doc.alias("doc"), own_text.alias("doc_text"))

    return _bind(parse_json(text), parts)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``raw``, ``doc`` (map), ``encoding``, ``doc_text`` (the object's own text),
    ``stock`` and ``outcome`` to messages. ``outcome`` is ``accepted`` or the quarantine
    reason.
    """
    df = messages.withColumn("raw", value_text(F.col("value")))
    df = df.withColumn("parsed", parse_value(F.col("raw")))
    doc = F.col("parsed.doc")
    df = df.withColumn("doc", doc).withColumn("stock", text_value(doc.getItem("stock")))
    encoding = F.when(F.col("doc").isNotNull(), F.when(_starts_as_string(F.col("raw")), "double").otherwise("plain"))
    outcome = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.col("stock").isNotNull(), F.lit(ACCEPTED))
        .when(F.col("doc").isNotNull(), F.lit(NO_STOCK))
        .when(F.col("parsed.is_json"), F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )
    doc_text = F.when(F.col("doc").isNotNull(), F.col("parsed.doc_text"))
    return df.withColumns({"encoding": encoding, "doc_text": doc_text, "outcome": outcome}).drop("parsed")


def trade_fields(doc: Column) -> list[Column]:
    """Typed trade columns of a decoded document map."""
    return [
        object_id(doc.getItem("_id")).alias("trade_id"),
        text_value(doc.getItem("stock")).alias("stock"),
        string_value(doc.getItem("type")).alias("type"),
        parse_number(text_value(doc.getItem("price"))).alias("price"),
        parse_number(text_value(doc.getItem("previousPrice"))).alias("previous_price"),
    ]


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages with the accepted outcome: exactly those whose document has a stock.

    Filtering on the stock itself, rather than on the outcome, keeps the condition Spark
    pushes below the decoding to one parse of the value.
    """
    return decoded.where(F.col("stock").isNotNull())


def quarantined(decoded: DataFrame, ids: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Rejected messages with their identifying columns, reason and raw text.

    A message is rejected exactly when its document has no stock; filtering on that keeps
    the pushed-down condition to one parse of the value.
    """
    return decoded.where(F.col("stock").isNull()).select(
        *ids, F.col("outcome").alias("reason"), "raw"
    )


def decoded_trades(messages: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Typed trade rows of the accepted messages of ``topic``, with broker time and position."""
    dec = accepted(decode(on_topic(messages, topic)))
    doc = F.col("doc")
    return dec.select(
        "partition",
        "offset",
        *trade_fields(doc),
        F.col("timestamp").alias("received_ts"),
    )


def json_kind(value: Column) -> Column:
    """string, number, boolean, object, array or null: the JSON type of a variant."""
    name = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (name == "VOID"), "null")
        .when(name.isin("STRING", "BOOLEAN"), F.lower(name))
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def field_report(decoded: DataFrame) -> DataFrame:
    """Per top-level field and kind of value in decoded documents: the number of documents, the
    times of the first and last one, and whether the declared schema expects that kind."""
    objects = [f.name for f in TRADE_DOCUMENT_FIELDS if isinstance(f.dataType, StructType)]
    texts = [f.name for f in TRADE_DOCUMENT_FIELDS if f.name not in objects] + [RECEIVED_TIME]
    field, kind = F.col("field"), F.col("kind")
    expected = (field.isin(objects) & kind.isin("object", "null")) | (field.isin(texts) & kind.isin("string", "null"))
    entries = decoded.select("timestamp", F.explode("doc").alias("field", "value"))
    return (
        entries.groupBy("field", json_kind(F.col("value")).alias("kind"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
        .select("field", "kind", expected.alias("expected"), "messages", "first_time", "last_time")
    )


def document_text(doc: Column, text: Column) -> Column:
    """A document map as JSON text. Where ``text``, which it was parsed from, holds a whole number
    too long for a variant, such values keep their own digits."""

    def fields(own: Column) -> Column:
        def field(entry: Column) -> Column:
            value = entry["value"]
            exact = F.when(F.schema_of_variant(value).contains("DOUBLE"), own[entry["key"]]).otherwise(F.to_json(value))
            return F.concat(F.to_json(entry["key"].cast("variant")), F.lit(":"), exact)

        return F.array_join(F.transform(F.map_entries(doc), field), ",")

    exact = F.concat(F.lit("{"), _bind(F.from_json(text, "map<string,string>"), fields), F.lit("}"))
    return F.when(text.rlike(LONG_NUMBER), exact).otherwise(F.to_json(doc))


def with_time(doc: Column, time_text: Column) -> Column:
    """The document map with ``received_time`` set, replacing any it carried."""
    others = F.map_filter(doc, lambda k, v: k != F.lit(RECEIVED_TIME))
    return F.map_concat(others, F.create_map(F.lit(RECEIVED_TIME), time_text.cast("variant")))


def landed_line(document: Column, **stamps: Column) -> Column:
    """A landing line: the document text with the stamps under one key of their own at its end,
    so that no field of the document is lost and its text can be cut out again."""
    named = F.struct(*[column.alias(name) for name, column in stamps.items()])
    fields = _bind(document, lambda text: F.left(text, F.length(text) - 1))
    return F.concat(fields, F.lit(f',"{STAMPS}":'), F.to_json(named), F.lit("}"))


def received_time_text(ts: Column) -> Column:
    """Arrival stamp text of a UTC instant: its UTC wall clock to the microsecond."""
    return iso_micros_text(utc_wall_clock(ts))


def received_date(ts: Column) -> Column:
    return utc_wall_clock(ts).cast("date")


# What identifies a message of the topic: stamp -> message column.
TOPIC_POSITION = {"partition": "partition", "offset": "offset"}


def landing_lines(messages: DataFrame, topic: str | None = TRADE_TOPIC, position: dict[str, str] = TOPIC_POSITION) -> DataFrame:
    """One line (``value``) for every message of ``topic``, for a landing table.

    An accepted message gives its document, stamped with ``received_time`` (the message time as
    UTC wall clock) and its position; a rejected one gives its position, the reason and its raw
    text. Both come from one parse of the value.
    """
    dec = decode(on_topic(messages, topic) if topic else messages)
    stamps = {name: F.col(column) for name, column in position.items()}
    document = document_text(with_time(F.col("doc"), received_time_text(F.col("timestamp"))), F.col("doc_text"))
    reject = F.to_json(F.struct(*[c.alias(n) for n, c in stamps.items()], F.col("outcome").alias("reason"), "raw"))
    is_accepted = F.col("outcome") == ACCEPTED
    return dec.select(
        F.when(is_accepted, landed_line(document, **stamps)).otherwise(reject).alias("value"),
        F.when(is_accepted, ACCEPTED_LINE).otherwise(REJECTED_LINE).alias(OUTCOME),
        received_date(F.col("timestamp")).alias(RECEIVED_DATE),
    )


def landed_messages(lines: DataFrame) -> DataFrame:
    """Landing lines (``value`` and ``received_date``) read back as landed messages: the
    stamps, the arrival time and the document's own text."""
    key = f',"{STAMPS}":'
    size = F.length("value") - F.length(F.substring_index("value", key, -1)) - len(key)
    stamped = F.from_json("value", f"{RECEIVED_TIME} string, {STAMPS} struct<partition: int, offset: bigint, token: string>")
    return lines.withColumn("stamped", stamped).select(
        f"stamped.{STAMPS}.*",
        f"stamped.{RECEIVED_TIME}",
        RECEIVED_DATE,
        F.concat(F.left("value", size), F.lit("}")).alias("document"),
    )


# Landed times are local times of the exchange.
EXCHANGE_OFFSET = dt.timedelta(hours=5, minutes=30)


def restored_messages(records: DataFrame, topic: str = TRADE_TOPIC, utc_offset: dt.timedelta = EXCHANGE_OFFSET) -> DataFrame:
    """Landed records as messages of ``topic`` again: keyed by document id, the document wrapped as
    a JSON string as capture does, timed by its local arrival time at ``utc_offset``.

    Every record gives a message, repeats and records without a stock included. Fields without a
    value are left out of the document.
    """
    document = F.to_json(F.struct("_id", "previousPrice", "stock", "type", "price", RECEIVED_TIME))
    local_micros = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), parse_local_time(RECEIVED_TIME))
    return records.select(
        F.lit(topic).alias("topic"),
        F.to_json(F.struct("_id")).alias("key"),
        F.to_json(document.cast("variant")).alias("value"),
        F.timestamp_micros(local_micros - utc_offset // dt.timedelta(microseconds=1)).alias("timestamp"),
        "landed_file",
    )
