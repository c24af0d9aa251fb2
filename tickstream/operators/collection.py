"""What the trade collection holds, and what it held, from its change events.

Events are ordered by their resume token. For each document three things decide: the event that
last set it, the last one that removed it, and the last one that changed it without saying how. All
three are greatest tokens, so partial results can be merged in any order and as often as one likes:
the replica does not depend on how the events were split into batches, nor on repeats.

A drop removes every document. It is kept as one row without a document id, which readers
compare with each document, so it costs the same however many documents there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators.changes import TRADE_COLL, TRADE_DB, document_id, in_namespace
from tickstream.operators.messages import parse_object, trade_fields
from tickstream.operators.summary import summarize

SETTING = ("insert", "update", "replace")
CHANGING = ("update", "replace")
REPLICA_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("wall_time", T.TimestampType()),
        T.StructField("removed_token", T.StringType()),
        T.StructField("stale_token", T.StringType()),
    ]
)


def _operation(*kinds: str) -> Column:
    return F.col("operationType").isin(*kinds)


def collection_changes(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    """One row in ``REPLICA_SCHEMA`` for each document that the events touch, and one for a drop."""
    sets = _operation(*SETTING) & F.col("fullDocument").isNotNull()
    rows = in_namespace(events, db, coll).select(
        F.when(~_operation("drop"), document_id(F.col("documentKey"))).alias("doc_id"),
        *[F.when(sets, F.col(c)).alias(name) for name, c in (("token", "token"), ("document", "fullDocument"), ("wall_time", "wallTime"))],
        F.when(_operation("delete", "drop"), F.col("token")).alias("removed_token"),
        F.when(_operation(*CHANGING) & F.col("fullDocument").isNull(), F.col("token")).alias("stale_token"),
        _operation("drop").alias("is_drop"),
    )
    return merge_changes(rows.where(F.col("doc_id").isNotNull() | F.col("is_drop")))


def merge_changes(rows: DataFrame, keys=("doc_id",), columns=None) -> DataFrame:
    """Several rows for the same document, from any batches, as one."""
    last = F.max_by(F.struct("token", "document", "wall_time"), "token").alias("last")
    merged = rows.groupBy(*keys).agg(last, F.max("removed_token").alias("removed_token"), F.max("stale_token").alias("stale_token"))
    return merged.select(*keys, "last.*", "removed_token", "stale_token")


def held_documents(changes: DataFrame) -> DataFrame:
    """The documents that the collection holds after all of the merged ``changes``."""
    # One value at most: the token of the last drop.
    last_drop = changes.where(F.col("doc_id").isNull()).agg(F.max("removed_token")).first()[0]
    removed = F.greatest("removed_token", F.lit(last_drop))
    held = changes.where(F.col("doc_id").isNotNull() & (F.col("token") > F.coalesce(removed, F.lit(""))))
    stale = F.coalesce(F.col("stale_token") > F.col("token"), F.lit(False))
    return held.select("doc_id", "document", "token", "wall_time", stale.alias("stale"))


def document_trades(documents: DataFrame) -> DataFrame:
    """The held documents that have a stock, as typed trades."""
    parsed = documents.withColumn("doc", parse_object(F.col("document")))
    return parsed.select("doc_id", "token", "wall_time", *trade_fields(F.col("doc"))).where(F.col("stock").isNotNull())


def corrected_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summary rows of the stocks whose documents differ between two states of the collection,
    worked out anew from ``after``. A stock that has no document left gets a count of 0.

    A low or high can't be taken back from a summary, so these stocks' documents are read again.
    """
    now = document_trades(after)
    versions = document_trades(before).select("doc_id", "token", "stock").unionByName(now.select("doc_id", "token", "stock"))
    # A version that is there both before and after comes twice.
    differing = versions.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("n"), F.max("stock").alias("stock")).where("n = 1")
    stocks = differing.select("stock").distinct()
    rows = summarize(now.join(stocks, "stock", "left_semi"), time_col="wall_time", tie_break=("token",))
    return stocks.join(rows, "stock", "left").fillna(0, ["total_transactions"])


def token_ranges(events: DataFrame, db: str = TRADE_DB, coll: str = TRADE_COLL) -> DataFrame:
    """The namespace's versions, deletes and drops, each with its token range: ranges are
    partitions of about equal size that follow each other in token order.

    The ranges hold only for a stored copy of the rows, since each run may cut them elsewhere.
    """
    is_version = _operation(*SETTING) & F.col("fullDocument").isNotNull()
    doc_id = F.when(~_operation("drop"), document_id(F.col("documentKey")))
    rows = in_namespace(events, db, coll).select(
        doc_id.alias("doc_id"),
        "token",
        F.col("wallTime").alias("wall_time"),
        F.when(is_version, F.col("fullDocument")).alias("document"),
        _operation("drop").alias("is_drop"),
        (is_version | _operation("delete")).alias("ends_version"),
    )
    kept = rows.where(F.col("is_drop") | (F.col("ends_version") & F.col("doc_id").isNotNull()))
    return kept.repartitionByRange("token").withColumn("token_range", F.spark_partition_id())


def document_versions(ranged: DataFrame) -> DataFrame:
    """Every version of every document with the period in which it was valid, from a stored
    copy of :func:`token_ranges`.

    A version ends with the document's next version, its deletion or a drop of the collection. The
    next drop is found within the event's own token range, else it is the first of the later ranges;
    that takes one row per range, and no event is compared with all drops.
    """
    moment = F.struct("token", "wall_time")
    drops = ranged.groupBy("token_range").agg(F.sort_array(F.collect_set(F.when(F.col("is_drop"), moment))).alias("drops"))
    # A window over one row per partition of the stored table.
    later = Window.orderBy("token_range").rowsBetween(1, Window.unboundedFollowing)
    drops = drops.withColumn("later_drop", F.min(F.get("drops", 0)).over(later))

    own = ranged.where(~F.col("is_drop")).drop("is_drop").join(drops, "token_range")
    next_drop = F.coalesce(F.get(F.filter("drops", lambda drop: drop["token"] > F.col("token")), 0), F.col("later_drop"))
    own = own.select("doc_id", "token", "wall_time", "document", next_drop.alias("next_drop"))
    # Copies of an event share its document, so one shuffle on the document serves both steps.
    own = own.repartition("doc_id").dropDuplicates(["doc_id", "token"])

    in_order = Window.partitionBy("doc_id").orderBy("token")
    until_here = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = own.withColumn("version", F.count("document").over(until_here)).withColumn("next_event", F.lead(moment).over(in_order))
    end = F.least("next_event", "next_drop")["wall_time"]
    return numbered.where(F.col("document").isNotNull()).select(
        "doc_id", "version", "token", "document", F.col("wall_time").alias("valid_from"), end.alias("valid_to")
    )
