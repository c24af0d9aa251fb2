"""The landing table: UTF-8 JSON-lines files, one stamped document per line, partitioned
into date folders. It is the replayable copy of everything that arrived.

Readers always declare the line schema; fields a line lacks are null and unknown fields are
ignored. A line's stamps stand under one key of their own, apart from the document's fields.

A plain landing folder is appended to by batch jobs. A :class:`LandingTable` takes the
micro-batches of a stream: each becomes visible in one step, landed and rejected messages
together, and old days can be purged while the stream goes on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tickstream.functions import landing_day, object_id, string_value, text_value
from tickstream.sources import fs
from tickstream.sources.schemas import LANDED_LINE_SCHEMA, TEXT_LINE_SCHEMA, TRADE_RECORD_SCHEMA

RECEIVED_DATE = "received_date"
LANDING_DAY = "landing_day"
# The key of a line's stamps.
STAMPS = "_landing"
# Whether a message was landed or rejected, the outer partition of a landing table.
OUTCOME = "outcome"
COMMITTER_VERSION = "mapreduce.fileoutputcommitter.algorithm.version"
ACCEPTED_LINE, REJECTED_LINE = "accepted", "rejected"
REJECT_SCHEMA = "partition int, offset bigint, token string, reason string, raw string"


def record_lines(records: DataFrame) -> DataFrame:
    """Trade records as landing lines partitioned by landing day (from the file name);
    records whose file name has no day land in the null partition."""
    fields = [F.col(f.name) for f in TRADE_RECORD_SCHEMA.fields if f.name != "landed_file"]
    return records.select(
        F.to_json(F.struct(*fields, F.struct("landed_file").alias(STAMPS))).alias("value"),
        landing_day("landed_file").alias(LANDING_DAY),
    )


def land_records(records: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Append trade records to a landing folder partitioned by landing day."""
    writer = record_lines(records).write.mode("append").partitionBy(LANDING_DAY)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.text(path)


def landed_records(lines: DataFrame) -> DataFrame:
    """Lines read under one of the line schemas as landed records: the document's fields as text
    under the same rules as when a message is decoded, and each stamp as a column."""
    parts = ("_id", "previousPrice", "stock", "type", "price", "received_time", STAMPS)
    oid = F.col("_id").getField("$oid")
    if isinstance(lines.schema["stock"].dataType, VariantType):
        oid = object_id(F.col("_id"))
        values = {name: text_value(F.col(name)) for name in ("previousPrice", "stock", "price")}
        lines = lines.withColumns({**values, "type": string_value(F.col("type"))})
    return lines.select(
        F.struct(oid.alias("$oid")).alias("_id"),
        *parts[1:5],
        "received_time",
        f"{STAMPS}.landed_file",
        *[F.col(f"{STAMPS}.{name}").alias(f"received_{name}") for name in ("partition", "offset", "token")],
        *[F.col(name) for name in lines.columns if name not in parts],
    )


def read_landing(spark: SparkSession, path: str, text_only: bool = False) -> DataFrame:
    """Batch read of landed records (plus the partition columns of the folders); ``text_only`` is for
    folders that :func:`land_records` wrote."""
    return landed_records(spark.read.schema(TEXT_LINE_SCHEMA if text_only else LANDED_LINE_SCHEMA).json(path))


def _base(path: str) -> str:
    """The folder above a pattern, from which partition columns are named."""
    return path.split("/*")[0]


def read_landing_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, text_only: bool = False
) -> DataFrame:
    """Streaming read of new landing files as landed records.

    Each file is read once; the checkpoint of the consuming query records which. ``text_only`` is for
    folders that :func:`land_records` wrote.
    """
    schema = TEXT_LINE_SCHEMA if text_only else LANDED_LINE_SCHEMA
    reader = spark.readStream.schema(schema).option("basePath", _base(path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return landed_records(reader.json(path))


class LandingTable:
    """A landing table written by one stream, with days that can be purged at any time.

    Each micro-batch is written aside and then moved to ``batches/batch_id=N`` as a whole, so
    readers, in one go or as a stream, see all of it or nothing, and a repeated batch changes
    nothing. This needs a file system that moves a folder in one step, such as HDFS.

    A purge records the first day to keep; from that moment on readers and the writer leave
    earlier days out. Their files stay until the next purge, for readers that had already
    listed them, and then go if this object wrote them; older ones are left to the storage's
    own rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches_dir = f"{self.root}/batches"
        self.accepted_path = f"{self.batches_dir}/*/{OUTCOME}={ACCEPTED_LINE}"
        self._written: list[str] = []
        fs.make_directory(spark, self.batches_dir)

    def append(self, lines: DataFrame, batch_id: int, max_records_per_file: int | None = None) -> bool:
        """Write one batch's lines (``value``, ``outcome``, ``received_date``); returns False
        when the batch was already there."""
        target = f"{self.batches_dir}/batch_id={int(batch_id)}"
        if fs.exists(self.spark, target):
            return False
        staging = f"{self.batches_dir}/.{uuid.uuid4().hex}"
        # Tasks put their own files in place, as nobody sees the folder before it is moved. Otherwise
        # the driver moves all files one after another.
        writer = self._kept(lines).write.partitionBy(OUTCOME, RECEIVED_DATE).option(COMMITTER_VERSION, 2)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        writer.text(staging)
        if not fs.move(self.spark, staging, target):
            raise RuntimeError(f"cannot move {staging} to {target}")
        self._written.append(target)
        return True

    def first_day(self) -> str | None:
        """The first day that readers still see, if any was purged."""
        days = fs.list_subdirectories(self.spark, f"{self.root}/kept_from")
        return max(days, default=None)

    def _kept(self, lines: DataFrame) -> DataFrame:
        first = self.first_day()
        day = F.col(RECEIVED_DATE)
        return lines.where(day.isNull() | (day >= F.lit(first).cast("date"))) if first else lines

    def purge_before(self, day: str) -> None:
        """Take all days before ``day`` (``yyyy-MM-dd``) out of the table, in one step."""
        before = self.first_day()
        if before:
            self._delete_files_before(before)
        fs.make_directory(self.spark, f"{self.root}/kept_from/{day}")

    def _delete_files_before(self, day: str) -> None:
        prefix = f"{RECEIVED_DATE}="
        for batch in self._written:
            for outcome in fs.list_subdirectories(self.spark, batch):
                for name in fs.list_subdirectories(self.spark, f"{batch}/{outcome}"):
                    if name.startswith(prefix) and name[len(prefix) :] < day:
                        fs.delete_tree(self.spark, f"{batch}/{outcome}/{name}")

    def _only(self, lines: DataFrame, outcome: str) -> DataFrame:
        if OUTCOME not in lines.columns:
            # A table without a file has no folders to take these columns from.
            lines = lines.withColumns({OUTCOME: F.lit(None).cast("string"), RECEIVED_DATE: F.lit(None).cast("date")})
        return self._kept(lines.where(F.col(OUTCOME) == outcome))

    def read(self) -> DataFrame:
        """The landed lines (``value``) with their date."""
        return self._only(self.spark.read.text(self.batches_dir), ACCEPTED_LINE)

    def read_records(self) -> DataFrame:
        """The landed lines as landed records."""
        return landed_records(self._only(self.spark.read.schema(LANDED_LINE_SCHEMA).json(self.batches_dir), ACCEPTED_LINE))

    def read_stream(self) -> DataFrame:
        """New landed lines as a stream, from the first day that the table holds now."""
        lines = self.spark.readStream.option("basePath", self.batches_dir).text(self.accepted_path)
        day = F.regexp_extract("_metadata.file_path", f"{RECEIVED_DATE}=([0-9-]+)", 1).try_cast("date")
        return self._kept(lines.select("value", day.alias(RECEIVED_DATE)))

    def rejects(self) -> DataFrame:
        """The rejected messages: their position, the reason and the raw text."""
        lines = self._only(self.spark.read.text(self.batches_dir), REJECTED_LINE)
        return lines.select(F.from_json("value", REJECT_SCHEMA).alias("r")).select("r.*")
