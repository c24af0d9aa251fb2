"""Tables written one folder per micro-batch, ``batch_id=N``, each committed by Spark's
``_SUCCESS`` marker.

A ``foreachBatch`` sink that writes one micro-batch to several tables gives each table its
own folder for the batch. Writing batch N again is harmless: a committed folder is left as
it is, and a folder without its marker (a write that failed half way) is overwritten.
Readers take committed folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickstream.sources import fs

BATCH_PREFIX = "batch_id="


class BatchTable:
    """A Parquet table made of committed per-batch folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_PREFIX}{int(batch_id)}"

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Write one batch's rows; returns False when the batch was already committed."""
        target = self.batch_dir(batch_id)
        if fs.is_committed(self.spark, target):
            return False
        rows.write.mode("overwrite").parquet(target)
        return True

    def committed_batch_ids(self) -> list[int]:
        names = fs.list_subdirectories(self.spark, self.root)
        ids = [int(n[len(BATCH_PREFIX):]) for n in names if n.startswith(BATCH_PREFIX)]
        return sorted(b for b in ids if fs.is_committed(self.spark, self.batch_dir(b)))

    def read(self, schema: T.StructType) -> DataFrame:
        """The rows of every committed batch, under ``schema`` (without the batch id)."""
        paths = [self.batch_dir(b) for b in self.committed_batch_ids()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
