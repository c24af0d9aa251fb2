"""The durable per-stock snapshot.

Each micro-batch of the summary writes the rows of the stocks it changed into its own
folder, ``batches/batch_id=N``; Spark's ``_SUCCESS`` marker commits it. Readers take, for
each stock, its row from the newest committed batch, so a batch that is being written or
that failed is never seen, and quiet stocks keep their rows forever (nothing is deleted).

Writing batch N again is harmless: a committed folder is left as it is, and a folder without
its marker is overwritten. Batch ids belong to one checkpoint, so one snapshot serves one
summary query.

Compaction folds batches ``0..n`` into a base, ``bases/upto=n``. Readers use the newest
committed base plus the batches after it, so a reader sees either the old or the new form.
Folded batch folders are retired, not read again; they stay on disk for audit until an
operator's retention removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.sources import fs

BATCH_ID = "batch_id"


def summary_schema(time_type: T.DataType = T.TimestampNTZType(), keys: tuple[str, ...] = ("stock",)) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType(), True) for k in keys]
        + [
            T.StructField("total_transactions", T.LongType(), True),
            T.StructField("min_price", T.DoubleType(), True),
            T.StructField("max_price", T.DoubleType(), True),
            T.StructField("last_day_price", T.DoubleType(), True),
            T.StructField("most_recent_price", T.DoubleType(), True),
            T.StructField("last_updated_time", time_type, True),
        ]
    )


def latest_by_batch(rows: DataFrame, keys, columns) -> DataFrame:
    """For each key, the row with the greatest ``batch_id``."""
    values = [c for c in columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    out = rows.groupBy(*keys).agg(F.max_by(packed, F.col(BATCH_ID)).alias("_row"))
    return out.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])


class SnapshotStore:
    """Keyed snapshot of summary rows, written per micro-batch.

    ``merge`` makes one row of a key's rows from several batches: by default the newest, for
    batches that hold whole rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType | None = None,
        keys=("stock",),
        merge: Callable[..., DataFrame] = latest_by_batch,
    ):
        self.merge = merge
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.schema = schema or summary_schema(keys=self.keys)
        self.batches_dir = f"{self.root}/batches"
        self.bases_dir = f"{self.root}/bases"

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.batches_dir}/{BATCH_ID}={int(batch_id)}"

    def upsert(self, changed: DataFrame, batch_id: int) -> bool:
        """Write one batch's changed rows; returns False when the batch was already committed."""
        target = self.batch_dir(batch_id)
        if fs.is_committed(self.spark, target):
            return False
        changed.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(target)
        return True

    def committed_batch_ids(self, upto: int | None = None, after: int | None = None) -> list[int]:
        """Ids of the committed batches, optionally within ``(after, upto]``; only folders in
        that range are checked for their marker."""
        ids = []
        for name in fs.list_subdirectories(self.spark, self.batches_dir):
            if name.startswith(f"{BATCH_ID}="):
                bid = int(name.split("=", 1)[1])
                if (upto is not None and bid > upto) or (after is not None and bid <= after):
                    continue
                if fs.is_committed(self.spark, self.batch_dir(bid)):
                    ids.append(bid)
        return sorted(ids)

    def committed_base(self) -> int | None:
        """``n`` of the newest committed base ``bases/upto=n``, if any."""
        best = None
        for name in fs.list_subdirectories(self.spark, self.bases_dir):
            if name.startswith("upto="):
                n = int(name.split("=", 1)[1])
                if fs.is_committed(self.spark, f"{self.bases_dir}/{name}") and (best is None or n > best):
                    best = n
        return best

    def _empty(self, with_batch: bool = True) -> DataFrame:
        fields = list(self.schema.fields)
        if with_batch:
            fields = [T.StructField(BATCH_ID, T.LongType(), True)] + fields
        return self.spark.createDataFrame([], T.StructType(fields))

    def history(self, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of the committed batches (with ``batch_id``), optionally within ``(after, upto]``."""
        ids = self.committed_batch_ids(upto=upto, after=after)
        if not ids:
            return self._empty()
        paths = [self.batch_dir(b) for b in ids]
        df = self.spark.read.schema(self.schema).option("basePath", self.batches_dir).parquet(*paths)
        if BATCH_ID not in df.columns:
            df = df.withColumn(BATCH_ID, F.lit(None).cast("long"))
        return df.select(F.col(BATCH_ID).cast("long").alias(BATCH_ID), *self.schema.fieldNames())

    def _base_rows(self, base: int) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(f"{self.bases_dir}/upto={base}")
        return df.select(F.lit(base).cast("long").alias(BATCH_ID), *self.schema.fieldNames())

    def current(self, as_of: int | None = None) -> DataFrame:
        """Each key's row from the newest committed batch that touched it (up to ``as_of``)."""
        base = self.committed_base()
        if base is not None and (as_of is None or as_of >= base):
            rows = self._base_rows(base).unionByName(self.history(upto=as_of, after=base))
        else:
            rows = self.history(upto=as_of)
        return self.merge(rows, self.keys, self.schema.fieldNames())

    def compact(self, upto: int) -> bool:
        """Fold batches ``0..upto`` into a committed base; False if nothing to fold. The base
        ends with the newest committed batch, so later batches are never hidden by it."""
        base = self.committed_base()
        committed = self.committed_batch_ids(upto=upto, after=base)
        if not committed:
            return False
        upto = int(committed[-1])
        if base is not None and base >= upto:
            return False
        target = f"{self.bases_dir}/upto={int(upto)}"
        if fs.is_committed(self.spark, target):
            return False
        folded = self.current(as_of=upto)
        folded.write.mode("overwrite").parquet(target)
        return True
