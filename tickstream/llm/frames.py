"""Column names, written intermediate tables and partition counts shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tickstream.session import job_workspace

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, lengthened until no column of the frames is called that (in any case)."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns(df: DataFrame, **types: DataType) -> StructType:
    """The schema of ``df`` with more nullable columns at its end."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in types.items())])


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint folder and read
    back: later steps reuse it, and a lost executor costs no more than its running tasks.
    Spark frees the shuffle files behind it at once, so those of several steps never add up."""
    path = job_workspace(df.sparkSession, step)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession, at_least: int = 1) -> int:
    """Partitions for an explicit shuffle: the session's setting, which grows with the input."""
    return max(at_least, int(spark.conf.get("spark.sql.shuffle.partitions")))


def count_for(rows: int, per_partition: int, least: int = 1) -> int:
    return max(least, math.ceil(rows / per_partition))


def text_key(text: str):
    """Tells apart rows that share a document id but not their text."""
    return F.xxhash64(F.col(text))


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the tables that ``df`` reads, by Spark's own statistics; 0 where it has none."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(k).stats().sizeInBytes()) for k in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 60)
