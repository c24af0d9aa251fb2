"""A table kept as numbered versions, each committed by its ``_SUCCESS`` marker.

Readers resolve the newest committed version, so writing a new version replaces the table
in one step and the previous version stays readable until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.sources import fs


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_subdirectories(self.spark, self.root):
            if name.startswith("v=") and fs.is_committed(self.spark, f"{self.root}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; it becomes current once its write commits."""
        cur = self.current_version()
        nxt = 0 if cur is None else cur + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={nxt}")
        return nxt

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={v}")
