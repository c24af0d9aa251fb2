"""Per-batch folder tables: a repeated batch is harmless, a half-written one is redone."""

import os

from pyspark.sql import types as T

from tickstream.sources.batches import BatchTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_repeated_and_half_written_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"))
    assert table.read(SCHEMA).count() == 0
    first = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    assert table.write(first, 0)
    # The same batch delivered again changes nothing.
    assert not table.write(spark.createDataFrame([("a", 9)], SCHEMA), 0)
    # A folder without its commit marker is ignored by readers and rewritten.
    half = table.batch_dir(1)
    spark.createDataFrame([("x", 7)], SCHEMA).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert sorted(map(tuple, table.read(SCHEMA).collect())) == [("a", 1), ("b", 2)]
    assert table.write(spark.createDataFrame([("c", 3)], SCHEMA), 1)
    assert table.committed_batch_ids() == [0, 1]
    assert sorted(map(tuple, table.read(SCHEMA).collect())) == [("a", 1), ("b", 2), ("c", 3)]
