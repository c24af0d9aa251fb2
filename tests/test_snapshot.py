import datetime as dt

from tickstream.sources.snapshot import SnapshotStore

T0 = dt.datetime(2024, 3, 4, 9, 15)


def rows(spark, data):
    return spark.createDataFrame(
        [(s, n, lo, hi, base, cur, T0 + dt.timedelta(seconds=n)) for s, n, lo, hi, base, cur in data],
        SnapshotStore(spark, "/unused").schema,
    )


def as_dict(df):
    return {r["stock"]: r["total_transactions"] for r in df.collect()}


def test_upsert_replaces_rows_and_keeps_quiet_stocks(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    store.upsert(rows(spark, [("A", 1, 1.0, 1.0, 1.0, 1.0), ("B", 1, 2.0, 2.0, 2.0, 2.0)]), 0)
    store.upsert(rows(spark, [("A", 2, 1.0, 3.0, 1.0, 3.0)]), 1)
    assert as_dict(store.current()) == {"A": 2, "B": 1}
    assert as_dict(store.current(as_of=0)) == {"A": 1, "B": 1}


def test_repeated_batch_is_harmless(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    assert store.upsert(rows(spark, [("A", 1, 1.0, 1.0, 1.0, 1.0)]), 0)
    assert not store.upsert(rows(spark, [("A", 99, 1.0, 1.0, 1.0, 1.0)]), 0)
    assert as_dict(store.current()) == {"A": 1}


def test_batch_without_marker_is_not_read(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    store.upsert(rows(spark, [("A", 1, 1.0, 1.0, 1.0, 1.0)]), 0)
    (
        rows(spark, [("A", 50, 1.0, 1.0, 1.0, 1.0)])
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(store.batch_dir(1))
    )
    assert store.committed_batch_ids() == [0]
    assert as_dict(store.current()) == {"A": 1}
    # The batch is written again for real: the half-written folder is replaced.
    store.upsert(rows(spark, [("A", 2, 1.0, 1.0, 1.0, 1.0)]), 1)
    assert as_dict(store.current()) == {"A": 2}


def test_compaction_does_not_change_reads(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    for b in range(5):
        store.upsert(rows(spark, [(f"S{b % 3}", b + 1, 1.0, 1.0, 1.0, float(b))]), b)
    before = sorted(map(tuple, store.current().collect()))
    assert store.compact(2)
    assert store.committed_base() == 2
    assert sorted(map(tuple, store.current().collect())) == before
    assert as_dict(store.current(as_of=3)) == {"S0": 4, "S1": 2, "S2": 3}
    assert not store.compact(1)


def test_empty_snapshot_reads_empty(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    assert store.current().count() == 0
    assert store.history().columns[0] == "batch_id"


def test_compaction_past_the_newest_batch_hides_nothing_written_later(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    store.upsert(rows(spark, [("A", 1, 1.0, 1.0, 1.0, 1.0)]), 0)
    assert store.compact(9)
    store.upsert(rows(spark, [("A", 2, 1.0, 1.0, 1.0, 1.0), ("B", 1, 1.0, 1.0, 1.0, 1.0)]), 1)
    assert as_dict(store.current()) == {"A": 2, "B": 1}
    assert not store.compact(0)
