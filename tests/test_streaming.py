"""Stream-equals-batch and recovery scenarios of the running summary."""

import os
import random

from fixtures import EDGE_BOARD, edge_record_rows
from pyspark.sql import functions as F

from tickstream.operators.board import to_board
from tickstream.operators.summary import summarize
from tickstream.operators.trades import accepted_trades, typed_trades
from tickstream.plans import history
from tickstream.sources.landing import land_records
from tickstream.sources.schemas import TRADE_RECORD_SCHEMA
from tickstream.sources.snapshot import SnapshotStore
from tickstream.sources.tables import read_trade_records
from tickstream.streaming.replay import LandingReplay
from tickstream.streaming.summary import AS_FILES_ARRIVE, SummaryJob, state_per_batch


def job_for(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    job = SummaryJob(str(tmp_path / "landing"), store, str(tmp_path / "ckpt"), quarantine_dir=str(tmp_path / "quarantine"))
    return job, store


def feed(spark, tmp_path, numbers, day="20240304", part=0):
    rows = edge_record_rows(numbers, landed_file=f"landing/trades_{day}0915{part:02d}_c00.json")
    land_records(spark.createDataFrame(rows, TRADE_RECORD_SCHEMA), str(tmp_path / "landing"))


def snapshot(store):
    return {r["stock"]: r for r in store.current().collect()}


def test_restart_scenario(spark, tmp_path):
    job, store = job_for(spark, tmp_path)
    feed(spark, tmp_path, {1, 2, 4}, part=0)
    job.run_available(spark)
    s = snapshot(store)
    assert (s["ALFA"]["total_transactions"], s["ALFA"]["min_price"], s["ALFA"]["most_recent_price"]) == (2, 10.0, 12.5)
    assert (s["BRVO"]["total_transactions"], s["BRVO"]["most_recent_price"]) == (1, 5.0)

    feed(spark, tmp_path, {3}, part=1)
    job.run_available(spark)
    s = snapshot(store)
    assert (s["ALFA"]["total_transactions"], s["ALFA"]["min_price"], s["ALFA"]["most_recent_price"]) == (3, 7.25, 12.5)
    assert "BRVO" in s
    assert store.history().where(F.col("batch_id") == 1).select("stock").collect() == [("ALFA",)]

    before = sorted(map(tuple, store.current().collect()))
    job.run_available(spark)  # nothing new
    store.upsert(spark.read.schema(store.schema).parquet(store.batch_dir(1)), 1)  # delivered again
    (
        spark.read.schema(store.schema).parquet(store.batch_dir(1)).withColumn("total_transactions", F.lit(10**6).cast("long"))
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.batch_dir(7))
    )  # a batch folder without its completion marker
    assert sorted(map(tuple, store.current().collect())) == before

    feed(spark, tmp_path, set(range(5, 15)), part=2)
    job.run_available(spark)
    board = to_board(store.current()).collect()
    assert [tuple(r[:7]) for r in board] == EDGE_BOARD
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_any_split_equals_batch(spark, tmp_path):
    rows = edge_record_rows()
    rng = random.Random(7)
    rng.shuffle(rows)
    job, store = job_for(spark, tmp_path)
    for i in range(0, len(rows), 3):
        chunk = spark.createDataFrame(rows[i : i + 3], TRADE_RECORD_SCHEMA)
        land_records(chunk, str(tmp_path / "landing"))
        job.run_available(spark)
    batch = summarize(accepted_trades(typed_trades(spark.createDataFrame(rows, TRADE_RECORD_SCHEMA))))
    assert sorted(map(tuple, store.current().collect())) == sorted(map(tuple, batch.collect()))
    per_batch = state_per_batch(store)
    last = max(store.committed_batch_ids())
    assert sorted(map(tuple, per_batch.where(F.col("batch_id") == last).drop("batch_id").collect())) == sorted(
        map(tuple, batch.collect())
    )


def test_compaction_during_the_stream_keeps_reads_equal(spark, tmp_path):
    rows = edge_record_rows()
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    job = SummaryJob(str(tmp_path / "landing"), store, str(tmp_path / "ckpt"), compact_every=2)
    for i in range(0, len(rows), 2):
        land_records(spark.createDataFrame(rows[i : i + 2], TRADE_RECORD_SCHEMA), str(tmp_path / "landing"))
        job.run_available(spark)
    assert store.committed_base() is not None
    batch = summarize(accepted_trades(typed_trades(spark.createDataFrame(rows, TRADE_RECORD_SCHEMA))))
    assert sorted(map(tuple, store.current().collect())) == sorted(map(tuple, batch.collect()))


def test_backlog_in_small_batches_equals_one_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    whole = history.stream_summary_snapshot(spark, tables)
    one_file_each = history.stream_summary_snapshot(spark, tables, max_files_per_trigger=1)
    assert sorted(map(tuple, one_file_each.collect())) == sorted(map(tuple, whole.collect()))
    batch = summarize(accepted_trades(typed_trades(read_trade_records(spark, tables))))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, batch.collect()))


def test_refreshes_take_what_arrived_since_the_last(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    seen = []
    upsert = SnapshotStore.upsert

    def counted(store, changed, batch_id):
        seen.append(batch_id)
        return upsert(store, changed, batch_id)

    SnapshotStore.upsert = counted
    try:
        refreshed = history.periodic_summary_refresh(spark, tables, interval="3 seconds")
    finally:
        SnapshotStore.upsert = upsert
    assert len(set(seen)) >= 2
    whole = summarize(accepted_trades(typed_trades(read_trade_records(spark, tables))))
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, whole.collect()))


def test_replayed_days_are_batches_of_one_running_query(spark, tmp_path):
    rows = [row for day in (4, 5, 6) for row in edge_record_rows({day, 12}, landed_file=f"landing/trades_2024030{day}091500_c00.json")]
    replay = LandingReplay(spark, spark.createDataFrame(rows, TRADE_RECORD_SCHEMA), str(tmp_path))
    job, store = job_for(spark, tmp_path)
    started = []

    def start():
        started.extend(job.start(spark, AS_FILES_ARRIVE))
        return started

    assert replay.run(start) == ["2024-03-04", "2024-03-05", "2024-03-06"]
    assert len(started) == 2  # the summary and the quarantine, each started once
    assert not any(query.isActive for query in started)
    assert store.committed_batch_ids() == [0, 1, 2]
    assert [r[0] for r in store.history().orderBy("batch_id").select("total_transactions").collect()] == [1, 2, 1]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 3
