"""The replica and the version history against a plain replay of the events, one by one."""

import datetime as dt
import json
import random

import pytest

from tickstream.operators.collection import collection_changes, document_trades, document_versions, held_documents, merge_changes, token_ranges
from tickstream.operators.summary import summarize
from tickstream.plans import changes
from tickstream.sources.schemas import CHANGE_EVENT_SCHEMA
from tickstream.streaming.collection import CollectionSummary, ReplicaJob

START = dt.datetime(2024, 3, 4, 9)
FILLS = ("bourse", "fills")


def made_up_events(seed: int, n: int = 300, drops: float = 0.02) -> list[tuple]:
    """Invented events of a few documents, with drops, lost documents, repeats and other namespaces."""
    dice = random.Random(seed)
    events = []
    for i in range(n):
        kind = dice.choices(["insert", "update", "replace", "delete", "drop", "invalidate", "rename"], [5, 5, 2, 3, 15 * drops, 0.2, 0.2])[0]
        ns = dice.choices([FILLS, ("bourse", "quotes"), ("bourse", None)], [12, 1, 0.2])[0]
        key = json.dumps({"_id": {"$oid": f"d{dice.randrange(12)}"}})
        if kind in ("drop", "invalidate") or dice.random() < 0.02:
            key = dice.choice([None, '{"_id":{"$oid":7}}', "{bad"])
        document = f'{{"v": {i}}}' if kind in ("insert", "update", "replace") and dice.random() < 0.9 else None
        events.append((f"8{i:05X}", kind, ns, key, START + dt.timedelta(seconds=i // 2), document))
    return events + dice.sample(events, n // 10)


def key_of(event):
    try:
        oid = json.loads(event[3] or "")["_id"]["$oid"]
    except ValueError:
        return None
    return oid if isinstance(oid, str) else None


def replay(events):
    """Documents held at the end, and every version with its period."""
    held, versions, current = {}, [], {}

    def end(doc_id, time):
        if doc_id in current:
            versions[current.pop(doc_id)][-1] = time

    for event in sorted(set(events)):
        token, kind, ns, _, time, document = event
        doc_id = key_of(event)
        if ns != FILLS or (doc_id is None and kind != "drop"):
            continue
        if kind == "drop":
            held.clear()
            for other in list(current):
                end(other, time)
        elif kind == "delete":
            held.pop(doc_id, None)
            end(doc_id, time)
        elif kind in ("insert", "update", "replace") and document is not None:
            held[doc_id] = [document, token, time, False]
            end(doc_id, time)
            number = sum(v[0] == doc_id for v in versions) + 1
            current[doc_id] = len(versions)
            versions.append([doc_id, number, token, document, time, None])
        elif kind in ("update", "replace") and doc_id in held:
            held[doc_id][3] = True
    return {(k, *v) for k, v in held.items()}, {tuple(v) for v in versions}


def frame(spark, events):
    return spark.createDataFrame(events, CHANGE_EVENT_SCHEMA)


@pytest.mark.parametrize("seed, drops", [(1, 0.02), (2, 0.3), (3, 0.0)])
def test_versions_match_a_replay(spark, tmp_path, seed, drops):
    events = made_up_events(seed, drops=drops)
    random.Random(seed).shuffle(events)
    # Few rows are read as one partition; the ranges must hold for many.
    ranged = token_ranges(frame(spark, events)).drop("token_range")
    ranged = ranged.repartitionByRange(7, "token").selectExpr("*", "spark_partition_id() as token_range")
    ranged.write.parquet(str(tmp_path / "events"))
    versions = document_versions(spark.read.parquet(str(tmp_path / "events"))).collect()
    held, expected = replay(events)
    assert len(versions) == len(expected) and {tuple(r) for r in versions} == expected
    assert {(v["doc_id"], v["token"]) for v in versions if v["valid_to"] is None} == {(d[0], d[2]) for d in held}


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_replica_is_the_same_for_every_split(spark, seed):
    events = made_up_events(seed, drops=0.05)
    expected, _ = replay(events)
    dice = random.Random(seed)
    dice.shuffle(events)
    cuts = sorted(dice.sample(range(len(events)), 3))
    parts = [collection_changes(frame(spark, events[a:b])) for a, b in zip([0, *cuts], [*cuts, len(events)])]
    merged = parts[0]
    for part in [*parts[1:], parts[1]]:
        merged = merged.unionByName(part)
    got = held_documents(merge_changes(merged)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_replica_survives_restarts_repeats_and_compaction(spark, tmp_path):
    events = made_up_events(7)
    job = ReplicaJob(str(tmp_path / "events"), str(tmp_path / "replica"), str(tmp_path / "checkpoint"), compact_every=2)
    for start in range(0, len(events), 80):
        frame(spark, events[start : start + 80]).write.mode("append").parquet(job.events_dir)
        job.run_available(spark)
        assert {tuple(r) for r in job.documents(spark).collect()} == replay(events[: start + 80])[0]
    store = job.store(spark)
    assert store.committed_base() is not None
    before = job.documents(spark).collect()
    assert not store.upsert(collection_changes(frame(spark, events[:80])), store.committed_batch_ids()[-1])
    job.run_available(spark)
    assert sorted(job.documents(spark).collect()) == sorted(before)


def test_open_versions_are_the_documents_held(spark, data_root):
    tables = f"{data_root}/sf0.001"
    versions = changes.trade_version_history(spark, tables)
    still = versions.where("valid_to is null").select("doc_id", "document", "token", "valid_from").collect()
    held = changes.mirror_trade_collection(spark, tables).select("doc_id", "document", "token", "wall_time").collect()
    assert sorted(map(tuple, still)) == sorted(map(tuple, held))
    events = [tuple(r) for r in spark.read.schema(CHANGE_EVENT_SCHEMA).parquet(f"{tables}/change_events.parquet").collect()]
    expected = replay([(*e[:2], tuple(e[2]), *e[3:]) for e in events])[1]
    assert {tuple(r) for r in versions.collect()} == expected


def summary_of(held):
    """Per stock: count, low, high, base, current price and time of the documents held."""
    stocks = {}
    for _, document, token, time, _ in held:
        fields = json.loads(document)
        if fields.get("stock") is not None:
            stocks.setdefault(fields["stock"], []).append((time, token, fields["price"], fields["previousPrice"]))
    return {(s, len(d), min(x[2] for x in d), max(x[2] for x in d), max(x[3] for x in d), max(d)[2], max(d)[0]) for s, d in stocks.items()}


def test_live_summary_takes_back_what_is_edited_or_gone(spark, tmp_path):
    dice = random.Random(8)

    def invented(document):
        stock = dice.choice(["ALFA", "BRVO", "CHAR", None])
        return document and json.dumps({"stock": stock, "price": float(dice.randrange(99)), "previousPrice": float(dice.randrange(99))})

    events = sorted({event[0]: (*event[:5], invented(event[5])) for event in made_up_events(8, drops=0.1)}.values())
    summary = CollectionSummary(spark, str(tmp_path / "summary"))
    folders = [str(tmp_path / name) for name in ("events", "replica", "checkpoint")]
    job = ReplicaJob(*folders, compact_every=2, publishers=[summary])
    for end in (100, 200, 201, 300):
        frame(spark, events[max(0, end - 110) : end]).write.mode("append").parquet(job.events_dir)
        job.run_available(spark)
        assert {tuple(r) for r in summary.current().collect()} == summary_of(replay(events[:end])[0])


def test_live_summary_of_the_whole_feed(spark, data_root):
    tables = f"{data_root}/sf0.001"
    held = changes.mirror_trade_collection(spark, tables)
    expected = summarize(document_trades(held), time_col="wall_time", tie_break=("token",))
    assert sorted(map(str, changes.live_collection_summary(spark, tables).collect())) == sorted(map(str, expected.collect()))
