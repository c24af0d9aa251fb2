"""Ordered replay of stored data through a streaming job, one group per micro-batch.

Used to rebuild history from an archive: each group (a landing day, a range of offsets, a
slice of change events) is published to the stream's input and the job processes what is
available before the next group arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.sources import fs
from tickstream.sources.landing import LANDING_DAY, land_records


def replay_groups(groups: Iterable[object], publish: Callable[[object], None], run: Callable[[], None]) -> int:
    """Publish each group in order and run the job after each one; returns the group count."""
    n = 0
    for g in groups:
        publish(g)
        run()
        n += 1
    return n


class LandingReplay:
    """Replays trade records into a landing table one landing day at a time.

    The records are first written once into a staging table partitioned by landing day;
    publishing a day moves that day's folder (and only it) into the landing table a
    stream reads, so a replay writes its records once. Folders this replay created can be purged again, which is how end-of-day
    retention of landing days is exercised.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, workspace: str):
        self.spark = spark
        self.records = records
        self.stage_dir = f"{workspace}/stage"
        self.landing_dir = f"{workspace}/landing"
        self._days: list[str] | None = None
        self._published: list[str] = []

    def days(self) -> list[str]:
        """Landing days present in the records, ascending (the null day, if any, last)."""
        if self._days is None:
            land_records(self.records, self.stage_dir)
            # A stream can start on an empty landing table, but not on a missing one.
            fs.make_directory(self.spark, self.landing_dir)
            prefix = f"{LANDING_DAY}="
            names = [n[len(prefix):] for n in fs.list_subdirectories(self.spark, self.stage_dir) if n.startswith(prefix)]
            self._days = sorted(names, key=lambda d: (d.startswith("__"), d))
        return list(self._days)

    def publish(self, day: str) -> None:
        part = f"{LANDING_DAY}={day}"
        if not fs.move(self.spark, f"{self.stage_dir}/{part}", f"{self.landing_dir}/{part}"):
            raise RuntimeError(f"cannot move landing day {day} into {self.landing_dir}")
        self._published.append(day)

    def run(self, start: Callable[[], Sequence[StreamingQuery]], days: Iterable[str] | None = None) -> list[str]:
        """Publish the given days (default: all, ascending) to the queries that ``start`` starts.

        A day is published when all queries have taken in the one before, so each is a micro-batch of
        its own. The queries run on from day to day: a restart would read their whole state again.
        """
        chosen = list(self.days() if days is None else days)
        queries: list[StreamingQuery] = []

        def take_in() -> None:
            # A stream knows the day column only if a day is there when it starts.
            if not queries:
                queries.extend(start())
            for query in queries:
                query.processAllAvailable()

        try:
            replay_groups(chosen, self.publish, take_in)
        finally:
            for query in queries:
                query.stop()
        return chosen

    def purge_before(self, cutoff_day: str) -> list[str]:
        """Remove the landing folders this replay published for days before ``cutoff_day``
        (``yyyy-MM-dd``); returns the purged days."""
        purged = []
        for day in list(self._published):
            if not day.startswith("__") and day < cutoff_day:
                fs.delete_tree(self.spark, f"{self.landing_dir}/{LANDING_DAY}={day}")
                self._published.remove(day)
                purged.append(day)
        return purged
