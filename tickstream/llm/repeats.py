"""Find the windows of a text that also start in an earlier document, over a whole corpus.

The two operators that remove repeated passages share this frame. A text is a sequence of
symbols (bytes or words), and every window of ``size`` symbols is looked at. A ``Cutter`` picks
places in the sequence by content alone and gives each window to one place, so equal windows
always have places with equal surroundings, their *print*. Neighbouring windows of one place
form a *run*.

1. Every run sends two hashes, of its print and of all its symbols, to the bucket of its print.
   A run that equals one of an earlier document is settled: all of its windows repeat. Within a
   slice of the input such runs are settled at once, so a passage found everywhere sends
   one run for each slice.
2. Runs whose print recurs with other symbols around it are open: a repeat ends there. Only these
   fetch their symbols, one run for each variant, and the cutter compares their windows exactly.
   Where a document holds a variant several times, the outcome holds for all of its places.
   A print with very many variants is spread by window.
3. The repeated windows go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.frames import partitions, stored_bytes, text_key, written
from tickstream.llm.textarrays import BASES, ranges, running, slices, window_hashes

REQUESTS = "bucket int, prints binary, wholes binary, docs binary, starts binary, lengths binary"
SETTLED = "doc_id long, kind int, starts binary, lengths binary, prints binary"
REPEATED, OPEN, SPREAD = 0, 1, 2
MOST_VARIANTS = 1_000
# A document's runs travel in one row for each bucket. With this many buckets at least, the
# rows grow with the corpus and not with the partition count.
LEAST_BUCKETS = 64
# Open runs are compared in groups of about so many symbols, all runs of a print in one group: sorting
# a whole bucket at once takes more time for each symbol the larger the bucket is.
GROUP_SYMBOLS = 100_000
# A bucket is held in memory, so their number follows the stored size of the corpus.
BUCKET_BYTES = 32 << 20


class Cutter(Protocol):
    """How a text is read, where it is cut, and how open runs are compared."""

    size: int
    symbol_type: type

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts end to end, and the bounds between the texts."""

    def runs(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and print of every run."""

    def earliest(self, symbols: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """For each window, the smallest document among the equal ones."""


def settle(prints: np.ndarray, wholes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that equal one of an earlier document; runs in the first document of their kind while
    their print has other kinds in other documents; and how many kinds those prints have."""
    order = np.argsort(prints)
    ranked = prints[order]
    twin = np.zeros(len(order) + 1, bool)
    twin[1:-1] = ranked[1:] == ranked[:-1]
    order = order[twin[1:] | twin[:-1]]
    order = order[np.lexsort((docs[order], wholes[order], prints[order]))]
    p, w, d = prints[order], wholes[order], docs[order]
    new_print = np.append(True, p[1:] != p[:-1])[: len(p)]
    heads = np.flatnonzero(new_print | np.append(True, w[1:] != w[:-1])[: len(p)])
    sizes = np.diff(np.append(heads, len(p)))
    earliest = np.repeat(d[heads], sizes)
    first = np.flatnonzero(new_print[heads])
    kinds = np.diff(np.append(first, len(heads)))
    several = np.zeros(len(heads), bool)
    if len(heads):
        several = np.repeat(np.minimum.reduceat(d[heads], first) < np.maximum.reduceat(d[heads], first), kinds)
    open_ = np.repeat(several, sizes) & (d == earliest)
    return order[d > earliest], order[open_], np.repeat(np.repeat(kinds, kinds), sizes)[open_]


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary array of the bytes of ``values`` between consecutive edges."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_buffer() for v in table.column(name) if v.is_valid), kind)


def by_document(docs: np.ndarray, kind: np.ndarray, starts: np.ndarray, lengths: np.ndarray, prints: np.ndarray) -> dict[str, pa.Array]:
    """One row for each document and kind, as in ``SETTLED``."""
    order = np.lexsort((starts, kind, docs))
    docs, kind = docs[order], kind[order]
    edges = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (kind[1:] != kind[:-1]))[: len(docs)])
    heads, edges = edges, np.append(edges, len(docs))
    return {
        "doc_id": pa.array(docs[heads]),
        "kind": pa.array(kind[heads].astype(np.int32)),
        "starts": _binary(starts[order].astype(np.int32), edges),
        "lengths": _binary(lengths[order].astype(np.int32), edges),
        "prints": _binary(prints[order], edges) if len(prints) else pa.nulls(len(heads), pa.binary()),
    }


def request(cutter: Cutter, buckets: int):
    """Step 1 in the documents' tasks. Runs settled within the slice travel without hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            symbols, bounds = cutter.symbols(batch.column("text"))
            first, lengths, prints = cutter.runs(symbols, bounds)
            wholes = window_hashes(running(symbols, BASES[1]), first, first + lengths - 1 + cutter.size, BASES[1])
            text = np.searchsorted(bounds, first, side="right") - 1
            docs, starts = batch.column("doc_id").to_numpy()[text], first - bounds[text]
            gone = np.zeros(len(first), bool)
            gone[settle(prints, wholes, docs)[0]] = True
            for part, asks in ((~gone, True), (gone, False)):
                bucket = (prints[part] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                columns = [docs, starts.astype(np.int32), lengths.astype(np.int32)]
                packed = [_binary(c[part][order], edges) for c in columns]
                hashes = [_binary(c[part][order], edges) if asks else pa.nulls(buckets, pa.binary()) for c in (prints, wholes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(buckets, dtype=np.int32)), *hashes, *packed],
                    names=["bucket", "prints", "wholes", "docs", "starts", "lengths"],
                ).filter(pa.array(np.diff(edges) > 0))

    return run


def settle_bucket(most_variants: int):
    """Step 1 in a bucket: settled and open runs, packed by document."""

    def run(table: pa.Table) -> pa.Table:
        local = table.filter(table.column("prints").is_null())
        asked = table.filter(table.column("prints").is_valid())
        prints, wholes = _joined(asked, "prints", np.uint64), _joined(asked, "wholes", np.uint64)
        docs, starts, lengths = (_joined(asked, c, k) for c, k in (("docs", np.int64), ("starts", np.int32), ("lengths", np.int32)))
        repeated, open_, kinds = settle(prints, wholes, docs)
        chosen = np.concatenate([repeated, open_])
        kind = np.concatenate([np.full(len(repeated), REPEATED), np.where(kinds > most_variants, SPREAD, OPEN)])
        own = [_joined(local, c, k) for c, k in (("docs", np.int64), ("starts", np.int32), ("lengths", np.int32))]
        return pa.table(
            by_document(
                np.concatenate([docs[chosen], own[0]]),
                np.concatenate([kind, np.full(len(own[0]), REPEATED)]),
                np.concatenate([starts[chosen], own[1]]),
                np.concatenate([lengths[chosen], own[2]]),
                np.concatenate([prints[chosen], np.zeros(len(own[0]), np.uint64)]),
            )
        )

    return run


def fetch_open(cutter: Cutter, buckets: int):
    """Step 2 in the documents' tasks: open runs with their symbols, packed by bucket. A run that
    equals the one before it in the same document travels with length 0 and without symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            symbols, bounds = cutter.symbols(batch.column("text"))
            counts = [sum(len(v) for v in row.as_py()) // 4 for row in batch.column("starts")]
            starts, lengths, prints = (
                np.frombuffer(b"".join(v for row in batch.column(c).to_pylist() for v in row), k)
                for c, k in (("starts", np.int32), ("lengths", np.int32), ("prints", np.uint64))
            )
            kinds = np.concatenate([np.repeat(k, [len(v) // 4 for v in s]) for k, s in zip(batch.column("kinds").to_pylist(), batch.column("starts").to_pylist())])
            text = np.repeat(np.arange(batch.num_rows), counts)
            # A run of a print with too many variants travels as single windows, dealt by content.
            spread = kinds == SPREAD
            pieces = np.where(spread, lengths, 1)
            which = np.repeat(np.arange(len(starts)), pieces)
            first = starts[which] + ranges(np.zeros(len(starts), np.int64), pieces)
            text, spread, lengths, prints = text[which], spread[which], np.where(spread, 1, lengths)[which], prints[which]
            begin = bounds[text] + first
            if spread.any():
                prints = np.where(spread, window_hashes(running(symbols), begin, begin + cutter.size), prints)
            wholes = window_hashes(running(symbols, BASES[1]), begin, begin + lengths - 1 + cutter.size, BASES[1])
            bucket = (prints % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((wholes, prints, text, bucket))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            again = np.zeros(len(order), bool)
            again[1:] = np.logical_and.reduce([k[order[1:]] == k[order[:-1]] for k in (wholes, prints, text)])
            lengths = np.where(again, 0, lengths[order])
            spans = np.where(again, 0, lengths - 1 + cutter.size)
            taken = symbols[ranges(begin[order], spans)]
            ends = np.concatenate([[0], np.cumsum(spans)])[edges]
            docs = batch.column("doc_id").to_numpy()[text][order]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(buckets, dtype=np.int32)),
                    _binary(docs, edges),
                    _binary(first[order].astype(np.int32), edges),
                    _binary(lengths.astype(np.int32), edges),
                    _binary(prints[order], edges),
                    _binary(taken, ends),
                ],
                names=["bucket", "docs", "starts", "lengths", "prints", "symbols"],
            ).filter(pa.array(np.diff(edges) > 0))

    return run


def print_groups(prints: np.ndarray, spans: np.ndarray, size: int) -> list[np.ndarray]:
    """The runs in groups of about ``size`` symbols; runs with the same print stay together."""
    order = np.argsort(prints, kind="stable")
    ranked = prints[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(order)])
    group = (np.cumsum(spans[order]) - spans[order])[heads] // size
    return np.split(order, heads[1:][group[1:] != group[:-1]])


def compare_bucket(cutter: Cutter, group_symbols: int = GROUP_SYMBOLS):
    """Step 2 in a bucket: which windows of the open runs repeat one of an earlier document."""

    def run(table: pa.Table) -> pa.Table:
        docs, starts, lengths = (_joined(table, c, k) for c, k in (("docs", np.int64), ("starts", np.int32), ("lengths", np.int32)))
        prints, symbols = _joined(table, "prints", np.uint64), _joined(table, "symbols", cutter.symbol_type)
        sent = lengths > 0
        own = lengths[sent]
        spans = own - 1 + cutter.size
        begin, window = np.cumsum(spans) - spans, np.cumsum(own) - own
        late = np.zeros(int(own.sum()), bool)
        for runs in print_groups(prints[sent], spans, group_symbols):
            size, count = spans[runs], own[runs]
            doc = np.repeat(docs[sent][runs], count)
            least = cutter.earliest(symbols[ranges(begin[runs], size)], ranges(np.cumsum(size) - size, count), doc)
            late[ranges(window[runs], count)] = doc > least
        # Runs without symbols share the outcome of the last one with symbols.
        source = np.cumsum(sent) - 1
        lengths = own[source]
        late = late[ranges(window[source], lengths)]
        doc, place = np.repeat(docs, lengths), ranges(starts, lengths)
        ones = np.ones(int(late.sum()), np.int32)
        return pa.table(by_document(doc[late], ones * REPEATED, place[late], ones, np.empty(0, np.uint64)))

    return run


def repeated_windows(docs: DataFrame, cutter: Cutter, *, id_col: str = "doc_id", text_col: str = "text", most_variants: int = MOST_VARIANTS) -> DataFrame:
    """(doc_id, starts, lengths): for every document with windows that also start in a document
    with a smaller id, the runs of those windows as lists of packed 32-bit numbers.

    Rows with a null id or text take no part; ids are taken to be unique.
    """
    buckets = max(partitions(docs.sparkSession, LEAST_BUCKETS), stored_bytes(docs) // BUCKET_BYTES)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    asked = rows.mapInArrow(request(cutter, buckets), REQUESTS)
    settled = written(asked.groupBy("bucket").applyInArrow(settle_bucket(most_variants), SETTLED), "runs")

    gathered = (F.collect_list(F.struct("kind", "starts", "lengths", "prints"))).alias("runs")
    opened = settled.where(F.col("kind") != REPEATED).groupBy(F.col("doc_id").alias("open_id")).agg(gathered)
    fetched = (
        rows.join(opened, F.col("doc_id") == F.col("open_id"))
        .select("doc_id", "text", F.col("runs.kind").alias("kinds"), "runs.starts", "runs.lengths", "runs.prints")
        .mapInArrow(fetch_open(cutter, buckets), "bucket int, docs binary, starts binary, lengths binary, prints binary, symbols binary")
    )
    compared = fetched.groupBy("bucket").applyInArrow(compare_bucket(cutter), SETTLED)
    found = settled.where(F.col("kind") == REPEATED).unionByName(compared)
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("starts", "lengths")).alias("runs")).select("doc_id", "runs.starts", "runs.lengths")


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, number) for every row: documents are looked at by rising number.

    That is the id where ids are unique. Otherwise rows that share an id but not their text are
    documents of their own, in the order of a hash of their texts; repeated rows are one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return rows.withColumn("number", F.col("doc_id"))
    own = rows.withColumn("version", text_key("text"))
    order = own.where("doc_id is not null").select("doc_id", "version").distinct().orderBy("doc_id", "version")
    order = written(order.withColumn("number", F.monotonically_increasing_id()), "document-order")
    return own.join(order, ["doc_id", "version"], "left").select("doc_id", "text", "number")


def covered(size: int, bounds: np.ndarray, starts: pa.Array, lengths: pa.Array) -> np.ndarray:
    """Which symbols lie in a repeated window; the lists are as in ``repeated_windows``."""
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    for row, (s, n) in enumerate(zip(starts, lengths)):
        if s.is_valid:
            first = np.frombuffer(b"".join(s.as_py()), np.int32) + bounds[row]
            np.add.at(change, first, 1)
            np.add.at(change, first + np.frombuffer(b"".join(n.as_py()), np.int32) - 1 + size, -1)
    return np.cumsum(change[:-1]) > 0
