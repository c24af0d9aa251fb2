"""Remove byte strings that an earlier document already has, by suffix sorting.

Places are cut at window minimisers: the byte string with the smallest hash in a window stands
for it, wherever the window occurs. That deals all equal strings to one task without sending
every suffix of the corpus. Where repeats end, the task sorts the suffixes of what it was dealt by
the difference-cover method: rank the suffixes at two of every three places by their first few
symbols, recurse on the ranks while some are equal, merge in the remaining third, and compare
the prefixes of neighbours. It sorts strings with the same surroundings together, a limited amount
at a time, so the time for each byte does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.repeats import covered, numbered, repeated_windows
from tickstream.llm.textarrays import every_window, running, slices, utf8
from tickstream.sources.tables import read_table

SIZE = 50


# Symbols are packed into numbers below this.
LIMIT = 1 << 63


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's rank without gaps; equal keys share one."""
    order = np.argsort(keys)
    new = np.zeros(len(keys), np.int64)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of positive numbers, in order of the suffixes."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    if int(text.max()) > n + 256:
        text = ranked(text)[1] + 1
    width = int(text.max()) + 1
    text = np.concatenate([text, np.zeros(LIMIT.bit_length(), np.int64)])
    # One more suffix of the first kind ends the first half of the recursion's text.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    # Three symbols are needed; each further one that fits leaves fewer equal ranks to recurse on.
    keys, top, taken = text[sample], width, 1
    while taken < 3 or top * width < LIMIT:
        if top * width >= LIMIT:
            keys, top = ranked(keys)[1], len(sample)
        keys, top, taken = keys * width + text[sample + taken], top * width, taken + 1
    order, ranks = ranked(keys)
    if ranks[order[-1]] + 1 < len(sample):
        order = suffix_array(ranks + 1)
        ranks[order] = np.arange(len(sample))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = ranks + 1
    limit = len(sample) + 2
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(text[zeros] * limit + rank[zeros + 1])]
    # A remaining suffix is compared with either kind of sampled one by symbols up to the next sampled place.
    sampled = sample[order]
    sampled = sampled[sampled < n]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before_ones = np.searchsorted(text[ones] * limit + rank[ones + 1], text[zeros] * limit + rank[zeros + 1])
    both = np.concatenate([twos, zeros])
    pairs = text[both] * width + text[both + 1]
    if width * width * limit >= LIMIT:
        pairs = ranked(pairs)[1]
    keys = pairs * limit + rank[both + 2]
    before_twos = np.searchsorted(keys[: len(twos)], keys[len(twos) :])
    out = np.full(n, -1)
    out[np.arange(len(zeros)) + before_ones + before_twos] = zeros
    out[out < 0] = sampled
    return out


@dataclass(frozen=True)
class ByteCutter:
    size: int = SIZE
    symbol_type: type = np.uint8

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return utf8(column)

    def runs(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gram = self.size // 2 + 1
        choices = self.size - gram + 1
        hashes = every_window(running(symbols), gram)
        if len(hashes) < choices:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        # The place goes into the low bits, so that the leftmost of equal strings wins.
        low = np.uint64((1 << len(hashes).bit_length()) - 1)
        least, reach = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
        while reach < choices:
            step = min(reach, choices - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least & low).astype(np.int64)
        inside = np.ones(len(place) + self.size, bool)
        change = np.zeros(len(inside) + 1, np.int64)
        ends = bounds[1:]
        np.add.at(change, np.maximum(bounds[:-1], ends - self.size + 1).clip(max=len(inside)), 1)
        np.add.at(change, ends.clip(max=len(inside)), -1)
        inside = np.cumsum(change)[: len(place)] == 0
        windows = np.flatnonzero(inside)
        place = place[windows]
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1))[: len(place)])
        return windows[first], np.diff(np.append(first, len(place))), hashes[place[first]]

    def earliest(self, symbols: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        which = np.full(len(symbols), -1)
        which[starts] = np.arange(len(starts))
        order = which[suffix_array(symbols.astype(np.int64) + 1)]
        order = order[order >= 0]
        a, b = starts[order[:-1]], starts[order[1:]]
        same = np.ones(len(a), bool)
        for k in range(self.size):
            same &= symbols[a + k] == symbols[b + k]
        groups = np.flatnonzero(np.append(True, ~same)[: len(order)])
        out = np.empty(len(starts), np.int64)
        if len(order):
            out[order] = np.repeat(np.minimum.reduceat(docs[order], groups), np.diff(np.append(groups, len(order))))
        return out


def drop_bytes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            gone = covered(size, bounds, batch.column("starts"), batch.column("lengths"))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = bounds[:-1][bounds[:-1] < len(data)]
            opens[edges] = gone[edges]
            total = [np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens)]
            kept, places = data[~gone].tobytes(), (bounds - total[0]).tolist()
            texts = pa.array([kept[a:b] for a, b in zip(places[:-1], places[1:])], pa.binary())
            counts = [pa.array(np.diff(x).astype(np.int64)) for x in (bounds, *total)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, texts], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def drop_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE, **options) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row: ``kept`` is the text's UTF-8 bytes
    without those covered by a string of ``size`` bytes that also starts in a document with a
    smaller id. Strings are judged on the input. A null text counts as empty; a row with a
    null id stays whole. Rows that share an id are ordered as in ``numbered``."""
    rows = numbered(docs, id_col, text_col)
    found = repeated_windows(rows, ByteCutter(size), id_col="number", **options).withColumnRenamed("doc_id", "found")
    joined = rows.join(found, F.col("number") == F.col("found"), "left").select("doc_id", "text", "starts", "lengths")
    return joined.mapInArrow(drop_bytes(size), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after strings of 50 bytes known from earlier ones are gone."""
    kept = drop_repeated_bytes(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
