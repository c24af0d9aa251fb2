"""Remove passages that an earlier document already has, found by recompression.

Recompression replaces pairs of neighbouring symbols by new ones, round after round. A round deals
all symbols to a left and a right side by a hash, and joins every left one with a right one after
it. Names are hashes of the pair, so all tasks name alike without a dictionary, and equal word
sequences get equal symbols except near their ends. Equal neighbours are never a pair: a run of
one word stays apart, since a window may see only a part of it.

After the last round a border between two symbols depends on a few words on either side. Every
window therefore holds borders that all its copies share. It is sent to the one whose surrounding
words have the smallest hash, which names the place where the copies meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.repeats import covered, numbered, repeated_windows
from tickstream.llm.textarrays import BASES, Words, mix, owners, running, slices, window_hashes
from tickstream.sources.tables import read_table

SIZE = 50


def recompress(symbols: np.ndarray, bounds: np.ndarray, rounds: int) -> np.ndarray:
    """Starts of the symbols that are left after the given number of rounds."""
    starts, text = np.arange(len(symbols)), owners(bounds)
    for number in range(rounds):
        right = (mix(symbols + np.uint64(number)) >> np.uint64(63)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & (text[:-1] == text[1:]))
        symbols = symbols.copy()
        symbols[pair] = mix(symbols[pair] * np.uint64(BASES[0]) + symbols[pair + 1])
        stays = np.ones(len(symbols), bool)
        stays[pair + 1] = False
        symbols, starts, text = symbols[stays], starts[stays], text[stays]
    return starts


@dataclass(frozen=True)
class WordCutter:
    size: int = SIZE
    symbol_type: type = np.uint64

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(column)
        return words.hashes, words.bounds

    def runs(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # After r rounds a symbol has up to 2**r words, and a border depends on the 2**r - 1 words
        # on either side. Three times that must fit into a window.
        rounds = (self.size // 3 + 1).bit_length() - 1
        around = (1 << rounds) - 1
        borders = recompress(symbols, bounds, rounds)
        text = np.searchsorted(bounds, borders, side="right") - 1
        low, high = bounds[text], bounds[text + 1]
        whole = (borders - around >= low) & (borders + around <= high)
        borders, low, high = borders[whole], low[whole], high[whole]
        prints = window_hashes(running(symbols), borders - around, borders + around)
        # A window belongs to the border with the smallest print among those whose surroundings it
        # holds, the leftmost of equal ones. So a border's windows end where a better one comes in.
        first = np.maximum(borders + around - self.size, low)
        last = np.minimum(borders - around, high - self.size)
        for step in range(1, self.size - 2 * around + 1):
            left, right = borders[:-step], borders[step:]
            near = right - left <= self.size - 2 * around
            if not near.any():
                break
            left_wins = prints[:-step] <= prints[step:]
            first[step:] = np.where(near & left_wins, np.maximum(first[step:], left - around + 1), first[step:])
            last[:-step] = np.where(near & ~left_wins, np.minimum(last[:-step], right + around - self.size - 1), last[:-step])
        some = first <= last
        first, last, prints = first[some], last[some], prints[some]
        return first, last - first + 1, prints

    def earliest(self, symbols: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        one, two = (window_hashes(running(symbols, base), starts, starts + self.size, base) for base in BASES)
        order = np.lexsort((two, one))
        a, b = one[order], two[order]
        groups = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)])
        out = np.empty(len(starts), np.int64)
        if len(order):
            out[order] = np.repeat(np.minimum.reduceat(docs[order], groups), np.diff(np.append(groups, len(order))))
        return out


def drop_words(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            gone = covered(size, words.bounds, batch.column("starts"), batch.column("lengths"))
            raw, texts = words.data.tobytes(), []
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                stays = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join([raw[s:e] for s, e in zip(words.starts[stays].tolist(), words.ends[stays].tolist())]).decode())
            total = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
            counts = [pa.array(np.diff(x).astype(np.int64)) for x in (words.bounds, total)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def drop_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE, **options) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row: ``kept`` has the text's words, joined by
    single spaces, without those covered by ``size`` words that also stand in a row in a document
    with a smaller id. Passages are judged on the input. A null text has no words; a row with a
    null id stays whole. Rows that share an id are ordered as in ``numbered``. ``size`` is three words at least."""
    rows = numbered(docs, id_col, text_col)
    found = repeated_windows(rows, WordCutter(size), id_col="number", **options).withColumnRenamed("doc_id", "found")
    joined = rows.join(found, F.col("number") == F.col("found"), "left").select("doc_id", "text", "starts", "lengths")
    return joined.mapInArrow(drop_words(size), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after passages of 50 words known from earlier ones are gone."""
    kept = drop_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
