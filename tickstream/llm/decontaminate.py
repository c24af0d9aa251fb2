"""Find benchmark items quoted in documents, also when the quotation was edited.

Edit distance between an item and the item-sized windows of a text is estimated by the CGK
embedding: a random walk copies a sequence's words to an output of three times its length and
moves on or waits by a random bit of the current word. Walks over similar sequences fall back
into step, so a few edits become a small Hamming distance, which bit sampling tests cheaply.
Several walks with several samples each reach the target recall. What passes is settled by
the exact edit distance.

Only windows that can match are embedded: an item with at most e edits keeps at least one of
e + 1 disjoint pieces intact, so a window must hold one of the item's pieces at its place. This
filter loses nothing, and it reads each text once, in Arrow tasks without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.frames import free_name, written
from tickstream.llm.textarrays import Words, every_window, mix, owners, ranges, running, slices
from tickstream.sources.tables import read_table

SIMILARITY = 0.8
WALKS = 8
SAMPLES_PER_WALK = 12
SAMPLED_PLACES = 2
# Items are compared in blocks of this many bytes, so what every task holds stays bounded.
BLOCK_BYTES = 4 << 20
# All ASCII characters but letters and digits part words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
# Cells of the largest table of embeddings that a task holds, 16 MB.
CELLS = 1 << 21


def embed(words: np.ndarray, starts: np.ndarray, lows: np.ndarray, highs: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """CGK embeddings of the word sequences at ``starts``, one row each. Places from ``high`` on
    read as padding, on which the walk ends. Places before ``low`` read as words found nowhere
    else: the walk passes them and falls into step with the text behind them."""
    dice = np.random.default_rng(walk)
    factors = dice.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts), steps), np.uint64)
    places = starts.copy()
    for step in range(steps):
        inside = (places >= lows) & (places < highs)
        symbols = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
        symbols = np.where(places < lows, mix((lows - places).astype(np.uint64)), symbols)
        out[:, step] = symbols
        places += ((symbols * factors[step]) >> np.uint64(63)).astype(places.dtype)
    return out


class ItemIndex:
    """A block of items: their words, allowed edits, intact pieces and embeddings."""

    def __init__(self, ids: list, texts: list[str], similarity: float = SIMILARITY):
        items = Words(pa.array(texts, pa.string()), lower=True, separators=SEPARATORS)
        self.ids, self.words, self.bounds = ids, items.hashes, items.bounds
        self.sizes = np.diff(self.bounds)
        self.edits = np.floor((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        piece = self.sizes // (self.edits + 1)
        sums = running(self.words)
        self.pieces = {}
        for size in np.unique(piece[piece > 0]).tolist():
            mine = np.flatnonzero(piece == size)
            item = np.repeat(mine, self.edits[mine] + 1)
            offset = ranges(np.zeros(len(mine), np.int64), self.edits[mine] + 1) * size
            hashes = every_window(sums, size)[self.bounds[item] + offset]
            order = np.argsort(hashes)
            known = np.zeros(1 << 20, bool)
            known[hashes >> np.uint64(44)] = True
            self.pieces[size] = known, hashes[order], item[order], offset[order]
        every = np.arange(len(self.sizes))
        self.samples = np.zeros((WALKS, len(every), SAMPLES_PER_WALK, SAMPLED_PLACES), np.uint64)
        for walk in range(WALKS):
            for part in self.parts(every):
                low, high = self.bounds[part], self.bounds[part + 1]
                self.samples[walk, part] = self.sampled(self.words, low, low, high, part, walk)

    def parts(self, items: np.ndarray) -> Iterator[np.ndarray]:
        """Places in ``items``, those of about the same size together, so that one long item
        takes no more memory than its own embedding."""
        order = np.argsort(self.sizes[items], kind="stable")
        start = 0
        while start < len(order):
            stop = min(len(order), start + CELLS)
            while stop > start + 1 and (stop - start) * 2 * self.sizes[items[order[stop - 1]]] > CELLS:
                stop = start + (stop - start) // 2
            yield order[start:stop]
            start = stop

    def sampled(self, words: np.ndarray, starts: np.ndarray, lows: np.ndarray, highs: np.ndarray, items: np.ndarray, walk: int) -> np.ndarray:
        """The sampled places of each sequence's embedding, for comparison with its item."""
        # The walk spends about two steps on a word, so the samples stay within the item.
        steps = 2 * self.sizes[items]
        rows = embed(words, starts, lows, highs, int(steps.max(initial=1)), walk)
        dice = np.random.default_rng(1000 + walk).random(SAMPLES_PER_WALK * SAMPLED_PLACES)
        places = (dice * steps[:, None]).astype(np.int64)
        return np.take_along_axis(rows, places, 1).reshape(-1, SAMPLES_PER_WALK, SAMPLED_PLACES)

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, window start and item of every window that holds one of the item's pieces."""
        sums, text = running(words.hashes), owners(words.bounds)
        found = []
        for size, (known, hashes, item, offset) in self.pieces.items():
            grams = every_window(sums, size)
            at = np.flatnonzero(known[grams >> np.uint64(44)])
            at = at[text[at] == text[at + size - 1]]
            left, right = (np.searchsorted(hashes, grams[at], side) for side in ("left", "right"))
            match = ranges(left, right - left)
            place = np.repeat(at, right - left)
            found.append(np.column_stack([text[place], place - offset[match], item[match]]))
        found = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)
        return found[:, 0], found[:, 1], found[:, 2]

    def close(self, words: Words, text: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether each window agrees with its item in all sampled places of some sample."""
        hit = np.zeros(len(start), bool)
        for walk in range(WALKS):
            open_ = np.flatnonzero(~hit)
            for part in self.parts(item[open_]):
                part = open_[part]
                low, high = words.bounds[text[part]], words.bounds[text[part] + 1]
                found = self.sampled(words.hashes, start[part], low, high, item[part], walk)
                hit[part] = (found == self.samples[walk, item[part]]).all(2).any(1)
        return hit


def best_edits(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits between ``item`` and any run of words of ``region``."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for k, word in enumerate(item, start=1):
        new = np.empty_like(row)
        new[0] = k
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (region != word))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def find_items(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), lower=True, separators=SEPARATORS)
            if not len(words.hashes):
                continue
            text, start, item = index.windows(words)
            near = index.close(words, text, start, item)
            best: dict[tuple[int, int], int] = {}
            for t, s, i in zip(text[near].tolist(), start[near].tolist(), item[near].tolist()):
                allowed = int(index.edits[i])
                if best.get((t, i), allowed + 1) == 0:
                    continue
                low, high = max(s - allowed, words.bounds[t]), min(s + index.sizes[i] + allowed, words.bounds[t + 1])
                edits = best_edits(index.words[index.bounds[i] : index.bounds[i + 1]], words.hashes[low:high])
                if edits <= allowed:
                    best[t, i] = min(edits, best.get((t, i), edits))
            if best:
                doc = batch.column("doc_id").take(pa.array([t for t, _ in best], pa.int64()))
                found = pa.array([index.ids[i] for _, i in best], pa.int64())
                yield pa.RecordBatch.from_arrays([doc, found, pa.array(best.values(), pa.int32())], names=["doc_id", "item_id", "edits"])

    return run


def quoted_items(
    docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, item_id, edits) for every document that quotes an item with at most
    ``1 - similarity`` word edits per word of the item; ``edits`` is the fewest found.

    Case and punctuation don't count. Items without a word match nothing, nor do null texts.
    Items may be any number: they are taken in blocks of bounded size, each against all texts,
    and a block's results are written before the next one is read.
    """
    items = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes)
    found = []
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r["item_id"] for r in mine], [r["text"] for r in mine], similarity)
        quoted = rows.mapInArrow(find_items(index), "doc_id long, item_id long, edits int")
        found.append(written(quoted, "quoted-items") if blocks > 1 else quoted)
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that quote an item; rows with a null id stay."""
    quoted = free_name("quoting_id", docs)
    hits = quoted_items(docs, items, id_col=id_col, **options).select(F.col("doc_id").alias(quoted)).distinct()
    return docs.join(hits, F.col(id_col) == F.col(quoted), "left_anti")


def documents_quoting_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document quotes the item."""
    return quoted_items(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark"))
