"""Pack tokenised documents into training sequences of a fixed length.

Packing needs only lengths, and there are no more than ``capacity`` of those. So the documents
are tokenised and counted by length on the cluster, and the plan is made from the counts, by
linear grouping:

1. Long pieces, ranked by length, are cut into groups of equal size, and each piece counts as
   long as the longest of its group. That leaves few sizes.
2. Configurations of these sizes that fill a sequence best are chosen one after another, each
   used as often as the groups last.
3. The actual pieces take the places, which never makes a sequence longer.
4. Short pieces go by best fit into the room that is left, longest first.

A plan entry covers a range of equally long pieces, so it stays small for any corpus, and every
piece finds its sequence from its length and its rank within it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm.chunks import ChunkCache
from tickstream.llm.frames import count_for, written
from tickstream.llm.textarrays import ranges, slices
from tickstream.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 0
GROUPS = 512
RANKED_TOGETHER = 50_000
JOINED_CHUNKS = 2_000
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ChunkEncoder(ChunkCache):
    """A byte-level tokenizer, whose merges never cross a space that stands before a visible
    character."""

    def __init__(self, path: str, most: int = 1_000_000):
        # A task has one core; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__(most)
        self.tokenizer = Tokenizer.from_file(path)
        # Whether a token's text begins with a space, which the vocabulary writes as U+0120.
        self.begins_chunk = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins_chunk[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def begins(self, data: np.ndarray) -> np.ndarray:
        following = np.append(data[1:], np.uint8(32))
        # White space beyond ASCII starts with one of four bytes; no chunk begins before those.
        return (data == 32) & (following > 32) & ~np.isin(following, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])

    def tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks end to end, and how many each has. Chunks whose only space is
        their first character are joined and parted again where a token begins with a space."""
        joined = [chunk.startswith(" ") and chunk.count(" ") == 1 for chunk in chunks]
        plain = [chunk for chunk, together in zip(chunks, joined) if together]
        texts = ["".join(plain[i : i + JOINED_CHUNKS]) for i in range(0, len(plain), JOINED_CHUNKS)]
        alone = [chunk for chunk, together in zip(chunks, joined) if not together]
        encoded = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts + alone, add_special_tokens=False)]
        ids = np.concatenate([*encoded, np.empty(0, np.uint32)])
        together = int(sum(map(len, encoded[: len(texts)])))
        starts = np.concatenate([np.flatnonzero(self.begins_chunk[ids[:together]]), [together]])
        sizes = np.concatenate([np.diff(starts), [len(e) for e in encoded[len(texts) :]]]).astype(np.int64)
        order = np.argsort(~np.array(joined, bool), kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        begins = np.cumsum(sizes) - sizes
        return ids[ranges(begins[back], sizes[back])], sizes[back]


_encoders: dict[str, ChunkEncoder] = {}


def cut_documents(tokenizer: str, capacity: int):
    """From (doc_id, text) one row for each piece; see ``PIECES_SCHEMA``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, ChunkEncoder(tokenizer))
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], np.uint32(END_OF_DOCUMENT)).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            number = ranges(np.zeros(len(sizes), np.int64), pieces)
            ends = sizes[doc] - (pieces[doc] - 1 - number) * capacity
            starts = np.maximum(ends - capacity, 0)
            base = bounds[doc]
            crc = [zlib.crc32(ids[a:b].data) for a, b in zip((base + starts).tolist(), (base + ends).tolist())]
            columns = [pa.array(number.astype(np.int32)), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *columns], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_configuration(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """How many pieces of each size fill a sequence best, one of size ``first`` among them, by
    dynamic programming over the fill."""
    room = capacity - sizes[first]
    from_size = np.full(room + 1, -1)
    from_size[0] = len(sizes)
    for k, size in enumerate(sizes):
        available = left[k] - (k == first)
        for _ in range(min(available, room // size)):
            new = np.flatnonzero((from_size[size:] < 0) & (from_size[:-size] >= 0))
            if not len(new):
                break
            from_size[new + size] = k
        if from_size[room] >= 0:
            break
    used = [0] * len(sizes)
    used[first] = 1
    fill = int(np.flatnonzero(from_size >= 0).max())
    while fill:
        used[from_size[fill]] += 1
        fill -= sizes[from_size[fill]]
    return used


def plan_sequences(counts: np.ndarray, capacity: int, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Entries (length, rank, count, sequence, offset): the pieces of this length with ranks
    from ``rank`` go, one each, to the sequences from ``sequence``, at ``offset``.
    ``counts[n]`` is the number of pieces of length n."""
    counts = counts.copy()
    entries: list[tuple[int, int, int, int, int]] = []
    taken = np.zeros(capacity + 1, np.int64)
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first sequence, count
    sequences = 0

    short = capacity // 8
    long_sizes = np.arange(capacity, short, -1)
    before = np.cumsum(counts[long_sizes])
    total = int(before[-1])
    edges = sorted({*np.linspace(0, total, groups + 1).astype(int).tolist()} | {0}) if total else [0]
    sizes = [int(long_sizes[np.searchsorted(before, edge, side="right")]) for edge in edges[:-1]]
    next_rank, ends = edges[:-1], edges[1:]
    while any(a < b for a, b in zip(next_rank, ends)):
        left = [b - a for a, b in zip(next_rank, ends)]
        used = best_configuration(sizes, left, next(k for k, n in enumerate(left) if n), capacity)
        repeats = min(n // u for n, u in zip(left, used) if u)
        slots = []
        for k, u in enumerate(used):
            for _ in range(u):
                slots.append(next_rank[k])
                next_rank[k] += repeats
        # Within a configuration, split where any place turns to the next shorter length.
        splits = {0, repeats}
        for rank in slots:
            splits |= {int(b) - rank for b in before[(before > rank) & (before < rank + repeats)]}
        splits = sorted(splits)
        for a, b in zip(splits[:-1], splits[1:]):
            offset = 0
            for rank in slots:
                at = int(np.searchsorted(before, rank + a, side="right"))
                size = int(long_sizes[at])
                entries.append((size, rank + a - (int(before[at - 1]) if at else 0), b - a, sequences + a, offset))
                offset += size
            rooms[capacity - offset].append((sequences + a, b - a))
        sequences += repeats

    for size in range(min(short, capacity), 0, -1):
        n, room = int(counts[size]), size
        while n:
            while room <= capacity and not rooms[room]:
                room += 1
            if room > capacity:
                rooms[capacity].append((sequences, -(-n // (capacity // size))))
                sequences += rooms[capacity][-1][1]
                room = size
                continue
            first, count = rooms[room].pop()
            used_here = min(n, count)
            if used_here < count:
                rooms[room].append((first + used_here, count - used_here))
            entries.append((size, int(taken[size]), used_here, first, capacity - room))
            taken[size] += used_here
            n -= used_here
            rooms[room - size].append((first, used_here))
            room = max(size, min(room, room - size)) if room - size >= size else room
    return entries


def place_pieces(entries: list[tuple[int, int, int, int, int]]):
    """Adds sequence and offset to pieces by their length and ``rank``."""
    length, rank, _, sequence, offset = np.array(sorted(entries), np.int64).reshape(-1, 5).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.searchsorted(length, np.arange(length.max(initial=0) + 2))
        for batch in batches:
            mine, place = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.zeros(len(mine), np.int64)
            for size in np.unique(mine):
                here = mine == size
                a, b = borders[size], borders[size + 1]
                at[here] = a + np.searchsorted(rank[a:b], place[here], side="right") - 1
            columns = [*batch.columns[:-1], pa.array(sequence[at] + place - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32 (of the
    piece's little-endian ids), sequence_id and offset.

    A document is its text's ids and an end mark, so a null or empty text has length one. Only
    documents longer than a sequence are cut; their first piece takes the remainder.
    ``tokenizer`` is the path of a byte-level tokenizer file that every worker can read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = written(texts.mapInArrow(cut_documents(tokenizer, capacity), PIECES_SCHEMA), "pieces")
    bins = count_for(pieces.count(), RANKED_TOGETHER)
    dealt = pieces.withColumn("bin", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(bins)))
    tally = written(dealt.groupBy("length", "bin").count(), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tally.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = tally.select("length", "bin", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    in_bin = Window.partitionBy("length", "bin").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("row", F.row_number().over(in_bin))
        .join(bases, ["length", "bin"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("row") - 1).alias("rank"))
    )
    return ranked.mapInArrow(place_pieces(plan_sequences(counts, capacity)), f"{PIECES_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables, "documents").select("doc_id", "text"), tokenizer)
