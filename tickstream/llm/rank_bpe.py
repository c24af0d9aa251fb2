"""Byte-level BPE encoding and decoding by a table of ranks.

A text is split by a pattern, and every match is merged on its own. Matches of about the same
length stand below one another in a padded matrix. In each round every row merges its leftmost
pair of the lowest rank: the ranks of all neighbouring pairs come from a hash table of pairs, and
the rows close up by one place. Rows without a pair left are done. Only matches that the worker
has not met lately are merged.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.chunks import ChunkCache
from tickstream.llm.textarrays import mix, ranges, slices
from tickstream.sources.tables import read_table

# How texts are split before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.uint32(0xFFFFFFFF)
# Rounds over a matrix take time with the square of its width, so longer matches are merged one
# by one, in the same order.
WIDEST = 512
CELLS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PairTable:
    """Ranks of token pairs by open addressing: a pair stands at its hash's slot or after it."""

    EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        keys = self._keys(left, right)
        self.mask = np.uint64((1 << max(4, int(2 * len(keys)).bit_length())) - 1)
        self.keys = np.full(int(self.mask) + 1, self.EMPTY)
        self.ranks = np.full(len(self.keys), NO_RANK)
        slots, todo = mix(keys) & self.mask, np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == self.EMPTY]
            self.keys[slots[free]] = keys[free]
            stored = self.keys[slots[todo]] == keys[todo]
            self.ranks[slots[todo[stored]]] = ranks[todo[stored]]
            todo = todo[~stored]
            slots[todo] = (slots[todo] + np.uint64(1)) & self.mask

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` for pairs that never merge."""
        keys = self._keys(left, right).ravel()
        slots, out = mix(keys) & self.mask, np.full(keys.shape, NO_RANK)
        todo = np.arange(len(keys))
        while len(todo):
            met = self.keys[slots[todo]]
            found = met == keys[todo]
            out[todo[found]] = self.ranks[slots[todo[found]]]
            todo = todo[~found & (met != self.EMPTY)]
            slots[todo] = (slots[todo] + np.uint64(1)) & self.mask
        return out.reshape(left.shape)


class RankEncoder(ChunkCache):
    """Texts to ids and back, by a file of ranks and a split pattern."""

    def __init__(self, path: str, pattern: str = PATTERN, most: int = 1_000_000):
        super().__init__(most)
        self.ranks = read_ranks(path)
        self.split = regex.compile(pattern)
        self.padding = max(self.ranks.values()) + 1
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.uint32).reshape(-1, 3).T)
        tokens = [b""] * self.padding
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def begins(self, data: np.ndarray) -> np.ndarray:
        following = np.append(data[1:], np.uint8(32))
        # A match never holds a space before a visible character, except as its first character.
        # White space beyond ASCII starts with one of four bytes.
        return (data == 32) & (following > 32) & ~np.isin(following, [0xC2, 0xE1, 0xE2, 0xE3])

    def tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[match.encode() for match in self.split.findall(chunk)] for chunk in chunks]
        number = {match: k for k, match in enumerate(dict.fromkeys(match for matches in found for match in matches))}
        merged = self.merge(list(number))
        which = np.array([number[match] for matches in found for match in matches], np.int64)
        sizes = np.array([len(ids) for ids in merged], np.int64)
        flat = np.concatenate([*merged, np.empty(0, np.uint32)])
        of_chunk = np.repeat(np.arange(len(chunks)), [len(matches) for matches in found])
        totals = np.bincount(of_chunk, sizes[which], len(chunks)).astype(np.int64)
        return flat[ranges((np.cumsum(sizes) - sizes)[which], sizes[which])], totals

    def merge(self, matches: list[bytes]) -> list[np.ndarray]:
        """Ids of each match. One that is a token as it stands has that token's id."""
        out: list[np.ndarray | None] = [None] * len(matches)
        buckets: dict[int, list[int]] = {}
        for k, match in enumerate(matches):
            if match in self.ranks:
                out[k] = np.array([self.ranks[match]], np.uint32)
            elif len(match) > WIDEST:
                out[k] = self._merge_one(match)
            else:
                buckets.setdefault(1 << (len(match) - 1).bit_length(), []).append(k)
        for width, members in buckets.items():
            rows = max(1, CELLS // width)
            for a in range(0, len(members), rows):
                part = members[a : a + rows]
                for k, ids in zip(part, self._merge_rows([matches[k] for k in part], width)):
                    out[k] = ids
        return out

    def _merge_rows(self, matches: list[bytes], width: int) -> list[np.ndarray]:
        lengths = np.array([len(match) for match in matches])
        ids = self.single[np.frombuffer(b"".join(match.ljust(width, b"\0") for match in matches), np.uint8).reshape(-1, width)]
        ids[np.arange(width) >= lengths[:, None]] = self.padding
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        out: list[np.ndarray] = [ids[0]] * len(matches)
        member = np.arange(len(matches))
        while len(member):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(member), np.int64)
            lowest = ranks[np.arange(len(member)), at] if ranks.shape[1] else np.full(len(member), NO_RANK)
            going = lowest != NO_RANK
            for k, row in zip(member[~going].tolist(), ids[~going]):
                out[k] = row[row != self.padding]
            member, ids, ranks, at, lowest = (v[going] for v in (member, ids, ranks, at, lowest))
            if not len(member):
                break
            row = np.arange(len(member))
            ids[row, at] = lowest
            ids = self._without(ids, at + 1)
            ranks = self._without(ranks, at)
            for place in (at - 1, at):
                inside = (place >= 0) & (place < ranks.shape[1])
                r, p = row[inside], place[inside]
                ranks[r, p] = self.pairs.lookup(ids[r, p], ids[r, p + 1])
        return out

    @staticmethod
    def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Every row without its element at ``column``."""
        keep = np.ones(matrix.shape, bool)
        keep[np.arange(len(matrix)), column] = False
        return matrix[keep].reshape(len(matrix), -1)

    def _merge_one(self, match: bytes) -> np.ndarray:
        """The same merges for one long match, with its pairs in a queue by rank and place."""
        ids = self.single[np.frombuffer(match, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        tokens = [match[k : k + 1] for k in range(len(match))]
        queue = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                rank = self.ranks.get(tokens[left] + tokens[after[left]])
                if rank is not None:
                    heapq.heappush(queue, (rank, left, len(tokens[left]), len(tokens[after[left]])))

        for k in range(len(ids)):
            offer(k)
        while queue:
            rank, left, size, next_size = heapq.heappop(queue)
            right = after[left]
            # Either token may have grown or gone since the pair was offered.
            if right < 0 or len(tokens[left]) != size or len(tokens[right]) != next_size:
                continue
            tokens[left], tokens[right], ids[left] = tokens[left] + tokens[right], b"", rank
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return np.array([ids[k] for k in range(len(ids)) if tokens[k]], np.uint32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts end to end, and the bounds between the texts."""
        sizes = self.token_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.token_bytes[ranges(self.token_starts[ids], sizes)], ends[bounds]


_encoders: dict[tuple[str, str], RankEncoder] = {}


def _encoder(ranks: str, pattern: str) -> RankEncoder:
    key = (ranks, pattern)
    return _encoders.get(key) or _encoders.setdefault(key, RankEncoder(ranks, pattern))


def encode_texts(docs: DataFrame, ranks: str, *, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) for every row: the token ids of its whole text, without special tokens.

    ``ranks`` is the path of a rank file that every worker can read. A null text counts as empty
    and has no ids; other columns of ``docs`` are left out, and repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str, *, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids, bytes) from (doc_id, ids): the bytes that the ids stand for. They are UTF-8
    where the ids are a whole text's; null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in slices(batches, "ids"):
            lists = batch.column("ids")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            data, edges = encoder.decode(lists.flatten().to_numpy(), bounds)
            offsets = pa.py_buffer(edges.astype(np.int64))
            out = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, out.cast(pa.binary())], names=["doc_id", "ids", "bytes"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, bytes binary")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, tables, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
