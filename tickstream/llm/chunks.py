"""Token ids of texts, looked up chunk by chunk.

Tokenizers treat the text between certain places alike wherever it stands. Such chunks, mostly
words, recur all the time, so each distinct one is tokenised once in a worker and kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickstream.llm.textarrays import ranges, running, utf8, window_hashes


class ChunkCache:
    """A tokenizer with its latest chunks, up to ``most`` at a time.

    A tokenizer says where chunks begin and tokenises the new ones.
    """

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self.clear()

    def begins(self, data: np.ndarray) -> np.ndarray:
        """Which bytes begin a chunk, judged by their neighbours; a text's first byte always does."""
        raise NotImplementedError

    def tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks end to end, and how many each has."""
        raise NotImplementedError

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.total = 0

    def learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        ids, sizes = self.tokenize(chunks)
        starts = self.total + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        self.total += len(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.starts, starts), (self.sizes, sizes))
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds between the texts."""
        data, offsets = utf8(column)
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        # What follows a text's last byte belongs to the next text, so no chunk begins there.
        begins[:-1] |= self.begins(data) & ~begins[1:]
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        keys, first, which = np.unique(window_hashes(running(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            raw = data.tobytes()
            self.learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in first[new].tolist()])
        at = np.searchsorted(self.keys, keys)[which]
        sizes = self.sizes[at]
        ids = self.ids[ranges(self.starts[at], sizes)]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        return ids, totals[np.searchsorted(edges, offsets)] if len(edges) > 1 else np.zeros(len(offsets), np.int64)
