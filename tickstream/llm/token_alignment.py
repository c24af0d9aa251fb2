"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where two tokens end at the same byte, a group of
tokens on one side covers the same bytes as a group on the other; tokens that share a byte are
linked. To find both, the sorted end places of the two sides are merged. Binary searches along
diagonals of the merge path cut the merging into pieces of equal work, which advance side by side;
each piece gives its links in order, and the groups that a piece leaves open go on in the next one.

How well a link fits shows in the corpus: the more documents link two ids, the likelier they stand
for the same text. The counts of id pairs are bounded by the vocabularies, not by the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.chunks import ChunkCache
from tickstream.llm.frames import written
from tickstream.llm.packing import ChunkEncoder
from tickstream.llm.textarrays import ranges, slices
from tickstream.sources.tables import read_table

PIECE_WORK = 256
# Pair counts up to this many rows (some 150 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class Spelling:
    """The bytes of each id, and a last id for chunks that their tokens do not spell."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.broken = tokens, len(tokens)
        self.sizes = np.array([*map(len, tokens), 0])

    def checked(self, chunks: list[str], ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes, where each chunk with other bytes than its tokens has the last id alone."""
        flat, out = ids.tolist(), []
        ends = np.cumsum(sizes)
        for chunk, start, end in zip(chunks, (ends - sizes).tolist(), ends.tolist()):
            own = flat[start:end]
            out.append(own if b"".join([self.tokens[i] for i in own]) == chunk.encode() else [self.broken])
        return np.array([i for own in out for i in own], np.uint32), np.array([*map(len, out)], np.int64)


class ByteLevelTokens(ChunkEncoder):
    """A byte-level tokenizer; strings of its special tokens are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write visible bytes as themselves and the others, in order, from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in visible}
        byte_of |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(visible)))}
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spelling = Spelling([bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens])

    def tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.spelling.checked(chunks, *super().tokenize(chunks))


class PieceTokens(ChunkCache):
    """A SentencePiece model that adds a space in front. Its pieces hold spaces only at their
    start, so runs of spaces with the word after them are chunks."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = Spelling(
            [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        )

    def begins(self, data: np.ndarray) -> np.ndarray:
        return (data == 32) & (np.append(np.uint8(32), data[:-1]) != 32)

    def tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Every chunk starts with a space, which the model adds itself.
        encoded = self.model.encode([chunk[1:] for chunk in chunks], num_threads=1)
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        return self.spelling.checked(chunks, np.array([i for ids in encoded for i in ids], np.uint32), sizes)


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two ways to cut the same bytes, in order.

    ``a`` and ``b`` are the tokens' ends, both rising and with the same last one. Returns for each
    pair of tokens that share a byte their numbers, and whether both end together.
    """
    total = len(a) + len(b)
    if not total:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    # How many ends of a are among the first ends of both, at every diagonal; on ties a comes first.
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        earlier = np.zeros(len(low), bool)
        earlier[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low = np.where(open_ & earlier, middle + 1, low)
        high = np.where(open_ & ~earlier, middle, high)
    i, j = low, diagonal - low
    # Two equal ends stay in one piece.
    split = (i > 0) & (j < len(b))
    split[split] = b[j[split]] == a[i[split] - 1]
    j = j + split
    i, j, i_end, j_end = i[:-1].copy(), j[:-1].copy(), i[1:], j[1:]

    steps, piece = [], np.arange(len(i))
    while True:
        going = (i[piece] < i_end[piece]) | (j[piece] < j_end[piece])
        piece = piece[going]
        if not len(piece):
            break
        at_a, at_b = i[piece], j[piece]
        end_a, end_b = a[at_a], b[at_b]
        steps.append((piece, at_a, at_b, end_a == end_b))
        i[piece] += end_a <= end_b
        j[piece] += end_b <= end_a
    pieces, at_a, at_b, together = (np.concatenate(column) for column in zip(*steps))
    order = np.argsort(pieces, kind="stable")
    return at_a[order], at_b[order], together[order]


class NumberTexts:
    """Decimal texts of small numbers with a comma behind, to write many at once."""

    def __init__(self, most: int):
        texts = [b"%d," % n for n in range(most)]
        self.sizes = np.array([*map(len, texts)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def write(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts end to end, and the end of each."""
        sizes = self.sizes[numbers]
        return self.data[ranges(self.starts[numbers], sizes)], np.cumsum(sizes)


def group_texts(numbers: NumberTexts, ids: tuple, group: tuple, bounds: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text, from the ids of both sides, the group of every token
    and the number of groups before each text."""
    counts = [np.bincount(g, minlength=bounds[-1]) for g in group]
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    order[np.arange(len(ids[0])) + (np.cumsum(counts[1]) - counts[1])[group[0]]] = ids[0]
    order[np.arange(len(ids[1])) + np.cumsum(counts[0])[group[1]]] = ids[1]
    data, ends = numbers.write(order)
    last_b = np.cumsum(counts[0] + counts[1])
    data[ends[last_b - counts[1] - 1] - 1] = ord("|")
    data[ends[last_b - 1] - 1] = ord(";")
    edges = np.concatenate([[0], ends[last_b - 1]])[bounds].astype(np.int32)
    texts = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pc.ascii_rtrim(texts, ";")


_sides: dict[tuple[str, str], tuple] = {}


def align(byte_level: str, pieces: str):
    """From (doc_id, text) the columns of ``align_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_level, pieces) not in _sides:
            sides = ByteLevelTokens(byte_level), PieceTokens(pieces)
            _sides[byte_level, pieces] = *sides, NumberTexts(max(side.spelling.broken for side in sides))
        *sides, numbers = _sides[byte_level, pieces]
        for batch in slices(batches, "text"):
            rows = batch.num_rows
            encoded = [side.encode(batch.column("text")) for side in sides]
            texts = [np.repeat(np.arange(rows), np.diff(bounds)) for _, bounds in encoded]
            broken = np.zeros(rows, bool)
            for side, (ids, _), text in zip(sides, encoded, texts):
                broken[text[ids == side.spelling.broken]] = True
            ids = [ids[~broken[text]] for (ids, _), text in zip(encoded, texts)]
            texts = [text[~broken[text]] for text in texts]
            ends = [np.cumsum(side.spelling.sizes[own]) for side, own in zip(sides, ids)]

            at_a, at_b, together = merge_ends(*ends)
            group_of_link = np.cumsum(together) - together
            group = [np.empty(len(own), np.int64) for own in ids]
            group[0][at_a], group[1][at_b] = group_of_link, group_of_link
            text = texts[0][at_a]
            n_groups = np.bincount(text[together], minlength=rows)
            bounds = np.concatenate([[0], np.cumsum(n_groups)])

            size = np.int64(sides[1].spelling.broken)
            both = np.int64(sides[0].spelling.broken) * size
            pairs, times = np.unique(text * both + ids[0][at_a] * size + ids[1][at_b], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs // both, np.arange(rows + 1)).astype(np.int32))
            pairs = ((pairs % both // size) << 32) | (pairs % size)
            columns = [np.bincount(texts[0], minlength=rows), np.bincount(texts[1], minlength=rows), n_groups, np.bincount(text, minlength=rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *map(pa.array, columns),
                    group_texts(numbers, ids, group, bounds),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )

    return run


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every document with the tokens of both tokenizers over a space and its text.

    ``byte_level`` and ``pieces`` are paths, which every worker can read, of a byte-level tokenizer
    (A) and a SentencePiece model with byte fallback (B). ``groups`` lists the ids that cover the same
    bytes, as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids once, A's in the upper
    32 bits, and ``times`` how often the document links it. Null and empty texts, and those that the
    tokens of either side don't spell, have no tokens. Repeated rows stay; other columns go.
    """
    text = F.make_valid_utf8(text_col)
    spaced = F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), spaced.alias("text")).mapInArrow(align(byte_level, pieces), f"doc_id {id_type}, {ALIGNED}")


def rate_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair's count is the number of documents that link it. ``n_best`` counts a document's links whose
    pair has the highest count of its A id, ties included; ``count_sum`` adds up the counts of all links.
    """
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = written(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = written(counts.join(best, "a").select(F.col("pair").alias("known"), "documents", (F.col("documents") == F.col("most")).alias("best")), "rated-pairs")
    if rated.count() <= broadcast_pairs:
        rated = F.broadcast(rated)
    kept = [c for c in stored.columns if c not in ("pairs", "times")]
    links = stored.select(*kept, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(*kept, "link.pairs", "link.times")
    scores = [F.sum(F.when(F.col("best"), F.col("times"))), F.sum(F.col("times") * F.col("documents"))]
    named = [F.coalesce(score, F.lit(0)).cast("long").alias(name) for score, name in zip(scores, ("n_best", "count_sum"))]
    return links.join(rated, F.col("pairs") == F.col("known"), "left").groupBy(*kept).agg(*named).drop("row")


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token, group and link counts and the digest of the groups for every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables, "documents")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rated = rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
