"""Drop lines that many documents share.

Every line is reduced to a 128-bit hash of its key. The hashes are range-partitioned and
sorted by hash, document and position, so a task meets all occurrences of a line one after
another, first occurrence first, and decides the line as the sorted rows stream past. Ranges
are cut by hash *and* document: a line that fills a third of the corpus is spread over many
tasks. Only lines that touch a cut, or outlast a batch, are left open; their partial counts
are added up afterwards. What travels back to the documents is one compressed bitmap each,
never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickstream.llm.frames import free_name, partitions, text_key, with_columns, written
from tickstream.llm.textarrays import BASES, WHITE_SPACE, running, slices, spans, utf8, window_hashes
from tickstream.sources.tables import read_table

LINE_SCHEMA = "high long, low long, doc_id long, version long, position int"


def line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, version, text) one row for every line with a non-empty key. A key is the
    line without white space at its ends and with A-Z in lower case."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        data = lower[data]
        word_starts, word_ends = spans(data, offsets, WHITE_SPACE)
        breaks = np.flatnonzero(data == 10)
        # A line runs from a text's start or a line feed to the next one or the text's end.
        text_starts = np.concatenate([[0], offsets[1:-1]]) if batch.num_rows else offsets[:0]
        starts = np.concatenate([text_starts, breaks + 1])
        rows = np.concatenate([np.arange(batch.num_rows), np.searchsorted(offsets, breaks, side="right") - 1])
        order = np.lexsort((starts, rows))
        starts, rows = starts[order], rows[order]
        ends = np.append(starts[1:] - 1, len(data))
        last_of_text = np.append(rows[1:] != rows[:-1], True)
        ends[last_of_text] = offsets[rows[last_of_text] + 1]
        first_word = np.searchsorted(word_starts, starts)
        next_word = np.searchsorted(word_starts, ends)
        positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
        full = first_word < next_word
        a, b = word_starts[first_word[full]], word_ends[next_word[full] - 1]
        hashes = [window_hashes(running(data, base), a, b, base).view(np.int64) for base in BASES]
        yield pa.RecordBatch.from_arrays(
            [
                *map(pa.array, hashes),
                batch.column("doc_id").take(pa.array(rows[full])),
                batch.column("version").take(pa.array(rows[full])),
                pa.array(positions[full].astype(np.int32)),
            ],
            names=["high", "low", "doc_id", "version", "position"],
        )


def stream_runs(min_documents: int):
    """A pass over rows sorted by (high, low, doc_id): passes on the rows of lines found in at
    least ``min_documents`` documents, with ``open`` false, and those of lines that this
    partition can't decide, with ``open`` true. ``opens`` marks a document's first row, and
    ``first`` the first row of a decided line. It holds one batch and one line's rows at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry: pa.Table | None = None
        open_key = last = None

        def out(table: pa.Table, is_open, opens, first) -> Iterator[pa.RecordBatch]:
            flags = (("open", is_open), ("opens", opens), ("first", first))
            for name, values in flags:
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            grown = carry is not None
            if grown:
                table = pa.concat_tables([carry, table]).combine_chunks()
            high, low, doc = (table.column(c).to_numpy() for c in ("high", "low", "doc_id"))
            if open_key is None:
                open_key = (high[0], low[0])
            new_key = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            opens = new_key | np.append(True, doc[1:] != doc[:-1])
            starts = np.flatnonzero(new_key)
            stops = np.append(starts[1:], len(high))
            head = 0
            if (high[0], low[0]) == open_key:
                head = stops[0]
                if last == (high[0], low[0], doc[0]):
                    opens[0] = False
            elif grown and len(starts) == 1:
                open_key, head = (high[0], low[0]), len(high)
            carry = None
            if head:
                still = np.ones(head, bool)
                yield from out(table.slice(0, head), still, opens[:head], ~still)
                last = (high[head - 1], low[head - 1], doc[head - 1])
            if head < len(high):
                tail = starts[-1]
                carry = table.slice(tail)
                counts = np.add.reduceat(opens.astype(np.int64), starts)
                common = np.repeat(counts >= min_documents, stops - starts)
                common[:head] = False
                common[tail:] = False
                if common.any():
                    chosen = np.flatnonzero(common)
                    yield from out(table.take(pa.array(chosen)), np.zeros(len(chosen), bool), opens[chosen], new_key[chosen])
        if carry is not None:
            doc = carry.column("doc_id").to_numpy()
            still = np.ones(len(doc), bool)
            yield from out(carry, still, np.append(True, doc[1:] != doc[:-1]), ~still)

    return run


def pack_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's dropped line numbers as a compressed bitmap."""
    for batch in batches:
        positions = batch.column("positions")
        values, offsets = positions.flatten().to_numpy(), np.cumsum([0, *(len(p) for p in positions)])
        bitmaps = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            bits = np.zeros(values[a:b].max() + 1, bool)
            bits[values[a:b]] = True
            bitmaps.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(bitmaps, pa.binary())],
            names=["doc_id", "version", "dropped"],
        )


def dropped_line_bitmaps(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """One row (doc_id, version, dropped) for each document that loses lines.

    A line goes when its key is found in at least ``min_documents`` documents; with
    ``keep_first`` its first occurrence, by document and position, stays. ``dropped`` is a
    compressed bitmap over the document's lines, ``version`` a hash of its text, which keeps
    rows with the same id apart. Empty lines have no key and stay; rows without an id take no
    part.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = rows.where("doc_id is not null and text is not null").mapInArrow(line_hashes, LINE_SCHEMA)
    order = ["high", "low", "doc_id"]
    streamed = written(
        lines.repartitionByRange(partitions(docs.sparkSession), *order)
        .sortWithinPartitions(*order, "position")
        .mapInArrow(stream_runs(min_documents), f"{LINE_SCHEMA}, open boolean, opens boolean, first boolean"),
        "line-runs",
    )
    undecided = streamed.where("open")
    common = (
        undecided.groupBy("high", "low")
        .agg(F.sum(F.col("opens").cast("int")).alias("documents"), F.min(F.struct("doc_id", "position")).alias("head"))
        .where(F.col("documents") >= min_documents)
    )
    late = undecided.join(common, ["high", "low"]).withColumn("first", F.struct("doc_id", "position") == F.col("head"))
    decided = streamed.where("not open").select("doc_id", "version", "position", "first")
    drops = decided.unionByName(late.select(decided.columns))
    if keep_first:
        drops = drops.where("not first")
    packed = drops.groupBy("doc_id", "version").agg(F.collect_list("position").alias("positions"))
    return packed.mapInArrow(pack_positions, "doc_id long, version long, dropped binary")


def drop_marked_lines(text_col: str, bitmap_col: str):
    """Replaces each text by its kept lines and adds the line counts; see ``drop_common_lines``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 16 << 20):
            at = batch.schema.get_field_index(text_col)
            texts, total, gone = batch.column(at).to_pylist(), [], []
            for i, dropped in enumerate(batch.column(bitmap_col).to_pylist()):
                text = texts[i] or ""
                total.append(text.count("\n") + 1)
                gone.append(0)
                if dropped is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8))
                    lines = text.split("\n")
                    bits = np.append(bits, np.zeros(max(0, len(lines) - len(bits)), np.uint8))
                    texts[i] = "\n".join([line for line, drop in zip(lines, bits.tolist()) if not drop])
                    gone[i] = int(bits.sum())
            columns = [pa.array(texts, pa.string()) if k == at else batch.column(k) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                names=[str(k) for k in range(len(columns) + 2)],
            )

    return run


def drop_common_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents share, all other
    columns kept, and with two more: ``n_lines`` before dropping and ``n_dropped``.

    A null text counts as one empty line and stays null; a document whose lines all go has an
    empty text. If ``docs`` has columns of those two names, the new ones get a trailing
    underscore.
    """
    bitmaps = dropped_line_bitmaps(docs, id_col=id_col, text_col=text_col, min_documents=min_documents, keep_first=keep_first)
    key, version, own, dropped = (free_name(f"line_{c}", docs) for c in ("doc_id", "version", "own_version", "dropped"))
    joined = docs.withColumn(own, text_key(text_col)).join(
        bitmaps.toDF(key, version, dropped),
        (F.col(id_col) == F.col(key)) & (F.col(own) == F.col(version)),
        "left",
    )
    columns = [*docs.columns, dropped]
    counts = [free_name(c, docs) for c in ("n_lines", "n_dropped")]
    schema = with_columns(docs, **dict.fromkeys(counts, LongType()))
    return joined.select(columns).mapInArrow(drop_marked_lines(text_col, dropped), schema)


def documents_without_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and the digest of the kept text for every document, after the lines that
    ten or more documents share are gone."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    kept = drop_common_lines(docs, min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
