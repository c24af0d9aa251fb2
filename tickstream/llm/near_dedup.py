"""Find near-duplicate documents with Order MinHash.

A sketch takes the few smallest hashes among a document's word shingles and keeps them in text
order, so two texts share it when they have most shingles in common *and* in the same order,
as edited copies do. Shingles are labelled with their occurrence number, so repetition counts.

1. Documents with the same words form a class; only its smallest id goes on.
2. Classes that share a sketch are candidates. Short texts have more sketches, and the shortest
   also meet by all of their shingles but one. Each candidate is aligned with the hub of its bucket,
   the member that shares most buckets with others. Thousands of edited copies so meet their
   original, mostly in one alignment each.
3. Where a bucket still holds classes that nothing has linked, these are aligned with each
   other, so no link depends on the choice of the first partner. The parities of their shingle
   counts bound how far two texts differ; pairs beyond the similarity go no further.
4. An alignment chains the shared shingles in order within a band around the diagonal and
   accepts the pair when chain / (all shingles of both - chain) reaches the similarity.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.components import components
from tickstream.llm.frames import free_name, written
from tickstream.llm.textarrays import Words, mix, owners, ranges, running, slices, window_hashes
from tickstream.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
SKETCH_SIZE = 5
# Sketches of two short texts agree less often than those of long texts of the same similarity.
SHORT_TEXT = 100
MORE_SKETCHES = 16
PARITY_WORDS = 16


def labelled_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence number in the text, and the bounds between
    the texts. A text of fewer words is one shingle."""
    n = np.diff(words.bounds)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = owners(bounds)
    starts = ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + size, words.bounds[1:][text])
    hashes = window_hashes(running(words.hashes), starts, ends)
    in_text = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(in_text, kind="stable")
    ranked = in_text[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15)), bounds


def order_sketches(shingles: np.ndarray, bounds: np.ndarray, count: int, size: int, seed: int = 11) -> np.ndarray:
    """``count`` sketches of each text: the ``size`` smallest re-hashed shingles, hashed in
    text order."""
    dice = np.random.default_rng(seed)
    per_text = np.diff(bounds)
    text = owners(bounds)
    # Some 4 * size hashes of a text are expected below its limit; texts with too few below it
    # are ranked in full.
    limits = np.minimum(4.0 * size / np.maximum(per_text, 1), 0.999) * 2.0**64
    limits = limits.astype(np.uint64)[text]
    out = np.zeros((len(per_text), count), np.uint64)
    for k in range(count):
        factor, shift = dice.integers(0, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
        hashes = (shingles ^ shift) * factor
        low = np.flatnonzero(hashes < limits)
        short = np.bincount(text[low], minlength=len(per_text)) < np.minimum(size, per_text)
        if short.any():
            low = np.sort(np.concatenate([low[~short[text[low]]], ranges(bounds[:-1][short], per_text[short])]))
        order = np.lexsort((hashes[low], text[low]))
        owner = text[low][order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        chosen = np.sort(low[order[rank < size]])
        edges = np.searchsorted(text[chosen], np.arange(len(per_text) + 1))
        out[:, k] = window_hashes(running(shingles[chosen]), edges[:-1], edges[1:])
    return out


def all_but_one(shingles: np.ndarray, bounds: np.ndarray, most: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For texts of up to ``most`` shingles, the text numbers and hashes of the whole sequence and
    of the sequences without one shingle, if so much in common reaches the similarity."""
    per_text = np.diff(bounds)
    some = np.flatnonzero((per_text > 0) & (per_text <= most))
    text = np.repeat(some, per_text[some] + 1)
    skipped = ranges(np.zeros(len(some), np.int64), per_text[some] + 1)
    whole = skipped == per_text[text]
    useful = whole | (per_text[text] - 1 >= similarity * per_text[text] - 1e-6)
    text, skipped, whole = text[useful], skipped[useful], whole[useful]
    places = ranges(bounds[text], per_text[text])
    stays = places != np.repeat(np.where(whole, -1, bounds[text] + skipped), per_text[text])
    edges = np.concatenate([[0], np.cumsum(per_text[text] - ~whole)])
    return text, window_hashes(running(shingles[places[stays]]), edges[:-1], edges[1:])


def candidate_keys(shingles: np.ndarray, bounds: np.ndarray, count: int, size: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys by which texts meet, and the bounds between the texts: ``count`` sketches, for
    short texts ``MORE_SKETCHES`` more, then those of ``all_but_one``."""
    per_text = np.diff(bounds)
    short = np.flatnonzero(per_text < SHORT_TEXT)
    edges = np.concatenate([[0], np.cumsum(per_text[short])])
    more = order_sketches(shingles[ranges(bounds[short], per_text[short])], edges, MORE_SKETCHES, size, seed=12)
    # With one shingle more than a sketch has, a sixth of the sketches agree; from two more on, enough do.
    few, parts = all_but_one(shingles, bounds, size + 1, similarity)
    text = np.concatenate([np.repeat(np.arange(len(per_text)), count), np.repeat(short, MORE_SKETCHES), few])
    keys = np.concatenate([order_sketches(shingles, bounds, count, size).ravel(), more.ravel(), parts])
    order = np.argsort(text, kind="stable")
    return keys[order], np.searchsorted(text[order], np.arange(len(per_text) + 1))


def sketch_documents(shingle_words: int, count: int, size: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            shingles, bounds = labelled_shingles(words, shingle_words)
            whole = [window_hashes(running(words.hashes), words.bounds[:-1], words.bounds[1:])]
            whole.append(window_hashes(running(mix(words.hashes)), words.bounds[:-1], words.bounds[1:]))
            keys, edges = candidate_keys(shingles, bounds, count, size, similarity)
            some = np.diff(words.bounds) > 0
            lists = pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(h.view(np.int64)) for h in whole), lists], names=["doc_id", "high", "low", "sketches"]
            ).filter(pa.array(some))

    return run


def parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's shingles counted in 1024 bins, modulo 2, as 16 words of 64 bits.

    Two texts differ in at least as many shingles as their parities differ in bits.
    """
    out = np.zeros((len(bounds) - 1, PARITY_WORDS), np.uint64)
    word, bit = (shingles >> 6) % PARITY_WORDS, (shingles & 63).astype(np.uint64)
    np.bitwise_xor.at(out, (owners(bounds), word), np.uint64(1) << bit)
    return out


def shingle_documents(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, bounds = labelled_shingles(Words(batch.column("text")), shingle_words)
            shingles = (shingles >> np.uint64(32)).astype(np.uint32)
            parts = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            parity = parities(shingles, bounds).view(np.int64).ravel()
            parity = pa.ListArray.from_arrays(np.arange(0, len(parity) + 1, PARITY_WORDS, dtype=np.int32), pa.array(parity))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(parts, pa.binary()), pa.array(np.diff(bounds)), parity],
                names=["doc_id", "shingles", "length", "parity"],
            )

    return run


def chain_length(places: np.ndarray) -> int:
    """Length of the longest increasing chain."""
    if (places[1:] > places[:-1]).all():
        return len(places)
    tails: list[int] = []
    for place in places.tolist():
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
    return len(tails)


def aligned(x: np.ndarray, y: np.ndarray, similarity: float) -> bool:
    """Whether two shingle sequences reach the similarity when aligned within the band that
    the similarity leaves."""
    total = len(x) + len(y)
    # Rounding must not lift a whole number above itself.
    needed = similarity * total / (1 + similarity) - 1e-6
    if min(len(x), len(y)) < needed:
        return False
    _, i, j = np.intersect1d(x, y, return_indices=True)
    near = np.abs(i - j) <= total - 2 * needed
    if near.sum() < needed:
        return False
    order = np.argsort(i[near])
    return chain_length(j[near][order]) >= needed


def verify_pairs(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            good = [
                aligned(np.frombuffer(x[i].as_buffer(), np.uint32), np.frombuffer(y[i].as_buffer(), np.uint32), similarity)
                for i in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    sketches: int = SKETCHES,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """(doc_id, group_id) for every document that has words: group_id is the smallest id among
    the documents it is linked with, directly or through others.

    Documents with a null id, a null text or no word are in no group; they are not copies of
    each other. Rows that share an id count as one document. At the default sizes a pair of
    similarity 0.8 is missed with a probability below 1 in 10,000.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    sketched = written(
        rows.mapInArrow(
            sketch_documents(shingle_words, sketches, sketch_size, similarity), "doc_id long, high long, low long, sketches array<long>"
        ),
        "sketches",
    )
    classes = sketched.groupBy("high", "low").agg(F.min(F.struct("doc_id", "sketches")).alias("head"))
    members = classes.select(F.col("head.doc_id").alias("a"), F.posexplode("head.sketches").alias("band", "sketch"))
    # Whichever shingle is left out, these keys are compared with each other.
    members = members.withColumn("band", F.least("band", F.lit(sketches + MORE_SKETCHES)))
    sizes = members.groupBy("band", "sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(members.join(sizes, ["band", "sketch"]), "buckets")
    # The original of many edited copies shares more buckets with them than they do with each other.
    company = shared.groupBy("a").agg(F.sum("size").alias("company"))
    hubs = shared.join(company, "a").groupBy("band", "sketch").agg(F.max(F.struct("company", (-F.col("a")).alias("a"))).alias("hub"))
    hubs = hubs.select("band", "sketch", (-F.col("hub.a")).alias("b"))
    shared = written(shared.drop("size").join(hubs, ["band", "sketch"]), "hubs")

    ids = written(shared.select(F.col("a").alias("id")).distinct(), "candidates")
    texts = rows.join(ids, F.col("doc_id") == F.col("id")).select("doc_id", "text")
    texts = written(texts.mapInArrow(shingle_documents(shingle_words), "doc_id long, shingles binary, length long, parity array<long>"), "shingles")
    sequences = texts.select("doc_id", "shingles")

    def links(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").distinct().join(sequences.toDF("a", "x"), "a").join(sequences.toDF("b", "y"), "b")
        return both.mapInArrow(verify_pairs(similarity), "a long, b long")

    stars = written(links(shared.where("a <> b")), "links")
    grouped = components(stars)
    placed = shared.join(grouped, F.col("a") == F.col("node"), "left").select("band", "sketch", "a", "b", F.coalesce("component", "a").alias("part"))
    split = placed.groupBy("band", "sketch").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("band", "sketch")
    # The first round has already aligned every member with its bucket's hub.
    left = placed.join(split, ["band", "sketch"]).where("a <> b").join(texts.withColumnRenamed("doc_id", "a").drop("shingles"), "a")
    left = written(left.select("band", "sketch", "a", "part", "length", "parity"), "unlinked")
    right = left.toDF("band", "sketch", "b", "other", "length_b", "parity_b")
    differing = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_WORDS))
    allowed = (F.col("length") + F.col("length_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    rest = left.join(right, ["band", "sketch"]).where("a > b and part <> other").where(differing <= allowed)
    found = components(stars.union(links(rest)))

    copies = sketched.select("doc_id", "high", "low").join(classes.select("high", "low", F.col("head.doc_id").alias("first")), ["high", "low"])
    return (
        copies.join(found, F.col("first") == F.col("node"), "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "first")).alias("group_id"))
    )


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id;
    documents in no group stay."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    gone = free_name("duplicate_id", docs)
    extra = groups.where("doc_id <> group_id").select(F.col("doc_id").alias(gone))
    return docs.join(extra, F.col(id_col) == F.col(gone), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs).withColumnRenamed("doc_id", "id")
    group = F.coalesce("group_id", "doc_id")
    return docs.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", group.alias("group_id"), (F.col("doc_id") == group).alias("kept")
    )
