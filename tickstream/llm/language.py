"""Identify a text's language by prediction by partial matching (PPM).

For every language the training texts fill a context tree: how often each byte followed the one,
two and three bytes before it. A byte costs its code length under the longest context that has
seen it; each context that has not adds the cost of an escape. The language whose frozen tree
codes the whole text in the fewest bits wins.

Case and ASCII characters other than letters don't matter, so bytes fall into 48 classes and
all code lengths of a language fit into one table of 48**4 numbers (21 MB), computed once in each
worker. A text then costs one look-up for each byte, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tickstream.llm.frames import free_name, with_columns
from tickstream.llm.quality import fold
from tickstream.llm.textarrays import owners, slices, utf8
from tickstream.sources.tables import read_table

CLASSES = 48
ORDER = 3
DOCUMENTS_PER_LANGUAGE = 3_000
UNDETERMINED = "und"


def _byte_classes() -> np.ndarray:
    """0 for ASCII but letters, 1 to 26 for letters; the bytes of other characters share the rest."""
    classes = np.zeros(256, np.int32)
    classes[65:91] = classes[97:123] = np.arange(1, 27)
    classes[128:] = 27 + np.arange(128) % (CLASSES - 27)
    return classes


BYTE_CLASSES = _byte_classes()


def context_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the number made of its class and the three before it, and the bounds
    between the texts. A text starts as if after white space."""
    data, offsets = utf8(column)
    padded = np.zeros(len(data) + ORDER * (len(offsets) - 1), np.int32)
    places = np.arange(len(data)) + ORDER * (owners(offsets) + 1)
    padded[places] = BYTE_CLASSES[data]
    codes = padded.copy()
    for back in range(1, ORDER + 1):
        codes[back:] += padded[:-back] * CLASSES**back
    return codes[places], offsets


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (lang, text) the count of every context code in each language."""
    for batch in slices(batches, "text"):
        codes, offsets = context_codes(batch.column("text"))
        names = batch.column("lang").dictionary_encode()
        of_byte = np.repeat(names.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
        keys = np.sort(of_byte * CLASSES ** (ORDER + 1) + codes)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        lang, code = np.divmod(keys[first], CLASSES ** (ORDER + 1))
        counts = np.diff(np.append(first, len(keys)))
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(lang)), pa.array(code.astype(np.int32)), pa.array(counts)], names=["lang", "code", "n"]
        )


def code_lengths(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits for each context code, from its counts: PPM with escape method C."""
    full = np.zeros(CLASSES ** (ORDER + 1), np.float32)
    full[codes] = counts
    likely = np.full((1, CLASSES), 1 / CLASSES, np.float32)
    for order in range(ORDER + 1):
        seen = full.reshape(-1, CLASSES**order, CLASSES).sum(0)
        kinds = (seen > 0).sum(1, keepdims=True)
        total = np.maximum(seen.sum(1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / total, 1).astype(np.float32)
        shorter = np.tile(likely, (len(seen) // len(likely), 1))
        likely = np.where(seen > 0, seen / total, escape * shorter)
    return -np.log2(likely.ravel())


class LanguageModel:
    """Context counts by language; the table of code lengths is made where it is used."""

    _tables: dict[int, np.ndarray] = {}

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.counts, self.languages = counts, sorted(counts)
        self.key = hash(tuple((name, len(counts[name][0]), int(counts[name][1].sum())) for name in self.languages))

    def table(self) -> np.ndarray:
        if self.key not in self._tables:
            self._tables.clear()
            self._tables[self.key] = np.column_stack([code_lengths(*self.counts[name]) for name in self.languages])
        return self._tables[self.key]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text; ``und`` and 0 without a letter."""
        codes, offsets = context_codes(column)
        names, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        full = np.flatnonzero(np.diff(offsets))
        if not len(full) or not self.languages:
            return names, scores
        bits = np.add.reduceat(self.table()[codes], offsets[full], axis=0, dtype=np.float64)
        best = bits.argmin(1)
        likelihood = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        letters = np.add.reduceat((codes % CLASSES > 0) & (codes % CLASSES < 27), offsets[full])
        for row, language, some, score in zip(full.tolist(), best.tolist(), letters.tolist(), likelihood.tolist()):
            if some or any(map(str.isalpha, column[row].as_py())):
                names[row], scores[row] = self.languages[language], score
        return names, scores


def train_language_model(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from about ``documents_per_language`` texts of each language, chosen by a hash of
    the text; rows with a null text or language are left out."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    wanted = [(F.col("lang") == lang) & (chance <= documents_per_language / n) for lang, n in sizes.items()]
    chosen = known.where(F.array_contains(F.array(*wanted), True)) if wanted else known
    counts = chosen.mapInArrow(count_contexts, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    return LanguageModel({lang: (rows["code"].to_numpy(), rows["n"].to_numpy()) for lang, rows in counts.groupby("lang")})


def identify_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which get a trailing underscore where ``docs``
    has such a column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            names, scores = shared.value.predict(batch.column(text_col))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    added = {free_name("lang_pred", docs): StringType(), free_name("score", docs): DoubleType()}
    return docs.mapInArrow(run, with_columns(docs, **added))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is held out of the training."""
    docs = read_table(spark, tables, "documents")
    model = train_language_model(docs.where(fold("doc_id", 4) != 2))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
