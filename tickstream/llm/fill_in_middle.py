"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into units, words with the white space before them. Two cuts part the units into
prefix, middle and suffix, which change places behind marks. Cuts and forms come from a hash of
the document's id, so a repeated run gives the same output. A batch goes through Arrow's compute
functions as a whole: its units are one flat array, each with its text's number and its own place
there, and every part is filtered out of it, put back into lists and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.textarrays import slices
from tickstream.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# A unit ends where white space follows a visible character. The byte 0xFF is in no UTF-8 text.
UNIT_END = {"pattern": rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])", "replacement": b"\\1\xff\\2"}


def _remainder(values: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _joined(units: pa.Array, counts: pa.Array) -> pa.Array:
    """The units joined again, ``counts`` of them for each text."""
    ends = pc.cumulative_sum(counts).cast(pa.int32())
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), b"")


def rearrange(transformed_percent: int, suffix_first_percent: int):
    """From (doc_id, text, h1, h2, h3, h4) the columns of ``fill_in_middle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            h1, h2, h3, h4 = (batch.column(f"h{k}") for k in range(1, 5))
            lists = pc.split_pattern(pc.replace_substring_regex(text, **UNIT_END), pattern=b"\xff")
            length = pc.list_value_length(lists).cast(pa.int64())
            empty = pc.equal(pc.binary_length(text), 0)
            n = pc.if_else(empty, pa.scalar(0, pa.int64()), length)

            places = pc.add(n, 1)
            cuts = _remainder(h1, places), _remainder(h2, places)
            first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
            units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
            before = pc.subtract(pc.cumulative_sum(length), length)
            ordinal = pc.subtract(pa.arange(0, len(units)), before.take(parent))
            in_prefix = pc.less(ordinal, first.take(parent))
            in_suffix = pc.greater_equal(ordinal, second.take(parent))
            prefix = _joined(units.filter(in_prefix), first)
            middle = _joined(units.filter(pc.invert(pc.or_(in_prefix, in_suffix))), pc.subtract(second, first))
            suffix = _joined(units.filter(in_suffix), pc.subtract(length, second))

            marked = pc.match_substring_regex(text, pattern=b"<[PSM]>")
            drawn = pc.greater_equal(_remainder(h3, 100), transformed_percent)
            plain = pc.or_(pc.or_(empty, marked), drawn)
            suffix_first = pc.less(_remainder(h4, 100), suffix_first_percent)
            output = pc.if_else(
                suffix_first,
                pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
                pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""),
            )
            sizes = [pc.if_else(plain, None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64())) for part in (prefix, middle)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    n,
                    pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SUFFIX_FIRST, PREFIX_FIRST)),
                    *sizes,
                    pc.if_else(plain, text, output).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    transformed_percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row.

    ``n`` is the number of units. About ``transformed_percent`` of the documents are rearranged,
    ``suffix_first_percent`` of those with the suffix first (``spm``), the others with the prefix
    first (``psm``); ``output`` of all others (``plain``) is the text as it is. Empty texts and those
    that hold one of the marks stay plain. A null text counts as empty, a null id as an empty id;
    repeated rows give repeated output, and other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(text_col).alias("text"), digest.alias("digest"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.select("doc_id", "text", *draws).mapInArrow(
        rearrange(transformed_percent, suffix_first_percent),
        f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "<[PSM]>")
    in_order = {PREFIX_FIRST: (1, 3, 2), SUFFIX_FIRST: (2, 3, 1)}
    restored = output
    for name, order in in_order.items():
        restored = F.when(form == name, F.concat(*[F.get(parts, k) for k in order])).otherwise(restored)
    return restored


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Form, part lengths and digests of the output and the restored text for every document."""
    out = fill_in_middle(read_table(spark, tables, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(f"{name}_sha256") for name, text in (("output", F.col("output")), ("restored", restored))]
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
