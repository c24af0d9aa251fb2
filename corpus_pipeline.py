"""Turn the raw documents into packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those that go on, with the
same columns; the last one returns the packed pieces. ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a stage starts from a stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.decontaminate import drop_contaminated
from tickstream.llm.frames import written
from tickstream.llm.line_dedup import drop_common_lines
from tickstream.llm.near_dedup import drop_near_duplicates
from tickstream.llm.packing import pack_documents
from tickstream.llm.quality import score_quality, train_quality_model
from tickstream.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on ``labels``, rejects."""
    model = train_quality_model(docs, read_table(spark, tables, "labels"))
    scored = score_quality(docs, model)
    return scored.where(F.col(scored.columns[-1]) >= 0.5).select(docs.columns)


def keep_rare_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the lines that ten or more documents share."""
    return drop_common_lines(docs, min_documents=10).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_clean_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_rare_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``; returns the packed pieces."""
    result = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        result = written(stage(spark, result, tables), name.replace(" ", "-"))
    return result
