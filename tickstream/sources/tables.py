"""Readers of the stored input tables (Parquet, one directory or file per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_trade_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_records")


def read_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def read_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_events")
