"""Small hand-made trade tables. All rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickstream.sources.schemas import TRADE_RECORD_SCHEMA

LANDED_FILE = "landing/trades_20240304091500_c00.json"

# The three sample trades: id, stock, previous price, side, price.
SAMPLE_TRADES = [
    ("688f69298d31d6dd2caf5f64", "HCL", "2", "buy", "2.645"),
    ("688f77cf8d31d6dd2caf5f65", "TCS", "20", "buy", "19.39"),
    ("688f77ec8d31d6dd2caf5f66", "ICICI", "5", "buy", "3.16"),
]

SAMPLE_BOARD = [
    ("HCL", "2.00", "2.65", "2.65", "2.65", "32.25%", 1),
    ("ICICI", "5.00", "3.16", "3.16", "3.16", "-36.80%", 1),
    ("TCS", "20.00", "19.39", "19.39", "19.39", "-3.05%", 1),
]

# Edge cases: n (the id, as 24 hex digits), stock, price, previous price, seconds after
# 2024-03-04T09:15 (None: no time).
EDGE_TRADES = [
    (1, "ALFA", "10", "9", "00"),
    (2, "ALFA", "12.5", "8", "02.500000"),
    (3, "ALFA", "7.25", "8", "00.000001"),
    (4, "BRVO", "5", "4", "01"),
    (5, "BRVO", "oops", "4", "03"),
    (6, "CHAR", "3", "0", "01"),
    (7, "DLTA", "3", None, "01"),
    (8, "ECHO", "20", "10", "04"),
    (9, "ECHO", "15", "10", "04"),
    (10, "FXTR", "2.675", "2", "01"),
    (11, "FXTR", "1234.5", "2", None),
    (12, None, "1", "1", "09"),
    (13, "alfa", "0.125", "-1", "01"),
    (14, "GOLF", "6", "3", None),
]

EDGE_BOARD = [
    ("ALFA", "9.00", "12.50", "7.25", "12.50", "38.89%", 3),
    ("BRVO", "4.00", "N/A", "5.00", "5.00", "N/A", 2),
    ("CHAR", "0.00", "3.00", "3.00", "3.00", "N/A", 1),
    ("DLTA", "0", "3.00", "3.00", "3.00", "N/A", 1),
    ("ECHO", "10.00", "15.00", "15.00", "20.00", "50.00%", 2),
    ("FXTR", "2.00", "2.67", "2.67", "1234.50", "33.75%", 2),
    ("GOLF", "3.00", "N/A", "6.00", "6.00", "N/A", 1),
    ("alfa", "-1.00", "0.12", "0.12", "0.12", "N/A", 1),
]


def sample_records(spark: SparkSession) -> DataFrame:
    rows = [({"$oid": i}, prev, s, side, p, "2024-03-04T09:15:00.000000", LANDED_FILE) for i, s, prev, side, p in SAMPLE_TRADES]
    return spark.createDataFrame(rows, TRADE_RECORD_SCHEMA)


def edge_record_rows(numbers=None, landed_file: str = LANDED_FILE) -> list[tuple]:
    out = []
    for n, stock, price, prev, secs in EDGE_TRADES:
        if numbers is not None and n not in numbers:
            continue
        ts = None if secs is None else f"2024-03-04T09:15:{secs}"
        out.append(({"$oid": "%024x" % n}, prev, stock, "buy", price, ts, landed_file))
    return out


def edge_records(spark: SparkSession, numbers=None) -> DataFrame:
    return spark.createDataFrame(edge_record_rows(numbers), TRADE_RECORD_SCHEMA)


def write_tables(tmp_path, **tables: DataFrame) -> str:
    """Write DataFrames as ``<name>.parquet`` under a new folder; returns the folder."""
    folder = str(tmp_path)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
