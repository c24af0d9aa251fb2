from fixtures import EDGE_BOARD, SAMPLE_BOARD, edge_records, sample_records, write_tables

from tickstream.plans import records
from tickstream.sources.schemas import TRADE_RECORD_SCHEMA

BOARD_ROW = ["stock", "last_day_price", "most_recent_price", "min_price", "max_price", "change_percent", "total_transactions"]


def board_rows(df):
    return [tuple(r[c] for c in BOARD_ROW) for r in df.collect()]


def test_sample_trades_board(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=sample_records(spark))
    assert board_rows(records.landed_price_board(spark, tables)) == SAMPLE_BOARD


def test_edge_case_board_in_order(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=edge_records(spark))
    assert board_rows(records.landed_price_board(spark, tables)) == EDGE_BOARD


def test_edge_case_freshness_ignores_rejected_row(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=edge_records(spark))
    row = records.board_freshness(spark, tables).first()
    assert row["last_updated"] == "2024-03-04T09:15:04.000000"
    assert row["stocks"] == 8


def test_empty_input_gives_empty_board_and_na(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=spark.createDataFrame([], TRADE_RECORD_SCHEMA))
    assert records.landed_price_board(spark, tables).count() == 0
    row = records.board_freshness(spark, tables).collect()
    assert [(r["last_updated"], r["stocks"]) for r in row] == [("N/A", 0)]


def test_rejected_row_is_quarantined(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=edge_records(spark))
    rej = records.rejected_trade_rows(spark, tables).collect()
    assert [(r["trade_id"], r["reason"]) for r in rej] == [("%024x" % 12, "no_stock")]
    assert records.typed_trade_rows(spark, tables).count() == 13


def test_latest_price_tie_and_unusable_price(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=edge_records(spark))
    got = {r["stock"]: r for r in records.latest_price(spark, tables).collect()}
    assert got["ECHO"]["most_recent_price"] == 15.0 and got["ECHO"]["latest_trade_id"] == "%024x" % 9
    assert got["BRVO"]["most_recent_price"] is None
    assert got["GOLF"]["latest_trade_id"] is None and got["GOLF"]["last_updated_time"] is None


def test_daily_board_is_sorted_by_day_then_stock(spark, tmp_path):
    tables = write_tables(tmp_path, trade_records=edge_records(spark))
    rows = records.daily_price_board(spark, tables).collect()
    assert [r["stock"] for r in rows] == ["ALFA", "BRVO", "CHAR", "DLTA", "ECHO", "FXTR", "alfa"]
