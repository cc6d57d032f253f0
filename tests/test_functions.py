"""Scalar expressions: term suffix, placeholder dates, row keys and code bitmasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow.functions import code_bit, placeholder_date, row_key, run_clock, term_suffix


def test_term_suffix_and_placeholder_dates(spark):
    df = spark.createDataFrame([("202420", "001"), ("202515", "004"), ("202640", "011")], "t string, c string")
    rows = df.select(term_suffix("t").alias("s"), placeholder_date("c").alias("d")).collect()
    assert [r["s"] for r in rows] == ["20", "15", "40"]
    assert [r["d"] for r in rows] == [dt.date(2091, 12, 31), dt.date(2094, 12, 31), dt.date(2091, 12, 31)]


def test_placeholder_date_rejects_a_non_digit(spark):
    df = spark.createDataFrame([("00A",)], "c string")
    with pytest.raises(Exception, match="placeholder date needs a digit"):
        df.select(placeholder_date("c")).collect()


def test_row_key_and_clock(spark):
    df = spark.createDataFrame([(7, "99")], "hold_id bigint, hold_code string")
    row = df.select(row_key("hold_id").alias("a"), row_key("hold_id", "hold_code").alias("b"),
                    run_clock("2026-01-20 00:00:00").alias("c")).first()
    assert row["a"] == "7" and row["b"] == '{"hold_id":7,"hold_code":"99"}'
    assert row["c"] == dt.datetime(2026, 1, 20)


def test_code_bits(spark):
    df = spark.createDataFrame([("001",), ("004",), ("005",), (None,)], "c string")
    bits = [r[0] for r in df.select(code_bit(F.col("c"), ("001", "002", "003", "004"))).collect()]
    assert bits == [1, 8, 0, 0]
