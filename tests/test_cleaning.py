"""Cleaning rules on single values, including the odd ones of the exports.

The dirty texts are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelworks.functions.parsing import (
    currency_amount,
    flag_true,
    month_label,
    predicted_sales,
    repaired_date,
    wall_clock_timestamp,
)


def apply(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_repaired_date(spark):
    got = apply(spark, repaired_date, ["0024-03-05", "2024-03-05", "2024-02-30", "", None, "n/a", "31/12/2024", "TBD", " "])
    assert got == [date(2024, 3, 5), date(2024, 3, 5), None, None, None, None, None, None, None]


def test_wall_clock_timestamp(spark):
    got = apply(
        spark,
        wall_clock_timestamp,
        ["2024-03-05 23:00:00", "2024-03-05T23:00:00-05:00", "2024-04-07T12:02:40.000Z",
         "0024-03-05 10:00:00", "bad", "#VALUE!", "12/31/2024 10:00", "0000-00-00 00:00:00", None],
    )
    assert got[:4] == [
        datetime(2024, 3, 5, 23, 0),
        datetime(2024, 3, 5, 23, 0),
        datetime(2024, 4, 7, 12, 2, 40),
        datetime(24, 3, 5, 10, 0),
    ]
    assert got[4:] == [None] * 5


def test_month_label(spark):
    assert apply(spark, month_label, ["Feb-24", "Jan-25", "Dec-23"]) == [
        date(2024, 2, 1), date(2025, 1, 1), date(2023, 12, 1)
    ]


def test_month_label_rejects_bad_label(spark):
    with pytest.raises(Exception, match="unreadable"):
        apply(spark, month_label, ["Feb-24", "bad"])


def test_currency_amount(spark):
    got = apply(
        spark,
        currency_amount,
        ["US$\t9 876,50", "-5,00", "1,234.56", "1,2,3", "12345678901,00", "USD 45 175,00",
         "US$\t-12 833,89", "650,540.55", None, "US$"],
    )
    assert got == [
        Decimal("9876.50"), Decimal("5.00"), Decimal("1.23"), None, None, Decimal("45175.00"),
        Decimal("12833.89"), Decimal("650.54"), None, None,
    ]


def test_predicted_sales(spark):
    got = apply(spark, predicted_sales, ["1000,505", "0,0", "0", "nan", "NaN", "", None, "1 234,50", "12.500,00", "23786,19"])
    assert got == [Decimal("1000.51"), Decimal("0.00"), None, None, None, None, None, None, None, Decimal("23786.19")]


def test_flag_true(spark):
    assert apply(spark, flag_true, ["True", "TRUE", "true", "yes", "False", "", None]) == [
        True, True, True, False, False, False, False
    ]
