"""Price rule, price classes and the two address rules on small rows."""

import pytest
from pyspark.sql import functions as F

from rentlens.functions import  parse_price, price_class

PRICE_CASES = [
    ("1500", 1500), ("+1500", 1500), ("01500", 1500), (" 1500 ", 1500), ("\t1500\r\n", 1500),
    ("1500.7", 1500), ("1500.", 1500), ("49.9", 49), ("40000.9", 40000), (".5", 0), ("-5", -5),
    ("1e3", None), ("面议", None), ("", None), (None, None), ("1,500", None), ("1500元", None),
    ("1.2.3", None), ("１５００", None), ("99999999999", None), (" 1500", None), ("+", None),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
]


def test_parse_price_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [v for _, v in PRICE_CASES]


def test_price_classes_and_bounds(spark):
    rows = [(None,), ("面议",), ("abc",), ("49",), ("50",), ("40000",), ("40001",), (" 面议",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(price_class("p")).collect()]
    assert got == ["null_price", "negotiable", "unparseable", "below", "valid", "valid", "above", "unparseable"]
