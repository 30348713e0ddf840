"""Column functions on small made-up values, including NULLs and edge cases."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sitelabels.functions.codes import code, fold_fraction, parse_list, split_list, unit
from sitelabels.functions.text import clean_qualifier, depth_label, pad, plain_decimal, result_label, thousands


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_plain_decimal_and_thousands(spark):
    values = [D("1200"), D("0.5"), D("1234567.25"), D("999"), D("0.005"), D("0"), D("100000000.1"), None]
    rows = one_column(spark, values, "decimal(18,6)").select(
        plain_decimal("v").alias("p"), thousands("v").alias("t")
    ).collect()
    assert [r.p for r in rows] == ["1200", "0.5", "1234567.25", "999", "0.005", "0", "100000000.1", None]
    assert [r.t for r in rows] == ["1,200", "0.5", "1,234,567.25", "999", "0.005", "0", "100,000,000.1", None]


def test_plain_decimal_of_integers_keeps_zeros(spark):
    rows = one_column(spark, [1200, 10], "int").select(plain_decimal("v").alias("p")).collect()
    assert [r.p for r in rows] == ["1200", "10"]


def test_result_label_template(spark):
    df = spark.createDataFrame(
        [
            (D("0.5"), "N", None, "U"),
            (D("1200"), "Y", None, "J+"),
            (D("5"), "Y", None, None),
            (D("5"), "Y", "R", "J-"),
            (D("5"), "Y", "", "+-"),
            (None, "Y", None, "J"),
        ],
        "v decimal(18,6), f string, i string, q string",
    )
    labels = [r[0] for r in df.select(result_label("v", "f", "i", "q")).collect()]
    assert labels == ["< 0.5 U", "1,200 J", "5", "5 R", "5", None]


def test_codes_and_lists(spark):
    df = spark.createDataFrame([("gw_2016_3q ", "n", "UG/L "), (None, "d", None)], "a string, f string, u string")
    rows = df.select(code("a").alias("a"), fold_fraction("f").alias("f"), unit("u").alias("u")).collect()
    assert [tuple(r) for r in rows] == [("GW_2016_3Q", "T", "ug/l"), (None, "D", None)]
    items = spark.createDataFrame([("a| b ||A",), (None,)], "l string").select(split_list("l").alias("x")).collect()
    assert items[0].x == ["A", "B", "A"] and items[1].x is None
    assert parse_list("ROW_GW_2016_3Q|gw_2016_3q | GW_2030_1Q|") == ["GW_2016_3Q", "GW_2030_1Q", "ROW_GW_2016_3Q"]
    assert parse_list(None) is None


def test_depth_label_and_padding(spark):
    df = spark.createDataFrame(
        [(D("5"), D("10")), (D("5"), None), (None, D("20")), (None, None), (D("0.5"), D("1.25"))],
        "s decimal(18,6), e decimal(18,6)",
    )
    assert [r[0] for r in df.select(depth_label("s", "e")).collect()] == ["5-10", "5", "20", None, "0.5-1.25"]
    names = spark.createDataFrame([("Benzene", 7), ("Toluene  ", 7), (None, 7), ("x", None)], "n string, w int")
    padded = [r[0] for r in names.select(pad("n", "w", 3)).collect()]
    assert padded == ["Benzene   ", "Toluene   ", None, "x"]


@pytest.mark.parametrize("text,expected", [("J+", "J"), ("J-", "J"), ("U*", "U*"), ("UJ", "UJ"), ("+-", "")])
def test_clean_qualifier(spark, text, expected):
    assert spark.createDataFrame([(text,)], "q string").select(clean_qualifier("q")).first()[0] == expected


def test_thousands_is_exact_for_large_values(spark):
    df = spark.createDataFrame([(D("123456789012.123456"),)], "v decimal(18,6)")
    assert df.select(thousands(F.col("v"))).first()[0] == "123,456,789,012.123456"


def test_small_negative_values_keep_their_sign(spark):
    df = spark.createDataFrame([("-0.50",), ("-1234.5",), ("0",)], "v string").select(F.col("v").cast("decimal(18,6)"))
    assert [r[0] for r in df.select(thousands("v")).collect()] == ["-0.5", "-1,234.5", "0"]
