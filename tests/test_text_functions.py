"""Splitting, field access and number parsing on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.text import split_drop_trailing, split_keep_all, strict_bigint, strict_decimal, text_before


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "value string").select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, sep, expected",
    [
        ("a,,a,", ",", ["a", "", "a"]),
        ("", ",", [""]),
        (",,", ",", []),
        ("a b", " ", ["a", "b"]),
        ("a  b  ", " ", ["a", "", "b"]),
        ("   ", " ", []),
        (" a", " ", ["", "a"]),
        ("a\tb c\t ", " ", ["a\tb", "c\t"]),
        ("x::y::", "::", ["x", "y"]),
        ("x:::", "::", ["x", ":"]),
        ("::::", "::", []),
    ],
)
def test_split_drops_only_trailing_empty_pieces(spark, value, sep, expected):
    assert _one(spark, split_drop_trailing(F.col("value"), sep), value) == expected


@pytest.mark.parametrize("value, expected", [("a ", ["a", ""]), ("", [""]), ("  ", ["", "", ""])])
def test_split_keeping_all_pieces(spark, value, expected):
    assert _one(spark, split_keep_all(F.col("value")), value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("42", 42), ("-7", -7), ("+3", 3), (" 5", None), ("1,000", None), ("4.0", None), ("", None),
     ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("١٢", None)],
)
def test_strict_bigint(spark, value, expected):
    assert _one(spark, strict_bigint(F.col("value")), value) == expected


@pytest.mark.parametrize("value, ok", [("12.50", True), ("-3", True), ("+.5", True), ("--", False), ("", False), ("1e3", False)])
def test_strict_decimal(spark, value, ok):
    assert (_one(spark, strict_decimal(F.col("value")), value) is not None) == ok


@pytest.mark.parametrize("value, level", [("WARN: x", "WARN"), ("ERROR : y", "ERROR "), ("no colon", "no colon"), ("", "")])
def test_text_before_first_colon(spark, value, level):
    assert _one(spark, text_before(F.col("value"), ":"), value) == level


def test_unicode_lower_casing(spark):
    rows = spark.createDataFrame([("ΛΟΓΟΣ",), ("İleri",), ("DATA",)], "value string")
    got = [r[0] for r in rows.select(F.lower("value")).collect()]
    assert got == ["ΛΟΓΟΣ".lower(), "İleri".lower(), "data"]
