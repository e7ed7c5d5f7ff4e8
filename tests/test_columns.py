"""Column builders on single values, including awkward text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.functions import columns as C


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Point Guard and Shooting Guard", "Point Guard"),
        ("Center", "Center"),
        ("Center/Forward and Power Forward", "Center"),
        ("Forward/Center", "Forward"),
        ("Forward/Guard", "Forward"),
        ("Guard/Forward and Small Forward", "Guard and"),
        ("Center and Power Forward", "Center"),
        (" Center and Power Forward", " Center"),
        ("Center  and Power Forward", "Center"),
        ("small forward", "small forward"),
        ("", ""),
    ],
)
def test_primary_position(spark, text, expected):
    assert _one(spark, C.primary_position, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1st round", 1),
        ("104th overall", 104),
        ("1234th", 234),
        ("round 2 pick 15", 2),
        ("territorial", None),
        (None, None),
    ],
)
def test_extract_digits(spark, text, expected):
    assert _one(spark, C.extract_digits, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("82.7", 82),
        (".5", 0),
        ("246.0", 246),
        (" 7 ", 7),
        ("-3.9", -3),
        ("1e2", None),
        ("3000000000", None),
        ("-", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_int(spark, text, expected):
    assert _one(spark, C.lenient_int, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1753681", 1753681.0),
        (" 12.50 ", 12.5),
        ("+5", 5.0),
        (".5", 0.5),
        ("7.", 7.0),
        ("n/a", None),
        ("$1,753,681", None),
        ("", None),
        ("1e5", None),
        ("NaN", None),
        (None, None),
    ],
)
def test_salary_number(spark, text, expected):
    assert _one(spark, C.salary_number, text) == expected


@pytest.mark.parametrize("text,expected", [("-", 0.0), ("47.5", 47.5), ("x", None), (None, None)])
def test_sentinel_double(spark, text, expected):
    assert _one(spark, C.sentinel_double, text) == expected


@pytest.mark.parametrize("text,expected", [("1998", 1998), ("1998-99", 1998), ("1998 draft", 1998), ("19x8", None)])
def test_year_prefix(spark, text, expected):
    assert _one(spark, C.year_prefix, text) == expected


def test_rounding_is_half_up_on_shortest_form(spark):
    df = spark.createDataFrame([(1.005, 1.0), (2.675, 1.0), (1.0, 0.0)], "a double, b double")
    got = [r["r"] for r in df.select(C.rounded_ratio("a", "b").alias("r")).collect()]
    assert got == [1.01, 2.68, None]


@pytest.mark.parametrize(
    "cents,n,expected",
    [(250, 2, 1.25), (1, 2, 0.01), (3, 2, 0.02), (5, 4, 0.01), (2, 3, 0.01), (-3, 2, -0.02), (10010808, 100, 1001.08)],
)
def test_mean_of_cents_rounds_half_up_exactly(spark, cents, n, expected):
    df = spark.createDataFrame([(cents, n)], "s long, n long")
    assert df.select(C.half_up_mean_of_cents("s", "n").alias("r")).first()["r"] == expected


def test_mean_of_cents_without_values_is_null(spark):
    df = spark.createDataFrame([(None, 0)], "s long, n long")
    assert df.select(C.half_up_mean_of_cents("s", "n").alias("r")).first()["r"] is None


@pytest.mark.parametrize("n", [1_000_001, 5_000_001])
@pytest.mark.parametrize("sign", [1, -1])
def test_mean_of_cents_over_many_values(spark, n, sign):
    below, tie = sign * (n // 2), sign * (n + 1) // 2
    df = spark.createDataFrame([(below, n), (tie, n)], "s long, n long")
    assert [row["r"] for row in df.select(C.half_up_mean_of_cents("s", "n").alias("r")).collect()] == [0.0, sign * 0.01]
