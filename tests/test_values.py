"""Lenient typing of landed text: each cast against hand-written expectations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import values
from strata.functions.classify import classify_value


def _apply(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_layouts(spark):
    texts = ["05/03/2025", "5/3/2025", "05-03-2025", "2025-03-05", "2025/03/05", " 05/03/2025\t",
             "31/02/2025", "N/A", "12/31/2024", None, "", "2025-3-5"]
    got = _apply(spark, values.parse_date, texts)
    day = dt.date(2025, 3, 5)
    assert got == [day, day, day, day, day, day, None, None, None, None, None, day]


def test_to_double(spark):
    texts = ["1.25E3", "-2.5", ".5", "7", " 3 ", "nan", "inf", "abc", None, "", "1e400"]
    assert _apply(spark, values.to_double, texts) == [1250.0, -2.5, 0.5, 7.0, 3.0, None, None, None, None,
                                                      None, None]


def test_to_bigint(spark):
    texts = ["42", "-7", "+3", "12.0", "12.9", "1e3", "x", None, "99999999999999999999"]
    assert _apply(spark, values.to_bigint, texts) == [42, -7, 3, 12, 12, None, None, None, None]


def test_to_boolean(spark):
    texts = ["T", "f", " true ", "No", "si", "maybe", None]
    assert _apply(spark, values.to_boolean, texts) == [True, False, True, False, True, None, None]


def test_to_text_keeps_blanks(spark):
    assert _apply(spark, values.to_text, ["null", "nan", "", " a ", None, "NULL"]) == [None, None, "", " a ",
                                                                                       None, "NULL"]


@pytest.mark.parametrize("text,kind", [
    ("05/03/2025", "date"), ("true", "boolean"), ("T", "string"), ("1", "boolean"), ("17", "int"),
    ("17.5", "double"), ("1E3", "double"), ("hello", "string"), ("31/02/2025", "string"),
])
def test_classify_value(spark, text, kind):
    assert _apply(spark, classify_value, [text]) == [kind]


def test_trimming_needs_no_pattern(spark):
    texts = [" \t 1.5 \n", "a b", " 　", "", None, "x ", "\x1cq\x1f", "​z"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string").select("i", values.strip_ws("v").alias("s"))
    assert [r.s for r in got.orderBy("i").collect()] == ["1.5", "a b", "", "", None, "x", "q", "​z"]
    assert "regexp" not in got._jdf.queryExecution().optimizedPlan().toString()
