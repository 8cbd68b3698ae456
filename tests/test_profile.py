"""Profiling operators against plain-Python versions of the same rules, and reports against SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from strata.operators.profiling import (classify_distinct, columns_with_data, completeness, infer_types,
                                        sample_per_column, text_cells, value_counts)
from strata.plans import profile
from tests.oracle import assert_same_rows

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
BOOLEAN = {"true", "false", "yes", "no", "y", "n", "1", "0", "si", "verdadero", "falso"}
DATES = [(r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"), (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
         (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"), (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d")]


def py_number(s: str):
    try:
        f = float(s)
    except ValueError:
        return None
    return f if math.isfinite(f) else None


def py_class(value: str) -> str:
    s = value.strip()
    for pattern, fmt in DATES:
        if re.fullmatch(pattern, s):
            try:
                dt.datetime.strptime(s, fmt)
                return "date"
            except ValueError:
                pass
    if s.lower() in BOOLEAN:
        return "boolean"
    if py_number(s) is not None:
        return "int" if "." not in s and "e" not in s.lower() else "double"
    return "string"


def py_infer(values: list) -> tuple:
    missing = [v is None or v in MISSING or v.strip() == "" for v in values]
    present = [v for v, m in zip(values, missing) if not m]
    numbers = [py_number(v.strip()) for v in present]
    float_column = all(n is not None for n in numbers) and (
        any("." in v or "e" in v.lower() for v in present) or any(missing))
    votes = Counter("double" if float_column else py_class(v) for v in present)
    winner = next((c for c in ("date", "boolean", "int", "double") if present and votes[c] / len(present) >= 0.8),
                  "string")
    return (len(present), votes["date"], votes["boolean"], votes["int"], votes["double"], votes["string"], winner)


# Made-up column values covering each class, missing spellings and edge cases.
COLUMNS = {
    "ints": ["1", "2", "30", "-4", "+5", " 6 ", "7", "8", "9", "10"],
    "ints_with_gap": ["1", "2", "3", None, "5", "6", "7", "8", "9", "10"],
    "mixed_numbers": ["1", "2.5", "3", "4", "1.25E3", "6", "7", "8", "9", "10"],
    "flags": ["T", "F", "T", "T", "F", "T", "F", "T", "T", "F"],
    "bools": ["yes", "no", "Si", "VERDADERO", "falso", "y", "n", "true", "0", "1"],
    "dates": ["01/02/2024", "2024-02-03", "31/02/2025", "5-6-2024", "2024/7/8", "12/31/2024", "1/1/2024",
              "15/03/2025", "N/A", "28/02/2025"],
    "blanks": [" ", "", "\t", None, "null", "nan", "NULL", "  ", "None", "n/a"],
    "texts": ["alpha", "beta", "1", "2", "3", "4", "5", "6", "7", "inf"],
    "doubles": ["1.0", "2.0", "nan", "inf", "-inf", "3.5", ".5", "5.", "1e5", "abc"],
}


@pytest.fixture(scope="module")
def odd_frame(spark):
    rows = list(zip(*COLUMNS.values()))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def test_infer_types_matches_plain_python(odd_frame):
    got = {r.column_name: tuple(r)[2:] for r in infer_types(value_counts(text_cells(odd_frame, "t"))).collect()}
    want = {c: py_infer(v) for c, v in COLUMNS.items()}
    assert got == want


def test_classify_distinct_matches_plain_python(odd_frame):
    got = {(r.column_name, r.value): (r.value_class, r.occurrences)
           for r in classify_distinct(value_counts(text_cells(odd_frame, "t"))).collect()}
    want = {}
    for c, values in COLUMNS.items():
        for v, n in Counter(v for v in values if v is not None and v.strip() != "").items():
            want[(c, v)] = (py_class(v), n)
    assert got == want


def test_sample_is_bounded_seeded_and_whole_for_small_columns(spark):
    from pyspark.sql import functions as F
    df = spark.range(5000).select(F.col("id").alias("row_id"), F.lit("t").alias("table_name"),
                                  F.when(F.col("id") % 2 == 0, F.lit("big")).otherwise(F.lit("small")).alias("column_name"),
                                  F.col("id").cast("string").alias("value"))
    df = df.where((F.col("column_name") == "big") | (F.col("row_id") < 40))
    first = sample_per_column(df, n=1000, seed=7)
    counts = {r.column_name: r["count"] for r in first.groupBy("column_name").count().collect()}
    assert counts == {"big": 1000, "small": 20}
    again = {r.row_id for r in sample_per_column(df, n=1000, seed=7).collect()}
    assert again == {r.row_id for r in first.collect()}
    other = {r.row_id for r in sample_per_column(df, n=1000, seed=8).collect()}
    assert other != again


def test_completeness_matches_pandas(spark, small_dir):
    table = "erp_transaction"
    got = {r.column_name: (r.rows, r.non_null, r.non_blank) for r in
           completeness(spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")), table).collect()}
    pdf = pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"))
    want = {}
    for c in pdf.columns:
        values = [None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v) for v in pdf[c]]
        want[c] = (len(values), sum(v is not None for v in values),
                   sum(v is None or v.strip() != "" for v in values))
    assert got == want


def test_empty_column_rule(spark):
    df = spark.createDataFrame([("a", None, " ", None, "x"), ("a", None, "", " ", "y"), ("b", None, "", None, None)],
                               "g string, only_null string, only_blank string, null_and_blank string, data string")
    got = {(r.g, r.column_name, r.position) for r in columns_with_data(df, group=["g"]).collect()}
    assert got == {("a", "g", 1), ("a", "null_and_blank", 2), ("a", "data", 3), ("b", "g", 1)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_transaction_types_sql(spark, request, which):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(profile.transaction_types(spark, table_dir), table_dir, profile.TRANSACTION_TYPES_SQL)
