"""Exports and previews checked against plain Python and reference SQL."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from strata.plans import exports
from tests.oracle import assert_same_rows


def py_clean(value):
    if value is None:
        return None
    return value.replace("\r", " ").replace("\n", " ").replace("  ", " ").strip()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_csv_round_trip_equals_cleaned_rows(spark, request, tmp_path, which):
    table_dir = request.getfixturevalue(which)
    got = exports.export_transactions_csv(spark, table_dir, str(tmp_path / "csv"))
    pdf = pd.read_parquet(os.path.join(table_dir, "erp_transaction.parquet"))
    want = Counter(tuple(py_clean(None if pd.isna(v) else str(v)) for v in row)
                   for row in pdf[got.columns].itertuples(index=False))
    assert Counter(tuple(r) for r in got.collect()) == want


def test_csv_export_of_empty_input_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "a string")
    assert not exports.export_csv(empty, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_clean_text_single_pass(spark):
    # Made-up values exercising each cleaning step.
    values = ["a\r\nb", "four    spaces", "three   spaces", "\t tabbed \t", None, "", "x "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.v for r in exports.clean_text_columns(df).collect()]
    assert got == [py_clean(v) for v in values]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_memo_search_sql(spark, request, which):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(exports.find_memos_with_terms(spark, table_dir), table_dir, exports.FIND_MEMOS_WITH_TERMS_SQL)


def test_page_positions(spark):
    df = spark.range(0, 250, 1, 7).withColumnRenamed("id", "k")
    rows = exports.page(df, ["k"], 100, 60).collect()
    assert [(r.row_number, r.k) for r in rows] == [(i + 101, i + 100) for i in range(60)]
    assert exports.page(df, ["k"], 240, 60).count() == 10
    assert exports.page(df, ["k"], 250, 60).count() == 0


def test_first_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 3), ("b", 1)], "g string, k int")
    got = {(r.g, r.rank, r.k) for r in exports.first_per_group(df, "g", ["k"], 5).collect()}
    assert got == {("a", i + 1, i) for i in range(5)} | {("b", 1, 1), ("b", 2, 3)}
