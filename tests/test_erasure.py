"""Deleted customers lose their personal values in every snapshot, and nothing else changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import erasure, warehouse
from strata.plans.specs import read_table
from strata.sources.lake import list_folders
from tests.oracle import assert_same_rows, duckdb_rows


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_only_personal_values_of_deleted_customers_go(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(erasure.deleted_customers(read_table(spark, tables, "cdc_customer")), tables, erasure.DELETED_CUSTOMERS_SQL)
    deleted = {r[0] for r in duckdb_rows(tables, erasure.DELETED_CUSTOMERS_SQL)[1]}
    assert deleted
    expected = []
    for row in warehouse.scd2_customer_dim(spark, tables).collect():
        values = row.asDict()
        if row.customer_id in deleted:
            values.update(dict.fromkeys(erasure.PERSONAL_IN_WAREHOUSE))
        expected.append(repr(tuple(values.values())))
    assert sorted(repr(tuple(r)) for r in erasure.erase_deleted_customers(spark, tables).collect()) == sorted(expected)


def test_dimension_job_goes_on_after_an_erasure(spark, small_dir, tmp_path):
    feed = read_table(spark, small_dir, "cdc_customer")
    middle = feed.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    day = feed.where(F.col("seq") == middle).select(F.to_date("landed_at")).first()[0]
    early = feed.where(F.to_date("landed_at") <= F.lit(day))
    job = warehouse.customer_dimension_job(spark, str(tmp_path))
    job.run(early, warehouse.FEED_COMPLETE)
    table = erasure.CustomerTable(spark, str(tmp_path), "dim_customer", "customer_id", erasure.PERSONAL_IN_WAREHOUSE, warehouse.CUSTOMER_DIM_DDL)
    assert len(table.erase(erasure.deleted_customers(early))) == 1
    erased, snapshots = _rows(job.current()), list_folders(spark, str(tmp_path / "dim_customer"))
    table.erase(erasure.deleted_customers(early))
    assert _rows(job.current()) == erased and list_folders(spark, str(tmp_path / "dim_customer")) == snapshots
    assert job.run(feed, warehouse.FEED_COMPLETE)
    shape = ["customer_id", "record_start_ts", "record_end_ts", "active_flag"]
    assert _rows(job.current().select(shape)) == _rows(warehouse.customer_dimension(feed).select(shape))
