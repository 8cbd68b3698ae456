"""The warehouse tables are created, loaded and described the same in every run."""

from __future__ import annotations

import pytest

from strata.plans import warehouse
from strata.plans.specs import read_table
from strata.plans.warehouse_tables import TABLES, create_tables, rebuild_warehouse


def test_second_run_gives_the_same(spark, small_dir):
    first = sorted(map(tuple, rebuild_warehouse(spark, small_dir, "made_twice").collect()))
    assert sorted(map(tuple, rebuild_warehouse(spark, small_dir, "made_twice").collect())) == first
    assert len(first) == sum(len(ddl.split(", ")) for ddl in TABLES.values())
    customers = warehouse.customer_dimension(read_table(spark, small_dir, "cdc_customer")).collect()
    about = {(table, column): rest for table, column, *rest in first}
    assert about["dim_customer", "cust_phone"] == [
        4, "string", len(customers), sum(r.cust_phone is not None for r in customers), len({r.cust_phone for r in customers} - {None})]
    assert about["stage_dim_customer", "cust_phone"] == [4, "string", 0, 0, 0]
    orders = read_table(spark, small_dir, "cdc_order")
    assert about["fact_orders", "ingestion_date"][:3] == [9, "date", orders.count()]
    assert spark.table("made_twice.dim_customer").count() == len(customers)
    assert ("fact_orders", "order_year_pk") not in about


def test_tables_of_others_are_left_alone(spark):
    spark.sql("CREATE DATABASE taken")
    spark.sql("CREATE TABLE taken.fact_orders (note string) USING parquet")
    with pytest.raises(ValueError, match="taken.fact_orders"):
        create_tables(spark, "taken")
    assert spark.table("taken.fact_orders").columns == ["note"]
