"""Erases the personal data of deleted customers from the warehouse.

Values are erased, rows stay: orders still find their customer, with its country and city.
Every table that holds customer rows gets a new snapshot without the values, and its older
snapshots are removed, since they still hold them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import latest_per_key
from strata.plans.specs import read_table
from strata.plans.warehouse import (CONTROL_DDL, CUSTOMER_DIM_DDL, FEED_COMPLETE, STAGED_CUSTOMER_DDL,
                                    customer_dimension_job, stage_customers)
from strata.session import run_folder
from strata.sources.lake import ControlTable, new_snapshot_path, read_or_empty, remove_own_folder, write_snapshot

PERSONAL_IN_FEED = ("Name", "Email", "Phone", "Address")
# The change hash is made from personal values, so it goes too.
PERSONAL_IN_WAREHOUSE = ("cust_email", "cust_phone", "cust_address", "cust_first_name", "cust_last_name", "hash_value")


def deleted_customers(feed: DataFrame) -> DataFrame:
    """``customer_id`` of each customer whose last insert, update or delete is a delete."""
    changes = feed.where(F.col("op").isin("I", "U", "D")).select("customerId", "seq", "op")
    return latest_per_key(changes, ["customerId"], ["seq"]).where("op = 'D'").select(F.col("customerId").alias("customer_id"))


def without_values(rows: DataFrame, key: str, erased: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` NULL where ``key`` is in ``erased``, a table of one column without repeats."""
    return rows.join(erased.toDF("_gone"), F.col(key) == F.col("_gone"), "left").select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


class CustomerTable:
    """A table of customer rows kept as snapshots under ``root``; the dimension that ``DimensionJob`` keeps is one."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, personal: Sequence[str], ddl: str):
        self.spark, self.root, self.name, self.key, self.personal, self.ddl = spark, root, name, key, personal, ddl
        self.control = ControlTable(spark, os.path.join(root, "_control", name), CONTROL_DDL)

    def current(self) -> DataFrame:
        state = self.control.latest(self.name)
        return read_or_empty(self.spark, state.snapshot_path if state else None, self.ddl)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the current snapshot; which batches are applied stays as it is."""
        state = self.control.latest(self.name)
        path = new_snapshot_path(self.root, self.name)
        write_snapshot(rows, path)
        self.control.append([{
            "table_name": self.name, "snapshot_path": path, "last_batch_ts": state and state.last_batch_ts, "batch_rows": 0,
            "total_records": self.spark.read.parquet(path).count(), "updated_at": dt.datetime.now(dt.timezone.utc)}])

    def erase(self, customers: DataFrame) -> list[str]:
        """Erase the personal values of ``customers``; returns the older snapshots, which still hold them.

        With nothing to erase, no snapshot is written.  A run that stops leaves the table whole,
        and the next one returns all snapshots but the current one again.
        """
        held = " or ".join(f"`{c}` is not null" for c in self.personal)
        if not self.current().where(held).join(customers.toDF(self.key), self.key, "left_semi").isEmpty():
            self.replace(without_values(self.current(), self.key, customers, self.personal))
        state = self.control.latest(self.name)
        named = {r[0] for r in self.control.rows().select("snapshot_path").distinct().collect()}
        return sorted(named - {state.snapshot_path if state else None})


def erase_deleted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after the personal data of deleted customers is erased.

    The feed is landed, staged and merged into the dimension under a new root; all three
    tables are then erased and their older snapshots, all written here, removed.
    """
    root = run_folder(spark, "erasure")
    feed = read_table(spark, source_dir, "cdc_customer")
    landed = CustomerTable(spark, root, "landed_customer", "customerId", PERSONAL_IN_FEED,
                           ", ".join(f"`{c}` {kind}" for c, kind in feed.dtypes))
    staged = CustomerTable(spark, root, "staged_customer", "customer_id", PERSONAL_IN_WAREHOUSE, STAGED_CUSTOMER_DDL)
    dimension = CustomerTable(spark, root, "dim_customer", "customer_id", PERSONAL_IN_WAREHOUSE, CUSTOMER_DIM_DDL)
    landed.replace(feed)
    staged.replace(stage_customers(landed.current()))
    customer_dimension_job(spark, root).run(landed.current(), FEED_COMPLETE)
    customers = deleted_customers(landed.current())
    for table in (dimension, staged, landed):
        for snapshot in table.erase(customers):
            remove_own_folder(spark, snapshot)
    return dimension.current()


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

DELETED_CUSTOMERS_SQL = """
SELECT customerId AS customer_id
FROM (SELECT DISTINCT customerId, seq, op FROM cdc_customer WHERE op IN ('I', 'U', 'D'))
GROUP BY customerId HAVING arg_max(op, seq) = 'D'
"""
