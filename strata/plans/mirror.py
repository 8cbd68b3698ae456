"""Replicas of the source tables, kept from their change feeds.

A replica holds for each key its newest change, deletions too, without their values: a
change that arrives late is then older than what is there, and changes nothing.  The rows
are spread over buckets by key.  A run writes only the buckets in which something is newer
to a new folder and then names that folder in the control table, so a run that stops
leaves the replica as it was, and changes that come twice are passed over.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import latest_per_key, union_by_name
from strata.plans.specs import read_table
from strata.session import run_folder
from strata.sources.lake import ControlTable, append_partitioned, materialized

# Source table: its change feed and its key.
SOURCES = {
    "customer": ("cdc_customer", "customerId"),
    "product": ("cdc_product", "productId"),
    "orders": ("cdc_order", "orderId"),
    "orderdetails": ("cdc_order_line", "orderDetailsId"),
}
ABOUT_THE_CHANGE = ("op", "changed_at", "landed_at")
BUCKETS = 64
CONTROL_DDL = "table_name string, bucket int, path string, updated_at timestamp"


class Replica:
    """One source table under ``root``; ``columns`` is its schema with ``seq``, without what is about the change."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, columns: str, buckets: int = BUCKETS):
        self.spark, self.root, self.name, self.key, self.buckets = spark, root, name, key, buckets
        self.schema = f"{columns}, deleted boolean, bucket int"
        self.control = ControlTable(spark, os.path.join(root, "_control", name), CONTROL_DDL)

    def _stored(self, buckets: list[int] | None = None) -> DataFrame:
        """Newest change of each key, in all or some buckets."""
        states = self.control.rows().groupBy("bucket").agg(F.max_by("path", "updated_at").alias("path")).collect()
        paths = [s.path for s in states if buckets is None or s.bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", os.path.join(self.root, self.name)).parquet(*paths).select(
            *self.spark.createDataFrame([], self.schema).columns)

    def rows(self) -> DataFrame:
        """The source table as it stands, with the ``seq`` of each row's last change."""
        return self._stored().where("not deleted").drop("deleted", "bucket")

    def apply(self, changes: DataFrame) -> int:
        """Take in ``changes``; returns how many keys they changed.

        Only the operations I, U and D count.  Order, repeats and the division into runs don't matter.
        """
        deleted = F.col("op") == "D"
        values = [c for c in changes.columns if c not in (*ABOUT_THE_CHANGE, self.key, "seq")]
        counted = changes.where(F.col("op").isin("I", "U", "D")).select(
            self.key, "seq", *[F.when(~deleted, F.col(c)).alias(c) for c in values], deleted.alias("deleted"))
        newest = latest_per_key(counted, [self.key], ["seq"]).withColumn("bucket", F.pmod(F.hash(self.key), F.lit(self.buckets)))
        known = self._stored().select(F.col(self.key).alias("known_key"), F.col("seq").alias("known_seq"))
        newer = newest.join(known, F.col(self.key) == F.col("known_key"), "left").where("known_seq is null or seq > known_seq")
        newer = materialized(newer.drop("known_key", "known_seq"), f"{self.name}_changes")
        counts = {r.bucket: r["count"] for r in newer.groupBy("bucket").count().collect()}
        if not counts:
            return 0
        kept = self._stored(list(counts)).join(newer.select(self.key), self.key, "left_anti")
        load = os.path.join(self.root, self.name, f"load={os.urandom(8).hex()}")
        append_partitioned(union_by_name([newer, kept]), load, ["bucket"])
        now = dt.datetime.now(dt.timezone.utc)
        self.control.append([{"table_name": self.name, "bucket": b, "path": f"{load}/bucket={b}", "updated_at": now} for b in counts])
        return sum(counts.values())


def replica(spark: SparkSession, root: str, name: str, feed: DataFrame) -> Replica:
    """The replica of source table ``name`` with the columns and types of its change feed."""
    columns = ", ".join(f"`{c}` {kind}" for c, kind in feed.dtypes if c not in ABOUT_THE_CHANGE)
    return Replica(spark, root, name, SOURCES[name][1], columns)


def as_records(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Rows of any source table in one shape: table_name, key_value, seq, and a map of its values as text, NULLs left out."""
    pairs = [x for c in rows.columns if c != "seq" for x in (F.lit(c), F.col(c).cast("string"))]
    return rows.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "seq",
                       F.map_filter(F.create_map(*pairs), lambda _, value: value.isNotNull()).alias("record"))


def mirror_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current rows of the four source tables, rebuilt from their change feeds."""
    root, tables = run_folder(spark, "replica"), []
    for name, (feed, key) in SOURCES.items():
        changes = read_table(spark, source_dir, feed)
        table = replica(spark, root, name, changes)
        table.apply(changes)
        tables.append(as_records(table.rows(), name, key))
    return union_by_name(tables)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

MIRROR_SOURCE_TABLES_SQL = """
SELECT 'customer' AS table_name, customerId AS key_value, seq, map_from_entries(list_filter(list_zip(
         ['customerId', 'Name', 'Email', 'Phone', 'Address', 'Country', 'City'],
         [customerId::VARCHAR, Name::VARCHAR, Email::VARCHAR, Phone::VARCHAR, Address::VARCHAR, Country::VARCHAR, City::VARCHAR]), lambda e: e[2] IS NOT NULL)) AS record
FROM (SELECT * FROM cdc_customer WHERE op IN ('I', 'U', 'D') QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY seq DESC) = 1) WHERE op <> 'D'
UNION ALL
SELECT 'product' AS table_name, productId AS key_value, seq, map_from_entries(list_filter(list_zip(
         ['productId', 'productName', 'brandName', 'productDescription', 'price', 'productCategory'],
         [productId::VARCHAR, productName::VARCHAR, brandName::VARCHAR, productDescription::VARCHAR, price::VARCHAR, productCategory::VARCHAR]), lambda e: e[2] IS NOT NULL)) AS record
FROM (SELECT * FROM cdc_product WHERE op IN ('I', 'U', 'D') QUALIFY row_number() OVER (PARTITION BY productId ORDER BY seq DESC) = 1) WHERE op <> 'D'
UNION ALL
SELECT 'orders' AS table_name, orderId AS key_value, seq, map_from_entries(list_filter(list_zip(
         ['orderId', 'orderCustomerId', 'orderDate', 'paymentMethod', 'orderPlatform'],
         [orderId::VARCHAR, orderCustomerId::VARCHAR, orderDate::VARCHAR, paymentMethod::VARCHAR, orderPlatform::VARCHAR]), lambda e: e[2] IS NOT NULL)) AS record
FROM (SELECT * FROM cdc_order WHERE op IN ('I', 'U', 'D') QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY seq DESC) = 1) WHERE op <> 'D'
UNION ALL
SELECT 'orderdetails' AS table_name, orderDetailsId AS key_value, seq, map_from_entries(list_filter(list_zip(
         ['orderDetailsId', 'orderId', 'productId', 'Quantity'],
         [orderDetailsId::VARCHAR, orderId::VARCHAR, productId::VARCHAR, Quantity::VARCHAR]), lambda e: e[2] IS NOT NULL)) AS record
FROM (SELECT * FROM cdc_order_line WHERE op IN ('I', 'U', 'D') QUALIFY row_number() OVER (PARTITION BY orderDetailsId ORDER BY seq DESC) = 1) WHERE op <> 'D'
"""
