"""The warehouse as catalog tables: created afresh, loaded through staging, and described.

Dimensions are loaded through staging tables with their columns, facts directly.  Only
tables that this module made carry its mark, and only those are ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profiling import text_cells, value_counts
from strata.operators.relational import union_by_name
from strata.plans.specs import read_table
from strata.plans.warehouse import (CUSTOMER_DIM_DDL, ORDER_FACT_DDL, ORDER_LINE_FACT_DDL, PRODUCT_DIM_DDL, customer_dimension,
                                    order_facts, order_line_facts, product_dimension)
from strata.session import run_folder

MARK = ("strata.table", "warehouse")


def _without(ddl: str, column: str) -> str:
    return ", ".join(part for part in ddl.split(", ") if part.split(" ")[0] != column)


TABLES = {
    "dim_customer": CUSTOMER_DIM_DDL,
    "dim_product": PRODUCT_DIM_DDL,
    "stage_dim_customer": CUSTOMER_DIM_DDL,
    "stage_dim_product": PRODUCT_DIM_DDL,
    "fact_orders": _without(ORDER_FACT_DDL, "order_year_pk"),
    "fact_order_details": _without(ORDER_LINE_FACT_DDL, "ingestion_date_pk"),
}


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the schema, if need be, and its six tables, empty; those of an earlier run are dropped first.

    A new schema gets a folder of its own under the shared root.  A table of the same name
    that something else made is an error.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{run_folder(spark, database)}'")
    found = [name for name in TABLES if spark.catalog.tableExists(f"`{database}`.`{name}`")]
    for name in found:
        marks = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        if marks.get(MARK[0]) != MARK[1]:
            raise ValueError(f"{database}.{name} was not created by this job and is left as it is")
    for name in found:
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    for name, ddl in TABLES.items():
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet TBLPROPERTIES ('{MARK[0]}' = '{MARK[1]}')")


def _insert(rows: DataFrame, database: str, name: str) -> None:
    columns = rows.sparkSession.table(f"`{database}`.`{name}`").columns
    rows.select(*columns).hint("rebalance").write.insertInto(f"`{database}`.`{name}`")


def load_dimension(rows: DataFrame, database: str, name: str) -> None:
    """Put ``rows`` into the staging table of ``name``, from there into the dimension, and empty staging."""
    spark, stage = rows.sparkSession, f"stage_{name}"
    _insert(rows, database, stage)
    _insert(spark.table(f"`{database}`.`{stage}`"), database, name)
    spark.sql(f"TRUNCATE TABLE `{database}`.`{stage}`")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row for each column of the six tables: its place and type, the table's rows, and how many and how many different values it has."""
    columns, stats = [], []
    for name in TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        columns += [(name, column, place, kind) for place, (column, kind) in enumerate(table.dtypes, 1)]
        stats.append(value_counts(text_cells(table, name, exclude=())))
    rows, value = F.col("occurrences"), F.col("value")
    counted = union_by_name(stats).groupBy("table_name", "column_name").agg(
        F.sum(rows).alias("table_rows"), F.sum(F.when(value.isNotNull(), rows)).alias("filled"), F.count(value).alias("distinct_values"))
    listed = spark.createDataFrame(columns, "table_name string, column_name string, position int, data_type string")
    return listed.join(counted, ["table_name", "column_name"], "left").fillna(0, ["table_rows", "filled", "distinct_values"])


def rebuild_warehouse(spark: SparkSession, source_dir: str, database: str = "strata_warehouse") -> DataFrame:
    """Create the warehouse tables, load them from the change feeds, and report what each column holds."""
    create_tables(spark, database)
    load_dimension(customer_dimension(read_table(spark, source_dir, "cdc_customer")), database, "dim_customer")
    load_dimension(product_dimension(read_table(spark, source_dir, "cdc_product")), database, "dim_product")
    _insert(order_facts(read_table(spark, source_dir, "cdc_order")), database, "fact_orders")
    _insert(order_line_facts(read_table(spark, source_dir, "cdc_order_line")), database, "fact_order_details")
    return describe_tables(spark, database)
