"""Profiles of the landed tables: value classes, inferred types, completeness, column sets.

These jobs describe the landed ERP and change-feed tables rather than
transform them.  Type inference produces the type config that the
bronze-to-silver merge applies; completeness and the empty-column report
decide which columns an extract keeps; the catalog listing shows the
registered tables' columns.  All of them scan each table once and reduce it
with aggregations whose output is bounded by the number of distinct values
or of columns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators import catalog
from strata.operators.profiling import (class_votes, classify_distinct, column_flags, columns_with_data, completeness,
                                        infer_cell_types, manifest_document, sample_per_column, text_cells, value_counts,
                                        vote_types, write_document)
from strata.operators.relational import union_by_name
from strata.plans.silver import current_transactions_of
from strata.plans.specs import CDC_TABLES, ERP_TABLES, read_table
from strata.session import run_folder
from strata.sources.lake import materialized

RUN_COLUMN = "execution_date"


def custom_record_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The custom record types of the ERP system, sorted by name."""
    return catalog.custom_record_types(read_table(spark, source_dir, "erp_custom_record_type"))


def erp_cells(spark: SparkSession, source_dir: str, tables: Sequence[str] = ERP_TABLES,
              with_row_id: bool = False) -> DataFrame:
    """Every cell of the ERP tables (run column left out) as ``(table_name, column_name, value)``."""
    frames = []
    for table in tables:
        df = read_table(spark, source_dir, table)
        cells = text_cells(df, table)
        if with_row_id:
            numbered = df.withColumn("row_id", F.monotonically_increasing_id())
            cols = [c for c in df.columns if c != RUN_COLUMN]
            cells = (numbered.select("row_id", *[F.col(c).cast("string").alias(c) for c in cols])
                     .unpivot(["row_id"], cols, "column_name", "value")
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "row_id"))
        frames.append(cells)
    return union_by_name(frames)


def classify_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct non-blank value of every ERP column with the class type inference gives it."""
    return classify_distinct(value_counts(erp_cells(spark, source_dir)))


def type_config(inferred: DataFrame) -> DataFrame:
    """The type config document: per table, a map of column name to inferred type."""
    per_table = inferred.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "inferred_type"))).alias("types"))
    return manifest_document(per_table, "types")


def infer_column_types(spark: SparkSession, source_dir: str, config_path: str | None = None) -> DataFrame:
    """Vote a silver type for every ERP column over all its values; also write the type config.

    The config goes to ``config_path`` (default: a new folder under the
    shared root) as one JSON document that the silver merge can read back.
    """
    inferred = materialized(infer_cell_types(erp_cells(spark, source_dir)), "inferred_types")
    write_document(type_config(inferred), config_path or os.path.join(run_folder(spark, "type_config"), "types"))
    return inferred


def infer_types_sampled(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 42,
                        threshold: float = 0.8) -> DataFrame:
    """Type inference on a seeded sample of at most ``n`` non-missing values per column.

    Whether a column reads as float is decided over the whole column (as a
    CSV reader types it before any sampling); the class votes come from the
    sample only.
    """
    cells = erp_cells(spark, source_dir, with_row_id=True)
    flags = column_flags(value_counts(cells.drop("row_id")))
    sample = sample_per_column(cells, n, seed).select("table_name", "column_name", "value",
                                                      F.lit(1).cast("bigint").alias("occurrences"))
    voted = vote_types(flags, class_votes(sample), threshold)
    return voted.select("table_name", "column_name", "non_missing", F.col("voters").alias("sampled"),
                        "date_votes", "boolean_votes", "int_votes", "double_votes", "string_votes", "inferred_type")


def column_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, non-NULL, non-blank and percent filled for every column of the ERP tables and feeds."""
    return union_by_name(completeness(read_table(spark, source_dir, t), t)
                         for t in (*ERP_TABLES, *CDC_TABLES)).drop("ordinal")


def drop_empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction type, the columns with data, numbered in table order."""
    landed = read_table(spark, source_dir, "erp_transaction").drop(RUN_COLUMN)
    return columns_with_data(landed, group=["type"])


def catalog_columns(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Register the twelve tables in a catalog database and list their columns in order.

    Each table is registered over its Parquet file; the listing then comes
    from the catalog (one row per column, so its size is bounded by the
    schemas, not the data).
    """
    database = database or f"landing_{os.path.basename(run_folder(spark, 'catalog')).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for table in (*ERP_TABLES, *CDC_TABLES):
        path = f"{source_dir.rstrip('/')}/{table}.parquet"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet LOCATION '{path}'")
        for i, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{table}`")):
            rows.append((table, col.name, i + 1, col.dataType))
    listed = spark.createDataFrame(rows, "table_name string, column_name string, ordinal_position int, "
                                         "data_type string")
    w = Window.orderBy("table_name", "ordinal_position")
    return listed.withColumn("position", F.row_number().over(w).cast("int"))


def transaction_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (label, type code) pairs with how many transactions carry them, ordered by label."""
    landed = read_table(spark, source_dir, "erp_transaction")
    pairs = landed.groupBy(F.col("abbrevtype").alias("name"), "type").agg(
        F.count_distinct("id").alias("transaction_count"))
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("type").asc_nulls_last())
    return pairs.withColumn("position", F.row_number().over(w).cast("int"))


def transaction_totals_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and amount of current, non-voided transactions per type and transaction month."""
    current = current_transactions_of(read_table(spark, source_dir, "erp_transaction"))
    kept = current.where(F.col("voided").isNull() | ~F.col("voided"))
    return kept.groupBy("type", F.year("trandate").alias("tran_year"), F.month("trandate").alias("tran_month")).agg(
        F.count("id").alias("transactions"), F.sum("foreigntotal").alias("total"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

TRANSACTION_TYPES_SQL = """
SELECT abbrevtype AS name, type, count(DISTINCT id) AS transaction_count,
       CAST(row_number() OVER (ORDER BY abbrevtype NULLS LAST, type NULLS LAST) AS INTEGER) AS position
FROM erp_transaction GROUP BY abbrevtype, type
"""
