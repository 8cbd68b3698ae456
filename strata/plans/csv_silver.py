"""CSV tables to typed silver tables, by types inferred from their own values.

The types go through a config document, so that they can be looked over and corrected
between two loads: the load applies what the document says, not what was inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.classify import is_vote_missing
from strata.functions.values import cast_as
from strata.operators.profiling import infer_cell_types, read_document, text_cells, write_document
from strata.operators.relational import union_by_name
from strata.plans.profile import type_config
from strata.session import run_folder
from strata.sources.csv_tables import csv_tables, read_csv_table
from strata.sources.lake import write_snapshot


def write_type_config(spark: SparkSession, folder: str, path: str) -> None:
    """Infer the type of every column in a folder of CSV tables and write the config document."""
    cells = [text_cells(read_csv_table(spark, folder, name), name, exclude=()) for name in csv_tables(spark, folder)]
    write_document(type_config(infer_cell_types(union_by_name(cells))), path)


def typed_columns(df: DataFrame, types: dict[str, str]) -> list[Column]:
    """Each column typed as ``types`` says (``int`` in 64 bits); columns that it lacks stay text."""
    names = {c: types.get(c, "string") for c in df.columns}
    return [cast_as(F.col(f"`{c}`"), "bigint" if name == "int" else name).alias(c) for c, name in names.items()]


def load_csv_table(spark: SparkSession, folder: str, name: str, config: dict[str, dict[str, str]], silver_root: str) -> DataFrame:
    """Write one CSV table as the silver table ``<silver_root>/<name>`` and say what each column holds.

    The silver table has the distinct typed rows, NULLs equal.  ``config`` maps lower-cased
    table names to the types of their columns.  Returns table_name, column_name, data_type,
    silver_rows, filled (silver rows with a value) and lost (rows of the file whose value was
    there but does not fit the type).
    """
    types = config.get(name.lower(), {})
    rows = read_csv_table(spark, folder, name)
    path = os.path.join(silver_root, name)
    write_snapshot(rows.select(*typed_columns(rows, types)).distinct(), path)
    silver = spark.read.parquet(path)
    columns = list(enumerate(rows.columns))
    lost = rows.agg(*[F.count_if(~is_vote_missing(F.col(f"`{c}`")) & typed.isNull()).alias(f"lost{n}")
                      for (n, c), typed in zip(columns, typed_columns(rows, types))])
    filled = silver.agg(F.count(F.lit(1)).alias("silver_rows"), *[F.count(F.col(f"`{c}`")).alias(f"filled{n}") for n, c in columns])
    report = F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(types.get(c, "string")).alias("data_type"), "silver_rows",
        F.col(f"filled{n}").alias("filled"), F.col(f"lost{n}").alias("lost")) for n, c in columns]))
    return lost.crossJoin(filled).select(F.lit(name).alias("table_name"), report)  # one row each


def load_csv_folder(spark: SparkSession, folder: str, config_path: str | None = None, silver_root: str | None = None) -> DataFrame:
    """Type a folder of CSV tables and load each as a silver table; report what typing did to every column.

    ``config_path`` and ``silver_root`` must not exist yet; without them the document and the
    tables go to new folders under the shared root.
    """
    root = run_folder(spark, "csv_silver")
    config_path = config_path or os.path.join(root, "types")
    write_type_config(spark, folder, config_path)
    config = read_document(spark, config_path)
    return union_by_name(load_csv_table(spark, folder, name, config, silver_root or os.path.join(root, "silver"))
                         for name in csv_tables(spark, folder))
