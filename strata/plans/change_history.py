"""Audit trail: which fields changed from one version of a transaction to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.values import plain_number
from strata.plans.silver import type_rows
from strata.plans.specs import TRANSACTION, read_table

NOT_COMPARED = ("id", "lastmodifieddate")
FIRST_IN_ORDER = ("memo", "status", "foreigntotal")


def _as_text(name: str) -> Column:
    return plain_number(name) if TRANSACTION.types[name] == "double" else F.col(name).cast("string")


def changes_between_versions(landed: DataFrame) -> DataFrame:
    """A row for each version after a transaction's first and each column that differs from the version before.

    Rows that type alike are one version, however often they landed, so a re-read or another
    spelling is no change.  Versions are put in order by modified date, then by the last run that
    brought them, then by their values.
    """
    typed = type_rows(landed, TRANSACTION, keep=("execution_date",)).where("id is not null")
    versions = typed.groupBy(*TRANSACTION.columns).agg(F.min("execution_date").alias("landed_first"), F.max("execution_date").alias("landed_last"))
    compared = [c for c in TRANSACTION.columns if c not in NOT_COMPARED]
    order = ["lastmodifieddate", "landed_last", *FIRST_IN_ORDER, *(c for c in compared if c not in FIRST_IN_ORDER)]
    in_order = Window.partitionBy("id").orderBy(*(F.col(c).asc_nulls_first() for c in order))
    values = F.struct(*(_as_text(c).alias(c) for c in compared))
    numbered = versions.select(
        "id", F.row_number().over(in_order).alias("version"), F.col("lastmodifieddate").alias("changed_on"),
        F.col("landed_first").cast("date").alias("landed_on"), values.alias("new"), F.lag(values).over(in_order).alias("old"))
    fields = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                       for c in compared))
    changed = F.filter(fields, lambda field: ~field["old_value"].eqNullSafe(field["new_value"]))
    return numbered.where("version > 1").select("id", "version", "changed_on", "landed_on", F.inline(changed)).select(
        "id", "version", "column_name", "changed_on", "landed_on", "old_value", "new_value")


def transaction_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of every transaction that landed."""
    return changes_between_versions(read_table(spark, source_dir, "erp_transaction"))
