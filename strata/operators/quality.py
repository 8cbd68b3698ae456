"""Data-quality checks.  Each returns the violating rows; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import not_in

VIOLATION_COLUMNS = ("table_name", "constraint_name", "key_value", "seq")


def duplicate_active_keys(dim: DataFrame, key: str, dimension: str, flag: str = "active_flag") -> DataFrame:
    """Keys with more than one active version: (dimension, dim_key, active_rows)."""
    return (dim.where(F.col(flag) == 1).groupBy(F.col(key).alias("dim_key")).agg(F.count("*").alias("active_rows"))
            .where(F.col("active_rows") > 1)
            .select(F.lit(dimension).alias("dimension"), "dim_key", "active_rows"))


def orphan_facts(fact: DataFrame, fk: str, fact_id: str, dim: DataFrame, pk: str, check_name: str,
                 dim_empty: bool) -> DataFrame:
    """Fact rows whose foreign key is in no version of the dimension (``NOT IN`` semantics)."""
    return (not_in(fact, fk, dim, pk, dim_empty)
            .select(F.lit(check_name).alias("check_name"), F.col(fk).alias("foreign_key"),
                    F.col(fact_id).alias("fact_id")))


def _violations(rows: DataFrame, table: str, constraint: str, key: str, seq: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                       F.col(key).cast("string").alias("key_value"), F.col(seq).alias("seq"))


def not_null_violations(df: DataFrame, table: str, key: str, columns: Sequence[str], seq: str = "seq") -> DataFrame:
    """One row per row and declared NOT NULL column holding a real NULL."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns])
    return (df.select(F.col(key), F.col(seq), F.explode(checks).alias("constraint_name"))
            .where(F.col("constraint_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "constraint_name",
                    F.col(key).cast("string").alias("key_value"), F.col(seq)))


def max_length_violations(df: DataFrame, table: str, key: str, limits: Mapping[str, int],
                          seq: str = "seq") -> DataFrame:
    """One row per row and text column longer than its declared maximum, in characters."""
    checks = F.array(*[F.when(F.char_length(F.col(c)) > n, F.lit(f"max_length:{c}")) for c, n in limits.items()])
    return (df.select(F.col(key), F.col(seq), F.explode(checks).alias("constraint_name"))
            .where(F.col("constraint_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "constraint_name",
                    F.col(key).cast("string").alias("key_value"), F.col(seq)))


def foreign_key_violations(df: DataFrame, table: str, key: str, fk: str, parent: DataFrame, parent_key: str,
                           seq: str = "seq") -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent key (NULLs are the NOT NULL check's)."""
    parent_keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = df.where(F.col(fk).isNotNull()).join(parent_keys, F.col(fk) == F.col("_pk"), "left_anti")
    return _violations(orphans, table, f"foreign_key:{fk}", key, seq)


def unique_violations(current: DataFrame, table: str, key: str, column: str, seq: str = "seq") -> DataFrame:
    """Current rows whose ``column`` text is shared with another key's current row."""
    shared = (current.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
              .agg(F.countDistinct(key).alias("_keys")).where(F.col("_keys") > 1))
    clash = current.join(shared, F.col(column) == F.col("_v"), "left_semi")
    return _violations(clash, table, f"unique:{column}", key, seq)
