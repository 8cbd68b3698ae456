"""The scheduled ERP run: every configured table to bronze, then each into silver.

Bronze comes first for all tables (their extracts run a few at a time); each
table that landed is then merged into its silver table.  A table whose
extract fails is reported as failed, keeps its watermark and is not merged,
and the other tables go on.  The silver input of a table is its bronze
history: the partitions landed before the run date plus the run's own new
partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.bronze import (ENTITY_TABLES, RUN_COLUMN, BronzeExtractJob, Extract, entity_extracts,
                                 read_transaction_source, transaction_extracts)
from strata.plans.silver import SilverMergeJob
from strata.plans.specs import (INVENTORY_BALANCE, ITEM, TRANSACTION, TRANSACTION_MANIFEST, TRANSACTION_SUBTYPES,
                                TableSpec, read_table)
from strata.session import run_folder

NIGHTLY_RUN_DATE = "2025-07-01"
NIGHTLY_WATERMARK = "2025-06-01"

OUTCOME_DDL = "table_name string, bronze_rows bigint, silver_rows bigint, status string, error string"


def subtype_spec(subtype: str) -> TableSpec:
    """Silver spec of one subtype table: the manifest columns with the transaction types."""
    return TableSpec(name=subtype.lower(), types={c: TRANSACTION.types[c] for c in TRANSACTION_MANIFEST})


BOM_SPEC = TableSpec(name="bom", types={"id": "string", "name": "string"}, modified_column=None)

SILVER_SPECS = {**{t.lower(): subtype_spec(t) for t in TRANSACTION_SUBTYPES},
                "item": ITEM, "inventorybalance": INVENTORY_BALANCE, "bom": BOM_SPEC}


def landed_history(spark: SparkSession, source_dir: str, table: str, before: str) -> DataFrame | None:
    """The bronze partitions of ``table`` landed before ``before`` (None for a table without runs)."""
    subtypes = {t.lower(): t for t in TRANSACTION_SUBTYPES}
    if table in subtypes:
        rows = read_table(spark, source_dir, "erp_transaction").where(F.col("type") == subtypes[table])
        return rows.where(F.col(RUN_COLUMN) < before).select(*TRANSACTION_MANIFEST, RUN_COLUMN)
    landing, columns, incremental = ENTITY_TABLES[table]
    if not incremental:
        return None
    return read_table(spark, source_dir, landing).where(F.col(RUN_COLUMN) < before).select(*columns, RUN_COLUMN)


def run_nightly(spark: SparkSession, source_dir: str, root: str, run_date: str = NIGHTLY_RUN_DATE,
                watermark: str | None = NIGHTLY_WATERMARK, extracts: list[Extract] | None = None) -> DataFrame:
    """Run bronze then silver for every table; one outcome row per table."""
    if extracts is None:
        extracts = (transaction_extracts(read_transaction_source(spark, source_dir))
                    + entity_extracts(spark, source_dir))
    initial = {ex.table: watermark for ex in extracts if ex.incremental and watermark}
    bronze_job = BronzeExtractJob(spark, os.path.join(root, "bronze"), initial)
    outcomes = bronze_job.run(extracts, run_date)
    rows = []
    for outcome in outcomes:
        table = outcome["table_name"]
        if outcome["status"] != "succeeded":
            rows.append((table, None, None, "failed", outcome["error"]))
            continue
        try:
            landed = bronze_job.read(table)
            history = landed_history(spark, source_dir, table, run_date)
            bronze = landed if history is None else history.unionByName(landed, allowMissingColumns=True)
            silver = SilverMergeJob(spark, os.path.join(root, "silver"), SILVER_SPECS[table])
            state = silver.run(bronze)
            total = state["total_records"] if state else silver.current().count()
            rows.append((table, outcome["rows"], total, "succeeded", None))
        except Exception as exc:
            rows.append((table, outcome["rows"], None, "failed", f"{type(exc).__name__}: {exc}"[:500]))
    return spark.createDataFrame(rows, OUTCOME_DDL)


def erp_nightly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly run for 2025-07-01 with every incremental table at watermark 2025-06-01."""
    outcome = run_nightly(spark, source_dir, run_folder(spark, "erp_nightly"))
    return outcome.select("table_name", "bronze_rows", "silver_rows", "status")
