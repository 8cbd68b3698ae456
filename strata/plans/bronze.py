"""Landing ERP extracts in the all-text bronze layer, and reports over it.

A source query result (here: a landed table read with a declared all-text
schema) is extracted per table into ``<bronze root>/<table>/execution_date=R``.
Incremental tables are filtered by a modified-date watermark that is
inclusive, so the boundary day is read again; the silver merge's distinct
makes the overlap harmless.  Each table is its own Spark job: one failing
table is reported and leaves its watermark where it was, the others go on.
The watermark advances only after the table's data write has succeeded, by
appending a row to a control table, so an interrupted run is simply rerun.

The history reports (partitions, watermark states, greatest modified dates,
schema drift) are single aggregations over the landed tables, so their cost
grows with one scan of the data, not with the number of runs.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from strata.functions.values import READABLE_DATE_SQL, parse_date
from strata.operators.relational import conform_columns, position_by, union_by_name
from strata.plans.specs import ITEM, INVENTORY_BALANCE, TRANSACTION_MANIFEST, TRANSACTION_SUBTYPES, read_table
from strata.session import run_folder
from strata.sources.lake import (ControlTable, append_partitioned, list_folders, new_snapshot_path, path_exists,
                                 remove_own_folder)

RUN_COLUMN = "execution_date"
MODIFIED_COLUMN = "lastmodifieddate"

BRONZE_WATERMARK_DDL = ("table_name string, last_execution_date date, last_modified_date date, "
                        "total_records bigint, status string, updated_at timestamp")
SNAPSHOT_DDL = "table_name string, snapshot_path string, total_records bigint, updated_at timestamp"

# Run date and watermark the example extracts use.
EXAMPLE_RUN_DATE = "2025-06-30"
EXAMPLE_WATERMARK = "2025-06-01"


def all_text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_source(spark: SparkSession, source_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A landed table read as a source result: declared all-text schema, run column left out.

    ``columns`` restricts the read (and so the scan) to those columns; by
    default every column of the file but the run column is declared.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if columns is None:
        columns = [f.name for f in spark.read.parquet(path).schema.fields if f.name != RUN_COLUMN]
    return spark.read.schema(all_text_schema(columns)).parquet(path)


def modified_since(df: DataFrame, watermark: str | dt.date | None, column: str = MODIFIED_COLUMN) -> DataFrame:
    """Every row without a watermark; else rows whose readable modified date is on or after it."""
    if watermark is None:
        return df
    return df.where(parse_date(F.col(column)) >= F.lit(str(watermark)).cast("date"))


def missing_as_text(df: DataFrame) -> DataFrame:
    """Every column as text with ``null`` in place of NULL and ``nan``, for readers that expect no NULL; other text stays."""
    return df.select(*(F.when(F.col(c).isNull() | (F.col(c).cast("string") == "nan"), F.lit("null")).otherwise(F.col(c).cast("string")).alias(c)
                       for c in df.columns))


@dataclass(frozen=True)
class Extract:
    """One bronze table of a run: its rows, the columns to land and how it is selected."""

    table: str
    rows: DataFrame
    columns: tuple[str, ...]
    incremental: bool = True
    modified_column: str = MODIFIED_COLUMN


class BronzeExtractJob:
    """Appends extracts to ``<root>/<table>/execution_date=R`` and keeps their watermarks.

    Missing values stay NULL unless ``null_text`` asks for the text ``null``.
    """

    def __init__(self, spark: SparkSession, root: str, initial_watermarks: dict[str, str] | None = None,
                 parallelism: int = 4, null_text: bool = False):
        self.spark, self.root = spark, root
        self.initial = dict(initial_watermarks or {})
        self.parallelism = parallelism
        self.null_text = null_text
        self.control = ControlTable(spark, os.path.join(root, "_control", "bronze_watermarks"), BRONZE_WATERMARK_DDL)
        self.columns: dict[str, tuple[str, ...]] = {}

    def table_path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def watermark(self, table: str):
        """The table's saved modified-date watermark, else its initial one, else None (full load)."""
        state = self.control.latest(table)
        if state is not None:
            return state.last_modified_date
        initial = self.initial.get(table)
        return dt.date.fromisoformat(initial) if initial else None

    def _extract_one(self, ex: Extract, run_date: str) -> dict:
        watermark = self.watermark(ex.table) if ex.incremental else None
        had_state = self.control.latest(ex.table) is not None or ex.table in self.initial
        selected = modified_since(ex.rows, watermark, ex.modified_column) if ex.incremental else ex.rows
        out = conform_columns(selected, ex.columns).select(*ex.columns, *[
            c for c in selected.columns if c not in ex.columns])
        if self.null_text:
            out = missing_as_text(out)
        self.columns[ex.table] = tuple(out.columns)
        leaf = os.path.join(self.table_path(ex.table), f"{RUN_COLUMN}={run_date}")
        existed = path_exists(self.spark, leaf)
        seen = Observation(f"bronze_{ex.table}_{os.urandom(4).hex()}")
        stats = [F.count(F.lit(1)).alias("rows")]
        if ex.incremental:
            stats.append(F.max(parse_date(F.col(ex.modified_column))).alias("max_modified"))
        out.observe(seen, *stats).write.mode("append").parquet(leaf)
        metrics = seen.get
        rows = int(metrics["rows"])
        if rows == 0 and not had_state and not existed:
            remove_own_folder(self.spark, leaf)
        newest = metrics.get("max_modified") if ex.incremental else None
        if ex.incremental:
            if watermark is not None and (newest is None or newest < watermark):
                newest = watermark
            self.control.append([{
                "table_name": ex.table, "last_execution_date": dt.date.fromisoformat(run_date),
                "last_modified_date": newest, "total_records": rows, "status": "succeeded",
                "updated_at": dt.datetime.now(dt.timezone.utc)}])
        return {"table_name": ex.table, "rows": rows, "status": "succeeded", "watermark": newest, "error": None}

    def _guarded(self, ex: Extract, run_date: str) -> dict:
        try:
            return self._extract_one(ex, run_date)
        except Exception as exc:
            return {"table_name": ex.table, "rows": 0, "status": "failed", "watermark": None,
                    "error": f"{type(exc).__name__}: {exc}"}

    def run(self, extracts: Sequence[Extract], run_date: str) -> list[dict]:
        """Extract every table (a few concurrently); returns one outcome per table, failures included."""
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallelism, len(extracts)))) as pool:
            return list(pool.map(lambda ex: self._guarded(ex, run_date), extracts))

    def land_history(self, table: str, rows: DataFrame) -> None:
        """Append rows of many runs at once, each to the partition that its run column names; watermarks stay as they are."""
        values = rows.drop(RUN_COLUMN)
        self.columns[table] = tuple(values.columns)
        if self.null_text:
            rows = missing_as_text(rows)
        append_partitioned(rows, self.table_path(table), [RUN_COLUMN])

    def landed_columns(self, table: str) -> list[str]:
        """Columns of this run's extract, then any others in the table's files, whichever process wrote them."""
        landed = []
        if list_folders(self.spark, self.table_path(table)):
            landed = self.spark.read.option("mergeSchema", "true").parquet(self.table_path(table)).columns
        return [c for c in dict.fromkeys([*self.columns.get(table, ()), *landed]) if c != RUN_COLUMN]

    def read(self, table: str) -> DataFrame:
        """All landed partitions of one bronze table, the run column as text."""
        schema = all_text_schema([*self.landed_columns(table), RUN_COLUMN])
        return self.spark.read.schema(schema).option("basePath", self.table_path(table)).parquet(
            self.table_path(table))


# ---------------------------------------------------------------- extracts of the ERP tables

def transaction_extracts(source: DataFrame, types: Sequence[str] = TRANSACTION_SUBTYPES) -> list[Extract]:
    """One extract per transaction subtype: the manifest columns of that type's rows."""
    return [Extract(t.lower(), source.where(F.col("type") == F.lit(t)), TRANSACTION_MANIFEST) for t in types]


def read_transaction_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "erp_transaction", [*TRANSACTION_MANIFEST, "type"])


ENTITY_TABLES = {"item": ("erp_item", ITEM.columns, True),
                 "inventorybalance": ("erp_inventory_balance", INVENTORY_BALANCE.columns, True),
                 "bom": ("erp_bom", ("id", "name"), False)}


def entity_extracts(spark: SparkSession, source_dir: str) -> list[Extract]:
    return [Extract(table, read_source(spark, source_dir, landing), tuple(manifest), incremental)
            for table, (landing, manifest, incremental) in ENTITY_TABLES.items()]


def _layer(job: BronzeExtractJob, tables: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    frames = []
    for table in tables:
        if table not in job.columns:
            continue
        df = job.read(table)
        cols = list(columns) if columns else [c for c in df.columns if c != RUN_COLUMN]
        frames.append(df.select(F.lit(table).alias("table_name"), *cols, RUN_COLUMN))
    return union_by_name(frames)


def all_succeeded(outcomes: Sequence[dict]) -> None:
    """Raise an error that names every table whose extract failed."""
    failed = [f"{o['table_name']} ({o['error']})" for o in outcomes if o["status"] != "succeeded"]
    if failed:
        raise RuntimeError("extracts failed: " + "; ".join(failed))


def ingest_bronze_transactions(spark: SparkSession, source_dir: str, run_date: str = EXAMPLE_RUN_DATE,
                               watermark: str | None = EXAMPLE_WATERMARK) -> DataFrame:
    """Extract the five subtypes for ``run_date`` into a fresh bronze layer and read back what landed."""
    types = [t.lower() for t in TRANSACTION_SUBTYPES]
    job = BronzeExtractJob(spark, run_folder(spark, "bronze"), {t: watermark for t in types} if watermark else {})
    all_succeeded(job.run(transaction_extracts(read_transaction_source(spark, source_dir)), run_date))
    return _layer(job, types, TRANSACTION_MANIFEST)


def as_record(columns: Sequence[str]) -> F.Column:
    """Columns packed into one text map; NULL values become absent keys."""
    packed = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c) for c in columns]))
    return F.map_filter(packed, lambda k, v: v.isNotNull())


def ingest_bronze_entities(spark: SparkSession, source_dir: str, run_date: str = EXAMPLE_RUN_DATE,
                           watermark: str | None = EXAMPLE_WATERMARK) -> DataFrame:
    """Extract item and inventory balance (incremental) and BOM (full) for ``run_date``."""
    initial = {t: watermark for t, (_, _, inc) in ENTITY_TABLES.items() if inc and watermark}
    job = BronzeExtractJob(spark, run_folder(spark, "bronze"), initial)
    all_succeeded(job.run(entity_extracts(spark, source_dir), run_date))
    frames = []
    for table in ENTITY_TABLES:
        df = job.read(table)
        cols = [c for c in df.columns if c != RUN_COLUMN]
        frames.append(df.select(F.lit(table).alias("table_name"), as_record(cols).alias("record"), RUN_COLUMN))
    return union_by_name(frames)


def bronze_with_null_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed transactions, items and stock positions in a bronze layer that spells missing values ``null``, read back as records."""
    job = BronzeExtractJob(spark, run_folder(spark, "bronze_null_text"), null_text=True)
    frames = []
    for name in ("erp_transaction", "erp_item", "erp_inventory_balance"):
        job.land_history(name, read_table(spark, source_dir, name))
        landed = job.read(name)
        frames.append(landed.select(F.lit(name).alias("table_name"), RUN_COLUMN, as_record(landed.drop(RUN_COLUMN).columns).alias("record")))
    return union_by_name(frames)


# ---------------------------------------------------------------- full-reload extract

class FullSnapshotJob:
    """Replaces each table with a complete extract, one snapshot folder per run.

    The new snapshot is written beside the old one and a control row then
    names it; an empty extract writes no state row, so the old table stays
    current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.control = ControlTable(spark, os.path.join(root, "_control", "snapshots"), SNAPSHOT_DDL)

    def replace(self, table: str, rows: DataFrame) -> dict:
        path = new_snapshot_path(self.root, table)
        seen = Observation(f"full_{table}_{os.urandom(4).hex()}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        n = int(seen.get["rows"])
        if n == 0:
            remove_own_folder(self.spark, path)
            return {"table_name": table, "rows": 0, "status": "kept previous"}
        self.control.append([{"table_name": table, "snapshot_path": path, "total_records": n,
                              "updated_at": dt.datetime.now(dt.timezone.utc)}])
        return {"table_name": table, "rows": n, "status": "replaced"}

    def current(self, table: str, columns: Sequence[str]) -> DataFrame | None:
        state = self.control.latest(table)
        if state is None:
            return None
        return self.spark.read.schema(all_text_schema(columns)).parquet(state.snapshot_path)


def ingest_full_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the five subtype tables; the result is the current table of each."""
    job = FullSnapshotJob(spark, run_folder(spark, "full_snapshot"))
    source = read_transaction_source(spark, source_dir)
    frames = []
    for ex in transaction_extracts(source):
        job.replace(ex.table, ex.rows.select(*ex.columns))
        current = job.current(ex.table, ex.columns)
        if current is not None:
            frames.append(current.select(F.lit(ex.table).alias("table_name"), *ex.columns))
    return union_by_name(frames)


# ---------------------------------------------------------------- reports over the landed tables

LANDED_WITH_RUNS = ("erp_transaction", "erp_item", "erp_inventory_balance")


def partition_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, execution_date, row_count) of one table's run partitions."""
    return (df.groupBy(F.col(RUN_COLUMN).cast("string").alias(RUN_COLUMN)).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), RUN_COLUMN, "row_count"))


def bronze_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed table's run partitions with row counts, numbered in date order."""
    counts = union_by_name(partition_counts(read_table(spark, source_dir, t).select(RUN_COLUMN), t)
                           for t in LANDED_WITH_RUNS)
    return position_by(counts, [F.col(RUN_COLUMN)], "position", ["table_name"]).withColumn(
        "position", F.col("position").cast("int"))


def watermark_history(landed: DataFrame, types: Sequence[str] = TRANSACTION_SUBTYPES) -> DataFrame:
    """The watermark row each daily run of the subtype extracts leaves, for every run at once.

    Per (type, run): the batch's row count and greatest readable modified
    date, then a running maximum over the runs.  Runs are the distinct run
    dates, expanded over the subtypes with a constant array, so every type
    has a row for every run.
    """
    per_batch = (landed.where(F.col("type").isin(*types))
                 .groupBy("type", RUN_COLUMN)
                 .agg(F.count(F.lit(1)).alias("batch_rows"), F.max(parse_date(MODIFIED_COLUMN)).alias("batch_max")))
    runs = landed.select(RUN_COLUMN).distinct().select(RUN_COLUMN, F.explode(F.array(*[F.lit(t) for t in types]))
                                                       .alias("type"))
    grid = runs.join(per_batch, ["type", RUN_COLUMN], "left")
    upto = Window.partitionBy("type").orderBy(RUN_COLUMN).rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        F.lower("type").alias("table_name"), F.to_date(RUN_COLUMN).alias("last_execution_date"),
        F.max("batch_max").over(upto).alias("last_modified_date"),
        F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint").alias("total_records"))


def catch_up_runs(spark: SparkSession, root: str, landed: DataFrame,
                  types: Sequence[str] = TRANSACTION_SUBTYPES) -> ControlTable:
    """Write the subtype rows of many daily runs at once, then the watermark rows that these runs leave.

    The rows go to ``root``/transactions by type.  Only once they are written do their
    watermarks join the control table, worked out from the rows as written.  Runs that the
    control table has already are not written again.
    """
    control = ControlTable(spark, os.path.join(root, "_control", "bronze_watermarks"), BRONZE_WATERMARK_DDL)
    done = control.rows().agg(F.max("last_execution_date")).first()[0]
    pending = landed if done is None else landed.where(F.col(RUN_COLUMN) > F.lit(done.isoformat()))
    if pending.isEmpty():
        return control
    load = os.path.join(root, "transactions", f"load={os.urandom(8).hex()}")
    append_partitioned(pending, load, ["type"])
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pending.dtypes)
    history = watermark_history(spark.read.schema(schema).parquet(load), types)
    before = control.rows().groupBy("table_name").agg(F.max("last_modified_date").alias("before"))
    control.append_rows(history.join(before, "table_name", "left").select(
        "table_name", "last_execution_date", F.greatest("last_modified_date", "before").alias("last_modified_date"),
        "total_records", F.lit("succeeded").alias("status"), F.current_timestamp().alias("updated_at")))
    return control


def bronze_watermark_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table after all daily runs of the subtype extracts: one row for each type and run."""
    control = catch_up_runs(spark, run_folder(spark, "bronze_runs"), read_table(spark, source_dir, "erp_transaction"))
    return control.rows().select("table_name", "last_execution_date", "last_modified_date", "total_records")


def _modified_stats(df: DataFrame, table: str, group: F.Column) -> DataFrame:
    d = parse_date(F.col(MODIFIED_COLUMN))
    return df.groupBy(group.alias("group_name")).agg(
        F.max(d).alias("max_modified"), F.count(d).alias("valid_rows"),
        (F.count(F.lit(1)) - F.count(d)).alias("bad_rows")).select(
        F.lit(table).alias("table_name"), "group_name", "max_modified", "valid_rows", "bad_rows")


def max_modified_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest readable modified date per transaction type, and for the item and balance tables."""
    txn = read_table(spark, source_dir, "erp_transaction")
    return union_by_name([
        _modified_stats(txn, "erp_transaction", F.col("type")),
        _modified_stats(read_table(spark, source_dir, "erp_item"), "erp_item", F.lit("erp_item")),
        _modified_stats(read_table(spark, source_dir, "erp_inventory_balance"), "erp_inventory_balance",
                        F.lit("erp_inventory_balance")),
    ])


# Columns the transaction manifest does not list although the source may send them.
UNLISTED_TRANSACTION_COLUMNS = ("custbody_channel",)


def column_drift(landed: DataFrame, expected: Sequence[str], partition: str = RUN_COLUMN) -> DataFrame:
    """Per partition, the expected columns with no value there and the observed ones not expected.

    A column is observed in a partition when one of its rows holds a real
    non-NULL value.  One aggregation counts every column per partition;
    names compare lower-cased.
    """
    columns = [c for c in landed.columns if c != partition]
    counts = landed.groupBy(F.col(partition).cast("string").alias(partition)).agg(
        *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    expected_lower = {e.lower() for e in expected}
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"n{i}").alias("n"),
                                 F.lit(c.lower() in expected_lower).alias("expected"))
                        for i, c in enumerate(columns)]
                      + [F.struct(F.lit(e).alias("column_name"), F.lit(0).cast("bigint").alias("n"),
                                  F.lit(True).alias("expected"))
                         for e in sorted(expected_lower - {c.lower() for c in columns})])
    cells = counts.select(partition, F.explode(entries).alias("e")).select(partition, "e.*")
    drift = (F.when(F.col("expected") & (F.col("n") == 0), F.lit("missing"))
             .when(~F.col("expected") & (F.col("n") > 0), F.lit("extra")))
    return cells.select(partition, "column_name", drift.alias("drift")).where(F.col("drift").isNotNull())


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = read_table(spark, source_dir, "erp_transaction")
    expected = [c for c in landed.columns if c != RUN_COLUMN and c not in UNLISTED_TRANSACTION_COLUMNS]
    return column_drift(landed, expected)


# ---------------------------------------------------------------- catalog registration

def register_layer(spark: SparkSession, root: str, database: str, partition: str = RUN_COLUMN) -> list[str]:
    """Make each top-level folder of ``root`` a partitioned catalog table and sync its partitions.

    The table schema is declared from the files (all text, the partition
    column text as well), so every partition reads with the table's types.
    Partitions whose folders have vanished are dropped from the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = []
    for name in list_folders(spark, root):
        if name.startswith("_"):
            continue
        path = os.path.join(root, name)
        data_columns = [f for f in spark.read.parquet(path).schema.fields if f.name != partition]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}, `{partition}` string) "
                  f"USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE `{database}`.`{name}` SYNC PARTITIONS")
        tables.append(name)
    return tables


def registered_partition_counts(spark: SparkSession, database: str, tables: Sequence[str],
                                partition: str = RUN_COLUMN) -> DataFrame:
    """Rows readable through the catalog per registered table and partition."""
    return union_by_name(partition_counts(spark.table(f"`{database}`.`{t}`").select(partition), t) for t in tables)


def register_bronze_tables(spark: SparkSession, source_dir: str, database: str = "bronze") -> DataFrame:
    """Land the run-partitioned tables as a bronze layer, register it in the catalog, count through it.

    Each table is written once to a fresh layer folder partitioned by its run
    column; registration then creates one catalog table per folder and syncs
    its partitions, so the counts are read back through the catalog.
    """
    root = run_folder(spark, "bronze_layer")
    for table in LANDED_WITH_RUNS:
        landed = read_table(spark, source_dir, table)
        text = landed.select(*[F.col(c).cast("string").alias(c) for c in landed.columns])
        text.write.mode("errorifexists").partitionBy(RUN_COLUMN).parquet(os.path.join(root, table))
    db = f"{database}_{os.path.basename(root).replace('-', '_')}"
    tables = register_layer(spark, root, db)
    return registered_partition_counts(spark, db, tables)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

_MOD = READABLE_DATE_SQL.format(x="lastmodifieddate")

INGEST_BRONZE_TRANSACTIONS_SQL = f"""
SELECT lower(type) AS table_name, id, tranid, trandate, entity, status, memo, createddate, lastmodifieddate,
       source, currency, location, '2025-06-30' AS execution_date
FROM erp_transaction
WHERE type IN ('SalesOrd', 'CustInvc', 'CustPymt', 'PurchOrd', 'Opprtnty') AND {_MOD} >= DATE '2025-06-01'
"""

INGEST_FULL_SNAPSHOT_SQL = """
SELECT lower(type) AS table_name, id, tranid, trandate, entity, status, memo, createddate, lastmodifieddate,
       source, currency, location
FROM erp_transaction
WHERE type IN ('SalesOrd', 'CustInvc', 'CustPymt', 'PurchOrd', 'Opprtnty')
"""

BRONZE_PARTITIONS_SQL = """
WITH c AS (
  SELECT 'erp_transaction' AS table_name, execution_date, count(*) AS row_count FROM erp_transaction GROUP BY 2
  UNION ALL SELECT 'erp_item', execution_date, count(*) FROM erp_item GROUP BY 2
  UNION ALL SELECT 'erp_inventory_balance', execution_date, count(*) FROM erp_inventory_balance GROUP BY 2)
SELECT table_name, execution_date, row_count,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY execution_date) AS INTEGER) AS position
FROM c
"""

BRONZE_WATERMARK_HISTORY_SQL = f"""
WITH runs AS (SELECT DISTINCT execution_date FROM erp_transaction),
types AS (SELECT unnest(['SalesOrd', 'CustInvc', 'CustPymt', 'PurchOrd', 'Opprtnty']) AS type),
b AS (SELECT type, execution_date, count(*) AS n, max({_MOD}) AS m FROM erp_transaction GROUP BY 1, 2)
SELECT lower(t.type) AS table_name, CAST(r.execution_date AS DATE) AS last_execution_date,
       max(b.m) OVER (PARTITION BY t.type ORDER BY r.execution_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_modified_date,
       coalesce(b.n, 0) AS total_records
FROM runs r, types t
LEFT JOIN b ON b.type = t.type AND b.execution_date = r.execution_date
"""

MAX_MODIFIED_DATE_SQL = f"""
SELECT 'erp_transaction' AS table_name, type AS group_name, max({_MOD}) AS max_modified,
       count({_MOD}) AS valid_rows, count(*) - count({_MOD}) AS bad_rows
FROM erp_transaction GROUP BY type
UNION ALL
SELECT 'erp_item', 'erp_item', max({_MOD}), count({_MOD}), count(*) - count({_MOD}) FROM erp_item
UNION ALL
SELECT 'erp_inventory_balance', 'erp_inventory_balance', max({_MOD}), count({_MOD}), count(*) - count({_MOD})
FROM erp_inventory_balance
"""

REGISTER_BRONZE_TABLES_SQL = """
SELECT 'erp_transaction' AS table_name, execution_date, count(*) AS row_count FROM erp_transaction GROUP BY 2
UNION ALL SELECT 'erp_item', execution_date, count(*) FROM erp_item GROUP BY 2
UNION ALL SELECT 'erp_inventory_balance', execution_date, count(*) FROM erp_inventory_balance GROUP BY 2
"""
