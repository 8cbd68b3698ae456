"""Bronze-to-silver: typing, de-duplication and incremental merges of the ERP tables.

A landed ERP table holds every value as text and one row per extracted
version.  Silver is the set of distinct typed row versions: each column is
typed by the table's spec (see ``plans.specs``) with the lenient casts of
``functions.values``, and rows that type alike collapse into one.

The merge is incremental over ``execution_date`` partitions.  Each run reads
the partitions on or after the newest one it processed last time (the
boundary partition is read again, which is harmless), compares them with the
silver rows of the same months, and appends those that are new.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.values import cast_as, is_null_like, parse_date
from strata.operators.relational import conform_columns, latest_per_key, position_by, union_common
from strata.plans.specs import INVENTORY_BALANCE, ITEM, TRANSACTION, TableSpec, read_table
from strata.session import run_folder
from strata.sources.lake import ControlTable, append_partitioned

SILVER_SPECS = {"erp_transaction": TRANSACTION, "erp_item": ITEM, "erp_inventory_balance": INVENTORY_BALANCE}

WATERMARK_DDL = ("table_name string, snapshot_path string, last_bronze_execution_date date, "
                 "partitions_read int, batch_rows bigint, total_records bigint, updated_at timestamp, "
                 "unlisted_columns string")


def spec_ddl(spec: TableSpec) -> str:
    return ", ".join(f"{c} {t}" for c, t in spec.types.items())


def type_rows(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each spec column typed; a spec column the batch lacks is NULL; ``keep`` columns pass as they are."""
    present = set(df.columns)
    typed = [cast_as(F.col(c), t).alias(c) if c in present else F.lit(None).cast(t).alias(c)
             for c, t in spec.types.items()]
    return df.select(*typed, *[F.col(k) for k in keep])


def unlisted_columns(batch: DataFrame, spec: TableSpec) -> list[str]:
    """Columns of a landed batch that the spec neither types nor drops."""
    return [c for c in batch.columns if c not in spec.types and c not in spec.drop and c != spec.run_column]


def clean_batch(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed, distinct rows of a landed batch (NULLs compare equal in the distinct); unlisted columns stay text."""
    return type_rows(batch, spec, keep=tuple(unlisted_columns(batch, spec))).distinct()


def clean_bronze_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed transaction row typed and de-duplicated into silver rows."""
    return clean_batch(read_table(spark, source_dir, "erp_transaction"), TRANSACTION)


# ---------------------------------------------------------------- current versions

def current_transactions_of(landed: DataFrame) -> DataFrame:
    """The latest typed version per transaction id.

    Order: latest ``lastmodifieddate``, then latest ``execution_date``, then
    greatest memo, status and foreigntotal (NULL lowest); exact repeats once.
    One partial aggregation per id, so a hot id is reduced before the shuffle.
    """
    typed = type_rows(landed, TRANSACTION, keep=("execution_date",)).where(F.col("id").isNotNull())
    order = [F.col("lastmodifieddate"), F.col("execution_date"), F.col("memo"), F.col("status"),
             F.col("foreigntotal")]
    return latest_per_key(typed, ["id"], order, TRANSACTION.columns)


def current_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_transactions_of(read_table(spark, source_dir, "erp_transaction"))


# ---------------------------------------------------------------- incremental merge

def month_column(spec: TableSpec) -> Column:
    """The month of a row's modified date as text, ``none`` without one: the partition of silver that holds it.

    Equal rows have equal dates, so a row can only be in its own month already.
    """
    if spec.modified_column is None:
        return F.lit("none")
    return F.coalesce(F.date_format(spec.modified_column, "yyyy-MM"), F.lit("none"))


def new_rows(existing: DataFrame, arriving: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct rows of ``arriving`` that ``existing`` lacks (NULLs equal), with their month.

    ``existing`` is partitioned by ``month``; only the months that arrive are read.
    """
    months = [r[0] for r in arriving.select(month_column(spec)).distinct().collect()]
    known = existing.where(F.col("month").isin(months)).drop("month")
    return arriving.select(*known.columns).subtract(known).withColumn("month", month_column(spec))


class SilverMergeJob:
    """Keeps one silver table under ``root``: rows are appended, never rewritten.

    Each run writes the rows that are new to a folder of its own and then names it in the
    control table.  A run that stops in between leaves the table as it was.  Columns that the
    spec does not list stay text; one that appears later is NULL in earlier rows.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, name: str | None = None):
        self.spark, self.root, self.spec = spark, root, spec
        self.name = name or spec.name
        self.path = os.path.join(root, self.name)
        self.control = ControlTable(spark, os.path.join(root, "_control", self.name), WATERMARK_DDL)

    def state(self):
        return self.control.latest(self.name)

    def _unlisted(self, state) -> list[str]:
        return [c for c in (state.unlisted_columns or "").split("\n") if c] if state else []

    def _rows(self, unlisted: list[str]) -> DataFrame:
        schema = ", ".join([spec_ddl(self.spec), *(f"`{c}` string" for c in unlisted), "month string"])
        loads = [r.snapshot_path for r in self.control.rows().where("snapshot_path is not null").collect()]
        if not loads:
            return self.spark.createDataFrame([], schema)
        names = self.spark.createDataFrame([], schema).columns
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*loads).select(*names)

    def current(self) -> DataFrame:
        return self._rows(self._unlisted(self.state())).drop("month")

    def pending(self, bronze: DataFrame, until: str | None = None) -> DataFrame:
        """Rows of the partitions on or after the last processed one (all on the first run)."""
        state = self.state()
        run = F.col(self.spec.run_column)
        if state is not None:
            bronze = bronze.where(run >= F.lit(state.last_bronze_execution_date.isoformat()))
        if until is not None:
            bronze = bronze.where(run <= F.lit(until))
        return bronze

    def run(self, bronze: DataFrame, until: str | None = None) -> dict | None:
        """Merge the pending partitions; returns the new state, or None when nothing was pending."""
        state = self.state()
        batch = self.pending(bronze, until)
        parts = [r[0] for r in batch.select(self.spec.run_column).distinct().collect()]
        if not parts:
            return None
        known = self._unlisted(state)
        unlisted = [*known, *(c for c in unlisted_columns(batch, self.spec) if c not in known)]
        arriving = type_rows(conform_columns(batch, unlisted), self.spec, keep=tuple(unlisted))
        load = os.path.join(self.path, f"load={os.urandom(8).hex()}")
        counted = Observation(f"{self.name}_{os.urandom(4).hex()}")
        fresh = new_rows(self._rows(unlisted), arriving, self.spec).observe(counted, F.count(F.lit(1)).alias("rows"))
        append_partitioned(fresh, load, ["month"])
        added = int(counted.get["rows"])
        row = {
            "table_name": self.name, "snapshot_path": load if added else None,
            "last_bronze_execution_date": dt.date.fromisoformat(max(parts)), "partitions_read": len(parts),
            "batch_rows": None, "total_records": added + (state.total_records if state else 0),
            "updated_at": dt.datetime.now(dt.timezone.utc), "unlisted_columns": "\n".join(unlisted),
        }
        self.control.append([row])
        return row

    def catch_up(self, bronze: DataFrame) -> None:
        """Merge all days not merged yet at once, leaving the state rows that a run on each day would have left.

        Each new row is stored with the first day that has it; the state rows follow from
        the counts of these days once the rows are written.
        """
        state, run = self.state(), self.spec.run_column
        batch = self.pending(bronze)
        days = batch.select(run).distinct()
        if state is not None:
            days = days.where(F.col(run) > F.lit(state.last_bronze_execution_date.isoformat()))
        first = days.agg(F.min(run)).first()[0]
        if first is None:
            return
        known = self._unlisted(state)
        unlisted = [*known, *(c for c in unlisted_columns(batch, self.spec) if c not in known)]
        stored = self._rows(unlisted).drop("month")
        arriving = type_rows(conform_columns(batch, [*unlisted, run]), self.spec, keep=(*unlisted, run))
        fresh = (stored.withColumn(run, F.lit("")).unionByName(arriving).groupBy(*stored.columns)
                 .agg(F.min(run).alias(run)).where(F.col(run) != "").withColumn("month", month_column(self.spec)))
        load = os.path.join(self.path, f"load={os.urandom(8).hex()}")
        append_partitioned(fresh, load, ["month"])
        added = (self.spark.read.schema(f"`{run}` string").parquet(load)
                 .groupBy(F.greatest(run, F.lit(first)).alias(run)).agg(F.count(F.lit(1)).alias("added")))
        in_order = Window.orderBy(run)
        last = F.lead(run).over(in_order).isNull()
        self.control.append_rows(days.join(added, run, "left").select(
            F.lit(self.name).alias("table_name"), F.when(last, F.lit(load)).alias("snapshot_path"),
            F.to_date(run).alias("last_bronze_execution_date"),
            F.when((F.col(run) == first) & F.lit(state is None), 1).otherwise(2).alias("partitions_read"),
            F.lit(None).cast("bigint").alias("batch_rows"),
            (F.lit(state.total_records if state else 0) + F.coalesce(F.sum("added").over(in_order), F.lit(0)))
            .cast("bigint").alias("total_records"),
            # State rows are told apart by time: the last day has the latest.
            F.timestamp_add("MICROSECOND", -F.row_number().over(Window.orderBy(F.col(run).desc())), F.current_timestamp())
            .alias("updated_at"),
            F.lit("\n".join(unlisted)).alias("unlisted_columns")))


def _merge_all(spark: SparkSession, source_dir: str, landing: str) -> DataFrame:
    spec = SILVER_SPECS[landing]
    job = SilverMergeJob(spark, run_folder(spark, f"silver_{spec.name}"), spec)
    job.run(read_table(spark, source_dir, landing))
    return job.current()


def merge_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions after merging every landed partition into an empty table."""
    return _merge_all(spark, source_dir, "erp_transaction")


def merge_silver_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merge_all(spark, source_dir, "erp_item")


def merge_silver_inventory_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merge_all(spark, source_dir, "erp_inventory_balance")


CHANNEL_START = "2025-03-06"


def merge_common_columns(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Union over the columns both sides share (sorted by name), then distinct rows."""
    return union_common(existing, batch, existing.isEmpty(), batch.isEmpty()).distinct()


def merge_silver_common_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """A silver table built before a field existed, merged with a batch that has it: the field is lost.

    Shows why the production merge aligns by name instead: the common-column
    merge silently drops ``custbody_channel``, added to the source later.
    """
    landed = read_table(spark, source_dir, "erp_transaction")
    before = landed.where(F.col("execution_date") < CHANNEL_START)
    existing = clean_batch(before, TRANSACTION).drop("custbody_channel")
    batch = type_rows(landed.where(F.col("execution_date") >= CHANNEL_START), TRANSACTION)
    return merge_common_columns(existing, batch)


def silver_watermark_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table after a silver run on each day of the landed transactions."""
    job = SilverMergeJob(spark, run_folder(spark, "silver_runs"), TRANSACTION)
    job.catch_up(read_table(spark, source_dir, "erp_transaction"))
    return job.control.rows().select("table_name", "last_bronze_execution_date", "partitions_read", "total_records")


def dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after typing and de-duplicating each landed ERP table."""
    parts = []
    for landing, spec in SILVER_SPECS.items():
        groups = type_rows(read_table(spark, source_dir, landing), spec).groupBy(*spec.columns).count()
        parts.append(groups.agg(F.sum("count").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
                     .select(F.lit(landing).alias("table_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))


DATE_COLUMNS = {
    "erp_transaction": ("trandate", "createddate", "lastmodifieddate"),
    "erp_item": ("createddate", "lastmodifieddate"),
    "erp_inventory_balance": ("createddate", "lastmodifieddate"),
}


def date_range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable-date count, unreadable non-missing count and span of each date column."""
    parts = []
    for table, columns in DATE_COLUMNS.items():
        df = read_table(spark, source_dir, table)
        aggs = []
        for c in columns:
            d = parse_date(F.col(c))
            aggs += [F.count(d).alias(f"{c}__v"), F.count_if(d.isNull() & ~is_null_like(F.col(c))).alias(f"{c}__i"),
                     F.min(d).alias(f"{c}__lo"), F.max(d).alias(f"{c}__hi")]
        one = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__v").alias("valid_dates"),
                     F.col(f"{c}__i").alias("invalid_values"), F.col(f"{c}__lo").alias("min_date"),
                     F.col(f"{c}__hi").alias("max_date")) for c in columns]))
        parts.append(one.select(F.lit(table).alias("table_name"), stack.alias("s")).select("table_name", "s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
