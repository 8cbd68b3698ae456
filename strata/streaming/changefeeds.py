"""Structured Streaming pipelines over landed change files.

Feeds arrive as Parquet files in a landing folder.  Each pipeline reads that
folder as a file stream with a declared schema (nothing is inferred, so a new
file cannot change the plan), takes only files matching the landing pattern,
at most ``max_files_per_trigger`` per micro-batch, and keeps its progress in
a checkpoint folder: a restarted query resumes after the last committed
micro-batch and never reads a committed file again.

Two kinds of sink:

* fact feeds append through the Parquet file sink, partitioned; its commit
  log makes each micro-batch's files visible exactly once, so readers of the
  fact folder never see a half-written or repeated batch;
* stateful tables use a ``foreachBatch`` sink that writes the micro-batch's
  effect (a new dimension snapshot, or the rows new to the silver set) and
  only then appends a control row recording the micro-batch id.  A
  micro-batch id at or below the stored one is a replay and is skipped; a
  micro-batch stopped before its control row is simply rerun.

The default trigger processes everything available and stops, which is how a
scheduled catch-up run uses it; pass ``trigger={"processingTime": "1 minute"}``
for an always-on query.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from strata.operators.scd2 import merge_undated, scd2_merge
from strata.plans.silver import new_rows, spec_ddl, type_rows
from strata.plans.specs import TRANSACTION, TableSpec
from strata.plans.warehouse import (CUSTOMER_DIM_DDL, ORDER_FACT_DDL, ORDER_LINE_FACT_DDL, PRODUCT_DIM_DDL,
                                    STAGED_CUSTOMER_DDL, STAGED_PRODUCT_DDL, _names, order_facts,
                                    order_line_facts, stage_customers, stage_products)
from strata.sources.lake import ControlTable, new_snapshot_path, path_exists, read_or_empty, write_snapshot

# Declared schemas of the change feeds as landed.
CUSTOMER_FEED_DDL = ("seq bigint, op string, changed_at timestamp_ntz, landed_at timestamp_ntz, customerId string, "
                     "Name string, Email string, Phone string, Address string, Country string, City string")
PRODUCT_FEED_DDL = ("seq bigint, op string, changed_at timestamp_ntz, landed_at timestamp_ntz, productId string, "
                    "productName string, brandName string, productDescription string, price decimal(10,2), "
                    "productCategory string")
ORDER_FEED_DDL = ("seq bigint, op string, changed_at timestamp_ntz, landed_at timestamp_ntz, orderId string, "
                  "orderCustomerId string, orderDate string, paymentMethod string, orderPlatform string")
ORDER_LINE_FEED_DDL = ("seq bigint, op string, changed_at timestamp_ntz, landed_at timestamp_ntz, "
                       "orderDetailsId string, orderId string, productId string, Quantity int")

LANDING_PATTERN = "*.parquet"
DEFAULT_MAX_FILES = 16
CATCH_UP = {"availableNow": True}

STREAM_CONTROL_DDL = ("table_name string, snapshot_path string, batch_id bigint, first_batch_ts timestamp_ntz, "
                      "last_batch_ts timestamp_ntz, batch_rows bigint, total_records bigint, updated_at timestamp")


def file_stream(spark: SparkSession, landing: str, schema: str, max_files_per_trigger: int = DEFAULT_MAX_FILES,
                pattern: str = LANDING_PATTERN) -> DataFrame:
    """The landing folder as a stream of Parquet files with a declared schema.

    Files are taken oldest first, only those whose name matches ``pattern``,
    and at most ``max_files_per_trigger`` per micro-batch, so a backlog is
    worked off in bounded steps instead of one oversized batch.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", pattern)
            .parquet(landing))


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the catch-up trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _later(a, b):
    present = [x for x in (a, b) if x is not None]
    return max(present) if present else None


# ---------------------------------------------------------------- snapshot sinks

class SnapshotSink:
    """A ``foreachBatch`` sink keeping one table as snapshots with the applied micro-batch id.

    Subclasses say how a micro-batch turns the table into its next version
    (``next_table``, which returns the new table and a function giving the
    control facts once the table is written).  Each call skips a replayed
    micro-batch, writes the next version to a new snapshot folder, and then
    appends the control row.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, ddl: str):
        self.spark, self.root, self.name, self.ddl = spark, root, name, ddl
        self.control = ControlTable(spark, os.path.join(root, "_control", name), STREAM_CONTROL_DDL)
        self._state = None

    def state(self):
        """The newest control row; read once, then kept as this sink commits (it is the only writer)."""
        if self._state is None:
            self._state = self.control.latest(self.name, order_column="batch_id")
        return self._state

    def _commit(self, row: dict) -> None:
        self.control.append([row])
        self._state = Row(**{c: row.get(c) for c in _names(STREAM_CONTROL_DDL)})

    def current(self) -> DataFrame:
        state = self.state()
        return read_or_empty(self.spark, state.snapshot_path if state else None, self.ddl)

    def next_table(self, batch: DataFrame, batch_id: int, state) -> tuple[DataFrame, Callable[[], dict]]:
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        if state is not None and batch_id <= state.batch_id:
            return
        table, facts = self.next_table(batch, batch_id, state)
        snapshot = new_snapshot_path(self.root, self.name)
        written = Observation(f"{self.name}_rows_{batch_id}_{os.urandom(4).hex()}")
        write_snapshot(table.observe(written, F.count(F.lit(1)).alias("rows")), snapshot)
        self._commit({
            "table_name": self.name, "snapshot_path": snapshot, "batch_id": int(batch_id),
            "total_records": int(written.get["rows"]), "updated_at": dt.datetime.now(dt.timezone.utc), **facts(),
        })


class SilverStream:
    """The silver row set kept from a stream of landed files, append-only.

    Each micro-batch is typed and made distinct; only its rows not already
    in silver are written, into a folder tagged with the micro-batch id, and
    the control row then records the id.  Readers take the folders up to the
    recorded id, so a micro-batch stopped before its control row is invisible
    and its rerun rewrites the same folder.  The result equals the union with
    silver made distinct, without rewriting silver on every arrival.  Silver
    is a set, so the order in which files arrive and how they are grouped
    into micro-batches do not change it, and a file read twice adds nothing.

    A micro-batch is compared with the silver rows of its own months only.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = TRANSACTION, name: str | None = None):
        self.spark, self.root, self.spec = spark, root, spec
        self.name = name or spec.name
        self.ddl = spec_ddl(spec)
        self.path = os.path.join(root, self.name)
        self.control = ControlTable(spark, os.path.join(root, "_control", self.name), STREAM_CONTROL_DDL)
        self._state = None

    def landed_schema(self) -> str:
        """All-text declared schema of a landed file: the spec columns, dropped ones and the run column."""
        cols = [*self.spec.columns, *self.spec.drop, self.spec.run_column]
        return ", ".join(f"`{c}` string" for c in cols)

    state = SnapshotSink.state
    _commit = SnapshotSink._commit

    def committed(self, spark: SparkSession, state) -> DataFrame:
        if state is None or not path_exists(spark, self.path):
            return spark.createDataFrame([], f"{self.ddl}, month string")
        rows = spark.read.schema(f"{self.ddl}, batch_id bigint, month string").parquet(self.path)
        return rows.where(F.col("batch_id") <= state.batch_id).drop("batch_id")

    def current(self) -> DataFrame:
        return self.committed(self.spark, self.state()).drop("month")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        if state is not None and batch_id <= state.batch_id:
            return
        spark = batch.sparkSession
        newest = F.max(F.to_date(F.col(self.spec.run_column))).cast("timestamp_ntz")
        m = batch.agg(F.count(F.lit(1)).alias("n"), newest.alias("last")).first().asDict()
        fresh = new_rows(self.committed(spark, state), type_rows(batch, self.spec), self.spec)
        written = Observation(f"{self.name}_new_{batch_id}_{os.urandom(4).hex()}")
        (fresh.observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").partitionBy("month").parquet(os.path.join(self.path, f"batch_id={batch_id}")))
        previous = state.total_records if state is not None else 0
        self._commit({
            "table_name": self.name, "snapshot_path": self.path, "batch_id": int(batch_id),
            "first_batch_ts": None, "last_batch_ts": _later(m.get("last"), state.last_batch_ts if state else None),
            "batch_rows": int(m.get("n") or 0), "total_records": previous + int(written.get["rows"]),
            "updated_at": dt.datetime.now(dt.timezone.utc),
        })


class DimensionStream(SnapshotSink):
    """A type-2 dimension kept current from a change-feed stream.

    Each micro-batch is staged (one folder per micro-batch id, rewritten on a
    rerun) and merged into the dimension with ``operators.scd2``, which
    applies any number of daily batches in one pass.  The usual case is a
    micro-batch whose days all follow the ones applied: it meets the current
    snapshot alone.  A micro-batch holding a day not later than the newest
    applied one (a day's files split over micro-batches, or landed late)
    rewinds: the dimension is rebuilt from the newest snapshot that no later
    staged row precedes, with the staged rows of every micro-batch after it.
    Either way the result equals applying the days in order.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, stage, dim_ddl: str, staged_ddl: str):
        super().__init__(spark, root, name, dim_ddl)
        self.key, self.stage, self.staged_ddl = key, stage, staged_ddl
        self.columns = _names(dim_ddl)
        self.staged_root = os.path.join(root, "_staged", name)

    def _rewind_base(self, first):
        """The newest state whose last day precedes every staged row of the micro-batches after it."""
        rows = self.control.rows().where(F.col("table_name") == self.name)
        after = Window.orderBy(F.col("batch_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
        bound = F.least(F.min("first_batch_ts").over(after), F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz"))
        ok = F.col("last_batch_ts").isNull() | (F.col("last_batch_ts") < F.col("_bound"))
        best = rows.withColumn("_bound", bound).where(ok).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return best[0] if best else None

    def next_table(self, batch, batch_id, state):
        spark = batch.sparkSession
        start = F.col("record_start_ts")
        staged_path = os.path.join(self.staged_root, f"batch_id={batch_id}")
        seen = Observation(f"{self.name}_staged_{batch_id}_{os.urandom(4).hex()}")
        (self.stage(batch).observe(seen, F.count(F.lit(1)).alias("n"), F.min(start).alias("first"),
                                   F.max(start).alias("last"), F.count_if(start.isNull()).alias("undated"))
         .write.mode("overwrite").parquet(staged_path))
        m = seen.get
        first, last, n = m.get("first"), m.get("last"), int(m.get("n") or 0)
        applied = state.last_batch_ts if state else None
        base, pending = state, spark.read.schema(self.staged_ddl).parquet(staged_path)
        rewinds = first is not None and applied is not None and first <= applied
        if rewinds:
            base = self._rewind_base(first)
            history = spark.read.schema(f"{self.staged_ddl}, batch_id bigint").parquet(self.staged_root)
            lower = base.batch_id if base is not None else -1
            pending = history.where((F.col("batch_id") > lower) & (F.col("batch_id") <= batch_id)).drop("batch_id")
        current = read_or_empty(spark, base.snapshot_path if base else None, self.ddl)
        if rewinds or m.get("undated"):
            current = merge_undated(current, pending.where(start.isNull()), self.key, self.columns)
            pending = pending.where(start.isNotNull())
        merged = scd2_merge(current, pending, self.key, self.columns)
        return merged, lambda: {"first_batch_ts": first, "last_batch_ts": _later(last, applied), "batch_rows": n}


def customer_dimension_sink(spark: SparkSession, root: str) -> DimensionStream:
    return DimensionStream(spark, root, "dim_customer", "customer_id", stage_customers, CUSTOMER_DIM_DDL,
                           STAGED_CUSTOMER_DDL)


def product_dimension_sink(spark: SparkSession, root: str) -> DimensionStream:
    return DimensionStream(spark, root, "dim_product", "product_id", stage_products, PRODUCT_DIM_DDL,
                           STAGED_PRODUCT_DDL)


def checkpoint_of(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)


def start_snapshot_stream(feed: DataFrame, sink, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Run ``sink`` on each micro-batch of ``feed``, checkpointed under the sink's root."""
    return (feed.writeStream.queryName(f"{sink.name}_{os.urandom(3).hex()}").foreachBatch(sink)
            .option("checkpointLocation", checkpoint_of(sink.root, sink.name)).trigger(**trigger).start())


def stream_customer_dimension(spark: SparkSession, landing: str, root: str,
                              max_files_per_trigger: int = DEFAULT_MAX_FILES,
                              trigger: dict = CATCH_UP) -> tuple[StreamingQuery, DimensionStream]:
    """Start keeping the customer dimension under ``root`` from the feed files in ``landing``."""
    sink = customer_dimension_sink(spark, root)
    feed = file_stream(spark, landing, CUSTOMER_FEED_DDL, max_files_per_trigger)
    return start_snapshot_stream(feed, sink, trigger), sink


def stream_product_dimension(spark: SparkSession, landing: str, root: str,
                             max_files_per_trigger: int = DEFAULT_MAX_FILES,
                             trigger: dict = CATCH_UP) -> tuple[StreamingQuery, DimensionStream]:
    """Start keeping the product dimension under ``root`` from the feed files in ``landing``."""
    sink = product_dimension_sink(spark, root)
    feed = file_stream(spark, landing, PRODUCT_FEED_DDL, max_files_per_trigger)
    return start_snapshot_stream(feed, sink, trigger), sink


def stream_silver(spark: SparkSession, landing: str, root: str, spec: TableSpec = TRANSACTION,
                  max_files_per_trigger: int = DEFAULT_MAX_FILES, pattern: str = LANDING_PATTERN,
                  trigger: dict = CATCH_UP) -> tuple[StreamingQuery, SilverStream]:
    """Start merging each landed bronze file of ``spec``'s table into silver under ``root``."""
    sink = SilverStream(spark, root, spec)
    feed = file_stream(spark, landing, sink.landed_schema(), max_files_per_trigger, pattern)
    return start_snapshot_stream(feed, sink, trigger), sink


# ---------------------------------------------------------------- fact appends

def append_stream(facts: DataFrame, path: str, checkpoint: str, partition: str,
                  trigger: dict = CATCH_UP) -> StreamingQuery:
    """Append a fact stream to a partitioned Parquet folder through the exactly-once file sink."""
    return (facts.writeStream.format("parquet").outputMode("append").partitionBy(partition)
            .option("path", path).option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_facts(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The committed rows of a fact folder written by the file sink (its commit log decides)."""
    return read_or_empty(spark, path, ddl)


FACT_ORDERS, FACT_ORDER_LINES = "fact_orders", "fact_order_details"


def stream_order_facts(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = DEFAULT_MAX_FILES,
                       trigger: dict = CATCH_UP) -> StreamingQuery:
    """Start appending order fact rows, partitioned by order year, to ``root``/fact_orders."""
    feed = file_stream(spark, landing, ORDER_FEED_DDL, max_files_per_trigger)
    return append_stream(order_facts(feed), os.path.join(root, FACT_ORDERS), checkpoint_of(root, FACT_ORDERS),
                         "order_year_pk", trigger)


def stream_order_line_facts(spark: SparkSession, landing: str, root: str,
                            max_files_per_trigger: int = DEFAULT_MAX_FILES, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Start appending order-line fact rows, partitioned by ingestion date, to ``root``/fact_order_details."""
    feed = file_stream(spark, landing, ORDER_LINE_FEED_DDL, max_files_per_trigger)
    return append_stream(order_line_facts(feed), os.path.join(root, FACT_ORDER_LINES),
                         checkpoint_of(root, FACT_ORDER_LINES), "ingestion_date_pk", trigger)


def order_fact_table(spark: SparkSession, root: str) -> DataFrame:
    return read_facts(spark, os.path.join(root, FACT_ORDERS), ORDER_FACT_DDL)


def order_line_fact_table(spark: SparkSession, root: str) -> DataFrame:
    return read_facts(spark, os.path.join(root, FACT_ORDER_LINES), ORDER_LINE_FACT_DDL)
