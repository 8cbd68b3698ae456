"""Retail change feeds to a star schema.

Change rows (``seq``, ``op``, ``changed_at``, ``landed_at`` plus the source
columns) arrive in daily batches: every row that landed on calendar day d
belongs to the batch that runs at d + 1 day, 00:00.  From them this module

* stages customer and product rows (renames, change hash, audit columns);
* keeps the type-2 customer and product dimensions (see ``operators.scd2``);
* appends order and order-line facts, one row per change of any operation;
* refreshes the order-line sales mart and derives revenue reports;
* runs the integrity checks over the dimensions, facts and feeds.

Every batch is a pure function of ``landed_at``, so a whole backlog of
batches is prepared and applied in one plan instead of one job per day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import name_piece, row_hash
from strata.operators import quality
from strata.operators.relational import join_spread, latest_per_key, money_sum, top_k
from strata.operators.scd2 import latest_versions, merge_undated, open_end, scd2_merge, versions_as_of
from strata.plans.specs import read_table
from strata.session import run_folder
from strata.sources.lake import (ControlTable, append_partitioned, new_snapshot_path, read_or_empty,
                                 remove_own_folder, write_snapshot)
from strata.sources.undated import UndatedChanges

CUSTOMER_DIM_DDL = (
    "cdc_operation string, customer_id string, cust_email string, cust_phone string, cust_address string, "
    "cust_country string, cust_city string, hash_value string, record_start_ts timestamp_ntz, "
    "record_end_ts timestamp_ntz, active_flag int, cust_first_name string, cust_last_name string"
)
PRODUCT_DIM_DDL = (
    "cdc_operation string, product_id string, product_name string, brand_name string, "
    "product_description string, product_price double, product_category string, hash_value string, "
    "record_start_ts timestamp_ntz, record_end_ts timestamp_ntz, active_flag int"
)
STAGED_CUSTOMER_DDL = "seq bigint, " + CUSTOMER_DIM_DDL + ", ingestion_date date"
STAGED_PRODUCT_DDL = "seq bigint, " + PRODUCT_DIM_DDL + ", ingestion_date date"
ORDER_FACT_DDL = (
    "order_id string, order_customer_id string, order_date date, order_status string, payment_method string, "
    "order_platform string, order_year int, order_month int, order_year_pk int, ingestion_date date"
)
ORDER_LINE_FACT_DDL = (
    "order_details_id string, order_id string, product_id string, product_quantity bigint, "
    "ingestion_date date, ingestion_date_pk date"
)
MART_DDL = (
    "order_id string, order_date date, payment_method string, order_platform string, order_month int, "
    "order_year int, order_details_id string, product_quantity bigint, product_name string, brand_name string, "
    "product_category string, total_revenue double, customer_id string, cust_city string, cust_country string"
)

CONTROL_DDL = ("table_name string, snapshot_path string, last_batch_ts timestamp_ntz, batch_rows bigint, "
               "total_records bigint, updated_at timestamp")


def _names(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


CUSTOMER_DIM_COLUMNS = _names(CUSTOMER_DIM_DDL)
PRODUCT_DIM_COLUMNS = _names(PRODUCT_DIM_DDL)
ORDER_FACT_COLUMNS = _names(ORDER_FACT_DDL)
ORDER_LINE_FACT_COLUMNS = _names(ORDER_LINE_FACT_DDL)
MART_COLUMNS = _names(MART_DDL)

AS_OF = "TIMESTAMP_NTZ'2025-06-30 12:00:00'"


# ---------------------------------------------------------------- staging

def batch_time(landed_at: str = "landed_at"):
    """Run time of a change's batch: the day after it landed, at midnight."""
    return F.date_add(F.to_date(F.col(landed_at)), 1).cast("timestamp_ntz")


def stage_customers(feed: DataFrame) -> DataFrame:
    """Customer change rows as staged dimension rows, one per feed row (repeats kept).

    The change hash covers phone, address, country, city and name, in that
    order, joined without a separator with NULLs skipped.  The name is split
    at single spaces into first and last name and not kept itself.
    """
    t = batch_time()
    return feed.select(
        F.col("seq"), F.col("op").alias("cdc_operation"), F.col("customerId").alias("customer_id"),
        F.col("Email").alias("cust_email"), F.col("Phone").alias("cust_phone"),
        F.col("Address").alias("cust_address"), F.col("Country").alias("cust_country"),
        F.col("City").alias("cust_city"),
        row_hash("Phone", "Address", "Country", "City", "Name").alias("hash_value"),
        t.alias("record_start_ts"), open_end().alias("record_end_ts"), F.lit(1).alias("active_flag"),
        name_piece("Name", 0).alias("cust_first_name"), name_piece("Name", 1).alias("cust_last_name"),
        F.to_date(t).alias("ingestion_date"),
    )


def stage_products(feed: DataFrame) -> DataFrame:
    """Product change rows as staged dimension rows, one per feed row (repeats kept).

    The price enters the hash as its two-decimal source text (``12.50``) and
    is rounded half-up to two places as a double afterwards.
    """
    t = batch_time()
    return feed.select(
        F.col("seq"), F.col("op").alias("cdc_operation"), F.col("productId").alias("product_id"),
        F.col("productName").alias("product_name"), F.col("brandName").alias("brand_name"),
        F.col("productDescription").alias("product_description"),
        F.round(F.col("price"), 2).cast("double").alias("product_price"),
        F.col("productCategory").alias("product_category"),
        row_hash("productName", "brandName", "productDescription", F.col("price").cast("decimal(10,2)"),
                 "productCategory").alias("hash_value"),
        t.alias("record_start_ts"), open_end().alias("record_end_ts"), F.lit(1).alias("active_flag"),
        F.to_date(t).alias("ingestion_date"),
    )


def order_facts(feed: DataFrame) -> DataFrame:
    """Order fact rows: one per change of any operation (the operation is dropped)."""
    d = F.when(F.col("orderDate").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("orderDate", "yyyy-MM-dd"))
    t = batch_time()
    return feed.select(
        F.col("orderId").alias("order_id"), F.col("orderCustomerId").alias("order_customer_id"),
        d.alias("order_date"), F.lit(None).cast("string").alias("order_status"),
        F.col("paymentMethod").alias("payment_method"), F.col("orderPlatform").alias("order_platform"),
        F.year(d).alias("order_year"), F.month(d).alias("order_month"), F.year(d).alias("order_year_pk"),
        F.to_date(t).alias("ingestion_date"),
    )


def order_line_facts(feed: DataFrame) -> DataFrame:
    """Order-line fact rows: one per change of any operation, quantity widened to 64 bits."""
    day = F.to_date(batch_time())
    return feed.select(
        F.col("orderDetailsId").alias("order_details_id"), F.col("orderId").alias("order_id"),
        F.col("productId").alias("product_id"), F.col("Quantity").cast("bigint").alias("product_quantity"),
        day.alias("ingestion_date"), day.alias("ingestion_date_pk"),
    )


def customer_dimension(feed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """The customer dimension after every batch of ``feed`` (applied to ``dim`` or an empty one)."""
    staged = stage_customers(feed)
    dim = dim if dim is not None else staged.sparkSession.createDataFrame([], CUSTOMER_DIM_DDL)
    return scd2_merge(dim, staged, "customer_id", CUSTOMER_DIM_COLUMNS)


def product_dimension(feed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """The product dimension after every batch of ``feed`` (applied to ``dim`` or an empty one)."""
    staged = stage_products(feed)
    dim = dim if dim is not None else staged.sparkSession.createDataFrame([], PRODUCT_DIM_DDL)
    return scd2_merge(dim, staged, "product_id", PRODUCT_DIM_COLUMNS)


def build_sales_mart(orders: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame,
                     versions: str = "latest", keep_product_key: bool = False) -> DataFrame:
    """Order-line grain mart: order, line, product and customer attributes with line revenue.

    ``versions="latest"`` joins each key's latest version, active or not, so
    sales of deleted customers stay; ``"all"`` joins every version, which
    multiplies a line by its dimension history; what a frequent product or
    customer with a long history gives is dealt over many tasks.  The other
    joins are plain equi-joins: adaptive execution turns them into broadcast
    joins when a dimension turns out small at run time and splits skewed keys
    otherwise.
    """
    if versions == "latest":
        products = latest_versions(products, "product_id")
        customers = latest_versions(customers, "customer_id")
    elif versions != "all":
        raise ValueError("versions must be 'latest' or 'all'")
    o = orders.select("order_id", "order_date", "payment_method", "order_platform", "order_month", "order_year",
                      "order_customer_id")
    ln = lines.select(F.col("order_id").alias("_line_order"), "order_details_id", "product_quantity",
                      F.col("product_id").alias("_line_product"))
    p = products.select(F.col("product_id").alias("_pid"), "product_name", "brand_name", "product_category",
                        "product_price")
    c = customers.select("customer_id", "cust_city", "cust_country")
    joined = o.join(ln, o["order_id"] == ln["_line_order"])
    if versions == "all":
        joined = join_spread(joined, p, "_line_product", "_pid", ln.select("_line_product"))
        joined = join_spread(joined, c, "order_customer_id", "customer_id", o.select("order_customer_id"))
    else:
        joined = (joined.join(p, ln["_line_product"] == p["_pid"])
                  .join(c, o["order_customer_id"] == c["customer_id"]))
    return joined.select(
        "order_id", "order_date", "payment_method", "order_platform", "order_month", "order_year",
        "order_details_id", "product_quantity", "product_name", "brand_name", "product_category",
        (F.col("product_price") * F.col("product_quantity")).alias("total_revenue"),
        "customer_id", "cust_city", "cust_country",
        *([F.col("_line_product").alias("product_id")] if keep_product_key else []),
    )


def _feeds(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "cdc_customer"), read_table(spark, source_dir, "cdc_product"),
            read_table(spark, source_dir, "cdc_order"), read_table(spark, source_dir, "cdc_order_line"))


def mart_rows(spark: SparkSession, source_dir: str, versions: str = "latest",
              keep_product_key: bool = False) -> DataFrame:
    customers, products, orders, lines = _feeds(spark, source_dir)
    return build_sales_mart(order_facts(orders), order_line_facts(lines), product_dimension(products),
                            customer_dimension(customers), versions, keep_product_key)


# ---------------------------------------------------------------- jobs

# Run time for a feed that nothing will be added to: every batch is due.
FEED_COMPLETE = dt.datetime(9999, 12, 31)


def pending_batches(rows: DataFrame, time_column: str, state, now: dt.datetime | None) -> DataFrame:
    """Rows of the batches after the last applied one whose run time ``now`` (default: the clock, UTC) has reached.

    A batch is due once its landing day is over, so rows that land later that day
    are never missed.  Rows without a landing time are in no batch, see ``UndatedChanges``.
    """
    time = F.col(time_column)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    due = rows.where(time <= F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    if state is None or state.last_batch_ts is None:
        return due
    return due.where(time > F.lit(state.last_batch_ts.isoformat(sep=" ")).cast("timestamp_ntz"))


class DimensionJob:
    """Keeps one type-2 dimension as snapshots under ``root``, with applied batches in a control table.

    A run stages the pending batches (those later than the last applied one)
    into a staging folder, merges them into the current snapshot, writes the
    result to a new snapshot folder, appends the state row naming it, and
    empties the staging folder.  A batch already applied is skipped on rerun;
    a run stopped before its state row leaves the previous snapshot current.
    Changes without a landing time are merged by the first run that sees them.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, stage, dim_ddl: str, staged_ddl: str):
        self.spark, self.root, self.name, self.key = spark, root, name, key
        self.stage, self.dim_ddl, self.staged_ddl = stage, dim_ddl, staged_ddl
        self.columns = _names(dim_ddl)
        self.control = ControlTable(spark, os.path.join(root, "_control", name), CONTROL_DDL)
        self.undated = UndatedChanges(spark, os.path.join(root, "_undated", name), self.control)

    def state(self):
        return self.control.latest(self.name)

    def current(self) -> DataFrame:
        state = self.state()
        return read_or_empty(self.spark, state.snapshot_path if state else None, self.dim_ddl)

    def run(self, feed: DataFrame, now: dt.datetime | None = None) -> bool:
        """Apply the pending batches due at ``now`` (default: the clock); False when there were none."""
        state = self.state()
        start = F.col("record_start_ts")
        snapshot = new_snapshot_path(self.root, self.name)
        undated = self.undated.take(feed, snapshot)
        staged = pending_batches(self.stage(feed), "record_start_ts", state, now)
        if undated is not None:
            staged = staged.unionByName(self.stage(undated))
        staging = os.path.join(self.root, "_staging", f"{self.name}-{os.urandom(6).hex()}")
        seen = Observation(f"{self.name}_staged_{os.urandom(4).hex()}")
        staged.observe(seen, F.count(F.lit(1)).alias("n"), F.max(start).alias("last")).write.parquet(staging)
        metrics = seen.get
        if not metrics.get("n"):
            remove_own_folder(self.spark, staging)
            return False
        batch = self.spark.read.schema(self.staged_ddl).parquet(staging)
        current = read_or_empty(self.spark, state.snapshot_path if state else None, self.dim_ddl)
        if undated is not None:
            current = merge_undated(current, batch.where(start.isNull()), self.key, self.columns)
            batch = batch.where(start.isNotNull())
        merged = scd2_merge(current, batch, self.key, self.columns)
        written = Observation(f"{self.name}_rows_{os.urandom(4).hex()}")
        write_snapshot(merged.observe(written, F.count(F.lit(1)).alias("rows")), snapshot)
        self.control.append([{
            "table_name": self.name, "snapshot_path": snapshot, "last_batch_ts": metrics["last"] or (state and state.last_batch_ts),
            "batch_rows": int(metrics["n"]), "total_records": int(written.get["rows"]),
            "updated_at": dt.datetime.now(dt.timezone.utc),
        }])
        remove_own_folder(self.spark, staging)
        return True


class FactJob:
    """Appends the fact rows of pending batches, each batch exactly once.

    Every load is written to a folder of its own (``load=<id>``), which a control
    row then names; readers take the named loads only.  What a run leaves behind
    that stops before its control row is never read, and the next run loads those
    days again.  Changes without a landing time go with the first run that sees them.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, build, ddl: str, partition: str,
                 sort_within=None):
        self.spark, self.root, self.name, self.build, self.ddl = spark, root, name, build, ddl
        self.partition, self.sort_within = partition, sort_within
        self.path = os.path.join(root, name)
        self.control = ControlTable(spark, os.path.join(root, "_control", name), CONTROL_DDL)
        self.undated = UndatedChanges(spark, os.path.join(root, "_undated", name), self.control)

    def table(self) -> DataFrame:
        loads = [r.snapshot_path for r in self.control.rows().select("snapshot_path").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], self.ddl)
        return (self.spark.read.schema(f"{self.ddl}, load string").option("basePath", self.path)
                .parquet(*loads).drop("load"))

    def run(self, feed: DataFrame, now: dt.datetime | None = None) -> bool:
        """Append the pending batches due at ``now`` (default: the clock); False when there were none."""
        state = self.control.latest(self.name)
        load = os.path.join(self.path, f"load={os.urandom(8).hex()}")
        undated = self.undated.take(feed, load)
        facts = pending_batches(self.build(feed), "ingestion_date", state, now)
        if undated is not None:
            facts = facts.unionByName(self.build(undated))
        append_partitioned(facts, load, [self.partition], self.sort_within)
        written = self.spark.read.schema(self.ddl).parquet(load).agg(
            F.count(F.lit(1)).alias("n"), F.max("ingestion_date").alias("last")).first()
        if not written.n:
            remove_own_folder(self.spark, load)
            return False
        last = dt.datetime.combine(written.last, dt.time()) if written.last else state and state.last_batch_ts
        self.control.append([{"table_name": self.name, "snapshot_path": load, "last_batch_ts": last,
                              "batch_rows": written.n, "total_records": None,
                              "updated_at": dt.datetime.now(dt.timezone.utc)}])
        return True


def customer_dimension_job(spark: SparkSession, root: str) -> DimensionJob:
    return DimensionJob(spark, root, "dim_customer", "customer_id", stage_customers, CUSTOMER_DIM_DDL,
                        STAGED_CUSTOMER_DDL)


def product_dimension_job(spark: SparkSession, root: str) -> DimensionJob:
    return DimensionJob(spark, root, "dim_product", "product_id", stage_products, PRODUCT_DIM_DDL,
                        STAGED_PRODUCT_DDL)


def order_fact_job(spark: SparkSession, root: str) -> FactJob:
    return FactJob(spark, root, "fact_orders", order_facts, ORDER_FACT_DDL, "order_year_pk",
                   [F.col("order_date").desc()])


def order_line_fact_job(spark: SparkSession, root: str) -> FactJob:
    return FactJob(spark, root, "fact_order_details", order_line_facts, ORDER_LINE_FACT_DDL, "ingestion_date_pk")


def _staged_and_written(spark: SparkSession, rows: DataFrame, name: str, partition: str, ddl: str,
                        sort_within=None) -> DataFrame:
    """Append ``rows`` partitioned by ``partition`` to a new folder; return the rows written.

    The rows are returned as the plan that produced them (a projection of the
    feed), which is cheaper to evaluate again than listing one folder per day.
    """
    path = os.path.join(run_folder(spark, name), name)
    append_partitioned(rows, path, [partition], sort_within)
    return rows.select(*_names(ddl))


# ---------------------------------------------------------------- queries (spark, source_dir)

def prepare_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customer rows for every batch, written partitioned by ingestion date and read back."""
    rows = stage_customers(read_table(spark, source_dir, "cdc_customer"))
    return _staged_and_written(spark, rows, "stage_dim_customer", "ingestion_date", STAGED_CUSTOMER_DDL)


def prepare_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged product rows for every batch, written partitioned by ingestion date and read back."""
    rows = stage_products(read_table(spark, source_dir, "cdc_product"))
    return _staged_and_written(spark, rows, "stage_dim_product", "ingestion_date", STAGED_PRODUCT_DDL)


def prepare_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts appended partitioned by order year, newest order date first within the write."""
    rows = order_facts(read_table(spark, source_dir, "cdc_order"))
    return _staged_and_written(spark, rows, "fact_orders", "order_year_pk", ORDER_FACT_DDL,
                               [F.col("order_date").desc()])


def prepare_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line facts appended partitioned by ingestion date."""
    rows = order_line_facts(read_table(spark, source_dir, "cdc_order_line"))
    return _staged_and_written(spark, rows, "fact_order_details", "ingestion_date_pk", ORDER_LINE_FACT_DDL)


def scd2_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension kept by the snapshot job over every batch of the feed."""
    job = customer_dimension_job(spark, run_folder(spark, "scd2_customer_dim"))
    job.run(read_table(spark, source_dir, "cdc_customer"), FEED_COMPLETE)
    return job.current()


def scd2_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension kept by the snapshot job over every batch of the feed."""
    job = product_dimension_job(spark, run_folder(spark, "scd2_product_dim"))
    job.run(read_table(spark, source_dir, "cdc_product"), FEED_COMPLETE)
    return job.current()


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart against the latest dimension versions, saved as a new table and read back."""
    mart = mart_rows(spark, source_dir, "latest")
    path = new_snapshot_path(run_folder(spark, "sales_mart"), "sales_mart")
    write_snapshot(mart, path)
    return spark.read.schema(MART_DDL).parquet(path)


def sales_mart_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows joined to every dimension version, as a materialized view over history would give."""
    return mart_rows(spark, source_dir, "all")


def revenue_by_platform_month(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_rows(spark, source_dir)
    return (mart.groupBy("order_platform", "order_year", "order_month")
            .agg(money_sum("total_revenue").alias("revenue"), F.sum("product_quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders")))


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_rows(spark, source_dir)
    return (mart.groupBy("product_category", "order_year", "order_month")
            .agg(money_sum("total_revenue").alias("revenue"), F.sum("product_quantity").alias("quantity"),
                 F.countDistinct("product_name").alias("products")))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_rows(spark, source_dir)
    return (mart.groupBy("cust_country", "cust_city")
            .agg(money_sum("total_revenue").alias("revenue"), F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_rows(spark, source_dir, keep_product_key=True)
    totals = (mart.groupBy("product_id")
              .agg(money_sum("total_revenue").alias("revenue"), F.sum("product_quantity").alias("quantity"),
                   F.max("product_name").alias("product_name")))
    ranked = top_k(totals, [F.col("revenue").desc(), F.col("product_id").asc()], 10)
    return ranked.select(F.col("rank").cast("int"), "product_id", "product_name", "revenue", "quantity")


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_rows(spark, source_dir)
    totals = (mart.groupBy("customer_id")
              .agg(money_sum("total_revenue").alias("revenue"), F.countDistinct("order_id").alias("orders"),
                   F.max("cust_country").alias("cust_country")))
    ranked = top_k(totals, [F.col("revenue").desc(), F.col("customer_id").asc()], 10)
    return ranked.select(F.col("rank").cast("int"), "customer_id", "cust_country", "revenue", "orders")


def dimension_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = customer_dimension(read_table(spark, source_dir, "cdc_customer"))
    return (dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("active_flag") == 1).alias("active_versions"),
        F.countDistinct("hash_value").alias("distinct_hashes"),
        F.min("record_start_ts").alias("first_start"), F.max("record_start_ts").alias("last_start"),
    ).withColumn("is_deleted", F.col("active_versions") == 0))


def customers_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions_as_of(customer_dimension(read_table(spark, source_dir, "cdc_customer")), F.expr(AS_OF))


def products_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions_as_of(product_dimension(read_table(spark, source_dir, "cdc_product")), F.expr(AS_OF))


def duplicate_active_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, products, _, _ = _feeds(spark, source_dir)
    return (quality.duplicate_active_keys(customer_dimension(customers), "customer_id", "customer")
            .unionByName(quality.duplicate_active_keys(product_dimension(products), "product_id", "product")))


def _orphans(orders: DataFrame, lines: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    return (quality.orphan_facts(orders, "order_customer_id", "order_id", customers_dim, "customer_id",
                                 "order_customer", customers_dim.isEmpty())
            .unionByName(quality.orphan_facts(lines, "product_id", "order_details_id", products_dim, "product_id",
                                              "order_line_product", products_dim.isEmpty())))


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, products, orders, lines = _feeds(spark, source_dir)
    return _orphans(order_facts(orders), order_line_facts(lines), customer_dimension(customers),
                    product_dimension(products))


# Declared constraints of the four source tables: non-key NOT NULL columns,
# maximum text lengths in characters, and foreign keys.
SOURCE_CONSTRAINTS = {
    "cdc_product": {
        "key": "productId", "not_null": ("productName", "price"),
        "max_length": {"productId": 36, "productName": 255, "brandName": 255, "productCategory": 100},
    },
    "cdc_customer": {
        "key": "customerId", "not_null": ("Name", "Email"),
        "max_length": {"customerId": 36, "Name": 255, "Email": 255, "Phone": 20, "Address": 255,
                       "Country": 100, "City": 100},
    },
    "cdc_order": {
        "key": "orderId", "not_null": ("orderCustomerId", "orderDate"),
        "max_length": {"orderId": 36, "orderCustomerId": 36, "paymentMethod": 50, "orderPlatform": 50},
    },
    "cdc_order_line": {
        "key": "orderDetailsId", "not_null": ("orderId", "productId", "Quantity"),
        "max_length": {"orderDetailsId": 36, "orderId": 36, "productId": 36},
    },
}
FOREIGN_KEYS = (
    ("cdc_order", "orderCustomerId", "cdc_customer", "customerId"),
    ("cdc_order_line", "orderId", "cdc_order", "orderId"),
    ("cdc_order_line", "productId", "cdc_product", "productId"),
)


def check_constraints(feeds: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared source constraints by the inserted and updated feed rows."""
    live = {name: df.where(F.col("op").isin("I", "U")).dropDuplicates(["seq"]) for name, df in feeds.items()}
    parts = []
    for name, spec in SOURCE_CONSTRAINTS.items():
        parts.append(quality.not_null_violations(live[name], name, spec["key"], spec["not_null"]))
        parts.append(quality.max_length_violations(live[name], name, spec["key"], spec["max_length"]))
    for child, fk, parent, pk in FOREIGN_KEYS:
        parts.append(quality.foreign_key_violations(live[child], child, SOURCE_CONSTRAINTS[child]["key"], fk,
                                                    feeds[parent], pk))
    customers = feeds["cdc_customer"]
    current = latest_per_key(customers, ["customerId"], [F.col("seq")]).where(F.col("op").isin("I", "U"))
    parts.append(quality.unique_violations(current, "cdc_customer", "customerId", "Email"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, products, orders, lines = _feeds(spark, source_dir)
    return check_constraints({"cdc_customer": customers, "cdc_product": products, "cdc_order": orders,
                              "cdc_order_line": lines})


def warehouse_nightly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled warehouse run over every pending batch, reporting its checks.

    Stages and merges both dimensions (staging emptied after each merge),
    appends both fact tables, refreshes the mart as a new table, then runs
    the duplicate-active-key and orphan-fact checks against what was written.
    """
    root = run_folder(spark, "warehouse")
    customers, products, orders, lines = _feeds(spark, source_dir)
    dim_c, dim_p = customer_dimension_job(spark, root), product_dimension_job(spark, root)
    fact_o, fact_l = order_fact_job(spark, root), order_line_fact_job(spark, root)
    for job, feed in ((dim_c, customers), (dim_p, products), (fact_o, orders), (fact_l, lines)):
        job.run(feed, FEED_COMPLETE)
    c, p, o, ln = dim_c.current(), dim_p.current(), fact_o.table(), fact_l.table()
    mart_path = new_snapshot_path(root, "sales_mart")
    write_snapshot(build_sales_mart(o, ln, p, c, "latest"), mart_path)
    mart = spark.read.schema(MART_DDL).parquet(mart_path)
    dup = (quality.duplicate_active_keys(c, "customer_id", "customer")
           .unionByName(quality.duplicate_active_keys(p, "product_id", "product")))
    orphans = _orphans(o, ln, c, p)

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("check_name"), "value")

    checks = [
        counted("duplicate_active_customer", dup.where(F.col("dimension") == "customer")),
        counted("duplicate_active_product", dup.where(F.col("dimension") == "product")),
        counted("orphan_order_customer", orphans.where(F.col("check_name") == "order_customer")),
        counted("orphan_line_product", orphans.where(F.col("check_name") == "order_line_product")),
        counted("mart_rows", mart), counted("dim_customer_rows", c), counted("dim_product_rows", p),
    ]
    out = checks[0]
    for part in checks[1:]:
        out = out.unionByName(part)
    return out
