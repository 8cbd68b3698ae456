"""Reports on orders: customers who come back, products that are bought together, and revenue that changed after its month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.relational import latest_per_key
from strata.plans.mirror import SOURCES
from strata.plans.specs import read_table
from strata.plans.stock_history import spans_by_month
from strata.sources.lake import materialized


def standing_rows(changes: DataFrame, name: str, *columns: str) -> DataFrame:
    """Key and ``columns`` of the rows of source table ``name`` after all ``changes``; deleted ones are gone."""
    key = SOURCES[name][1]
    counted = changes.where(F.col("op").isin("I", "U", "D")).select(key, "seq", "op", *columns)
    return latest_per_key(counted, [key], ["seq"]).where("op <> 'D'").select(key, *columns)


def order_month() -> Column:
    """First day of the month of ``orderDate``, NULL if that is no yyyy-MM-dd day."""
    day = F.when(F.col("orderDate").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("orderDate", "yyyy-MM-dd"))
    return F.trunc(day, "month")


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """How many customers of each cohort order again, from ``orders`` (orderCustomerId, orderDate).

    A cohort is all customers whose first order is of the same month.  Orders are counted by customer
    and month first, so a customer with very many orders is a few rows in what follows.
    """
    months = orders.select("orderCustomerId", order_month().alias("month")).where("month is not null").groupBy(
        "orderCustomerId", "month").agg(F.count("*").alias("orders"))
    first = F.min("month").over(Window.partitionBy("orderCustomerId"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"))
    # Every customer of a cohort has an order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "orders",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of all customers, by month of first order."""
    return retention_by_cohort(standing_rows(read_table(spark, source_dir, "cdc_order"), "orders", "orderCustomerId", "orderDate"))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share baskets, from distinct rows of ``baskets`` (orderId, productId).

    ``lift`` compares the baskets that hold both with what chance would give.
    """
    baskets = materialized(baskets, "baskets")
    n = baskets.agg(F.count_distinct("orderId")).first()[0]
    pairs = baskets.alias("x").join(baskets.alias("y"), F.expr("x.orderId = y.orderId and x.productId < y.productId")).groupBy(
        F.col("x.productId").alias("product_a"), F.col("y.productId").alias("product_b")).agg(F.count("*").alias("baskets_both"))
    held = baskets.groupBy("productId").agg(F.count("*").alias("held"))
    lift = F.col("baskets_both").cast("double") * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(held.toDF("product_a", "baskets_a"), "product_a").join(held.toDF("product_b", "baskets_b"), "product_b").select(
        "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pairs of products that customers bought in the same order."""
    orders = standing_rows(read_table(spark, source_dir, "cdc_order"), "orders")
    lines = standing_rows(read_table(spark, source_dir, "cdc_order_line"), "orderdetails", "orderId", "productId")
    return product_pairs(lines.join(orders, "orderId", "left_semi").select("orderId", "productId").distinct())


def restated_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each order month as known at every month end, from what had landed by then.

    Each row of the three feeds stands for a span of months; where the spans of a line, its order
    and its product overlap, the line counts.  Only sums per order are spread over the months.
    """
    last_month = F.lit(orders.agg(F.trunc(F.max("landed_at"), "month")).first()[0]).cast("date")

    def standing(changes: DataFrame, key: str, *columns: str) -> DataFrame:
        versions = changes.where(F.col("op").isin("I", "U", "D")).select(
            key, "seq", F.col("landed_at").alias("execution_date"), F.struct("op", *columns).alias("row"))
        return spans_by_month(versions, [key], [F.col("seq")], "row", last_month).where("row.op <> 'D'").select(
            F.col(key), *(F.col(f"row.{c}") for c in columns), "month", "until")

    def overlapping(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        both = left.join(right.withColumnsRenamed({"month": "from", "until": "to"}), key).where("month <= to and from <= until")
        return both.withColumns({"month": F.greatest("month", "from"), "until": F.least("until", "to")}).drop("from", "to")

    dated = standing(orders, "orderId", "orderDate").withColumn("order_month", order_month()).where("order_month is not null").drop("orderDate")
    sold = overlapping(standing(lines, "orderDetailsId", "orderId", "productId", "Quantity"), dated, "orderId")
    sold = overlapping(sold, standing(products, "productId", "price"), "productId")
    by_order = sold.groupBy("orderId", "order_month", "month", "until").agg(
        F.sum("Quantity").alias("units"), F.sum(F.col("Quantity") * F.col("price")).alias("revenue"))
    months = by_order.withColumn("month", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    reports = months.groupBy("month", "order_month").agg(
        F.count_distinct("orderId").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    earlier = Window.partitionBy("order_month").orderBy("month")
    before = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("revenue").over(earlier))
    return reports.select(F.last_day("month").alias("report_day"), "order_month", "orders", "units", "revenue",
                          (F.col("revenue") - before).cast("decimal(38,2)").alias("restated"))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the revenue of every order month moved from one month end to the next."""
    return restated_revenue(*(read_table(spark, source_dir, name) for name in ("cdc_order", "cdc_order_line", "cdc_product")))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

STANDING_ORDERS_SQL = """
  SELECT * FROM (SELECT * FROM cdc_order WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY seq DESC) = 1) WHERE op <> 'D'"""

CUSTOMER_RETENTION_SQL = f"""
WITH orders AS ({STANDING_ORDERS_SQL}),
dated AS (
  SELECT orderCustomerId AS customer, orderId, date_trunc('month', try_strptime(orderDate, '%Y-%m-%d'))::DATE AS month
  FROM orders WHERE regexp_full_match(orderDate, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(orderDate, '%Y-%m-%d') IS NOT NULL),
firsts AS (SELECT customer, min(month) AS cohort_month FROM dated GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer) AS active_customers, count(*) AS orders, count(DISTINCT customer) / any_value(cohort_size) AS retention
FROM dated JOIN firsts USING (customer) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH orders AS ({STANDING_ORDERS_SQL}),
lines AS (SELECT * FROM (SELECT * FROM cdc_order_line WHERE op IN ('I', 'U', 'D')
  QUALIFY row_number() OVER (PARTITION BY orderDetailsId ORDER BY seq DESC) = 1) WHERE op <> 'D'),
baskets AS (SELECT DISTINCT orderId, productId FROM lines WHERE orderId IN (SELECT orderId FROM orders)),
held AS (SELECT productId, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT x.productId AS product_a, y.productId AS product_b, count(*) AS baskets_both
  FROM baskets x JOIN baskets y ON x.orderId = y.orderId AND x.productId < y.productId GROUP BY ALL)
SELECT product_a, product_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       baskets_both * (SELECT count(DISTINCT orderId) FROM baskets)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.productId = product_a JOIN held b ON b.productId = product_b
"""

REVENUE_RESTATEMENTS_SQL = """
WITH days AS (
  SELECT last_day(m::DATE) AS report_day FROM (SELECT unnest(generate_series(
    date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)), INTERVAL 1 MONTH)) AS m FROM cdc_order)),
orders AS (SELECT * FROM days JOIN cdc_order ON landed_at::DATE <= report_day WHERE op IN ('I', 'U', 'D')
  QUALIFY row_number() OVER (PARTITION BY report_day, orderId ORDER BY seq DESC) = 1),
lines AS (SELECT * FROM days JOIN cdc_order_line ON landed_at::DATE <= report_day WHERE op IN ('I', 'U', 'D')
  QUALIFY row_number() OVER (PARTITION BY report_day, orderDetailsId ORDER BY seq DESC) = 1),
products AS (SELECT * FROM days JOIN cdc_product ON landed_at::DATE <= report_day WHERE op IN ('I', 'U', 'D')
  QUALIFY row_number() OVER (PARTITION BY report_day, productId ORDER BY seq DESC) = 1),
reports AS (
  SELECT l.report_day, date_trunc('month', try_strptime(orderDate, '%Y-%m-%d'))::DATE AS order_month,
         count(DISTINCT l.orderId) AS orders, sum(Quantity) AS units, sum(Quantity * price) AS revenue
  FROM lines l JOIN orders o ON o.report_day = l.report_day AND o.orderId = l.orderId
    JOIN products p ON p.report_day = l.report_day AND p.productId = l.productId
  WHERE l.op <> 'D' AND o.op <> 'D' AND p.op <> 'D' AND try_strptime(orderDate, '%Y-%m-%d') IS NOT NULL GROUP BY ALL)
SELECT r.*, r.revenue - e.revenue AS restated
FROM reports r LEFT JOIN reports e ON e.order_month = r.order_month AND e.report_day = last_day(r.report_day - INTERVAL 1 MONTH)
"""
