"""Stock at every month end, from the versions of stock positions and items.

Each key's best version so far is worked out once for each month in which something landed;
it then stands until the next such month.  Matching those intervals with the calendar gives
the state at every month end without looking at all earlier versions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.values import READABLE_DATE_SQL, READABLE_NUMBER_SQL, parse_date, to_double
from strata.operators.relational import money_sum
from strata.plans.inventory import POSITION_KEY
from strata.plans.specs import read_table


def spans_by_month(versions: DataFrame, keys: list[str], order: list[Column], value: str, last_month: Column) -> DataFrame:
    """``value`` of each key's greatest version by ``order``, among those landed so far, from ``month`` to ``until``.

    Months are given by their first day; the last span of a key ends with ``last_month``.
    """
    best = F.max(F.struct(*[o.alias(f"o{n}") for n, o in enumerate(order)], F.col(value).alias("value")))
    landed = versions.groupBy(*keys, F.trunc("execution_date", "month").alias("month")).agg(best.alias("best"))
    by_month = Window.partitionBy(*keys).orderBy("month")
    spans = landed.select(*keys, "month", F.max("best").over(by_month)["value"].alias(value), F.lead("month").over(by_month).alias("next"))
    return spans.withColumn("until", F.coalesce(F.add_months("next", -1), last_month)).where("month <= until").drop("next")


def states_by_month(versions: DataFrame, keys: list[str], order: list[Column], value: str, last_month: Column) -> DataFrame:
    """The same with a row for every month, from the one in which the key first landed to ``last_month``."""
    spans = spans_by_month(versions, keys, order, value, last_month)
    return spans.select(*keys, value, F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))


def month_end_stock(balances: DataFrame, items: DataFrame) -> DataFrame:
    """On-hand quantity, unit cost and value per item and location at each month end that the balances span."""
    last = balances.agg(F.trunc(F.max("execution_date"), "month")).first()[0]
    last_month = F.lit(last).cast("date")
    landed = F.col("execution_date")
    positions = states_by_month(balances, list(POSITION_KEY), [parse_date("lastmodifieddate"), landed, F.col("quantityonhand")],
                                "quantityonhand", last_month)
    stock = positions.groupBy("month", "item", "location").agg(money_sum(to_double("quantityonhand")).alias("on_hand"))
    costs = states_by_month(items, ["id"], [parse_date("lastmodifieddate"), landed, F.col("displayname"), F.col("itemid"), F.col("averagecost")],
                            "averagecost", last_month).select(F.col("id").alias("item"), "month", to_double("averagecost").alias("unit_cost"))
    return stock.join(costs, ["item", "month"], "left").select(
        F.last_day("month").alias("month_end"), F.col("item").alias("item_id"), F.col("location").alias("location_id"),
        "on_hand", "unit_cost", (F.col("on_hand") * F.col("unit_cost")).alias("stock_value"))


def month_end_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock quantity and value per item and location at every month end."""
    return month_end_stock(read_table(spark, source_dir, "erp_inventory_balance"), read_table(spark, source_dir, "erp_item"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

MONTH_END_STOCK_VALUE_SQL = f"""
WITH ends AS (
  SELECT last_day(d::DATE) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(execution_date::DATE)), date_trunc('month', max(execution_date::DATE)), INTERVAL 1 MONTH)) AS d
    FROM erp_inventory_balance)),
positions AS (
  SELECT month_end, item, location, {READABLE_NUMBER_SQL.format(x='quantityonhand')} AS quantity
  FROM ends JOIN erp_inventory_balance ON execution_date::DATE <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, item, location, binnumber, inventorynumber, inventorystatus
    ORDER BY {READABLE_DATE_SQL.format(x='lastmodifieddate')} DESC NULLS LAST, execution_date DESC, quantityonhand DESC NULLS LAST) = 1),
costs AS (
  SELECT month_end, id, {READABLE_NUMBER_SQL.format(x='averagecost')} AS unit_cost
  FROM ends JOIN erp_item ON execution_date::DATE <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, id ORDER BY {READABLE_DATE_SQL.format(x='lastmodifieddate')} DESC NULLS LAST,
    execution_date DESC, displayname DESC NULLS LAST, itemid DESC, averagecost DESC NULLS LAST) = 1),
stock AS (
  SELECT month_end, item, location, sum(quantity::DECIMAL(38, 10))::DOUBLE AS on_hand FROM positions GROUP BY ALL)
SELECT stock.month_end, item AS item_id, location AS location_id, on_hand, unit_cost, on_hand * unit_cost AS stock_value
FROM stock LEFT JOIN costs ON costs.month_end = stock.month_end AND costs.id = stock.item
"""
