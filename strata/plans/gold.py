"""The gold layer: results that reports read by name.

A run writes the whole result to a new folder and then points the name at it in one
statement, so readers see either the earlier rows or the new ones, never both or a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.values import READABLE_DATE_SQL, READABLE_INTEGER_SQL, READABLE_NUMBER_SQL, to_bigint, to_double
from strata.operators.relational import money_sum, with_lookup
from strata.plans.inventory import item_names
from strata.plans.receivables import NEWEST_TRANSACTIONS_SQL, newest_transactions
from strata.plans.specs import read_table
from strata.session import run_folder
from strata.sources.lake import new_snapshot_path, write_snapshot

MONTHLY_ITEMS = "monthly_items"


def monthly_items(lines: DataFrame, transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Lines, quantity and amount per transaction type, month and item, of posted transactions that aren't void.

    Repeated line rows count once.  Amounts are in the ledger's currency.  Values that can't be
    read add nothing.
    """
    posted = newest_transactions(transactions).where("posting and not voided").select("id", "type", "trandate", "exchangerate")
    sold = lines.distinct().withColumn("header", to_bigint("transaction")).join(posted, F.col("header") == F.col("id"))
    totals = sold.groupBy("type", F.trunc("trandate", "month").alias("month"), F.col("item").alias("item_id")).agg(
        F.count("*").alias("lines"), money_sum(to_double("quantity")).alias("quantity"),
        money_sum(to_double("amount") * F.col("exchangerate")).alias("amount"))
    return with_lookup(totals, "item_id", item_names(items), "id", "displayname", "item_name").select(
        "type", "month", "item_id", "item_name", "lines", "quantity", "amount")


def publish(rows: DataFrame, database: str, name: str, root: str | None = None) -> DataFrame:
    """Make ``rows`` readable as ``database.name``, in place of what an earlier run published; returns them as read by name.

    Each run's files stay under ``root`` (default: a new folder under the shared root).
    """
    spark = rows.sparkSession
    path = new_snapshot_path(root or run_folder(spark, database), name)
    write_snapshot(rows, path)
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{run_folder(spark, database)}'")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(f"`{database}`.`{name}`")


def load_gold_layer(spark: SparkSession, source_dir: str, database: str = "gold") -> DataFrame:
    """Publish the monthly totals per transaction type and item."""
    tables = (read_table(spark, source_dir, name) for name in ("erp_transaction_line", "erp_transaction", "erp_item"))
    return publish(monthly_items(*tables), database, MONTHLY_ITEMS)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

MONTHLY_ITEMS_SQL = f"""
WITH newest AS ({NEWEST_TRANSACTIONS_SQL}),
names AS (
  SELECT id, displayname FROM erp_item QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY {READABLE_DATE_SQL.format(x='lastmodifieddate')} DESC NULLS LAST, execution_date DESC, displayname DESC NULLS LAST, itemid DESC) = 1),
sold AS (
  SELECT type, date_trunc('month', trandate)::DATE AS month, item AS item_id, {READABLE_NUMBER_SQL.format(x='quantity')} AS quantity,
         {READABLE_NUMBER_SQL.format(x='amount')} * newest.rate AS amount
  FROM (SELECT DISTINCT * FROM erp_transaction_line) l JOIN newest ON {READABLE_INTEGER_SQL.format(x='l.transaction')} = newest.id
  WHERE posting AND NOT voided)
SELECT type, month, item_id, any_value(displayname) AS item_name, count(*) AS lines,
       sum(quantity::DECIMAL(38, 10))::DOUBLE AS quantity, sum(sold.amount::DECIMAL(38, 10))::DOUBLE AS amount
FROM sold LEFT JOIN names ON names.id = item_id GROUP BY type, month, item_id
"""
