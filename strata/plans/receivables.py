"""What customers were invoiced, what they paid, and what they owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.values import READABLE_DATE_SQL, READABLE_FLAG_SQL, READABLE_INTEGER_SQL, READABLE_NUMBER_SQL
from strata.operators.relational import latest_per_key, money_sum
from strata.plans.silver import type_rows
from strata.plans.specs import TRANSACTION, read_table

INVOICE, PAYMENT = "CustInvc", "CustPymt"
EXACT = "decimal(38,10)"
AMOUNT = "decimal(27,10)"  # sums and differences of these keep all ten places


def newest_transactions(landed: DataFrame) -> DataFrame:
    """The newest version of each transaction, with the columns that ledgers need; ties go to the greatest values."""
    order = ["lastmodifieddate", "execution_date", "memo", "status", "foreigntotal",
             "type", "trandate", "entity", "exchangerate", "posting", "voided"]
    typed = type_rows(landed, TRANSACTION, keep=("execution_date",)).select("id", *order).where("id is not null")
    return latest_per_key(typed, ["id"], order)


def receivable_transactions(landed: DataFrame) -> DataFrame:
    """Current posted invoices and payments with their amount in the ledger's currency."""
    current = newest_transactions(landed).where(F.col("type").isin(INVOICE, PAYMENT)).where("posting and not voided")
    return current.withColumn("amount", F.col("foreigntotal") * F.col("exchangerate"))


def balances_by_month(transactions: DataFrame) -> DataFrame:
    """Invoiced, paid and running balance per entity and month.

    Months are added up before they are put in order, so a customer with very many
    transactions brings one row for each month to the window.  Sums are exact decimals.
    A transaction without a readable date comes before all months.
    """
    amount = F.col("amount")
    months = transactions.groupBy("entity", F.trunc("trandate", "month").alias("month")).agg(
        F.coalesce(money_sum(F.when(F.col("type") == INVOICE, amount)), F.lit(0.0)).alias("invoiced"),
        F.coalesce(money_sum(F.when(F.col("type") == PAYMENT, amount)), F.lit(0.0)).alias("paid"),
        F.count_if(amount.isNull()).alias("unvalued"))
    so_far = Window.partitionBy("entity").orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.sum(F.col("invoiced").cast(EXACT) + F.col("paid").cast(EXACT)).over(so_far).cast("double"))


def customer_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """The receivables ledger of every customer, month by month."""
    return balances_by_month(receivable_transactions(read_table(spark, source_dir, "erp_transaction")))


def unsettled_charges(transactions: DataFrame, as_of: str) -> DataFrame:
    """What is left of each charge after all credits of its customer, from ``transactions`` (id, entity, trandate, amount).

    Positive amounts are charges, negative ones credits.  A customer's credits settle its charges in
    order of date, undated ones first, then id.  They are set against whole days first, so only one
    day's charges are ever put in order together, however many a customer has.
    """
    dated = F.col("trandate").isNull() | (F.col("trandate") <= F.lit(as_of).cast("date"))
    known = transactions.where(dated).select("id", "entity", "trandate", F.col("amount").cast(AMOUNT).alias("amount")).where("amount <> 0")
    customer = Window.partitionBy("entity")
    earlier = customer.orderBy(F.col("trandate").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast(AMOUNT)
    days = known.groupBy("entity", "trandate").agg(
        F.sum(F.greatest("amount", none)).cast(AMOUNT).alias("charged"), F.sum(F.greatest(-F.col("amount"), none)).cast(AMOUNT).alias("credited"))
    credit = F.sum("credited").over(customer).cast(AMOUNT) - F.coalesce(F.sum("charged").over(earlier).cast(AMOUNT), none)
    days = days.withColumn("credit", credit.cast(AMOUNT)).where("credit < charged").select(
        F.col("entity").alias("payer"), F.col("trandate").alias("day"), "credit")
    same_day = F.col("entity").eqNullSafe(F.col("payer")) & F.col("trandate").eqNullSafe(F.col("day"))
    so_far = Window.partitionBy("entity", "trandate").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    charges = known.where("amount > 0").join(days, same_day).withColumn("left", F.sum("amount").over(so_far).cast(AMOUNT) - F.col("credit"))
    return charges.where("left > 0").select(
        "entity", "id", "trandate", F.col("amount").cast("double").alias("amount"),
        F.least("amount", "left").cast("double").alias("open_amount"), F.date_diff(F.lit(as_of).cast("date"), "trandate").alias("days_open"))


def open_invoices(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Charges that customers still owe on ``as_of``."""
    transactions = receivable_transactions(read_table(spark, source_dir, "erp_transaction"))
    # The product of the decimals as written, so that charges and credits cancel to the last digit.
    exact = F.col("foreigntotal").try_cast("decimal(19,8)") * F.col("exchangerate").try_cast("decimal(18,8)")
    return unsettled_charges(transactions.withColumn("amount", F.coalesce(exact.cast(AMOUNT), F.col("amount").cast(AMOUNT))), as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

NEWEST_TRANSACTIONS_SQL = f"""
  SELECT * FROM (
  SELECT {READABLE_INTEGER_SQL.format(x='id')} AS id, type, {READABLE_DATE_SQL.format(x='trandate')} AS trandate,
         {READABLE_INTEGER_SQL.format(x='entity')} AS entity, {READABLE_DATE_SQL.format(x='lastmodifieddate')} AS modified,
         execution_date, nullif(nullif(memo, 'null'), 'nan') AS memo, nullif(nullif(status, 'null'), 'nan') AS status,
         {READABLE_NUMBER_SQL.format(x='foreigntotal')} AS total, {READABLE_NUMBER_SQL.format(x='exchangerate')} AS rate,
         {READABLE_FLAG_SQL.format(x='posting')} AS posting, {READABLE_FLAG_SQL.format(x='voided')} AS voided
  FROM erp_transaction)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, execution_date DESC, memo DESC NULLS LAST,
    status DESC NULLS LAST, total DESC NULLS LAST, type DESC, trandate DESC NULLS LAST, entity DESC NULLS LAST,
    rate DESC NULLS LAST, posting DESC NULLS LAST, voided DESC NULLS LAST) = 1"""

CUSTOMER_BALANCES_SQL = f"""
WITH newest AS ({NEWEST_TRANSACTIONS_SQL}),
months AS (
  SELECT entity, date_trunc('month', trandate)::DATE AS month,
         coalesce(sum((total * rate)::DECIMAL(38, 10)) FILTER (type = 'CustInvc'), 0) AS invoiced,
         coalesce(sum((total * rate)::DECIMAL(38, 10)) FILTER (type = 'CustPymt'), 0) AS paid,
         count(*) FILTER (total * rate IS NULL) AS unvalued
  FROM newest WHERE type IN ('CustInvc', 'CustPymt') AND posting AND NOT voided GROUP BY ALL)
SELECT entity, month, invoiced::DOUBLE AS invoiced, paid::DOUBLE AS paid, unvalued,
       (sum(invoiced + paid) OVER (PARTITION BY entity ORDER BY month NULLS FIRST))::DOUBLE AS balance
FROM months
"""

OPEN_INVOICES_SQL = f"""
WITH newest AS ({NEWEST_TRANSACTIONS_SQL}),
amounts AS (
  SELECT entity, id, trandate, (total::DECIMAL(19, 8) * rate::DECIMAL(18, 8))::DECIMAL(27, 10) AS amount FROM newest
  WHERE type IN ('CustInvc', 'CustPymt') AND posting AND NOT voided AND (trandate IS NULL OR trandate <= DATE '2025-12-31')),
credits AS (SELECT entity, -sum(amount) AS credit FROM amounts WHERE amount < 0 GROUP BY ALL),
charges AS (
  SELECT *, sum(amount) OVER (PARTITION BY entity ORDER BY trandate NULLS FIRST, id) AS so_far FROM amounts WHERE amount > 0)
SELECT charges.entity, id, trandate, amount::DOUBLE AS amount, least(amount, so_far - coalesce(credit, 0))::DOUBLE AS open_amount,
       date_diff('day', trandate, DATE '2025-12-31')::INT AS days_open
FROM charges LEFT JOIN credits ON charges.entity IS NOT DISTINCT FROM credits.entity WHERE so_far > coalesce(credit, 0)
"""
