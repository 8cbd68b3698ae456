"""Transaction versions that an extract by modified date passes over.

An extract asks for rows modified since its watermark, the latest date it has seen.  A
version that lands with an older date, or with none that can be read, would not be asked
for; the runs that landed it anyway show which those are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.values import READABLE_DATE_SQL, parse_date
from strata.plans.specs import TRANSACTION_SUBTYPES, read_table


def missed_versions(landed: DataFrame) -> DataFrame:
    """Versions whose modified date is before the watermark in force when they landed, or unreadable.

    A version is a distinct row but for its run, and lands with the first run that has it.
    The watermark of a type is the latest date in all runs before.  Returns table_name, id,
    landed_on, lastmodifieddate (as landed), watermark and days_late.
    """
    rows = landed.where(F.col("type").isin(*TRANSACTION_SUBTYPES))
    modified = parse_date("lastmodifieddate")
    earlier = Window.partitionBy("type").orderBy("execution_date").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each type and run, whatever the number of transactions.
    watermarks = (rows.groupBy("type", "execution_date").agg(F.max(modified).alias("newest"))
                  .select("type", "execution_date", F.max("newest").over(earlier).alias("watermark")))
    versions = rows.groupBy(*[c for c in rows.columns if c != "execution_date"]).agg(F.min("execution_date").alias("execution_date"))
    return (versions.select("type", "id", "lastmodifieddate", "execution_date").join(watermarks, ["type", "execution_date"])
            .where(F.col("watermark").isNotNull() & (modified.isNull() | (modified < F.col("watermark"))))
            .select(F.lower("type").alias("table_name"), "id", F.to_date("execution_date").alias("landed_on"), "lastmodifieddate",
                    "watermark", F.datediff("watermark", modified).alias("days_late")))


def missed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction versions to load again because a watermark would have skipped them."""
    return missed_versions(read_table(spark, source_dir, "erp_transaction"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

MISSED_CHANGES_SQL = f"""
WITH versions AS (
  SELECT * EXCLUDE (execution_date), min(execution_date) AS landed FROM erp_transaction
  WHERE type IN ('SalesOrd', 'CustInvc', 'CustPymt', 'PurchOrd', 'Opprtnty') GROUP BY ALL),
dated AS (
  SELECT *, {READABLE_DATE_SQL.format(x='lastmodifieddate')} AS modified,
         (SELECT max({READABLE_DATE_SQL.format(x='t.lastmodifieddate')}) FROM erp_transaction t
          WHERE t.type = versions.type AND t.execution_date < versions.landed) AS watermark
  FROM versions)
SELECT lower(type) AS table_name, id, landed::DATE AS landed_on, lastmodifieddate, watermark,
       (watermark - modified)::INTEGER AS days_late
FROM dated WHERE watermark IS NOT NULL AND (modified IS NULL OR modified < watermark)
"""
