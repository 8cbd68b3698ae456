"""Exports and previews of transactions: cleaned CSV, first records, memo search, paging.

These are the read-side jobs an analyst runs against the landed and current
transactions.  Each one keeps its work distributed: the CSV is written by
every task in parallel, the first-records preview keeps a per-type limit
that Spark applies before the shuffle, and a page is taken with a top-k sort
(each partition keeps only offset + page-size rows) instead of numbering the
whole table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.text import clean_text, lower_contains_any
from strata.plans.silver import current_transactions_of
from strata.plans.specs import read_table
from strata.session import run_folder
from strata.sources.lake import path_exists

# How the export is read back: header line, quotes doubled inside values,
# a quoted empty field is empty text and an unquoted one is NULL.  The NULL
# marker is a line break, which cleaned text never holds, so only the
# unquoted empty field (which the parser already yields as NULL) maps to NULL.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8", "emptyValue": "", "nullValue": "\n"}


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Every text column cleaned for a line-oriented export; other columns unchanged."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[clean_text(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])


def quoted(c) -> F.Column:
    """A CSV field: the value in double quotes with inner quotes doubled; NULL as an empty, unquoted field."""
    text = F.col(c).cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def csv_lines(df: DataFrame) -> DataFrame:
    """One CSV line per row, every present field quoted (text cleaned first, so no line breaks)."""
    return df.select(F.concat_ws(",", *[quoted(c) for c in df.columns]).alias("value"))


def with_header(lines: DataFrame, header: str) -> DataFrame:
    """Put ``header`` before the first line of every non-empty partition, so each file has one."""
    def prepend(batches):
        first = True
        for batch in batches:
            if first and len(batch):
                first = False
                yield pd.DataFrame({"value": [header]})
            yield batch
    return lines.mapInPandas(prepend, "value string")


def export_csv(df: DataFrame, path: str) -> bool:
    """Write the cleaned rows as UTF-8 CSV files under ``path``; nothing for empty input.

    Every field is quoted except NULL, which stays an empty field, so empty
    text and NULL read back apart.  The lines are built with column
    expressions; only the header is added per partition.  Every task writes
    its own file.  Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    cleaned = clean_text_columns(df)
    header = ",".join('"' + c.replace('"', '""') + '"' for c in cleaned.columns)
    with_header(csv_lines(cleaned), header).write.mode("errorifexists").text(path)
    return True


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with the table's column names and text types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_transactions_csv(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Export every landed transaction row, cleaned, and return the rows read back from the files."""
    landed = read_table(spark, source_dir, "erp_transaction")
    text = landed.select(*[F.col(c).cast("string").alias(c) for c in landed.columns])
    path = path or os.path.join(run_folder(spark, "transactions_csv"), "csv")
    schema = ", ".join(f"`{c}` string" for c in text.columns)
    if not export_csv(text, path) and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_export(spark, path, schema)


PREVIEW_COLUMNS = ("id", "tranid", "status", "lastmodifieddate", "foreigntotal")


def first_per_group(df: DataFrame, group: str, order: Sequence[str], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, ranked from 1.

    A ``row_number() <= n`` filter lets Spark insert a group limit before the
    shuffle, so a group holding most rows still sends only ``n`` per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def sample_first_records(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` current transactions with the smallest ids per type."""
    current = current_transactions_of(read_table(spark, source_dir, "erp_transaction"))
    return first_per_group(current, "type", ["id"], n).select("type", "rank", *PREVIEW_COLUMNS)


# Terms the memo search looks for in the checking run.
MEMO_TERMS = ("dorbel", "SATOR", "Ña")


def memos_with_terms(df: DataFrame, terms: Sequence[str], key: str = "id", text: str = "memo") -> DataFrame:
    """Distinct (key, text) pairs whose text contains any term, ignoring case, with the terms found."""
    found = lower_contains_any(F.col(text), terms)
    matches = df.select(key, text).where(F.col(text).isNotNull()).withColumn("matched_terms", found)
    return matches.where(F.size("matched_terms") > 0).dropDuplicates([key, text])


def find_memos_with_terms(spark: SparkSession, source_dir: str, terms: Sequence[str] = MEMO_TERMS) -> DataFrame:
    return memos_with_terms(read_table(spark, source_dir, "erp_transaction"), terms)


PAGE_COLUMNS = ("id", "tranid", "type", "lastmodifieddate")


def page(df: DataFrame, order: Sequence[str], offset: int, size: int, number: str = "row_number") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of a unique order, with their position in it.

    The sort-with-limit keeps at most ``offset + size`` rows per partition,
    so the whole table is never numbered; only the page itself is.
    """
    rows = df.orderBy(*order).offset(offset).limit(size)
    w = Window.orderBy(*order)
    return rows.withColumn(number, (F.row_number().over(w) + F.lit(offset)).cast("bigint"))


def page_of_transactions(spark: SparkSession, source_dir: str, offset: int = 100, size: int = 1000) -> DataFrame:
    current = current_transactions_of(read_table(spark, source_dir, "erp_transaction"))
    return page(current.select(*PAGE_COLUMNS), ["id"], offset, size).select("row_number", *PAGE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

FIND_MEMOS_WITH_TERMS_SQL = """
WITH m AS (
  SELECT DISTINCT id, memo FROM erp_transaction WHERE memo IS NOT NULL),
t AS (SELECT id, memo, list_sort(list_distinct(list_filter(['dorbel', 'sator', 'ña'],
        lambda x: contains(lower(memo), x)))) AS matched_terms FROM m)
SELECT id, memo, matched_terms FROM t WHERE len(matched_terms) > 0
"""
