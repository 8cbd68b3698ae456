"""Folders of CSV tables: one file, or one folder of part files, for each table.

Values keep their quotes, commas, backslashes, line breaks and outer spaces.  A file with
line breaks in its values cannot be cut, so a table larger than a task should read comes as
a folder of part files, each with its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.lake import list_entries

SUFFIX = ".csv"
# A quote within a value is doubled; a backslash is a character like any other.
_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_tables(spark: SparkSession, folder: str) -> list[str]:
    """The names of the tables in ``folder``: those of its CSV files without their ending."""
    return [name[:-len(SUFFIX)] for name in list_entries(spark, folder) if name.lower().endswith(SUFFIX)]


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with every column as text; an empty field, quoted or not, is NULL."""
    rows = spark.read.options(**_FORMAT).option("multiLine", "true").csv(f"{folder.rstrip('/')}/{name}{SUFFIX}")
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def write_csv_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a table that :func:`read_csv_table` reads back as it is, but for empty texts, which become NULL."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    text.write.options(**_FORMAT).option("quoteAll", "true").option("emptyValue", "").csv(f"{folder.rstrip('/')}/{name}{SUFFIX}")
