"""Reading the corpus tables, and saving what several later steps read."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps read the files, so neither a lost executor nor a second use runs
    the steps before it again.
    """
    path = os.path.join(run_folder(df.sparkSession, name), "part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's part out of ``folds``, the same in every run."""
    return F.crc32(doc_id.cast("string")) % folds
