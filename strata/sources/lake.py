"""Reading and writing lake folders: snapshots, partitioned appends, control tables.

Tables are never updated in place.  A job computes the next version of a
table, writes it to a new folder, and only then appends a control-table row
that names the folder.  Readers follow the newest control row, so a run that
stops between the data write and the state write leaves the previous version
current, and rerunning it gives the same table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging, scratch)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_or_empty(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when it does not exist yet."""
    if path and path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def new_snapshot_path(root: str, table: str, run_ts: dt.datetime | None = None) -> str:
    """``<root>/<table>/<table>_<yyyymmdd>_<HHMMSS>_<id>``: a folder no earlier run used."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    return os.path.join(root, table, f"{table}_{stamp}_{uuid.uuid4().hex[:8]}")


def write_snapshot(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Write a full table version to a new folder (Snappy Parquet).

    ``rebalance`` lets adaptive execution size the output files instead of
    funnelling everything through one task.
    """
    out = df.hint("rebalance") if rebalance else df
    out.write.mode("errorifexists").parquet(path)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    Steps that follow read the files, so neither a second use nor a lost executor
    runs the steps before again.
    """
    path = os.path.join(run_folder(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_partitioned(df: DataFrame, path: str, keys: list[str], sort_within: list | None = None) -> None:
    """Append rows to a folder partitioned by ``keys``; an empty frame writes no partition.

    Rows are rebalanced on the keys, so each partition folder gets few files,
    while adaptive execution still splits a partition value holding many rows.
    """
    out = df.hint("rebalance", *keys)
    if sort_within:
        out = out.sortWithinPartitions(*keys, *sort_within)  # the writer sorts again unless the keys come first
    out.write.mode("append").partitionBy(*keys).parquet(path)


class ControlTable:
    """Append-only state rows (watermarks, applied batches) kept as Parquet.

    Each append writes one small file into a folder of its own, so appends
    made concurrently (tables extracted in parallel) never share a commit
    folder; the newest row per table is the state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def rows(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.path)

    def latest(self, table_name: str, order_column: str = "updated_at"):
        """The newest state row of ``table_name`` as a ``Row``, or None."""
        rows = (self.rows().where(F.col("table_name") == table_name)
                .orderBy(F.col(order_column).desc()).limit(1).collect())
        return rows[0] if rows else None

    def append(self, values: list[dict]) -> None:
        if values:
            self.append_rows(self.spark.createDataFrame(values, self.schema))

    def append_rows(self, rows: DataFrame) -> None:
        """Append state rows that Spark worked out, such as those of many runs caught up on at once."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        folder = os.path.join(self.path, f"append_{stamp}_{uuid.uuid4().hex[:8]}")
        rows.coalesce(1).write.mode("errorifexists").parquet(folder)
