"""Changes without a landing time: which of them a job has loaded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.sources.lake import ControlTable, list_folders


class UndatedChanges:
    """Remembers by ``seq`` the changes without ``landed_at`` that a job has loaded.

    They belong to no day, so the last day applied does not tell whether they are loaded.
    Each run lists its own under ``root``.  A list counts once the control table names the
    folder that the run wrote, so what a stopped run has listed is loaded again.
    """

    def __init__(self, spark: SparkSession, root: str, control: ControlTable):
        self.spark, self.root, self.control = spark, root, control

    def take(self, feed: DataFrame, written: str) -> DataFrame | None:
        """The undated changes not loaded yet, listed for the run that writes folder ``written``; None without any."""
        undated = feed.where("landed_at is null")
        if undated.isEmpty():
            return None
        runs = {os.path.basename(r[0]) for r in self.control.rows().select("snapshot_path").distinct().collect()}
        lists = [os.path.join(self.root, name) for name in list_folders(self.spark, self.root) if name in runs]
        seqs = undated.select("seq").distinct()
        if lists:
            seqs = seqs.join(self.spark.read.schema("seq bigint").parquet(*lists), "seq", "left_anti")
        path = os.path.join(self.root, os.path.basename(written))
        seqs.write.parquet(path)
        taken = self.spark.read.schema("seq bigint").parquet(path)
        return None if taken.isEmpty() else undated.join(taken, "seq", "left_semi").select(*feed.columns)
