"""Bronze extracts and reports against reference SQL, and the extract job's state handling."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import bronze
from strata.plans.specs import read_table
from tests.oracle import assert_same_rows

CASES = [
    (bronze.ingest_bronze_transactions, bronze.INGEST_BRONZE_TRANSACTIONS_SQL),
    (bronze.ingest_full_snapshot, bronze.INGEST_FULL_SNAPSHOT_SQL),
    (bronze.bronze_partitions, bronze.BRONZE_PARTITIONS_SQL),
    (bronze.bronze_watermark_history, bronze.BRONZE_WATERMARK_HISTORY_SQL),
    (bronze.max_modified_date, bronze.MAX_MODIFIED_DATE_SQL),
    (bronze.register_bronze_tables, bronze.REGISTER_BRONZE_TABLES_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, table_dir), table_dir, sql)


def test_watermark_advances_and_boundary_day_is_reread(spark, tmp_path):
    rows = [("1", "01/06/2025"), ("2", "15/06/2025"), ("3", "bad"), ("4", "20/05/2025")]
    src = spark.createDataFrame(rows, "id string, lastmodifieddate string")
    job = bronze.BronzeExtractJob(spark, str(tmp_path / "bronze"), {"t": "2025-06-01"})
    out = job.run([bronze.Extract("t", src, ("id", "lastmodifieddate"))], "2025-06-30")
    assert out[0]["rows"] == 2 and str(out[0]["watermark"]) == "2025-06-15"
    again = job.run([bronze.Extract("t", src, ("id", "lastmodifieddate"))], "2025-07-01")
    assert again[0]["rows"] == 1
    landed = job.read("t").groupBy("execution_date").count().orderBy("execution_date").collect()
    assert [(r[0], r[1]) for r in landed] == [("2025-06-30", 2), ("2025-07-01", 1)]
    later = bronze.BronzeExtractJob(spark, str(tmp_path / "bronze"))  # knows only the files
    assert sorted(later.read("t").collect()) == sorted(job.read("t").collect())


def test_empty_incremental_run_writes_schema_only_partition(spark, tmp_path):
    src = spark.createDataFrame([("1", "01/01/2020")], "id string, lastmodifieddate string")
    job = bronze.BronzeExtractJob(spark, str(tmp_path / "bronze"), {"t": "2025-06-01"})
    out = job.run([bronze.Extract("t", src, ("id", "lastmodifieddate"))], "2025-06-30")
    assert out[0]["rows"] == 0 and str(out[0]["watermark"]) == "2025-06-01"
    leaf = tmp_path / "bronze" / "t" / "execution_date=2025-06-30"
    assert leaf.exists() and spark.read.parquet(str(leaf)).columns == ["id", "lastmodifieddate"]


def test_one_failing_table_leaves_the_others(spark, tmp_path):
    good = spark.createDataFrame([("1", "01/07/2025")], "id string, lastmodifieddate string")
    bad = spark.createDataFrame([("x",)], "id string").withColumn(
        "lastmodifieddate", F.raise_error(F.lit("source unavailable")))
    job = bronze.BronzeExtractJob(spark, str(tmp_path / "bronze"))
    out = {o["table_name"]: o for o in job.run([bronze.Extract("bad", bad, ("id", "lastmodifieddate")),
                                                bronze.Extract("good", good, ("id", "lastmodifieddate"))],
                                               "2025-07-02")}
    assert out["bad"]["status"] == "failed" and out["good"]["status"] == "succeeded"
    assert job.control.latest("bad") is None and job.control.latest("good") is not None


def test_register_layer_drops_vanished_partitions(spark, tmp_path):
    root = str(tmp_path / "layer")
    df = spark.createDataFrame([("a", "2025-01-01"), ("b", "2025-01-02"), ("c", "2025-01-02")],
                               "v string, execution_date string")
    df.write.partitionBy("execution_date").parquet(os.path.join(root, "t1"))
    tables = bronze.register_layer(spark, root, "layer_test")
    counts = {(r[0], r[1]): r[2] for r in bronze.registered_partition_counts(spark, "layer_test", tables).collect()}
    assert counts == {("t1", "2025-01-01"): 1, ("t1", "2025-01-02"): 2}
    import shutil
    shutil.rmtree(os.path.join(root, "t1", "execution_date=2025-01-01"))
    bronze.register_layer(spark, root, "layer_test")
    spark.catalog.refreshTable("layer_test.t1")
    counts = {(r[0], r[1]): r[2] for r in bronze.registered_partition_counts(spark, "layer_test", tables).collect()}
    assert counts == {("t1", "2025-01-02"): 2}


def test_a_failed_extract_is_an_error():
    outcomes = [{"table_name": "a", "status": "succeeded", "error": None}, {"table_name": "b", "status": "failed", "error": "gone"}]
    with pytest.raises(RuntimeError, match=r"b \(gone\)"):
        bronze.all_succeeded(outcomes)


def test_runs_caught_up_on_in_two_steps(spark, small_dir, tmp_path):
    landed = read_table(spark, small_dir, "erp_transaction")
    middle = sorted(r[0] for r in landed.select("execution_date").distinct().collect())[10]
    columns = ["table_name", "last_execution_date", "last_modified_date", "total_records"]
    for part in (landed.where(F.col("execution_date") <= middle), landed, landed):
        control = bronze.catch_up_runs(spark, str(tmp_path), part)
    assert sorted(map(repr, control.rows().select(columns).collect())) == sorted(
        map(repr, bronze.watermark_history(landed).select(columns).collect()))
