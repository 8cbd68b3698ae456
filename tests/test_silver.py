"""Silver tables grow by the rows that are new, and only their months are read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans.silver import SilverMergeJob, clean_batch, new_rows, type_rows
from strata.plans.specs import ITEM, TRANSACTION, read_table


def _set(df):
    return sorted(map(repr, df.collect()))


def test_daily_runs_give_the_set_of_all_rows(spark, odd_dir, tmp_path):
    landed = read_table(spark, odd_dir, "erp_item")
    days = sorted(r[0] for r in landed.select("execution_date").distinct().collect())
    job = SilverMergeJob(spark, str(tmp_path), ITEM)
    for until in (days[0], days[len(days) // 2], days[-1]):
        state = job.run(landed, until)
        assert state["total_records"] == job.current().count()
    assert _set(job.current()) == _set(clean_batch(landed, ITEM))
    before = _set(job.current())
    assert job.run(landed)["snapshot_path"] is None  # the boundary day again, without anything new
    assert _set(job.current()) == before


def test_stopped_run_is_repeated(spark, small_dir, tmp_path, monkeypatch):
    landed = read_table(spark, small_dir, "erp_item")
    job = SilverMergeJob(spark, str(tmp_path), ITEM)
    with monkeypatch.context() as patch:
        patch.setattr(job.control, "append", lambda rows: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            job.run(landed)
    assert job.current().count() == 0
    job.run(landed)
    assert _set(job.current()) == _set(clean_batch(landed, ITEM))


def test_unlisted_columns_stay_text(spark, tmp_path):
    # Made up: a field that the source gains between two runs.
    job = SilverMergeJob(spark, str(tmp_path), ITEM)
    job.run(spark.createDataFrame([("1", "2025-01-01", "05/01/2025")], "id string, execution_date string, lastmodifieddate string"))
    later = spark.createDataFrame([("1", "2025-01-02", "05/01/2025", None), ("2", "2025-01-02", None, " 007 ")],
                                  "id string, execution_date string, lastmodifieddate string, colour string")
    assert job.run(later)["total_records"] == 2
    assert sorted((r.id, r.colour) for r in job.current().collect()) == [(1, None), (2, " 007 ")]


def test_only_months_of_the_batch_are_read(spark, small_dir, tmp_path):
    landed = read_table(spark, small_dir, "erp_transaction")
    job = SilverMergeJob(spark, str(tmp_path), TRANSACTION)
    job.run(landed)
    batch = type_rows(landed.where("lastmodifieddate = '05/03/2025'"), TRANSACTION)
    fresh = new_rows(job._rows([]), batch, TRANSACTION)
    assert fresh.count() == 0
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert any("month#" in scan.split("], ")[0] for scan in plan.split("PartitionFilters: ")[1:])


def test_catching_up_leaves_the_state_of_daily_runs(spark, odd_dir, tmp_path):
    landed = read_table(spark, odd_dir, "erp_item")
    days = sorted(r[0] for r in landed.select("execution_date").distinct().collect())[:4]
    landed = landed.where(F.col("execution_date").isin(days))
    daily, at_once = SilverMergeJob(spark, str(tmp_path / "daily"), ITEM), SilverMergeJob(spark, str(tmp_path / "once"), ITEM)
    for day in days:
        daily.run(landed, day)
    at_once.catch_up(landed.where(F.col("execution_date") <= days[1]))
    at_once.catch_up(landed)
    at_once.catch_up(landed)
    columns = ["last_bronze_execution_date", "partitions_read", "total_records"]
    assert _set(at_once.control.rows().select(columns)) == _set(daily.control.rows().select(columns))
    assert _set(at_once.current()) == _set(daily.current())
    assert at_once.state().last_bronze_execution_date.isoformat() == days[-1]
