"""Receivables, retention, baskets, the gold layer and the audit trail: against SQL, and their rules on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import bronze, change_history, gold, order_reports, receivables
from strata.plans.specs import TRANSACTION, read_table
from tests.oracle import assert_same_rows

CASES = [(receivables.open_invoices, receivables.OPEN_INVOICES_SQL),
         (order_reports.customer_retention, order_reports.CUSTOMER_RETENTION_SQL),
         (order_reports.products_bought_together, order_reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
         (order_reports.revenue_restatements, order_reports.REVENUE_RESTATEMENTS_SQL),
         (gold.load_gold_layer, gold.MONTHLY_ITEMS_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_sql(spark, data_root, tables, query, sql):
    assert_same_rows(query(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


def test_credits_settle_the_oldest_charges_first(spark):
    # Made up: the credit of 0.3 pays the undated charge, one of two on 1 May, and half of the other.
    rows = [(1, 7, "2025-05-01", 0.1), (2, 7, None, 0.15), (3, 7, "2025-05-01", 0.1), (4, 7, "2025-06-01", 5.0), (5, 7, "2025-07-01", -0.3),
            (6, None, "2025-12-31", 2.0), (7, None, "2026-01-01", -2.0), (8, 8, "2025-01-01", 1.0), (9, 8, "2025-01-01", -1.0)]
    landed = spark.createDataFrame(rows, "id long, entity long, trandate string, amount double").selectExpr("id", "entity", "cast(trandate as date) trandate", "amount")
    found = receivables.unsettled_charges(landed, "2025-12-31").collect()
    assert sorted((r.id, r.amount, r.open_amount, r.days_open) for r in found) == [(3, 0.1, 0.05, 244), (4, 5.0, 5.0, 213), (6, 2.0, 2.0, 0)]


def test_only_changed_fields_are_listed(spark):
    # Made up: the second row is a re-read in another spelling, the third a change, the fourth lands late.
    columns = ["id", "memo", "foreigntotal", "posting", "lastmodifieddate", "execution_date"]
    rows = [("1", "a", "386.0", "T", "01/05/2025", "2025-05-01"), ("1", "a", "3.86E2", "true", "2025-05-01", "2025-05-02"),
            ("1", None, "0.50", "T", "03/05/2025", "2025-05-03"), ("1", "a", "1E21", "F", "02/05/2025", "2025-05-09"), ("2", "x", "1", "T", None, "2025-05-01")]
    landed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = {(r.version, r.column_name): (str(r.changed_on), r.landed_on, r.old_value, r.new_value)
             for r in change_history.changes_between_versions(landed).collect()}
    late, last = dt.date(2025, 5, 9), dt.date(2025, 5, 3)
    assert found == {
        (2, "foreigntotal"): ("2025-05-02", late, "386", "1000000000000000000000"), (2, "posting"): ("2025-05-02", late, "true", "false"),
        (3, "foreigntotal"): ("2025-05-03", last, "1000000000000000000000", "0.5"), (3, "posting"): ("2025-05-03", last, "false", "true"),
        (3, "memo"): ("2025-05-03", last, "a", None)}


def test_every_version_after_the_first_has_a_change_or_another_date(spark, odd_dir):
    landed = read_table(spark, odd_dir, "erp_transaction")
    found = change_history.changes_between_versions(landed)
    assert found.count() == found.select("id", "version", "column_name").distinct().count() > 0
    assert not found.where("old_value <=> new_value").count()
    assert set(r[0] for r in found.select("column_name").distinct().collect()) <= set(TRANSACTION.columns)


def test_a_second_run_replaces_the_gold_rows(spark):
    first = gold.publish(spark.range(3), "gold_test", "numbers")
    assert first.count() == 3
    gold.publish(spark.range(2), "gold_test", "numbers")
    assert spark.table("gold_test.numbers").count() == 2


@pytest.mark.parametrize("table_dir", ["small_dir", "odd_dir"])
def test_bronze_spells_missing_values(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    found = bronze.bronze_with_null_text(spark, folder)
    for name in ("erp_transaction", "erp_item", "erp_inventory_balance"):
        source = read_table(spark, folder, name)
        want = sorted((r.execution_date, sorted((c, "null" if v is None or v == "nan" else v) for c, v in r.asDict().items() if c != "execution_date"))
                      for r in source.collect())
        assert sorted((r.execution_date, sorted(r.record.items())) for r in found.where(found.table_name == name).collect()) == want


def test_missing_values_stay_null_unless_asked(spark, tmp_path):
    rows = spark.createDataFrame([("1", None, "2025-05-01"), ("nan", "", "2025-05-02")], "id string, memo string, execution_date string")
    for null_text, want in ((False, [("1", None), ("nan", "")]), (True, [("1", "null"), ("null", "")])):
        job = bronze.BronzeExtractJob(spark, str(tmp_path / str(null_text)), null_text=null_text)
        job.land_history("t", rows)
        job.run([bronze.Extract("u", rows.drop("execution_date"), ("id", "memo"), incremental=False)], "2025-05-03")
        for table in ("t", "u"):
            assert sorted(((r.id, r.memo) for r in job.read(table).collect()), key=str) == sorted(want, key=str)
