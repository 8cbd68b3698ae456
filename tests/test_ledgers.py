"""Balances, stock history and missed changes against SQL, and their rules on small tables."""

from __future__ import annotations

import pytest

from strata.plans import missed_changes, receivables, stock_history
from tests.oracle import assert_same_rows

CASES = [(receivables.customer_balances, receivables.CUSTOMER_BALANCES_SQL),
         (stock_history.month_end_stock_value, stock_history.MONTH_END_STOCK_VALUE_SQL),
         (missed_changes.missed_changes, missed_changes.MISSED_CHANGES_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_sql(spark, data_root, tables, query, sql):
    assert_same_rows(query(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


def test_balance_returns_to_zero(spark):
    # Made up: amounts that doubles do not add up to zero.
    rows = [(7, "CustInvc", "2025-01-31", 0.1), (7, "CustInvc", "2025-02-01", 0.2), (7, "CustPymt", "2025-03-05", -0.3), (7, "CustPymt", None, None), (None, "CustInvc", "2025-01-01", 5.0)]
    found = receivables.balances_by_month(spark.createDataFrame(rows, "entity long, type string, trandate string, amount double")).collect()
    assert sorted((str(r.entity), str(r.month), r.balance, r.unvalued) for r in found) == [
        ("7", "2025-01-01", 0.1, 0), ("7", "2025-02-01", 0.3, 0), ("7", "2025-03-01", 0.0, 0), ("7", "None", 0.0, 1), ("None", "2025-01-01", 5.0, 0)]


def test_late_version_does_not_replace_a_newer_one(spark):
    # Made up: the change of 1 March lands after that of 5 March, and April brings nothing.
    balance = "item string, location string, binnumber string, inventorynumber string, inventorystatus string, quantityonhand string, lastmodifieddate string, execution_date string"
    rows = [("1", "2", None, None, None, "5", "05/03/2025", "2025-03-06"), ("1", "2", None, None, None, "9", "01/03/2025", "2025-05-02"),
            ("1", "2", "b", None, None, "-5", "01/05/2025", "2025-05-02")]
    items = [("1", "sku", "name", "2.5", "01/04/2025", "2025-04-30")]
    found = stock_history.month_end_stock(spark.createDataFrame(rows, balance), spark.createDataFrame(
        items, "id string, itemid string, displayname string, averagecost string, lastmodifieddate string, execution_date string")).collect()
    assert sorted((str(r.month_end), r.on_hand, r.unit_cost, r.stock_value) for r in found) == [
        ("2025-03-31", 5.0, None, None), ("2025-04-30", 5.0, 2.5, 12.5), ("2025-05-31", 0.0, 2.5, 0.0)]
