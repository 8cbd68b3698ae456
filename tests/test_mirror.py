"""Replicas of source tables: late, repeated and deleted rows."""

from __future__ import annotations

import random

import pytest

from strata.plans import mirror
from tests.oracle import assert_same_rows

DDL = "seq long, op string, changed_at timestamp_ntz, landed_at timestamp_ntz, orderId string, orderCustomerId string, orderDate string, paymentMethod string, orderPlatform string"


def test_order_of_changes_does_not_matter(spark, tmp_path):
    random.seed(4)
    changes = [(n, random.choice(["I", "U", "U", "D", None, "X", "u", " U"]), None, None, f"o{random.randrange(30)}", f"c{n}", None, "card", None) for n in range(150)]
    expected = {}
    for row in changes:
        if row[1] in ("I", "U", "D"):
            expected[row[4]] = row
    expected = sorted((k, r[0], r[5]) for k, r in expected.items() if r[1] != "D")
    shuffled = random.sample(changes, len(changes)) + changes[:20]
    table = mirror.replica(spark, str(tmp_path), "orders", spark.createDataFrame([], DDL))
    for start in range(0, len(shuffled), 60):
        table.apply(spark.createDataFrame(shuffled[start:start + 60], DDL))
    assert sorted((r.orderId, r.seq, r.orderCustomerId) for r in table.rows().collect()) == expected
    again = mirror.replica(spark, str(tmp_path), "orders", spark.createDataFrame([], DDL))
    assert again.apply(spark.createDataFrame(changes, DDL)) == 0
    assert len(again.rows().collect()) == len(expected)


def test_stopped_run_changes_nothing(spark, tmp_path, monkeypatch):
    first = [(1, "I", None, None, "a", "c1", None, None, None), (2, "I", None, None, "b", "c2", None, None, None)]
    table = mirror.replica(spark, str(tmp_path), "orders", spark.createDataFrame([], DDL))
    assert table.apply(spark.createDataFrame(first, DDL)) == 2
    later = spark.createDataFrame([(3, "D", None, None, "a", "c1", None, None, None), (4, "U", None, None, "b", "c9", None, None, None)], DDL)
    with monkeypatch.context() as patch:
        patch.setattr(table.control, "append", lambda rows: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.apply(later)
    assert sorted(r.orderCustomerId for r in table.rows().collect()) == ["c1", "c2"]
    assert table.apply(later) == 2
    assert [tuple(r)[:3] for r in table.rows().select("orderId", "seq", "orderCustomerId").collect()] == [("b", 4, "c9")]


def test_mirrored_tables_match_sql(spark, odd_dir):
    assert_same_rows(mirror.mirror_source_tables(spark, odd_dir), odd_dir, mirror.MIRROR_SOURCE_TABLES_SQL)
