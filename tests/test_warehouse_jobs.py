"""The dimension and fact jobs load every change once, whenever they run or stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import warehouse
from strata.streaming.changefeeds import CUSTOMER_FEED_DDL, ORDER_FEED_DDL, customer_dimension_sink

NOON = dt.datetime(2025, 3, 2, 12)


def _landed(seq: int) -> dt.datetime:
    """Six changes a day from 1 March, four hours apart."""
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=4 * seq)


def _orders(spark, until=dt.datetime.max):
    # Made-up orders.
    rows = [(n, "IUD"[n % 3], _landed(n), _landed(n), f"o{n % 7}", f"c{n % 4}", "2025-02-28", "card", "web")
            for n in range(18) if _landed(n) <= until]
    return spark.createDataFrame(rows, ORDER_FEED_DDL)


def _customers(spark, until=dt.datetime.max):
    # Made-up customers.
    rows = [(n, "IUU"[n % 3], _landed(n), _landed(n), f"c{n % 4}", "Ann Example", f"{n}@example.org", str(n), "1 Road", "UK", "Leeds")
            for n in range(18) if _landed(n) <= until]
    return spark.createDataFrame(rows, CUSTOMER_FEED_DDL)


CASES = [(warehouse.order_fact_job, _orders, "table"), (warehouse.customer_dimension_job, _customers, "current")]


def _rows(job, read):
    return sorted(map(repr, getattr(job, read)().collect()))


@pytest.mark.parametrize("make,feed,read", CASES, ids=["facts", "dimension"])
def test_every_change_is_loaded_once(spark, tmp_path, monkeypatch, make, feed, read):
    clean = make(spark, str(tmp_path / "clean"))
    assert clean.run(feed(spark), warehouse.FEED_COMPLETE)
    expected = _rows(clean, read)
    assert len(expected) == 18 if read == "table" else expected

    stopped = make(spark, str(tmp_path / "stopped"))
    with monkeypatch.context() as patch:
        patch.setattr(stopped.control, "append", lambda rows: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            stopped.run(feed(spark), warehouse.FEED_COMPLETE)
    assert _rows(stopped, read) == []
    assert stopped.run(feed(spark), warehouse.FEED_COMPLETE)
    assert _rows(stopped, read) == expected
    assert not stopped.run(feed(spark), warehouse.FEED_COMPLETE)

    midday = make(spark, str(tmp_path / "midday"))
    assert midday.run(feed(spark, NOON), NOON)
    assert midday.run(feed(spark), warehouse.FEED_COMPLETE)
    assert _rows(midday, read) == expected


@pytest.mark.parametrize("make,feed,read", CASES, ids=["facts", "dimension"])
def test_changes_without_landing_time_are_loaded_by_the_run_that_first_sees_them(spark, tmp_path, make, feed, read):
    def undated(seqs):  # made up: some changes come without a landing time
        return feed(spark).withColumn("landed_at", F.when(~F.col("seq").isin(*seqs), F.col("landed_at")))

    once = make(spark, str(tmp_path / "once"))
    once.run(undated([1, 9, 13]), warehouse.FEED_COMPLETE)
    thrice = make(spark, str(tmp_path / "thrice"))
    assert thrice.run(undated([1, 9, 13]).where("seq not in (9, 13)"), NOON)
    assert thrice.run(undated([1, 9, 13]).where("seq <> 13"), NOON)
    assert thrice.run(undated([1, 9, 13]), warehouse.FEED_COMPLETE)
    assert _rows(thrice, read) == _rows(once, read)
    assert not thrice.run(undated([1, 9, 13]), warehouse.FEED_COMPLETE)
    assert _rows(thrice, read) == _rows(once, read)


def test_stream_places_changes_without_landing_time_first(spark, tmp_path):
    # Made up: change 9 comes without a landing time, in the second micro-batch.
    feed = _customers(spark).withColumn("landed_at", F.when(F.col("seq") != 9, F.col("landed_at")))
    sink = customer_dimension_sink(spark, str(tmp_path))
    sink(feed.where("seq < 6"), 0)
    sink(feed.where("seq >= 6"), 1)
    assert _rows(sink, "current") == sorted(map(repr, warehouse.customer_dimension(feed).collect()))
