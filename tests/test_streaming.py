"""Streaming pipelines: restarts, replays, late days and the landing pattern.

Every feed here is made up for the test and landed by the test itself, one
Parquet file per landed day, in several separate arrivals.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from strata.plans import warehouse
from strata.plans.specs import TRANSACTION
from strata.streaming import changefeeds as cf


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land(df, landing):
    """Append one file per landed day, as a source system would drop them."""
    (df.withColumn("landed_day", F.to_date("landed_at")).repartition("landed_day")
     .write.mode("append").partitionBy("landed_day").parquet(landing))


def customer_feed(spark):
    # Made-up customer changes over five landed days: inserts, updates, a delete,
    # an unknown operation, a repeat and two changes of one key on one day.
    t = dt.datetime
    data = [
        (1, "I", t(2024, 1, 1, 9), "c1", "Ann Lee", "a@x", "1", "Main 1", "ES", "Madrid"),
        (2, "I", t(2024, 1, 1, 10), "c2", "Bo Ng", "b@x", "2", "Elm 2", "FR", "Paris"),
        (3, "U", t(2024, 1, 2, 9), "c1", "Ann Lee", "a@x", "9", "Main 1", "ES", "Madrid"),
        (4, "U", t(2024, 1, 2, 11), "c1", "Ann Lee", "a@x", "8", "Main 1", "ES", "Madrid"),
        (4, "U", t(2024, 1, 2, 11), "c1", "Ann Lee", "a@x", "8", "Main 1", "ES", "Madrid"),
        (5, "D", t(2024, 1, 3, 9), "c2", "Bo Ng", "b@x", "2", "Elm 2", "FR", "Paris"),
        (6, "X", t(2024, 1, 3, 9), "c3", "Cy", "c@x", "3", None, "PT", "Porto"),
        (7, "U", t(2024, 1, 4, 9), "c3", "Cy Ray", "c@x", "3", "Oak 3", "PT", "Porto"),
        (8, "I", t(2024, 1, 5, 9), "c2", "Bo Ng", "b@y", "2", "Elm 2", "FR", "Lyon"),
    ]
    df = spark.createDataFrame(data, "seq bigint, op string, landed_at timestamp_ntz, customerId string, Name string, "
                                     "Email string, Phone string, Address string, Country string, City string")
    return df.withColumn("changed_at", F.col("landed_at")).select(
        *[c.split(" ")[0] for c in cf.CUSTOMER_FEED_DDL.split(", ")])


def run_customer_stream(spark, landing, root, files=1):
    query, sink = cf.stream_customer_dimension(spark, landing, root, files)
    cf.run_until_idle(query)
    return sink


def test_dimension_stream_restarts_and_late_days(spark, tmp_path):
    feed = customer_feed(spark)
    want = rows(warehouse.customer_dimension(feed))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "dim")
    day = F.to_date("landed_at")
    land(feed.where(day.isin("2024-01-01", "2024-01-03")), landing)
    run_customer_stream(spark, landing, root)
    # Jan 2 lands after Jan 3 was applied: the sink rewinds to a snapshot before it.
    land(feed.where(day == "2024-01-02"), landing)
    run_customer_stream(spark, landing, root)
    land(feed.where(day >= "2024-01-04"), landing)
    sink = run_customer_stream(spark, landing, root, files=2)
    assert rows(sink.current()) == want
    applied = sink.state().batch_id
    # A restart with nothing new adds no micro-batch and changes nothing.
    sink = run_customer_stream(spark, landing, root)
    assert sink.state().batch_id == applied
    assert rows(sink.current()) == want


def test_replayed_micro_batch_is_skipped(spark, tmp_path):
    feed = customer_feed(spark)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "dim")
    land(feed, landing)
    sink = run_customer_stream(spark, landing, root, files=10)
    before = rows(sink.current())
    last = sink.state().batch_id
    sink(spark.read.schema(cf.CUSTOMER_FEED_DDL).parquet(landing), last)
    assert sink.state().batch_id == last
    assert rows(sink.current()) == before


def order_feed(spark):
    # Made-up order changes over three days, a redelivered repeat and a bad date included.
    t = dt.datetime
    data = [(1, "I", t(2024, 2, 1, 8), "o1", "c1", "2024-01-31", "card", "web"),
            (2, "U", t(2024, 2, 1, 9), "o1", "c1", "2024-01-31", "cash", "web"),
            (2, "U", t(2024, 2, 1, 9), "o1", "c1", "2024-01-31", "cash", "web"),
            (3, "I", t(2024, 2, 2, 9), "o2", "c2", "31/01/2024", "card", "app"),
            (4, "D", t(2024, 2, 3, 9), "o1", "c1", "2025-02-01", None, "web")]
    df = spark.createDataFrame(data, "seq bigint, op string, landed_at timestamp_ntz, orderId string, "
                                     "orderCustomerId string, orderDate string, paymentMethod string, "
                                     "orderPlatform string")
    return df.withColumn("changed_at", F.col("landed_at")).select(
        *[c.split(" ")[0] for c in cf.ORDER_FEED_DDL.split(", ")])


def test_fact_stream_appends_each_change_once(spark, tmp_path):
    feed = order_feed(spark)
    want = rows(warehouse.order_facts(feed))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "facts")
    land(feed.where(F.to_date("landed_at") < "2024-02-03"), landing)
    cf.run_until_idle(cf.stream_order_facts(spark, landing, root, 1))
    land(feed.where(F.to_date("landed_at") >= "2024-02-03"), landing)
    cf.run_until_idle(cf.stream_order_facts(spark, landing, root, 1))
    cf.run_until_idle(cf.stream_order_facts(spark, landing, root, 1))
    assert rows(cf.order_fact_table(spark, root)) == want
    years = {p for p in os.listdir(os.path.join(root, cf.FACT_ORDERS)) if p.startswith("order_year_pk=")}
    assert years == {"order_year_pk=2024", "order_year_pk=2025", "order_year_pk=__HIVE_DEFAULT_PARTITION__"}


def transaction_batch(spark):
    # Made-up landed transaction rows as text: spellings that type alike, a repeat, blanks.
    cols = [*TRANSACTION.columns, "links", "execution_date"]
    base = {c: None for c in cols}
    data = []
    for run, ident, total, memo in [("2025-01-01", "1", "10.0", "a"), ("2025-01-01", "1", "10.00", "a"),
                                    ("2025-01-02", "1", "10", "a"), ("2025-01-02", "2", " ", ""),
                                    ("2025-01-03", "2", None, ""), ("2025-01-03", "3", "nan", "nan")]:
        data.append(tuple({**base, "id": ident, "foreigntotal": total, "memo": memo, "execution_date": run}[c]
                          for c in cols))
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols))


def test_silver_stream_is_the_distinct_typed_set(spark, tmp_path):
    landed = transaction_batch(spark)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "silver")
    write = lambda df: df.repartition("execution_date").write.mode("append").partitionBy("execution_date") \
        .parquet(landing)
    write(landed.where(F.col("execution_date") <= "2025-01-02"))
    with open(os.path.join(landing, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("made up: not a data file\n")
    query, sink = cf.stream_silver(spark, landing, root, max_files_per_trigger=1)
    cf.run_until_idle(query)
    write(landed.where(F.col("execution_date") == "2025-01-03"))
    # The same day landed again as a second file: a replayed file changes nothing.
    write(landed.where(F.col("execution_date") == "2025-01-01"))
    query, sink = cf.stream_silver(spark, landing, root, max_files_per_trigger=2)
    cf.run_until_idle(query)
    want = rows(warehouse_free_typed(landed))
    assert rows(sink.current()) == want
    assert sink.state().total_records == sum(want.values())


def warehouse_free_typed(landed):
    from strata.plans.silver import clean_batch
    return clean_batch(landed, TRANSACTION)
