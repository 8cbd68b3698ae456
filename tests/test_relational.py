"""Relational operators against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.operators.relational import join_spread, latest_per_key, money_sum, not_in, top_k, union_common
from strata.sources.lake import append_partitioned


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}"
        rows.append((key, rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b", "c"]), i % 5))
    rows += rows[:30]  # exact repeats
    df = spark.createDataFrame(rows, "k string, o1 int, o2 string, v int")
    got = {r["k"]: (r["o1"], r["o2"], r["v"]) for r in latest_per_key(df, ["k"], [F.col("o1"), F.col("o2")]).collect()}

    def sort_key(row):
        return (row[1] is not None, row[1] or 0, row[2] is not None, row[2] or "", row[3])

    want = {}
    for row in rows:
        if row[0] not in want or sort_key(row) > sort_key(want[row[0]]):
            want[row[0]] = row
    assert got == {k: v[1:] for k, v in want.items()}


def test_top_k_is_a_global_order(spark):
    df = spark.range(1000).withColumn("score", (F.col("id") * 37) % 101).repartition(7)
    got = [r["id"] for r in top_k(df, [F.col("score").desc(), F.col("id").asc()], 5).orderBy("rank").collect()]
    want = sorted(range(1000), key=lambda i: (-((i * 37) % 101), i))[:5]
    assert got == want


def test_not_in_null_semantics(spark):
    fact = spark.createDataFrame([("a",), ("z",), (None,)], "fk string")
    dim = spark.createDataFrame([("a",), (None,)], "pk string")
    assert sorted(r[0] for r in not_in(fact, "fk", dim, "pk", dim_empty=False).collect()) == ["z"]
    empty = spark.createDataFrame([], "pk string")
    got = [r[0] for r in not_in(fact, "fk", empty, "pk", dim_empty=True).collect()]
    assert len(got) == 3 and set(got) == {"a", "z", None}


def test_union_common_drops_one_sided_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, old string")
    b = spark.createDataFrame([(2, "y", "new")], "id int, old string, added string")
    out = union_common(a, b, False, False)
    assert out.columns == ["id", "old"]
    assert sorted(r["id"] for r in out.collect()) == [1, 2]


def test_money_sum_counts_every_value_once(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", -0.3), ("b", 1e30), ("b", 1.0), ("c", 1e-12), ("d", None), ("e", 2.5), ("e", None)]
    sums = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(money_sum("v").alias("v"))
    assert {r.k: r.v for r in sums.collect()} == {"a": 0.0, "b": 1e30, "c": 1e-12, "d": None, "e": 2.5}


def test_partitions_are_written_in_order(spark, tmp_path):
    path = str(tmp_path / "sorted")
    rows = spark.range(1000).selectExpr("id % 3 as day", "(id * 7919) % 1000 as n").repartition(4)
    append_partitioned(rows, path, ["day"], [F.desc("n")])
    for file in (tmp_path / "sorted").glob("day=*/*.parquet"):
        values = [r.n for r in spark.read.parquet(str(file)).collect()]
        assert values == sorted(values, reverse=True)


def test_join_spread_deals_a_frequent_key_and_keeps_every_pair(spark):
    left = spark.createDataFrame([("hot", i) for i in range(400)] + [("cold", 1), ("cold", 1), (None, 2), ("alone", 3)], "k string, a int")
    right = spark.createDataFrame([("hot", i) for i in range(30)] + [("cold", 7), ("cold", 7), (None, 8), ("other", 9)], "r string, b int")
    got = join_spread(left, right.hint("shuffle_hash"), "k", "r", left.select("k"), rows_per_share=500)
    assert got.columns == ["k", "a", "r", "b"]
    want = left.join(right, F.col("k") == F.col("r"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a result would be put together again
    try:
        per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(per_task) < 12_000  # a plain join leaves all 12,000 rows of the frequent key in one task
