"""Walks along the links of a table, level by level.

Each level is one join with the links and one aggregation, written out before the next
begins, so plans stay short and the work is spread by key however deep the graph is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import money_sum, union_by_name
from strata.sources.lake import materialized


def reachable(links: DataFrame) -> DataFrame:
    """All (parent, item, min_level) with a way from ``parent`` down to ``item``; ends on loops too.

    ``links`` holds distinct (parent, item).  A pair is followed further only when it is
    first found, which is on its shortest way.
    """
    levels = [materialized(links.select("parent", "item", F.lit(1).alias("min_level")), "reachable")]
    down = links.select(F.col("parent").alias("item"), F.col("item").alias("next"))
    while not levels[-1].isEmpty():
        further = levels[-1].join(down, "item").select("parent", F.col("next").alias("item")).distinct()
        further = further.join(union_by_name(levels), ["parent", "item"], "left_anti")
        levels.append(materialized(further.withColumn("min_level", F.lit(len(levels) + 1)), "reachable"))
    return union_by_name(levels)


def path_totals(links: DataFrame) -> DataFrame:
    """What one ``parent`` takes of every item below it.

    ``links`` has parent, item and quantity; equal pairs are links of their own.  Returns
    parent, item, min_level, total_quantity and is_leaf.  The total adds up, over all ways
    down to the item, the product of the quantities on the way.  It is NULL if a quantity on
    any way is, or if a way passes a loop, since there is no end to such ways then.
    """
    edges = materialized(links.groupBy("parent", "item").agg(
        money_sum("quantity").alias("quantity"), F.max(F.col("quantity").isNull()).alias("unknown")), "links")
    pairs = reachable(edges.select("parent", "item"))
    looping = materialized(pairs.where("parent = item").select(F.col("parent").alias("node")), "looping")
    # Ways that begin at, end at or pass a node of a loop.
    above = pairs.join(looping, F.col("item") == F.col("node")).select("parent", "node").union(looping.select("node", "node"))
    below = pairs.join(looping, F.col("parent") == F.col("node")).select("node", "item").union(looping.select("node", "node"))
    endless = above.join(below, "node").select("parent", "item").distinct().withColumn("endless", F.lit(True))

    # Without those nodes the graph has no loops, so its levels come to an end.
    free = materialized(edges.join(looping, F.col("parent") == F.col("node"), "left_anti")
                        .join(looping, F.col("item") == F.col("node"), "left_anti"), "free_links")
    down = free.toDF("item", "next", "times", "next_unknown")
    levels = [free]
    while not levels[-1].isEmpty():
        further = levels[-1].join(down, "item").groupBy("parent", "next").agg(
            money_sum(F.col("quantity") * F.col("times")).alias("quantity"), F.max(F.col("unknown") | F.col("next_unknown")).alias("unknown"))
        levels.append(materialized(further.withColumnRenamed("next", "item"), "path_level"))
    totals = union_by_name(levels).groupBy("parent", "item").agg(money_sum("quantity").alias("total"), F.max("unknown").alias("unknown"))

    built = edges.select(F.col("parent").alias("item")).distinct().withColumn("built", F.lit(True))
    known = F.col("endless").isNull() & ~F.col("unknown")
    return (pairs.join(totals, ["parent", "item"], "left").join(endless, ["parent", "item"], "left").join(built, "item", "left")
            .select("parent", "item", "min_level", F.when(known, F.col("total")).alias("total_quantity"), F.col("built").isNull().alias("is_leaf")))
