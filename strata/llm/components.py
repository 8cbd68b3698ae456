"""Connected components of a link table, labelled by their smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

LINKS = "node bigint, low bigint"


class Groups:
    """Union-find over integer ids; each group's root is its smallest id."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        top = x
        while (up := self.parent.get(top, top)) != top:
            top = up
        while x != top:
            self.parent[x], x = top, self.parent.get(x, x)
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by stars around their smallest ids."""
    for batch in batches:
        groups = Groups()
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            groups.join(a, b)
        nodes = list(groups.parent)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([groups.root(x) for x in nodes], pa.int64())], ["node", "low"])


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one id, which hangs on none."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    open_ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return open_ends.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """For a table of two id columns, each linked id (``node``) with the smallest id it reaches (``low``).

    The smallest id of a component is no ``node`` itself.  Each round hangs every
    id's larger neighbours, then its smaller ones, on its smallest neighbour; the
    number of rounds grows with the logarithm of the longest chain.  Sums are taken
    before rows move and the joins may be split, so a hub with a third of all
    links does not meet in one task.
    """
    links = saved(links.toDF("node", "low").where("node <> low").mapInArrow(_shorten, LINKS).distinct(), "components")
    while not _is_settled(links):
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        up = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        least = up.groupBy("node").agg(F.min("low").alias("least"))
        down = up.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = down.union(least).mapInArrow(_shorten, LINKS).distinct()
        links = saved(stars, "components")
    return links
