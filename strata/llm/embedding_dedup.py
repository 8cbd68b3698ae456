"""Near-duplicate embeddings by a dual traversal of a cover tree.

The tree's upper levels are centres whose covering radii halve from level to level,
chosen on a bounded sample; every vector then hangs below the deepest centre that covers
it, or stays with the root.  A vector is compared with another node's members only if
the node's radius lets one of them be near enough, so no pair above the threshold is
lost, whatever the sample was.  Nodes on the last level are so narrow that all members
are linked and need no comparison.  Members of larger nodes are compared in blocks.

Vectors that spread evenly over many dimensions have no such centres and stay with the
root; all of them are then compared with each other, as any exact search has to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.tables import saved, table

SAMPLE = 2048   # vectors that centres are chosen from
SUPPORT = 8     # of these, how many a centre has to cover
LEVELS = 3
BLOCK = 8192    # members of a node that are compared at once
ROOT = -1


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1; those without a direction are left out."""
    for batch in batches:
        ids, units = [], []
        for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            if vec_id is None or not values.is_valid or not len(values) or values.values.null_count:
                continue
            x = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x = x / largest
                ids.append(vec_id)
                units.append((x / np.sqrt(x @ x)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _matrix(units: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def choose_centres(sample: np.ndarray, narrowest: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres and their radii, the narrowest first; each level keeps to what the one above covers."""
    centres, radii = [], []
    groups = [np.arange(len(sample))] if len(sample) else []
    for level in reversed(range(LEVELS)):
        radius, below = narrowest * 2**level, []
        for left in groups:
            while len(left) >= SUPPORT:
                near = _apart(sample[left[:1]], sample[left])[0] <= radius
                if near.sum() >= SUPPORT:
                    centres.append(sample[left[0]])
                    radii.append(radius)
                    below.append(left[near])
                near[0] = True
                left = left[~near]
        groups = below
    return np.array(centres[::-1]).reshape(len(centres), sample.shape[1] if sample.ndim == 2 else 0), np.array(radii[::-1])


def _place(batches: Iterator[pa.RecordBatch], centres: np.ndarray, radii: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    """Each vector at home in its node, and as a visitor in earlier nodes that may hold a partner."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            rows, home = np.arange(len(part)), np.full(len(part), len(centres))
            visitors, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(centres):
                away = _apart(_matrix(part.column("unit")), centres)
                covered = away <= radii
                home = np.where(covered.any(1), covered.argmax(1), len(centres))
                visitors, nodes = np.nonzero((away <= radii + reach + 1e-9) & (np.arange(len(centres)) < home[:, None]))
            home[home == len(centres)] = ROOT
            taken = pa.array(np.concatenate([rows, visitors]))
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(taken), part.column("unit").take(taken), pa.array(np.concatenate([home, nodes])),
                 pa.array(np.arange(len(taken)) >= len(rows))], ["vec_id", "unit", "node", "visits"])


def _spread(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label of their component; each label is its own before and after."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        # A link is settled only once both ends have the same root: other labels may still change.
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        open_links = labels[a] != labels[b]
        a, b = a[open_links], b[open_links]


def _compare(members: pa.Table, cosine: float) -> pa.Table:
    """Links between the two sides of one pair of blocks; one side alone is compared with itself."""
    members = members.combine_chunks().sort_by("vec_id")
    ids, units = members["vec_id"].to_numpy(), _matrix(members["unit"].combine_chunks())
    second = members["second"].to_numpy(zero_copy_only=False)
    ours, theirs = np.flatnonzero(~second), np.flatnonzero(second)
    alone = not members["two"][0].as_py()
    if alone:
        theirs = ours
    counts, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ours), 256):
        rows = ours[start:start + 256]
        a, b = np.nonzero(units[rows] @ units[theirs].T >= cosine)
        a, b = rows[a], theirs[b]
        other = ids[a] != ids[b]
        a, b = a[other], b[other]
        counts += np.bincount(a, minlength=len(ids))
        if not alone:
            counts += np.bincount(b, minlength=len(ids))
        _spread(labels, a, b)
    linked = np.flatnonzero(counts)
    return pa.table({"vec_id": ids[linked], "low": ids[labels[linked]], "n_links": counts[linked]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group vectors that have a cosine of ``cosine`` or more, judged in double precision.

    ``vectors`` needs vec_id (integer) and embedding (numbers, all of one length).
    Returns, for each row, vec_id, n_links (other vectors linked directly), component_id
    (the smallest vec_id reachable over links, itself included) and kept (whether that is
    its own).  Vectors that are null, empty or zero, or hold null, NaN or infinite values,
    link with nothing.  Repeated rows are one vector with repeated results.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    units = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_units, "vec_id long, unit binary")
    units = saved(units.distinct(), "units")
    sample = [np.frombuffer(r.unit) for r in units.orderBy(F.xxhash64("vec_id"), "unit").limit(SAMPLE).collect()]
    narrowest = reach / 2 * (1 - 1e-9)
    centres, radii = choose_centres(np.array(sample), narrowest)
    placed = units.mapInArrow(partial(_place, centres=centres, radii=radii, reach=reach), "vec_id long, unit binary, node long, visits boolean")
    placed = saved(placed, "placed")
    linked = [n for n, radius in enumerate(radii) if radius == narrowest]
    narrow = placed.where(~F.col("visits") & F.col("node").isin(linked))
    # Sizes of a bounded number of nodes decide into how many blocks each is cut.
    blocks = placed.groupBy("node").agg(
        F.ceil(F.count_if(~F.col("visits")) / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count_if("visits") / BLOCK).cast("int").alias("guests"))
    cut = placed.join(F.broadcast(blocks), "node").withColumn("block", F.expr("pmod(xxhash64(vec_id, 1), if(visits, guests, homes))"))
    home = cut.where(~F.col("visits"))
    wide = home.where(~F.col("node").isin(linked))

    def pairs(rows: DataFrame, first: str, second: str, is_second: str, two: str) -> DataFrame:
        return rows.select("node", F.expr(first).alias("a"), F.expr(second).alias("b"), "vec_id", "unit", F.expr(is_second).alias("second"), F.expr(two).alias("two"))

    tasks = (
        pairs(wide.withColumn("other", F.explode(F.expr("sequence(0, homes - 1)"))),
              "least(block, other)", "greatest(block, other)", "block > other", "block <> other")
        .union(pairs(home.where("guests > 0").withColumn("other", F.explode(F.expr("sequence(0, guests - 1)"))), "block", "-1 - other", "false", "true"))
        .union(pairs(cut.where("visits and homes > 0").withColumn("other", F.explode(F.expr("sequence(0, homes - 1)"))), "other", "-1 - block", "true", "true")))

    def compare(members: pa.Table) -> pa.Table:
        return _compare(members, cosine)

    found = saved(tasks.groupBy("node", "a", "b").applyInArrow(compare, "vec_id long, low long, n_links long"), "links")
    full = narrow.groupBy("node").agg(F.min("vec_id").alias("low"), (F.count("*") - 1).alias("n_links"))
    found = found.union(narrow.select("vec_id", "node").join(F.broadcast(full), "node").select("vec_id", "low", "n_links"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    labels = components(found.select("vec_id", "low")).toDF("vec_id", "low")
    return (
        vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(labels, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("low", "vec_id").alias("component_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return similar_vectors(table(spark, folder, "embeddings"))
