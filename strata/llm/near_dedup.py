"""Near-duplicate documents by a Hamming join of MinHash signatures.

A signature is ``CHUNKS * WIDTH`` minima of a document's shingle set, cut to 16 bits
each.  Two signatures that differ in at most ``CHUNKS * (ERRORS + 1) - 1`` places have
a chunk with at most ``ERRORS`` differences (pigeonhole), so they share one of that
chunk's keys: the chunk with each choice of ``ERRORS`` places left out.  With the
values below all pairs with at most 11 of 20 differences meet; a pair at similarity
0.8 stays apart once in 90,000 times.  Links are confirmed on full shingle sets.

Within a bucket of equal keys, documents are compared with a few members first.  Those
linked so are one component; only pairs between different components follow.  Pairs
are made only where further signatures of one bit per minimum allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.tables import saved, table
from strata.llm.words import Words, mix, shingle_sets, slices

CHUNKS, WIDTH, ERRORS = 4, 5, 2
PLACES = CHUNKS * WIDTH
TURNS = 2  # members of a bucket that all others are measured against
# Signatures of one bit per minimum, in 64-bit columns: the short one for comparisons with a
# few members, the long one for those among all that are left.
LONG = [f"bits_{k}" for k in range(32)]
SHORT = LONG[:8]
_BIT_SEEDS = mix(np.arange(101, 101 + 64 * len(LONG), dtype=np.uint64)) | np.uint64(1)
_SEEDS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(Words(batch.column("text"), fold_case=True), shingle)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        signatures = np.zeros((len(sets), PLACES), np.uint16)
        digests = np.zeros((len(sets), 2), np.uint64)
        if len(full):
            values, begins = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k, seed in enumerate(_SEEDS):
                minima = np.minimum.reduceat(values * seed ^ (values >> np.uint64(29)), begins)
                signatures[full, k] = mix(minima) & np.uint64(0xFFFF)
            digests[full, 0] = np.add.reduceat(values, begins)
            digests[full, 1] = np.add.reduceat(mix(values), begins)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("print"), pa.array(sizes, pa.int64()), *(pa.array(digests[:, k].view(np.int64)) for k in (0, 1)),
             pa.array([s.tobytes() for s in signatures], pa.binary())],
            ["doc_id", "print", "n_shingles", "set_a", "set_b", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, PLACES).astype(np.uint64)
        for chunk in range(CHUNKS):
            for n, places in enumerate(combinations(range(WIDTH), WIDTH - ERRORS)):
                key = np.full(len(batch), chunk * 100 + n, np.uint64)
                for place in places:
                    key = key << np.uint64(16) ^ signatures[:, chunk * WIDTH + place]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(key).view(np.int64)), batch.column("doc_id")], ["key", "doc_id"])


def _bits(batches: Iterator[pa.RecordBatch], shingle: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(Words(batch.column("text"), fold_case=True), shingle)
        values, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        bits = np.zeros((len(sets), 64 * len(columns)), bool)
        shifted, turned = values >> np.uint64(29), np.empty_like(values)
        for k in range(bits.shape[1]):
            np.multiply(values, _BIT_SEEDS[k], out=turned)
            turned ^= shifted
            bits[:, k] = mix(np.minimum.reduceat(turned, begins)) & np.uint64(1)
        parts = np.packbits(bits, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(part) for part in parts.T)], ["doc_id", *columns])


def _may_link(percent: int, columns: list[str]) -> str:
    """Whether the bits of ``x`` and ``y`` are close enough for a link.

    Bits of unequal minima differ half of the time; five standard deviations more are let through.
    """
    share, bits = (1 - percent / 100) / 2, 64 * len(columns)
    most = int(bits * share + 5 * (bits * share * (1 - share)) ** 0.5)
    return " + ".join(f"bit_count(x.{part} ^ y.{part})" for part in columns) + f" <= {most}"


def _sets_by_id(batch: pa.RecordBatch, ids: str, text: str, shingle: int) -> list[np.ndarray]:
    """The shingle set of each row; a text that many pairs share is cut into words once."""
    _, first, place = np.unique(batch.column(ids).to_numpy(), return_index=True, return_inverse=True)
    texts = pa.RecordBatch.from_arrays([batch.column(text).take(pa.array(first))], ["text"])
    sets = [s for part in slices(iter([texts]), "text") for s in shingle_sets(Words(part.column("text"), fold_case=True), shingle)]
    return [sets[k] for k in place]


def _links(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        linked = []
        for a, b in zip(_sets_by_id(batch, "doc_id", "text", shingle), _sets_by_id(batch, "other", "other_text", shingle)):
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["doc_id", "other"]).filter(pa.array(linked, pa.bool_()))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are not read.
    Returns, for each row, doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether that is
    its own).  Words are split at ASCII white space with A-Z lower-cased; a text with
    fewer than ``shingle`` words is one shingle.  Null or wordless texts have no
    shingles and no links.  Of rows that share a doc_id, the one with the largest set
    speaks for all of them.  A null doc_id is returned, linked with nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("print"), "text")
    sketches = saved(rows.mapInArrow(
        partial(_sketch, shingle=shingle), "doc_id long, print long, n_shingles long, set_a long, set_b long, signature binary"), "sketches")
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "set_a", "set_b", "print", "signature")).alias("largest")).select("doc_id", "largest.*")
    # Equal sets are one class, which its smallest doc_id stands for.
    classes = saved(sets.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "print", "signature")).alias("first")).select(
        "set_a", "set_b", F.col("first.doc_id").alias("first_id"), "first.print", "first.signature"), "classes")
    keys = classes.select(F.col("first_id").alias("doc_id"), "signature").mapInArrow(_keys, "key long, doc_id long")
    repeated = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = saved(keys.join(repeated, "key"), "buckets")
    met = buckets.groupBy("doc_id").agg(F.sum("n").alias("met"))
    wanted = classes.select(F.col("first_id").alias("doc_id"), "print").join(met, "doc_id", "left_semi")
    texts = saved(rows.join(wanted, ["doc_id", "print"]).groupBy("doc_id", "print").agg(F.first("text").alias("text")).drop("print"), "texts")

    def bits(texts: DataFrame, columns: list[str]) -> DataFrame:
        schema = ", ".join(f"{column} long" for column in ["doc_id", *columns])
        return texts.mapInArrow(partial(_bits, shingle=shingle, columns=columns), schema).dropDuplicates(["doc_id"])

    members = saved(buckets.drop("n").join(met, "doc_id").join(bits(texts, SHORT), "doc_id"), "members")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.selectExpr("x.doc_id", "y.doc_id as other").distinct()
        return saved(pairs.join(texts.toDF("other", "other_text"), "other").join(texts, "doc_id").mapInArrow(
            partial(_links, shingle=shingle, percent=percent), "doc_id long, other long"), "links")

    links, free = None, members
    for _ in range(TURNS):
        # The text that others were copied from meets most documents, so it links most of them.
        centres = free.groupBy("key").agg(F.max(F.struct("met", "doc_id", *SHORT)).alias("centre")).select("key", "centre.*")
        found = linked(members.alias("x").join(centres.alias("y"), F.expr(f"x.key = y.key and x.doc_id <> y.doc_id and {_may_link(percent, SHORT)}")))
        links = found if links is None else links.union(found)
        groups = components(links).toDF("doc_id", "group")
        members = saved(_mixed(members.drop("group", "inside").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))), "members")
        free = members.where("not inside")
    # Only documents outside a bucket's largest group look for partners, so the pairs within that group are never made.
    # A pair that shares several buckets is made in one of them.
    keys = members.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    left = saved(bits(texts.join(keys, "doc_id", "left_semi"), LONG).join(keys, "doc_id"), "left")
    members = members.select("key", "doc_id", "group", "inside").join(left, "doc_id")
    links = links.union(linked(members.where("not inside").alias("x").join(members.alias("y"), F.expr(
        f"x.key = y.key and x.group <> y.group and (y.inside or x.doc_id < y.doc_id) and {_may_link(percent, LONG)}"
        " and x.key = array_min(array_intersect(x.keys, y.keys))"))))
    labels = components(links).toDF("first_id", "low")
    groups = (sets.select("doc_id", "set_a", "set_b").join(classes.select("set_a", "set_b", "first_id"), ["set_a", "set_b"])
              .join(labels, "first_id", "left").select("doc_id", F.coalesce("low", "first_id").alias("group")))
    return (sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def _mixed(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups; ``inside`` marks those of a bucket's largest group."""
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    return members.join(largest.drop("groups"), "key").withColumn("inside", F.expr("group = largest")).drop("largest")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents, on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), shingle=4)
