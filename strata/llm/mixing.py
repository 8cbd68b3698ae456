"""Mixing document sources to target weights by entropy balancing.

Each document gets the rate closest to 1, in relative entropy over its words, at which
its source reaches its target and the mix as a whole keeps the corpus' document lengths:
the mean, over all words, of the length class of the document they stand in.  That last
constraint ties the sources together.  The dual of this problem has a multiplier for each
source and one for the lengths; rates are its exponential, up to the most copies allowed.
Newton's method finds the multiplier of the lengths, with those of the sources solved for
each of its values.

Rates become whole copies, from the longest documents to the shortest, and what rounding
leaves over is passed on to the next shorter ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved, table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
NEWTON_STEPS = 40
MOST_TILT = 0.5  # limit of the lengths' multiplier: a source of long documents only can't make up for the others
SALTS = 256


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target (in words) of each source of ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn and share the size
    of the whole corpus.  No target exceeds ``MOST_COPIES`` times its source's size; what is
    over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(everything) - 1) % len(WEIGHTS)
    weighed = totals.withColumn("weight", F.element_at(F.array(*(F.lit(w) for w in WEIGHTS)), turn + 1))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(MOST_COPIES)))
    # In order of most / weight, sources reach their limit one after the other.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighed.withColumn("share", left / weight_left)
    shared = shared.withColumn("full", F.col("most") <= F.col("share") * F.col("weight"))
    share = F.max(F.when(~F.col("full"), F.col("share"))).over(whole)
    return shared.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.least("most", share * F.col("weight")))).select(
        "source", "source_size", "target")


def _length_class(size: str) -> Column:
    """The power of two below a size."""
    return F.length(F.bin(size)) - 1


def balanced_rates(sizes: DataFrame) -> DataFrame:
    """source, target, multiplier, tilt and middle of each source of ``sizes`` (source, size) that has words.

    A document's rate is exp(multiplier + tilt * (its length class - middle)), at most ``MOST_COPIES``.
    Everything that enters the multipliers is added up exactly or in a fixed order, so reruns agree.
    """
    words = sizes.where("size > 0").groupBy("source", _length_class("size").alias("class")).agg(F.sum("size").alias("words"))
    words = saved(words, "length_classes")
    all_words, weighed = words.agg(F.sum("words"), F.sum(F.col("class") * F.col("words"))).first()
    middle = weighed / all_words if all_words else 0.0
    cells = words.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("class") - F.lit(middle)).alias("class"), F.col("words").cast("double").alias("words")))).alias("cells"))
    targets = source_targets(sizes)
    cells = saved(cells.join(targets, cells["source"].eqNullSafe(targets["source"])).select(
        cells["source"], "cells", "source_size", "target"), "cells")

    def total(value: str, m: str, tilt: float) -> str:
        """Sum of ``value`` over a source's length classes ``c``, by words taken."""
        return f"aggregate(cells, 0D, (a, c) -> a + c.words * least({MOST_COPIES}D, exp({m} + {tilt}D * c.class)) * {value})"

    def solved(tilt: float) -> DataFrame:
        """The multiplier at which each source reaches its target."""
        taken = total("1D", "m", tilt)
        movable = total(f"if(m + {tilt}D * c.class < ln({MOST_COPIES}D), 1D, 0D)", "m", tilt)
        step = f"greatest(-1D, least(1D, ln(target / {taken}) * {taken} / greatest({movable}, 1e-6D * {taken})))"
        return cells.withColumn("multiplier", F.expr(f"aggregate(sequence(1, {NEWTON_STEPS}), ln(target / source_size), (m, i) -> m + {step})"))

    tilt = 0.0
    for _ in range(NEWTON_STEPS):
        free = f"if(multiplier + {tilt}D * c.class < ln({MOST_COPIES}D), 1D, 0D)"
        moment, first, second, rest = (total(value, "multiplier", tilt) for value in ("c.class", f"c.class * {free}", f"c.class * c.class * {free}", free))
        spread = f"{second} - if({rest} > 0, {first} * {first} / {rest}, 0D)"
        sums = solved(tilt).agg(*(F.sum(F.expr(value).cast("decimal(28,6)")).cast("double") for value in (moment, spread))).first()
        if not sums[1] or sums[1] <= 0:
            break
        moved = max(-MOST_TILT, min(MOST_TILT, tilt - sums[0] / sums[1]))
        done, tilt = abs(moved - tilt) < 1e-6, moved
        if done:
            break
    return solved(tilt).select("source", "target", "multiplier", F.lit(tilt).alias("tilt"), F.lit(middle).alias("middle"))


def copies_by_size(sizes: DataFrame) -> DataFrame:
    """source, size, copies, rows: how many copies the documents of a source and size make together."""
    rates = balanced_rates(sizes)
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("rows"))
    rate = F.least(F.lit(float(MOST_COPIES)), F.exp(F.col("multiplier") + F.col("tilt") * (_length_class("size") - F.col("middle"))))
    rated = counts.join(rates, counts["source"].eqNullSafe(rates["source"])).select(counts["source"], "target", "size", "rows", rate.alias("rate"))
    lengths = rated.groupBy("source", "target").agg(F.sort_array(F.collect_list(F.struct("size", "rows", "rate")), asc=False).alias("lengths"))
    wanted = "(x.rows * x.size * x.rate + s.over)"
    copies = f"cast(greatest(0D, least({MOST_COPIES}D * x.rows, round({wanted} / x.size))) as bigint)"
    dealt = "array<struct<size: bigint, rows: bigint, copies: bigint>>"
    # An array is copied for each element it gains, so sizes are dealt with in blocks whose number is about their length.
    block = "cast(ceil(sqrt(size(lengths))) as int)"
    blocks = f"transform(sequence(0, (size(lengths) - 1) div {block}), k -> slice(lengths, cast(k * {block} + 1 as int), {block}))"
    within = (f"aggregate(b, named_struct('over', t.over, 'done', cast(array() as {dealt})), (s, x) -> named_struct('over', {wanted} - {copies} * x.size, "
              f"'done', array_append(s.done, named_struct('size', x.size, 'rows', x.rows, 'copies', {copies}))))")
    # What the multipliers leave open of the target is the first to be passed on.
    left = "target - aggregate(lengths, 0D, (a, x) -> a + x.rows * x.size * x.rate)"
    rounded = F.expr(f"aggregate({blocks}, named_struct('over', {left}, 'done', cast(array() as array<{dealt}>)), "
                     f"(t, b) -> aggregate(array({within}), t, (u, r) -> named_struct('over', r.over, 'done', array_append(u.done, r.done))))")
    return lengths.select("source", F.inline(F.flatten(rounded["done"])))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often each document goes into the mix, a row for each row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words of the text, null: 0), source_size, target, taken (words
    the mix takes, repeats counted), source and copies.  A source's taken words differ
    from its target by less than its shortest documents have, as long as it has enough
    of those.  Empty texts take no part: 0 copies.  The choice among documents of one size goes by
    a hash of doc_id, so it is the same in every run.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), salt), "sizes")
    # Copies are dealt to salted parts of each size first, so that a size shared by very many documents is no single group.
    parts = sized.where("size > 0").groupBy("source", "size", "salt").agg(F.count("*").alias("part"))
    until = F.sum("part").over(Window.partitionBy("source", "size").orderBy("salt"))
    parts = parts.withColumn("until", until)
    by_size = copies_by_size(sized)
    same = parts["source"].eqNullSafe(by_size["source"]) & (parts["size"] == by_size["size"])
    dealt = parts.join(by_size, same).select(
        parts["source"], parts["size"], "salt", "part",
        F.expr("copies * until div rows - copies * (until - part) div rows").alias("part_copies"))
    place = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id"))
    placed = sized.withColumn("place", place)
    same = placed["source"].eqNullSafe(dealt["source"]) & (placed["size"] == dealt["size"]) & (placed["salt"] == dealt["salt"])
    copies = F.expr("coalesce(part_copies div part + if(place <= part_copies % part, 1, 0), 0)")
    chosen = placed.join(dealt, same, "left").select("doc_id", placed["source"], placed["size"], copies.cast("long").alias("copies"))
    targets = source_targets(sized)
    return chosen.join(targets, chosen["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), chosen["source"], "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(table(spark, folder, "documents"))
