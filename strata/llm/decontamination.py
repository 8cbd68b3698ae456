"""Benchmark passages in documents, by a prefix-filtered set join.

A document can only hold a window of a benchmark item if it holds the window's rarest
shingle.  So each window is looked up by that one shingle, where its place in the window
also tells where the window would begin; windows whose rarest shingle occurs nowhere are
out at once.  For the rest, all shingles of the window have to follow one another in the
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import saved, table
from strata.llm.url_rules import LOWER, UPPER

WINDOW = 13
SHINGLE = 5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """A-Z lower-cased; digits, letters and all beyond ASCII make words."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), NOT_A_WORD), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _shingles(size: int) -> Column:
    """Fingerprints of each ``size`` consecutive words of the column ``words``."""
    at = ", ".join(f"get(words, i + {k})" for k in range(size))
    return F.expr(f"if(size(words) < {size}, array(), transform(sequence(0, size(words) - {size}), i -> xxhash64({at})))")


def _places(texts: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """A row for each shingle of each size, with its place (``at``)."""
    parts = [texts.select(*keep, F.lit(size).alias("shingle_size"), F.posexplode(_shingles(size)).alias("at", "shingle")) for size in sizes]
    return parts[0] if len(parts) == 1 else parts[0].union(_places(texts, sizes[1:], *keep))


def _anchors(items: DataFrame, shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """For each window of each item, its rarest shingle and that shingle's place in the item."""
    windows = items.select("item", "length", F.explode(F.expr("sequence(0, size(words) - length)")).alias("start"))
    inside = windows.join(shingles, "item").where("offset between start and start + length - shingle_size")
    known = inside.join(counts, ["shingle", "shingle_size"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = known.groupBy("item", "length", "start").agg(F.min(F.struct("n", "shingle", "offset", "shingle_size")).alias("rarest"))
    return rarest.where("rarest.n > 0").select("item", "length", "start", "rarest.shingle", "rarest.shingle_size", "rarest.offset")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document (doc_id, text) holds of the ``benchmark`` items (item_id, text).

    A window is ``WINDOW`` consecutive words of an item, or all words of a shorter one.
    Returns, for each row, doc_id, n_words, n_hit (words inside any occurrence of a
    window), items (ids of items with such windows, as text, sorted) and contaminated
    (at least one word in twenty is hit).  Null texts have no words; items without words
    or id match nothing.  Rows that share a doc_id are judged each by its own text.

    Texts are read twice but never moved: only places where a benchmark shingle occurs
    are, and the shingles at neighbouring places show whether a whole window does.
    """
    items = benchmark.where("item_id is not null").select("item_id", words("text").alias("words")).where("size(words) > 0").distinct()
    items = saved(items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words",
                               F.least(F.size("words"), F.lit(WINDOW)).alias("length"),
                               F.least(F.size("words"), F.lit(SHINGLE)).alias("shingle_size")), "items")
    sizes = [r[0] for r in items.select("shingle_size").distinct().orderBy("shingle_size").collect()] or [SHINGLE]
    shingles = _places(items.select("item", "words", F.col("shingle_size").alias("own_size")), sizes, "item", "own_size").where(
        "shingle_size = own_size").select("item", "shingle_size", F.col("at").alias("offset"), "shingle")
    shingles = saved(shingles, "shingles")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("version"), words("text").alias("words")).withColumn("n_words", F.size("words"))
    places = _places(texts, sizes, "version", "n_words")
    found = saved(places.join(shingles.select("shingle", "shingle_size").distinct(), ["shingle", "shingle_size"]), "found")
    anchors = _anchors(items, shingles, found.groupBy("shingle", "shingle_size").agg(F.count("*").alias("n")))

    same = ["version", "item", "shift"]  # an item laid over a text at one place
    possible = found.join(anchors, ["shingle", "shingle_size"]).withColumn("shift", F.expr("at - offset")).where(
        "shift + start >= 0 and shift + start + length <= n_words").groupBy(*same, "length", "shingle_size").agg(F.collect_set("start").alias("starts"))
    possible = saved(possible, "possible")
    # Only the shingles of windows that may be there are looked up, so one that many items and documents share multiplies nothing.
    needed = F.expr("explode(array_distinct(flatten(transform(starts, s -> sequence(s, s + length - shingle_size)))))").alias("offset")
    present = possible.select(*same, needed).join(shingles, ["item", "offset"]).withColumn("at", F.expr("shift + offset")).join(
        found, ["version", "at", "shingle", "shingle_size"]).groupBy(*same).agg(F.collect_set("offset").alias("offsets"))
    whole = "filter(starts, s -> size(array_except(sequence(s, s + length - shingle_size), offsets)) = 0)"
    matches = possible.join(present, same).withColumn("whole", F.expr(whole)).where("size(whole) > 0").join(items.select("item", "item_id"), "item")
    covered = F.expr("flatten(transform(whole, s -> sequence(shift + s, shift + s + length - 1)))")
    hits = matches.groupBy("version").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    counted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("version"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    judged = counted.join(hits, "version", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return judged.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents, with a digest of the items found."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
