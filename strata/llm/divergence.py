"""How the term use of each source of documents differs from that of the others in its language.

A term's row lists the sources that use it, with their shares.  Most terms are missing from
most sources, so the difference between two sources is first taken as if each term were
used by one of them at most, which needs only how often each share occurs in a source.
What terms in both sources change about that sum comes from frequent-pattern trees: rows,
each once with its multiplicity, are inserted in the order of their sources, and each node
adds one correction with each of its ancestors for all the terms that pass through both.

Shares are whole numbers (billionths plus one), so sums are exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.tables import saved, table
from strata.llm.words import Words, slices

NOT_LETTERS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SHARED_START = 3  # rows that begin with the same sources and shares so far belong to one tree
SLICE_BYTES = 8 << 20


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group in a slice of documents, its terms with occurrences and documents."""
    for batch in slices(batches, "text", SLICE_BYTES):
        words = Words(batch.column("text"), separators=NOT_LETTERS, fold_case=True)
        if not len(words.starts):
            continue
        terms = words.strings().dictionary_encode()
        pairs = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        langs, sources = (pc.dictionary_encode(pairs.field(k)) for k in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        document = np.repeat(np.arange(len(batch)), words.counts)
        # One entry for each term of a document, then one for each term of a group.
        entries, times = np.unique(document * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
        document, term = np.divmod(entries, len(terms.dictionary))
        found, place = np.unique(group[document] * len(terms.dictionary) + term, return_inverse=True)
        occurrences = np.zeros(len(found), np.int64)
        np.add.at(occurrences, place, times)
        group, term = np.divmod(found, len(terms.dictionary))
        lang, source = np.divmod(group, len(sources.dictionary))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
             terms.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(occurrences), pa.array(np.bincount(place))],
            ["lang", "source", "term", "n", "docs"])


def _share(count: str, total: str, terms: str) -> Column:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``; decimals hold products beyond 64 bits."""
    return F.expr("1 + cast(1000000000 as decimal(10)) * cast({} + 2 as decimal(19)) div ({} + 2 * {})".format(count, total, terms))


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert sorted rows into a tree for each batch; add up each node's corrections with its ancestors."""
    for batch in batches:
        if not len(batch):
            continue
        lists = batch.column("row")
        begins, entries = lists.offsets.to_numpy(), lists.values
        lengths, begins = np.diff(begins), begins[:-1]
        names = entries.field("source").dictionary_encode()
        source = names.indices.to_numpy().astype(np.int64)
        share, unused = entries.field("share").to_numpy(), entries.field("unused").to_numpy()
        langs = batch.column("lang").dictionary_encode()
        lang, times = langs.indices.to_numpy().astype(np.int64), batch.column("times").to_numpy()
        same = np.concatenate([[False], lang[1:] == lang[:-1]])  # whether a row shares all nodes so far with the row before
        keys, sums = [], []
        for depth in range(lengths.max()):
            rows = np.flatnonzero(lengths > depth)
            at = begins[rows] + depth
            before = begins[rows - 1] + depth
            shared = same[rows] & (lengths[rows - 1] > depth)
            before = np.where(shared, before, at)
            shared &= (source[at] == source[before]) & (share[at] == share[before])
            same[:] = False
            same[rows] = shared
            if depth == 0:
                continue
            first = np.flatnonzero(~shared)  # each row that begins a node of this depth
            passing = np.add.reduceat(times[rows], first)
            node = np.repeat(at[first], depth)
            above = node - np.tile(np.arange(depth, 0, -1), len(first))
            p, q, p0, q0 = share[above], share[node], unused[above], unused[node]
            change = _apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0)
            keys.append((np.repeat(lang[rows[first]], depth) * len(names.dictionary) + source[above]) * len(names.dictionary) + source[node])
            sums.append(change * np.repeat(passing, depth))
        if not keys:
            continue
        pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.concatenate(sums))
        rest, item = np.divmod(pairs, len(names.dictionary))
        code, own = np.divmod(rest, len(names.dictionary))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(code)), names.dictionary.take(pa.array(own)), names.dictionary.take(pa.array(item)), pa.array(total)],
            ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    ``docs`` needs ``text``, ``lang`` and ``source``; null counts as empty text in all three,
    other columns are not read.  Terms are runs of letters, A-Z lower-cased; each language
    keeps those in at least ``least_docs`` of its documents.  With ``count`` occurrences of
    a term among the ``N`` of all ``V`` kept terms, its share is
    ``p = 1 + floor(10^9 * (count + 2) / (N + 2 * V))``, and two shares differ by
    ``floor((p - q)^2 / (p + q))``.

    Returns lang, source, part, item, value, rank.  Part ``pair`` has each other source of
    the language, with the differences of all kept terms added up (0 without kept terms).
    Part ``term`` has the ``top_terms`` terms that a source uses more than its language
    does.  Ranks go by value downwards, then by item.  No documents give no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = saved(texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
                   .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    used = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = saved(
        texts.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
        .withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1)), "groups")
    shares = saved(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "unused", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("lang_share")), "shares")

    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("share", "lang_share")).alias("value"))

    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "unused"))).alias("row"))
    rows = rows.where("size(row) > 1").groupBy("lang", "row").agg(F.count("*").alias("times"))
    both = (rows.repartition("lang", F.slice("row", 1, SHARED_START)).sortWithinPartitions("lang", "row")
            .mapInArrow(_pair_corrections, "lang string, source string, item string, value long"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    nowhere = groups.join(others, "lang").where("source <> item").select(
        "lang", "source", "item", F.expr(f"terms * {_distance('unused', 'item_unused')}").alias("value"))
    one = (shares.groupBy("lang", "source", "share", "unused").agg(F.count("*").alias("times")).join(others, "lang").where("source <> item")
           .select("lang", "source", "item", F.expr(f"times * ({_distance('share', 'item_unused')} - {_distance('unused', 'item_unused')})").alias("value")))
    mutual = one.union(both)
    pairs = (nowhere.union(mutual).union(mutual.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(by_value)).union(best)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(table(spark, folder, "documents"))
