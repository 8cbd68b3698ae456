"""Phrases whose words occur together much more often than chance would have it.

Phrases are counted by weighted acyclic automata.  From each word starts a path, the phrase
of up to ``MOST_WORDS`` words that begins there, so the weight of a state (the paths that
pass through it) is how often the phrase that leads to it occurs.  Each shard of documents
gives its paths sorted, equal ones as one with a weight.  These are merged by ranges of
their prefixes: in sorted order the paths through a state follow each other, so a range is
an automaton built path by path, with none of it held but the current batch.  The states
at the edges of a batch may go on in the next one or in another range; their weights are
given in parts and added up at the end.  A range may therefore end anywhere, even within
the copies of a single path, and common phrases are spread like all others.

Before that, a table of fixed size counts the phrases that share a slot.  No phrase can be
more frequent than its slot, so paths end where one falls short.  This saves work while most
slots stay below the limit, and never changes counts; give larger corpora more slots.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.tables import saved, table
from strata.llm.words import Words, cut, mix, slices, text_array

MOST_WORDS = 5
SLOTS = 1 << 25
BLOCK = 1 << 14  # slots that are added up together
SLICE_BYTES = 2 << 20
HELD_PATHS = 1 << 20
SEPARATORS = bytes([0x20, *range(0x09, 0x0E), *b".,;:!?"])
BREAKS = bytes([*range(0x0A, 0x0E), *b".,;:!?"])  # no phrase goes on behind these
_SLOTS_SCHEMA = pa.schema({"block": pa.int32(), "lang": pa.string(), "n": pa.int64(), "counts": pa.binary()})
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))


class _Phrases:
    """Words of a slice of documents, and which of them continue the one before."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = Words(batch.column("text"), SEPARATORS, fold_case=True)
        words = self.words
        self.langs = batch.column("lang").dictionary_encode()
        self.lang = np.repeat(self.langs.indices.to_numpy(), words.counts)
        breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[words.data])])
        self.goes_on = np.zeros(len(words.starts), bool)
        self.goes_on[:-1] = breaks[words.ends[:-1]] == breaks[words.starts[1:]]
        inner = words.first[(words.first > 0) & (words.first < len(words.starts))]
        self.goes_on[inner - 1] = False
        salts = mix(np.array([zlib.crc32(lang.encode()) for lang in self.langs.dictionary.to_pylist()], np.uint64))
        self.hashes = words.hashes() ^ salts[self.lang]

    def phrases(self, slots: int, full: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each size, the phrases of so many words: the places of their first words, their fingerprints and their slots.

        With ``full``, only phrases in such slots, and longer ones that begin with them.
        """
        at, keys = np.arange(len(self.hashes)), self.hashes
        for size in range(1, MOST_WORDS + 1):
            if size > 1:
                on = self.goes_on[at + size - 2]
                at = at[on]
                keys = mix(keys[on]) + self.hashes[at + size - 1]
            places = (mix(keys) % np.uint64(slots)).astype(np.int64)
            if full is not None:
                kept = full[places]
                at, keys, places = at[kept], keys[kept], places[kept]
            yield size, at, keys, places


def _slot_counts(batches: Iterator[pa.RecordBatch], least: int, n_slots: int) -> Iterator[pa.RecordBatch]:
    """Words by language (``block`` -1), and how full each slot is; counts end at ``least``, which says enough."""
    counts, totals = np.zeros(n_slots, np.min_scalar_type(least)), {}
    for batch in slices(batches, "text", SLICE_BYTES):
        phrases = _Phrases(batch)
        for lang, n in zip(phrases.langs.dictionary.to_pylist(), np.bincount(phrases.lang, minlength=len(phrases.langs.dictionary))):
            totals[lang] = totals.get(lang, 0) + int(n)
        for _, _, _, places in phrases.phrases(n_slots):
            slots, times = np.unique(places, return_counts=True)
            counts[slots] = np.minimum(counts[slots].astype(np.int64) + times, least)
    yield pa.RecordBatch.from_pydict({"block": [-1] * len(totals), "lang": list(totals), "n": list(totals.values()), "counts": [None] * len(totals)}, _SLOTS_SCHEMA)
    blocks = [(n, pa.compress(part.tobytes(), "zstd", asbytes=True)) for n, part in enumerate(counts.reshape(-1, BLOCK)) if part.any()]
    yield pa.RecordBatch.from_pydict({"block": [n for n, _ in blocks], "lang": [None] * len(blocks), "n": [None] * len(blocks), "counts": [part for _, part in blocks]}, _SLOTS_SCHEMA)


def _full_slots(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Which slots reach ``least`` over all shards, as bits for each block; equal blocks follow each other."""
    kind = np.min_scalar_type(least)
    rows = (row for batch in batches for row in zip(batch.column("block").to_pylist(), batch.column("counts")))
    for block, parts in groupby(rows, key=lambda row: row[0]):
        total = np.zeros(BLOCK, np.int64)
        for _, counts in parts:
            total += np.frombuffer(pa.decompress(counts.as_buffer(), BLOCK * kind.itemsize, "zstd"), kind)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "full": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})


def _joined(paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of several slices with their weights added up, as many at a time as ``HELD_PATHS`` allows."""
    held, waiting = None, []
    for batch in paths:
        waiting.append(batch)
        if sum(map(len, waiting)) + (len(held) if held else 0) > HELD_PATHS:
            held = _added(held, waiting)
            waiting = []
            if len(held) > HELD_PATHS // 2:
                yield from held.to_batches()
                held = None
    if held or waiting:
        yield from _added(held, waiting).to_batches()


def _added(held: pa.Table | None, batches: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches([*(held.to_batches() if held else []), *batches])
    return table.group_by(["lang", "path"], use_threads=False).aggregate([("weight", "sum")]).select(
        ["lang", "path", "weight_sum"]).rename_columns(["lang", "path", "weight"])


def _shard_paths(batches: Iterator[pa.RecordBatch], full: Broadcast) -> Iterator[pa.RecordBatch]:
    return _joined(_paths(batches, full))


def _paths(batches: Iterator[pa.RecordBatch], full: Broadcast) -> Iterator[pa.RecordBatch]:
    """The distinct paths of each slice of documents with their weights.

    A path is its words with a zero byte between them and one added to all other bytes,
    which UTF-8 leaves room for, so that paths sort word by word.
    """
    frequent = np.unpackbits(np.frombuffer(full.value, np.uint8)).view(bool)
    for batch in slices(batches, "text", SLICE_BYTES):
        phrases = _Phrases(batch)
        words, n = phrases.words, len(phrases.hashes)
        if not n:
            continue
        length, key = np.zeros(n, np.int64), np.zeros(n, np.uint64)
        for size, at, keys, _ in phrases.phrases(len(frequent), frequent):
            length[at], key[at] = size, keys
        starts = np.flatnonzero(length)
        kind = phrases.lang[starts] * (MOST_WORDS + 1) + length[starts]
        _, first, weight = np.unique(mix(key[starts]) + kind.astype(np.uint64), return_index=True, return_counts=True)
        starts = starts[first]
        # All words with one byte after each, from which the paths are cut.
        lengths = words.ends - words.starts
        edges = np.concatenate([[0], np.cumsum(lengths + 1)])
        letters = np.ones(edges[-1], bool)
        letters[edges[1:] - 1] = False
        line = np.zeros(edges[-1], np.uint8)
        line[letters] = words.letters() + 1
        size = edges[starts + length[starts]] - 1 - edges[starts]
        path = text_array(cut(line, edges[starts], size), size).cast(pa.large_binary()).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [phrases.langs.dictionary.take(pa.array(phrases.lang[starts])), path, pa.array(weight)],
            ["lang", "path", "weight"])


def _states(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """States that sorted paths lead through: those that reach ``least``, and those at the edges of a batch."""
    for batch in batches:
        if not len(batch):
            continue
        words = Words(batch.column("path"), separators=b"\0")
        hashes, counts = words.hashes(), words.counts
        lang, weight = batch.column("lang").dictionary_encode().indices.to_numpy(), batch.column("weight").to_numpy()
        new = np.concatenate([[True], lang[1:] != lang[:-1]])  # whether a row leaves the path of the row before
        for depth in range(counts.max()):
            rows = np.flatnonzero(counts > depth)
            word = hashes[words.first[rows] + depth]
            before = np.maximum(rows - 1, 0)
            other = new[rows] | (counts[before] <= depth)
            other |= word != hashes[np.minimum(words.first[before] + depth, len(hashes) - 1)]
            new[:] = True
            new[rows] = other
            first = np.flatnonzero(other)
            total = np.add.reduceat(weight[rows], first)
            wanted = total >= least
            wanted[[0, -1]] = True
            at, total = rows[first[wanted]], total[wanted]
            begin = words.starts[words.first[at]]
            size = words.ends[words.first[at] + depth] - begin
            letters = cut(words.data, begin, size)
            phrase = text_array(np.where(letters == 0, 0x20, letters - 1).astype(np.uint8), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(at)), phrase.cast(pa.string()), pa.array(np.full(len(at), depth + 1, np.int32)), pa.array(total)],
                ["lang", "phrase", "size", "n"])


def _shards(texts: DataFrame) -> DataFrame:
    """``texts`` in at most as many parts as the cluster has cores.

    Each part has most of the frequent phrases, so their paths would otherwise be
    repeated once more for every file or split that the corpus grows by.
    """
    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def phrase_counts(docs: DataFrame, least: int, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``MOST_WORDS`` words that occur ``least`` times in a language, and the words of each language.

    The first has lang, phrase, size (its words) and n, the second lang and n.
    """
    spark = docs.sparkSession
    texts = _shards(docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(F.col("lang"), F.lit("und")).alias("lang")))
    full = saved(texts.mapInArrow(partial(_slot_counts, least=least, n_slots=slots), "block int, lang string, n long, counts binary"), "slot-counts")
    totals = full.where("block < 0").groupBy("lang").agg(F.sum("n").alias("n"))
    blocks = (full.where("block >= 0").select("block", "counts").repartition("block").sortWithinPartitions("block")
              .mapInArrow(partial(_full_slots, least=least), "block int, full binary"))
    bits = bytearray(slots // 8)  # a bit for each slot, whatever the size of the corpus
    for row in blocks.collect():
        bits[row.block * BLOCK // 8:(row.block + 1) * BLOCK // 8] = row.full
    paths = saved(texts.mapInArrow(partial(_shard_paths, full=spark.sparkContext.broadcast(bytes(bits))), "lang string, path binary, weight long"), "paths")
    # The last column lets a range end within the copies of one path.
    order = ["lang", "path", "copy"]
    states = (paths.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
              .mapInArrow(partial(_states, least=least), "lang string, phrase string, size int, n long"))
    return saved(states.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases"), totals


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, slots: int = SLOTS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` needs ``text`` and ``lang`` (null text: empty, null language: ``und``); other
    columns are not read.  ``slots`` (a multiple of ``BLOCK``) changes the time taken, not the result.  Words lie between white space and ``. , ; : ! ?``, A-Z lower-cased;
    phrases of 2 to ``MOST_WORDS`` words do not go over line breaks or those marks.  A phrase that
    occurs ``a >= least`` times is cut in two where ``floor(1000 * a * n / (l * r))`` is lowest
    (``l`` and ``r``: occurrences of its parts, ``n``: words of the language), the first
    such place if there are several.  Phrases that only occur within a longer one are left out.

    Returns lang, rank, phrase, a, l, r, n, score, by score and ``a`` downwards, then by phrase.
    """
    phrases, totals = phrase_counts(docs, least, slots)
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    parts = phrases.select("lang", "phrase", "n")
    scored = (
        cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
        # Decimals hold products beyond 64 bits.
        .withColumn("score", F.expr("cast(1000 * a as decimal(19)) * cast(n as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")))
    inner = candidates.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (left.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score").withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(table(spark, folder, "documents"))
