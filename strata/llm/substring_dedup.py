"""Word sequences that occur in an earlier document, by fingerprints of fixed runs.

Each ``RUN`` words in a row have one fingerprint.  Runs are dealt into groups by their
first words: few for rare beginnings, more for common ones, until a group fits in memory.
There equal fingerprints are sorted together, and the smallest doc_id keeps the run.
Longer repeats are the unions of such runs at neighbouring places.

Fingerprints have 56 bits, within a group that fixes the first words.  A task sends each
run once, with its smallest doc_id, however often the task has seen it, so a passage in a
third of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import table
from strata.llm.words import Words, run_hashes, slices

RUN = 13
PREFIX_WORDS = 4          # most words that a group's prefix has; 16 branches for each
GROUP_SUFFIXES = 2 << 20  # suffixes that a group should not exceed
BATCH_SUFFIXES = 2 << 20  # suffixes that a task sorts at once

PART_WORDS = 1 << 20      # words of the texts that are cut together

PACKED = pa.schema([("key", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("runs", pa.binary())])
PACKED_COLUMNS = "key long, docs binary, counts binary, runs binary"
CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _runs(words: Words, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of words within one text: its fingerprint, its text's number and its prefix."""
    hashes = words.hashes()
    n = len(hashes) - run + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    inside = np.flatnonzero(text[:n] == text[run - 1:])
    prefix = np.zeros(n, np.int64)
    for k in range(PREFIX_WORDS):
        prefix = prefix << 4 | (hashes[k:k + n] >> np.uint64(60)).astype(np.int64)
    return (run_hashes(hashes, run) >> np.uint64(8)).astype(np.int64)[inside], text[inside], prefix[inside]


def _census(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(16**PREFIX_WORDS, np.int64)
    for batch in slices(batches, "text"):
        counts += np.bincount(_runs(Words(batch.column("text")), run)[2], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["prefix", "n"])


def prefix_groups(counts: np.ndarray, most: int) -> np.ndarray:
    """A group for each full prefix: those under one shorter prefix share it if together they have ``most`` suffixes at most."""
    groups, open_nodes, n = np.zeros(len(counts), np.int64), [(0, len(counts))], 0
    while open_nodes:
        a, b = open_nodes.pop()
        if b - a == 1 or counts[a:b].sum() <= most:
            groups[a:b] = n
            n += 1
        else:
            step = (b - a) // 16
            open_nodes.extend((k, k + step) for k in range(a, b, step))
    return groups


def _packed(keys: np.ndarray, ids: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """A row for each key: its runs by doc_id, each doc_id once with the number of its runs; 7 bytes a run."""
    order = np.lexsort((ids, keys))
    keys, ids, runs = keys[order], ids[order], runs[order]
    rows, edges = [], np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
    for a, b in zip(edges[:-1], edges[1:]):
        docs, counts = np.unique(ids[a:b], return_counts=True)
        rows.append((int(keys[a]), docs.tobytes(), counts.astype(np.int32).tobytes(), runs[a:b].view(np.uint8).reshape(-1, 8)[:, :7].tobytes()))
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACKED.types)], PACKED.names)


def _unpacked(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The doc_ids and runs of all rows."""
    docs, counts, runs = (b"".join(packed[c].to_pylist()) for c in ("docs", "counts", "runs"))
    wide = np.zeros((len(runs) // 7, 8), np.uint8)
    wide[:, :7] = np.frombuffer(runs, np.uint8).reshape(-1, 7)
    return np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, np.int32)), wide.view(np.int64).ravel()


def _first_seen(ids: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by run and doc_id; in it, where each run begins, and which places repeat a smaller doc_id's run."""
    order = np.lexsort((ids, runs))
    ids, runs = ids[order], runs[order]
    begins = np.ones(len(runs), bool)
    begins[1:] = runs[1:] != runs[:-1]
    smallest = ids[np.flatnonzero(begins)][np.cumsum(begins) - 1] if len(ids) else ids
    return order, begins, ids > smallest


def _deal(batches: Iterator[pa.RecordBatch], run: int, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs by group, each with the smallest doc_id of the batch; repeats within the batch are settled already (keys below 0)."""

    def packed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, runs, own = (np.concatenate(x) for x in zip(*parts))
        order, begins, repeats = _first_seen(ids, runs)
        own = own[order]
        own[repeats] = -1 - ids[order[repeats]] % 1024
        sent = begins | repeats
        return _packed(own[sent], ids[order[sent]], runs[order[sent]])

    parts, size = [], 0
    for batch in slices(batches, "text"):
        batch = batch.filter(pc.is_valid(batch.column("doc_id")))
        runs, text, prefix = _runs(Words(batch.column("text")), run)
        if len(runs):
            parts.append((batch.column("doc_id").to_numpy()[text], runs, groups[prefix]))
            size += len(runs)
        if size >= BATCH_SUFFIXES:
            yield packed(parts)
            parts, size = [], 0
    if parts:
        yield packed(parts)


def _repeats(group: pa.Table, parts: int) -> pa.Table:
    """The runs of a group that a smaller doc_id has as well, by the part of the corpus that they are in."""
    ids, runs = _unpacked(group)
    if group["key"][0].as_py() >= 0:
        order, _, repeats = _first_seen(ids, runs)
        ids, runs = ids[order[repeats]], runs[order[repeats]]
    return pa.Table.from_batches([_packed(ids % parts, ids, runs)])


def _cut(texts: pa.Table, removed: pa.Table, run: int) -> Iterator[pa.RecordBatch]:
    """The texts of a part without the words that repeated runs cover."""
    ids, known = _unpacked(removed)
    order = np.argsort(ids, kind="stable")
    ids, known = ids[order], known[order]
    for batch in slices(iter(texts.to_batches()), "text"):
        words = Words(batch.column("text"))
        runs, text, _ = _runs(words, run)
        begins = np.searchsorted(text, np.arange(len(batch) + 1))
        docs = batch.column("doc_id").fill_null(0).to_numpy()
        first, last = np.searchsorted(ids, docs), np.searchsorted(ids, docs, side="right")
        last = np.where(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False), last, first)
        raw, kept, removed_words = words.data.tobytes(), [], []
        for i in range(len(batch)):
            own = left = raw[words.text_ends[i]:words.text_ends[i + 1]].split()
            if last[i] > first[i]:
                hit = np.flatnonzero(np.isin(runs[begins[i]:begins[i + 1]], known[first[i]:last[i]]))
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, hit, 1)
                np.add.at(depth, hit + run, -1)
                left = [w for w, d in zip(own, np.cumsum(depth).tolist()) if not d]
            removed_words.append(len(own) - len(left))
            kept.append(b" ".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed_words, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """Remove the words of every ``run`` consecutive words that also occur in a smaller doc_id.

    ``docs`` needs doc_id (integer) and text.  Returns, for each row, doc_id, n_words,
    n_removed and text (the words left, joined by one space).  Words are split at ASCII
    white space and compared as they are.  Runs are judged on the input: removed words
    still count as earlier occurrences.  Null texts have no words; rows with a null doc_id
    are neither searched nor cut, and rows that share one do not cut each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    census = docs.mapInArrow(partial(_census, run=run), "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(16**PREFIX_WORDS, np.int64)
    counts[census["prefix"]] = census["n"]
    groups = prefix_groups(counts, GROUP_SUFFIXES)
    parts = int(counts.sum()) // PART_WORDS | 1
    dealt = docs.mapInArrow(partial(_deal, run=run, groups=groups), PACKED_COLUMNS)

    def repeats(group: pa.Table) -> pa.Table:
        return _repeats(group, parts)

    def cut(texts: pa.Table, removed: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_cut(texts, removed, run), CUT)

    removed = dealt.groupBy("key").applyInArrow(repeats, PACKED_COLUMNS)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut(pa.Table.from_batches([batch]), PACKED.empty_table(), run)

    columns = "doc_id long, n_words long, n_removed long, text string"
    part = F.pmod("doc_id", F.lit(parts)).alias("key")
    left = docs.where("doc_id is not null").groupBy(part).cogroup(removed.groupBy("key")).applyInArrow(cut, columns)
    # Rows without an id are never cut, so they stay in the tasks that read them.
    return left.union(docs.where("doc_id is null").mapInArrow(whole, columns))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents, as a digest."""
    left = drop_repeated_runs(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
