"""Passages of two or more lines that repeat anywhere in the corpus.

Every two neighbouring lines of a text are looked up among all others; a longer repeat is
the union of such pairs.  So a passage is found whatever lines are around it, and wholly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import saved, table
from strata.llm.words import NEWLINE, Words, slices


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each two neighbouring lines: their numbers (blank lines count) and a digest of all bytes from the first to the last."""
    for batch in slices(batches, "text"):
        lines = Words(batch.column("text"), NEWLINE)
        text = np.repeat(np.arange(len(batch)), lines.counts)
        at = np.flatnonzero(text[:-1] == text[1:])
        breaks = np.concatenate([[0], np.cumsum(lines.data == 10)])
        number = breaks[lines.starts] - breaks[lines.text_ends[text]]
        raw, row = lines.data.tobytes(), pa.array(text[at])
        digests = [blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(lines.starts[at].tolist(), lines.ends[at + 1].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(row), batch.column("version").take(row), pa.array(number[at], pa.int32()),
             pa.array(number[at + 1], pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "version", "first", "last", "pair"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeats of multi-line passages.

    Two neighbouring lines are removed if the same bytes, blank lines between them
    included, stand in a smaller doc_id or earlier in the same text; a null doc_id counts
    as smallest.  Passages are judged on the input: removed lines still count as earlier
    ones, and each removed line stays where it comes first.  A copy that shares a line with
    the first one, as in three equal lines, is no repeat.

    All other columns and all rows stay, also those whose text becomes empty.  Null texts
    stay null.  Rows that are equal in doc_id and text are one document and keep the same
    lines.  Bytes are compared by cryptographic digests of 128 bits.
    """
    version = F.xxhash64("doc_id", "text")
    pairs = docs.select(F.col("doc_id").cast("long"), version.alias("version"), "text").mapInArrow(
        _pairs, "doc_id long, version long, first int, last int, pair binary")
    pairs = saved(pairs, "pairs")
    place = F.struct("doc_id", "version", "first", "last")
    repeated = pairs.groupBy("pair").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept <> other")
    surplus = pairs.join(repeated.select("pair", "kept"), "pair").where(
        "not (doc_id <=> kept.doc_id and version = kept.version and first in (kept.first, kept.last))")
    removed = surplus.groupBy("version").agg(F.collect_set(F.struct("first", "last")).alias("pairs"))
    removed = saved(removed.select("version", F.expr("flatten(transform(pairs, p -> sequence(p.first, p.last)))").alias("removed")), "removed")
    # The list of removals grows with the corpus, so it is never broadcast.
    rows = docs.select(F.struct("*").alias("row"), version.alias("version")).join(removed.hint("merge"), "version", "left")
    # The lines are an array's only element, so that each text is split once.
    left = F.expr(
        "transform(array(split(row.text, '\\n')), lines -> array_join(transform("
        "array_sort(array_except(sequence(0, size(lines) - 1), removed)), n -> lines[n]), '\\n'))[0]")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(left)
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated passages."""
    docs = drop_repeated_passages(table(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))
