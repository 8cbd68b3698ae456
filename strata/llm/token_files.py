"""Documents as token ids in Parquet files that can be read in part.

A document is one row: its id, where its tokens stand, their number, and the ids
themselves as a list.  Files follow each other in ascending order of ``doc_id``, and so do
the rows in each.  Token ids are dictionary-encoded, which packs them into as many bits
as the vocabulary needs; the other columns are delta-encoded.  Row groups hold about
``ROW_GROUP_BYTES`` and pages at most ``PAGE_ROWS`` documents, so a reader that asks for a
few documents, or for places and sizes only, passes over the rest by column and page index.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from strata.llm.tables import table
from strata.llm.words import Words, cut, slices, text_array
from strata.session import run_folder

ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 2_000
REMEMBERED_WORDS = 1 << 20
REMEMBERED_IDS = 1 << 23

_DELTA_COLUMNS = ("doc_id", "part", "place", "n_tokens")
_FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{column}": "false" for column in _DELTA_COLUMNS},
}


class WordEncoder:
    """Token ids of texts, for a vocabulary that drops white space.

    Words seen before are looked up by their fingerprint in ``REMEMBERED_WORDS`` places;
    only others are encoded, each once for all its occurrences in the texts at hand.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.known = np.arange(1, REMEMBERED_WORDS + 1, dtype=np.uint64)  # matches no fingerprint that belongs there
        self.begins, self.counts = np.zeros(REMEMBERED_WORDS, np.int64), np.zeros(REMEMBERED_WORDS, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number that each text has."""
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        words = Words(texts)
        hashes = words.hashes()
        places = (hashes % np.uint64(REMEMBERED_WORDS)).astype(np.int64)
        begins, counts = self.begins[places], self.counts[places]
        new = np.flatnonzero(self.known[places] != hashes)
        if len(new):
            _, first, word = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            lengths = (words.ends - words.starts)[first]
            encoding = self.tokenizer.encode(
                text_array(cut(words.data, words.starts[first], lengths), lengths).to_pylist(), is_pretokenized=True, add_special_tokens=False)
            own = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(first))
            at = len(self.ids) + np.cumsum(own) - own
            self.ids = np.concatenate([self.ids, np.array(encoding.ids, np.int32)])
            begins[new], counts[new] = at[word], own[word]
            places = places[first]
            self.known[places], self.begins[places], self.counts[places] = hashes[first], at, own
        return cut(self.ids, begins, counts), np.diff(np.concatenate([[0], np.cumsum(counts)])[words.first])


class TextEncoder:
    """Token ids of texts, for any vocabulary: each text is encoded as a whole."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch(texts.fill_null("").to_pylist(), add_special_tokens=False)]
        return np.array([token for ids in encoded for token in ids], np.int32), np.array([len(ids) for ids in encoded], np.int64)


_encoders: dict[tuple, WordEncoder | TextEncoder] = {}


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, by_word: bool, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    kind = WordEncoder if by_word else TextEncoder
    key = (kind, zlib.crc32(vocabulary.value), len(vocabulary.value))
    if key not in _encoders:
        _encoders[key] = kind(Tokenizer.from_buffer(vocabulary.value))
    part, place = TaskContext.get().partitionId(), 0
    for batch in slices(batches, "text"):
        ids, counts = _encoders[key](batch.column("text"))
        ids = np.insert(ids, np.cumsum(counts), end_id)
        ends = place + np.cumsum(counts + 1)
        starts = np.concatenate([[place], ends])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.full(len(batch), part, np.int32)), pa.array(starts[:-1]), pa.array(counts + 1),
             pa.ListArray.from_arrays(pa.array(starts - place, pa.int32()), pa.array(ids))],
            ["doc_id", "part", "place", "n_tokens", "ids"])
        place = starts[-1]


def write_token_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int, by_word: bool = False) -> None:
    """Write the texts of ``docs`` as token ids under ``path``, a new folder, in ascending order of ``doc_id``.

    ``vocabulary`` is a file of the tokenizers library, ``end_id`` the id put after each
    document.  ``by_word`` is much faster and gives the same ids where white space only
    separates words: the vocabulary has to drop it, and no token may depend on the words around it.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are not read.  A null or
    empty text has the end id only.  Rows without ``doc_id`` come first; rows that share one
    follow each other in an order that their texts fix.  An empty table gives an empty folder.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    order = [F.col("doc_id"), F.col("tie")]
    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text")
     .mapInArrow(partial(_encode, vocabulary=content, by_word=by_word, end_id=end_id),
                 "doc_id long, part int, place long, n_tokens long, ids array<int>")
     .write.options(**_FORMAT).parquet(f"{path}/documents"))
    # One row for each file: how many ids the files before it hold.
    files = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/files")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents as written: doc_id, start (ids of all documents before it), n_tokens (with the end id), ids.

    Conditions on ``doc_id`` and the choice of columns reach the files.
    """
    documents = spark.read.parquet(f"{path}/documents")
    return documents.join(spark.read.parquet(f"{path}/files"), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        edges = lists.offsets.to_numpy()
        data = lists.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(data[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents, and describe each as read back from the files.

    Returns doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian unsigned
    32-bit integers).  ``vocabulary`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = run_folder(spark, "token-ids")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_ids(table(spark, folder, "documents"), path, vocabulary, end_id=1, by_word=True)
    return read_token_ids(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
