"""Token files: a round trip, compared with the ids of each whole text."""

from __future__ import annotations

import os
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import table
from strata.llm.token_files import read_token_ids, token_digests, write_token_ids

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: white space of all kinds, contractions, marks that combine, and strings of special tokens.
TEXTS = [None, "", "  \t\n", "It's the cat's,'s   don't stop.́ é ≮ x", "a<|endoftext|>b <|startoftext|> c", "ΑΣ ΟΔΟΣ İI 12345 ４２",
         "\u0085next line\x1cfile\x00nul", "word " * 30_000, "x" * 3_000, "It's the cat's"]


@pytest.mark.parametrize("vocabulary, by_word", [(WORDS, True), (WORDS, False), (BYTES, False)])
def test_round_trip(spark, tmp_path, vocabulary, by_word):
    rows = [(900 - 7 * n, text, n) for n, text in enumerate(TEXTS)] + [(None, "no id", 0), (900, "repeated", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    write_token_ids(docs.repartition(5), str(tmp_path / "ids"), vocabulary, end_id=1, by_word=by_word)
    read = read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    encode = Tokenizer.from_file(vocabulary).encode
    assert sorted((str(r.doc_id), r.ids) for r in read) == sorted((str(i), encode(text or "", add_special_tokens=False).ids + [1]) for i, text, _ in rows)
    assert [r.doc_id for r in read] == [None, *sorted(i for i, *_ in rows if i is not None)]
    assert [r.start for r in read] == [sum(len(r.ids) for r in read[:n]) for n in range(len(read))]
    assert all(r.n_tokens == len(r.ids) for r in read)


def test_files_can_be_read_in_part(spark, tmp_path):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("the"), F.col("id")).alias("text"))
    write_token_ids(docs, str(tmp_path / "ids"), WORDS, end_id=1, by_word=True)
    for file in (tmp_path / "ids" / "documents").glob("*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {c.path_in_schema: c for c in map(group.column, range(group.num_columns))}
        assert columns["doc_id"].has_offset_index and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    one = read_token_ids(spark, str(tmp_path / "ids")).where("doc_id = 777").select("doc_id", "start")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,777)" in plan and "ids" not in plan.split("ReadSchema: ")[1].split(">")[0]


def test_no_documents(spark, tmp_path):
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), WORDS, end_id=1)
    assert read_token_ids(spark, str(tmp_path / "ids")).collect() == []


def test_digests_of_all_documents(spark, small_dir):
    encode, start = Tokenizer.from_file(WORDS).encode, 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_digests(spark, small_dir).collect()}
    for doc in table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert found.pop(doc.doc_id) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert not found
