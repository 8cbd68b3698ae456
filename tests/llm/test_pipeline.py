"""Stages of the corpus pipeline."""

from __future__ import annotations

from corpus_pipeline import one_of_each


def test_one_row_of_repeated_documents_stays(spark):
    text = " ".join(f"w{n}" for n in range(30))
    rows = [(1, text, "b"), (1, text, "a"), (2, text, "a"), (3, "another text", "a"), (None, "no id", "a"), (None, "no id either", "a"), (4, None, "a"), (4, None, "a")]
    left = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, text, "a"), *rows[3:7]], key=str)
