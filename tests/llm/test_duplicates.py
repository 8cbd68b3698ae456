"""Operators that find repeats, against brute force over small made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.components import Groups, components
from strata.llm.embedding_dedup import similar_vectors
from strata.llm.line_dedup import drop_repeated_passages
from strata.llm.near_dedup import near_duplicates
from strata.llm.substring_dedup import drop_repeated_runs, prefix_groups

DOCS = "doc_id long, text string, component_id string"  # the last column's name clashes with a result's


def made_up_documents() -> list[tuple]:
    random.seed(3)
    words = [f"w{n}" for n in range(300)]
    base = [random.choices(words, k=60) for _ in range(6)]
    rows = [(n, " ".join(b), "x") for n, b in enumerate(base)]
    for n in range(10, 50):
        text = list(random.choice(base))
        for _ in range(random.randrange(5)):
            text[random.randrange(len(text))] = random.choice(words)
        rows.append((n, "\t".join(text).upper() if n % 7 == 0 else " ".join(text), None))
    return [*rows, (60, None, "x"), (61, "", "x"), (62, " \n ", "x"), (63, "two words", "x"), (64, "Two  words", "x"), rows[0], (65, "long " * 30_000, "x")]


def shingles(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else {tuple(words)} - {()}


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_documents()
    sets, groups = {i: shingles(t, 5) for i, t, _ in rows}, Groups()
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            groups.join(a, b)
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (i, len(sets[i]), groups.root(i), groups.root(i) == i) for i, _, _ in rows)


def test_repeated_runs_match_brute_force(spark):
    rows = made_up_documents()
    texts = {i: (t or "").split() for i, t, _ in rows}
    first: dict = {}
    for i in sorted(texts):
        for run in zip(*(texts[i][k:] for k in range(13))):
            first.setdefault(run, i)
    expected = {}
    for i, words in texts.items():
        gone = {k for s, run in enumerate(zip(*(words[k:] for k in range(13)))) if first[run] < i for k in range(s, s + 13)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = drop_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_rows_without_an_id_do_not_meet_in_one_task(spark):
    docs = spark.range(400).selectExpr("if(id < 4, id, null) as doc_id", "repeat('some  words ', 20) as text").repartition(4)
    left = drop_repeated_runs(docs).where("doc_id is null").withColumn("task", F.spark_partition_id()).collect()
    assert len(left) == 396 and {(r.n_words, r.n_removed, r.text) for r in left} == {(40, 0, " ".join(["some words"] * 20))}
    assert len({r.task for r in left}) == 4


def test_prefix_groups_split_only_what_is_large():
    counts = np.zeros(16**2, np.int64)
    counts[:16], counts[40] = 10, 5
    groups = prefix_groups(counts, 50)
    assert len(set(groups[:16])) == 16 and len(set(groups[32:48])) == 1


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(f"line {n} of a passage" for n in range(30))
    rows = [(2, f"own start\nmore\n{passage}\nown end\nbye", "a"), (1, f"first\n{passage}\nlast", "b"), (3, None, "c"), (4, "", "d"), (5, "one line", "e"), (6, "one line", "f")]
    found = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, version string")).collect()}
    assert {i: r.version for i, r in found.items()} == {i: v for i, _, v in rows}
    assert found[1].text == rows[1][1] and [found[k].text for k in (3, 4, 5, 6)] == [None, "", "one line", "one line"]
    assert found[2].text.startswith("own start") and found[2].text.endswith("bye") and len(found[2].text) < 0.4 * len(rows[0][1])


def test_short_passages_between_other_lines(spark):
    rows, expected = [], {}
    for size in range(2, 9):
        for copy in range(20):
            i, passage = 100 * copy + size, [f"line {n} of {size}, {copy % 5}" for n in range(size)]
            around = [f"before {i}", f"after {i}"]
            rows.append((i, "\n".join([around[0], *passage, around[1]])))
            expected[i] = rows[-1][1] if copy < 5 else "\n".join(around)
    # Lines that repeat alone stay, as do copies that share a line with the first one.
    others = {5000: "before 2\nafter 3", 5001: "a\na\na", 5002: "b\nc\nb\nc\nb\nd"}
    expected.update(others | {5002: "b\nc\nd"})
    found = drop_repeated_passages(spark.createDataFrame([*rows, *others.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_blank_lines_in_the_first_copy_save_no_other(spark):
    lines = [f"line {n} of a passage" for n in range(30)]
    rows = [(1, "\n\n".join(lines)), *((n, "\n".join(lines)) for n in (2, 3, 4)), (5, "\n\n".join(lines))]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: rows[1][1], 3: "", 4: "", 5: ""}


@pytest.mark.parametrize("dimensions", [3, 40])
def test_similar_vectors_match_all_pairs(spark, dimensions):
    random_numbers = np.random.default_rng(5)
    base = random_numbers.normal(size=(40, dimensions))
    vectors = np.concatenate([base, base[:8].repeat(12, 0) + random_numbers.normal(size=(96, dimensions)) * 0.05])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    groups = Groups()
    for a, b in zip(*np.nonzero(linked)):
        groups.join(int(a), int(b))
    odd = [(900, None), (901, [0.0] * dimensions), (902, [None] * dimensions), (903, [float("nan")] * dimensions), (904, [])]
    rows = [*((n, v.tolist()) for n, v in enumerate(vectors)), *odd]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted(
        [*((n, int(linked[n].sum()), groups.root(n)) for n in range(len(vectors))), *((i, 0, i) for i, _ in odd)])


def test_chained_vectors_are_one_component(spark):
    # Steps of 25 degrees: only neighbours have a cosine above 0.9.
    chain = [1, 8, 2, 7, 3, 5, 6, 4, 9, 0]
    rows = [(i, [float(np.cos(np.radians(25 * n))), float(np.sin(np.radians(25 * n)))]) for n, i in enumerate(chain)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (1 if i in (0, 1) else 2, 0, i == 0) for i in chain}


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b").repartition(7)
    assert {(r.node, r.low) for r in components(links).collect()} == {(n, 0) for n in range(1, 201)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for operator in (near_duplicates, drop_repeated_runs, drop_repeated_passages):
        assert operator(docs).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_repeated_ids_keep_their_links(spark):
    text = " ".join(f"w{n}" for n in range(40))
    rows = [(1, None, "x"), (1, text, "x"), (1, "short", "x"), (2, text + " more", "x"), (2, None, "x"), (3, None, "x")]
    for order in (rows, rows[::-1]):
        found = near_duplicates(spark.createDataFrame(order, DOCS).coalesce(1)).collect()
        assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), (3, 3)} and len(found) == len(rows)


def test_words_of_empty_texts_in_a_new_worker(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    assert [len(s) for s in words.shingle_sets(words.Words(pa.array([None, ""], pa.string())), 5)] == [0, 0]
