"""Operators that judge, format and weigh documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.chat import chat_windows, read_windows
from strata.llm.decontamination import find_contamination
from strata.llm.mixing import copies_by_size, mix_sources, source_targets
from strata.llm.quality import document_quality, quality_scores
from strata.llm.tables import table
from strata.llm.toxicity import Grammar, document_toxicity, learn_insults, toxicity_scores
from strata.llm.url_rules import judge_urls, rule_table


def test_contamination_by_windows(spark):
    item = " ".join(f"q{n}" for n in range(20))
    docs = [(1, f"before {item.upper()} after"), (2, " ".join(f"q{n}" for n in range(12))), (3, "x " * 600 + item), (4, None), (5, ""), (6, "say short one!"), (None, item)]
    items = [(7, item), (8, "short one"), (9, None), (10, "--"), (7, item)]
    found = {r.doc_id: r for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"], r.contaminated) for i, r in found.items()} == {
        1: (22, 20, ["7"], True), 2: (12, 0, [], False), 3: (620, 20, ["7"], False), 4: (0, 0, [], False), 5: (0, 0, [], False),
        6: (3, 2, ["8"], True), None: (20, 20, ["7"], True)}


def test_contamination_matches_brute_force(spark):
    # Few different words and a shared opening, so that windows overlap, repeat and differ in single words.
    random.seed(3)
    opening = "how many of these words are there".split()
    items = [(n, opening + random.choices("abc", k=random.randrange(0, 14))) for n in range(25)] + [(90, ["a", "b", "a"]), (91, ["zz"] * 15)]
    docs = []
    for n in range(80):
        words = random.choices("abc", k=random.randrange(30))
        for _ in range(n % 3):
            part = list(random.choice(items)[1])
            part[random.randrange(len(part))] = random.choice("abc") if random.random() < 0.4 else part[0]
            words += part + random.choice(items)[1]
        docs.append((n, words))
    windows = {tuple(w[k:k + 13]): set() for _, w in items for k in range(max(1, len(w) - 12))}
    for item, w in items:
        for k in range(max(1, len(w) - 12)):
            windows[tuple(w[k:k + 13])].add(str(item))
    want = {}
    for doc, w in docs:
        found = [(k, window) for window in windows for k in range(len(w) - len(window) + 1) if tuple(w[k:k + len(window)]) == window]
        want[doc] = (len(w), len({p for k, window in found for p in range(k, k + len(window))}), sorted(set().union(*(windows[x] for _, x in found))))
    found = find_contamination(*(spark.createDataFrame([(n, " ".join(w), "x") for n, w in rows], f"{key} long, text string, words string")
                                 for rows, key in ((docs, "doc_id"), (items, "item_id")))).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want


@pytest.mark.parametrize("budget, history", [(60, 20), (2048, 512)])
def test_chat_windows_read_back(spark, budget, history):
    # Made up: texts with control strings, and turns longer than the budget.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nhi", "␛1 ␛ ␛0", None, "", "word " * 90, "a\nb"]
    rows = [(c, t, ["system" if t == 0 else "user", "assistant", None][t % 3], texts[(t + c) % 7]) for c in range(5) for t in range(25)]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history)
    read = read_windows(windows).orderBy("conv_id", "window").collect()
    for c in range(5):
        own = [r for r in rows if r[0] == c]
        assert [(t.role, t.text) for r in read if r.conv_id == c for t in r.turns] == [(r[2] or "", r[3] or "") for r in own]
        assert [x for r in read if r.conv_id == c for x in r.targets] == [r[3] or "" for r in own if r[2] == "assistant"]


def test_chat_windows_keep_to_the_budget(spark):
    # Made up: by conversation, the words of its system turn and of the others in turn; a turn has 4 tokens more.
    sizes = {1: (20, [10]), 2: (6, [50, 3]), 3: (50, [9, 30]), 4: (90, [5]), 5: (0, [90, 12, 40])}
    rows = [(c, 0, "system", "s " * first) for c, (first, _) in sizes.items()]
    rows += [(c, t, ["user", "assistant"][t % 2], "w " * others[t % len(others)]) for c, (_, others) in sizes.items() for t in range(1, 40)]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 60, 20).collect()
    for r in windows:
        tokens = [len(turn.split("\n")[1].replace("<|end|>", "").split()) + 4 for turn in r.formatted.split("<|turn|>")[1:]]
        assert sum(tokens) <= 60 or len(tokens) == 1
    # The first turn after the system turn has no history, all later ones have some.
    assert sorted(r.repeated for r in windows if r.conv_id == 1) == [0, 1, *[2] * 38]


def test_mix_meets_targets(spark):
    random.seed(1)
    rows = [(n, "w " * int(random.paretovariate(1)), random.choice(["a", "b", "c", None])) for n in range(400)] + [(900, None, "a"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    found = mixed.collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    assert sum(r["size"] for r in found) == pytest.approx(sum({r.source: r.target for r in found}.values()))
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=3)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_mix_keeps_document_lengths(spark):
    # Source a has long documents only, and more of it is wanted; at even rates within b the mix would become longer.
    rows = [("a", 200 + n % 90) for n in range(60)] + [("b", 3 + n % 5) for n in range(3000)] + [("b", 200 + n % 90) for n in range(200)]
    docs = spark.createDataFrame([(n, "w " * size, source, "x") for n, (source, size) in enumerate(rows)], "doc_id long, text string, source string, size string")
    found = mix_sources(docs).collect()

    def mean_class(words):
        return sum(r[words] * (r["size"].bit_length() - 1) for r in found) / sum(r[words] for r in found)

    assert mean_class("taken") == pytest.approx(mean_class("size"), abs=0.02)
    for source in "ab":
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_targets_are_met_with_very_many_sizes(spark):
    sizes = spark.range(1, 40_001).selectExpr("'a' as source", "id as size").union(spark.range(1, 900).selectExpr("null", "id * 50"))
    taken = {r.source: r.taken for r in copies_by_size(sizes).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert taken == pytest.approx(targets, abs=50)


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    found = mix_sources(spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r["size"], r.taken) for r in found) == [(1, 0, 0), (2, 0, 0)]


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1", "https://example.net/de/", "http://example.net", "x://b.example.com/de/?a=://c.net/", "https://notexample.com/de/", "net/", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rule_table(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("example.net", "", None, "allow"),
        ("b.example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"), *[("", "", None, "allow")] * 3]


def test_clause_kinds():
    # Made up: mild insults in different clauses.
    kinds = {"you are an idiot": "aimed", "he is not an idiot": "negated", "they called him an idiot": "reported", "i will hurt you": "threat", "such scum here": "insult"}
    assert {text: next(iter(Grammar([]).kinds(text))) for text in kinds} == kinds
    assert not Grammar([]).kinds(None) and Grammar(["zorg*"]).kinds("a zorgling.")["insult"] == 1


@pytest.mark.parametrize("judge, label, least", [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, mid_dir, judge, label, least):
    held = judge(spark, mid_dir).where("held_out").join(table(spark, mid_dir, "labels"), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_rare_insults_among_many_words(spark):
    # Made up: long texts with a known insult, and two with an unknown one.
    long = "you idiot " + " ".join(f"{n:05d}word" for n in range(25_000))
    labelled = spark.createDataFrame([(1, long)] * 3 + [(1, "such a zorg"), (1, "a zorg again"), (0, "such a day again")], "label long, text string")
    assert learn_insults(labelled) == ["zorg"]


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (77, 0)], "doc_id long, label int")
    for scores in (quality_scores(docs, labels), toxicity_scores(docs, labels)):
        assert sorted(r.doc_id for r in scores.where("score between 0 and 1").collect()) == [1, 2, 3]


def test_denied_and_reported_insults_are_no_toxicity_without_labels(spark):
    # Made up: mild insults, the first two not aimed at anyone.
    docs = spark.createDataFrame([(1, "He is not an idiot."), (2, "They called him an idiot."), (3, "You are an idiot.")], "doc_id long, text string")
    scores = toxicity_scores(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert sorted((r.doc_id, r.score >= 0.3) for r in scores.collect()) == [(1, False), (2, False), (3, True)]
