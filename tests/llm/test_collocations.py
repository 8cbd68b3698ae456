"""Collocations, compared with plain counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm import collocations as module
from strata.llm.collocations import BLOCK, SLOTS, collocations, document_collocations
from strata.llm.tables import table


def plain_collocations(docs, least, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i:i + k]] <= a}
        scored = []
        for p, a in candidates.items():
            score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        rows += [(lang, n, p.decode(), -a, l, r, total[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("slots", [SLOTS, BLOCK])
def test_small_documents(spark, slots):
    random.seed(5)
    # Made up: few words in many orders, control characters, all kinds of white space and breaks.
    words = ["a", "A\x01", "a\x01b", "é", "\x00", "b", "b-c", "bc", "the", "𝄞"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", " "]
    docs = [("".join(random.choice(words) + random.choice(gaps) for _ in range(random.randint(0, 60))), random.choice(["en", "en", "de", None])) for _ in range(400)]
    docs += [("one two three four five six " * 30, "en"), (None, "en"), ("", None), ("x " * 40_000, "fr"), (" . , ", "xx")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n int").repartition(7)
    assert sorted(map(tuple, collocations(frame, least=20, slots=slots).collect())) == plain_collocations(docs, 20)
    assert sorted(map(tuple, collocations(frame, least=20, top=3).collect())) == plain_collocations(docs, 20, 3)
    assert collocations(frame.limit(0)).collect() == []


def test_paths_do_not_multiply_with_the_parts_of_the_corpus(spark, monkeypatch):
    steps = {}
    monkeypatch.setattr(module, "saved", lambda df, name, save=module.saved: steps.setdefault(name, save(df, name)))
    cores = spark.sparkContext.defaultParallelism
    docs = [("one two three four five six " * 30, "en")] * (8 * cores)  # made up
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(4 * cores)
    assert sorted(map(tuple, collocations(frame, least=20).collect())) == plain_collocations(docs, 20)
    paths = steps["paths"]
    assert 0 < paths.count() <= cores * paths.select("lang", "path").distinct().count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_documents(spark, data_root, name):
    docs = [tuple(r) for r in table(spark, f"{data_root}/{name}", "documents").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, f"{data_root}/{name}").collect())) == plain_collocations(docs, 100)
