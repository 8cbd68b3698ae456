"""Source divergence, compared with sums over every term of every pair of sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm.divergence import document_source_divergence, source_divergence
from strata.llm.tables import table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_divergence(docs, least_docs=10, top=10):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        terms = TERM.findall(lower(text or ""))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // (p[t] + whole[t]), t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows |= {(lang, s, part, item, value, n) for n, (value, item) in enumerate(found, 1) if part == "pair" or n <= top}
    return rows


def test_small_documents(spark):
    random.seed(3)
    # Made up: rare and common terms, sources without terms, and a language without any that are kept.
    words = ["Ab", "äb", "x_y", "ÉB", "ab", "𝄞", "zz", *(f"w{chr(97 + n)}" for n in range(26))]
    docs = [(" ".join(random.choice(words[:random.randint(3, 33)]) for _ in range(random.randint(0, 40))), random.choice(["en", None, ""]), random.choice("abcdef"))
            for _ in range(300)]
    docs += [(None, "en", None), ("", "en", "none"), ("12 34", "xx", "a"), (None, "xx", "b"), ("long " * 50_000, "en", "a")]
    table = spark.createDataFrame([(*d, 7) for d in docs], "text string, lang string, source string, term int")
    found = source_divergence(table.repartition(6)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergence(docs)
    assert source_divergence(table.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_documents(spark, data_root, name):
    docs = table(spark, f"{data_root}/{name}", "documents").select("text", "lang", "source").collect()
    assert set(map(tuple, document_source_divergence(spark, f"{data_root}/{name}").collect())) == plain_divergence(docs)
