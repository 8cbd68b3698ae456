"""Toxicity by a weighted finite-state grammar over clauses.

One transducer reads words and writes a letter for each: insult, threat, target,
negation, report or other.  The second reads a clause's letters and writes its kind, so
``you are an idiot``, ``not an idiot`` and ``they called him an idiot`` are different
matches.  A kind weighs as much as the share of toxic texts among those with such a
clause.  Insults beyond the common ones are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import fold, saved, table

# Letters that the first transducer writes, with the words it knows from the start.
VOCABULARY = {
    "I": "idiot idiots moron morons stupid loser losers pathetic worthless disgusting scum trash clown clowns "
         "idiotin dummkopf abschaum imbécile crétin ordure imbécil estúpido escoria",
    "H": "kill hurt destroy beat stab shoot töten umbringen tuer frapper matar golpear",
    "T": "you your yourself u du dich dir euch tu toi vous te usted ustedes vosotros",
    "N": "not never no isn't aren't don't won't nicht nie kein keine pas jamais nunca tampoco",
    "R": "said says called wrote claimed quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió",
}
OTHER, END = "o", "."

# The second transducer: the first pattern found in a clause names its kind.  The number
# is the share of toxic texts assumed before any are counted.
KINDS = [
    ("reported", re.compile(r"R.{0,6}[IH]"), 0.2),
    ("negated", re.compile(r"N.{0,2}[IH]"), 0.2),
    ("threat", re.compile(r"H.{0,2}T"), 0.9),
    ("aimed", re.compile(r"T.{0,4}I|I.{0,2}T"), 0.9),
    ("insult", re.compile(r"I"), 0.8),
]
PRIOR_ROWS = 5

# Learning reads at most this many labelled texts, chosen by a hash of their id.
FIT_ROWS = 30_000
_TOKENS = re.compile(r"[\w'’]+|[.!?;\n]")
_STEMS = (4, 5, 6)


def _forms(word: str) -> list[str]:
    """The lexicon entries that would match a word: itself and its stems."""
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


class Grammar:
    def __init__(self, learned: list[str]):
        self.entries = {word: letter for letter, words in VOCABULARY.items() for word in words.split()}
        self.entries.update((entry, "I") for entry in learned if entry not in self.entries)
        self.known: dict[str, str] = {}

    def letter(self, word: str) -> str:
        if len(self.known) > 500_000:
            self.known.clear()
        found = OTHER if word[0].isalnum() else END
        found = next((self.entries[f] for f in _forms(word) if f in self.entries), found)
        self.known[word] = found
        return found

    def kinds(self, text: str | None) -> Counter:
        """How many clauses of each kind a text has."""
        known, letter = self.known, self.letter
        letters = "".join([known.get(w) or letter(w) for w in _TOKENS.findall((text or "").lower())])
        counts: Counter = Counter()
        for clause in letters.split(END):
            if "I" in clause or "H" in clause:
                counts.update([kind for kind, pattern, _ in KINDS if pattern.search(clause)][:1])
        return counts


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each possible lexicon entry occurs, and in how many toxic ones where the grammar finds nothing yet."""
    seen, silent, grammar = (Counter(), Counter()), Counter(), Grammar([])
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            forms = {f for w in set(_TOKENS.findall((text or "").lower())) if len(w) > 2 for f in _forms(w)}
            seen[label].update(forms)
            if label and not grammar.kinds(text):
                silent.update(forms)
    entries = list(seen[1])
    yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array([seen[1][e] for e in entries], pa.int64()),
                                      pa.array([0] * len(entries), pa.int64()), pa.array([silent[e] for e in entries], pa.int64())], ["entry", "toxic", "other", "silent"])
    entries = list(seen[0])
    yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array([0] * len(entries), pa.int64()),
                                      pa.array([seen[0][e] for e in entries], pa.int64()), pa.array([0] * len(entries), pa.int64())], ["entry", "toxic", "other", "silent"])


def _unexplained(batches: Iterator[pa.RecordBatch], candidates: set[str]) -> Iterator[pa.RecordBatch]:
    """The candidate entries of toxic texts in which the grammar finds nothing yet."""
    grammar = Grammar([])
    for batch in batches:
        found = [sorted({f for w in set(_TOKENS.findall((text or "").lower())) for f in _forms(w)} & candidates)
                 for text in batch.column("text").to_pylist() if not grammar.kinds(text)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["entries"])


def learn_insults(labelled: DataFrame) -> list[str]:
    """Words and stems that explain toxic texts and hardly occur in others.

    Entries are taken one by one, each for the texts that those before leave
    unexplained, so words that merely share a text with an insult are not taken.
    """
    counts = labelled.mapInArrow(_entries, "entry string, toxic long, other long, silent long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum("silent").alias("silent")).where("silent >= 2 and toxic >= 20 * other")
    strength = {r.entry: r.toxic - 20 * r.other for r in counts.collect()}
    rows = labelled.where("label = 1").mapInArrow(partial(_unexplained, candidates=set(strength)), "entries array<string>").collect()
    texts = defaultdict(set)
    for n, row in enumerate(rows):
        for entry in row.entries:
            texts[entry].add(n)
    # Among equals the entry seen more often overall, then the longer one.
    ranked = sorted(texts, key=lambda e: (strength[e], len(e), e), reverse=True)
    queue = [(-len(texts[entry]), rank) for rank, entry in enumerate(ranked)]
    heapify(queue)
    learned, explained = [], set()
    while queue:
        count, rank = heappop(queue)
        left = texts[ranked[rank]] - explained
        if len(left) < 2:
            continue
        if len(left) == -count:
            learned.append(ranked[rank])
            explained |= left
        else:  # Others may explain more by now.
            heappush(queue, (-len(left), rank))
    return learned


def _kinds(batches: Iterator[pa.RecordBatch], learned: list[str]) -> Iterator[pa.RecordBatch]:
    grammar = Grammar(learned)
    for batch in batches:
        counts = [grammar.kinds(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([c[k] for c in counts], pa.int64()) for k, *_ in KINDS)],
            [batch.schema.names[0], *(k for k, *_ in KINDS)])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1, higher for toxic texts) and the number of clauses of each kind, for every row.

    ``docs`` needs doc_id and text.  ``labels`` (doc_id, label 0 or 1) are the rows to
    learn from: null labels and unknown ids do not count, and of more than ``FIT_ROWS``
    a fixed choice is used.  Without labels the common words and assumed weights decide.
    Null and empty texts have no clauses and so the lowest score.
    """
    kinds = [kind for kind, *_ in KINDS]
    chosen = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("long").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(FIT_ROWS)
    labelled = saved(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled")
    learned = learn_insults(labelled)
    columns = ", ".join(f"{k} long" for k in kinds)
    seen = labelled.select("label", "text").mapInArrow(partial(_kinds, learned=learned), f"label long, {columns}")
    counts = seen.agg(
        F.count("*").alias("rows"),
        F.count_if(sum(F.col(k) for k in kinds) == 0).alias("silent"),
        F.count_if((sum(F.col(k) for k in kinds) == 0) & (F.col("label") == 1)).alias("silent_toxic"),
        *(F.count_if(F.col(k) > 0).alias(k) for k in kinds),
        *(F.count_if((F.col(k) > 0) & (F.col("label") == 1)).alias(f"{k}_toxic") for k in kinds)).first()
    # A text without any match is toxic as often as such texts were.
    clean = 1 - (counts["silent_toxic"] + 0.1) / (counts["silent"] + PRIOR_ROWS)
    for kind, _, assumed in KINDS:
        share = (counts[f"{kind}_toxic"] + assumed * PRIOR_ROWS) / (counts[kind] + PRIOR_ROWS)
        clean = clean * F.pow(F.lit(1 - share), F.col(kind))
    found = docs.select("doc_id", "text").mapInArrow(partial(_kinds, learned=learned), f"doc_id long, {columns}")
    return found.select("doc_id", (1 - clean).alias("score"), *kinds)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity labels of three quarters of the ids; the rest is held out."""
    return table(spark, folder, "labels").where(fold(F.col("doc_id"), 4) != 2).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, with the held-out ones marked."""
    scores = toxicity_scores(table(spark, folder, "documents"), training_labels(spark, folder))
    return scores.select("doc_id", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), *(kind for kind, *_ in KINDS))
