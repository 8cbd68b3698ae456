"""Text quality by kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel, so the fit is a set of linear
equations whose sums each partition adds up on its own; isotonic regression then turns
the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import fold, saved, table
from strata.llm.words import NEWLINE, Words, slices

FEATURES = 256
RIDGE = 1e-3
# The fit reads at most this many labelled documents, chosen by a hash of their id.
FIT_ROWS = 30_000

# Byte classes whose shares describe a text.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"", b"!?", b"$%&*#@^~", b"|<>{}[]()/\\=_+-", bytes(range(128, 256))]


def _shares(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of its hashes that are distinct, and that repeat the one before."""
    distinct, repeats = np.ones(len(first) - 1), np.zeros(len(first) - 1)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            distinct[i] = len(np.unique(hashes[a:b])) / (b - a)
            repeats[i] = (hashes[a + 1:b] == hashes[a:b - 1]).sum() / (b - a)
    return distinct, repeats


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, lines = Words(batch.column("text"), fold_case=True), Words(batch.column("text"), NEWLINE)
        size = np.maximum(np.diff(words.text_ends), 1)
        columns = []
        for members in _CLASSES:
            within = np.zeros(256, np.int64)
            within[list(members)] = 1
            columns.append(np.diff(np.concatenate([[0], np.cumsum(within[words.data])])[words.text_ends]) / size)
        n = np.maximum(words.counts, 1)
        columns += [np.log1p(words.counts), np.log1p(size / n), np.log1p(n / np.maximum(lines.counts, 1))]
        distinct, repeats = _shares(words.hashes(), words.first)
        # Long texts repeat words anyway: the share is set against what their length leads to expect.
        columns += [distinct, distinct * np.log1p(n), repeats, _shares(lines.hashes(), lines.first)[0]]
        values = np.column_stack(columns)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "statistics"])


class Kernel:
    """Random cosines over scaled statistics."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        random = np.random.default_rng(7)
        self.mean, self.scale = mean, scale
        self.turns = random.normal(size=(len(mean), FEATURES)) / np.sqrt(len(mean) / 2)
        self.shifts = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        x = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(x @ self.turns + self.shifts) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def _sums(batches: Iterator[pa.RecordBatch], kernel: Kernel) -> Iterator[pa.RecordBatch]:
    """The partition's share of the normal equations: one value for each cell of [X'X | X'y]."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        x = kernel(batch.column("statistics"))
        total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def _fitted(batches: Iterator[pa.RecordBatch], kernel: Kernel, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kernel(batch.column("statistics")) @ weights)], ["doc_id", "fitted"])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to ``y`` over ``x``, as corners to interpolate between."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # sum of y, rows, sum of x
    for a, b in zip(x[order], y[order]):
        blocks.append([b, 1, a])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    # One imagined row of either class keeps small blocks away from certainty.
    return np.array([b[2] / b[1] for b in blocks]), np.array([(b[0] + 0.5) / (b[1] + 1) for b in blocks])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) of every row of ``docs``.

    ``docs`` needs doc_id and text.  ``labels`` (doc_id, label 0 or 1) are the rows to
    learn from; null labels and ids that ``docs`` lacks do not count, and of more than
    ``FIT_ROWS`` labelled ids a fixed choice is used.  Only statistics of the text enter
    a score.  Null text counts as empty, and empty texts get a score as well.  Without
    any labelled document all scores are 0.5.
    """
    spark = docs.sparkSession
    statistics = saved(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, statistics array<double>"), "statistics")
    chosen = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(FIT_ROWS)
    known = saved(statistics.join(chosen, "doc_id"), "labelled")
    width = len(_CLASSES) + 7
    moments = known.select(*(F.struct(F.avg(c), F.stddev_pop(c)) for c in (F.col("statistics")[k] for k in range(width)))).first()
    if moments[0][0] is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))
    kernel = Kernel(np.array([m[0] for m in moments]), np.array([m[1] or 1.0 for m in moments]))
    cells = known.mapInArrow(partial(_sums, kernel=kernel), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = cells.toPandas().sort_values("cell")["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1) * max(1.0, sums[-1, -2] / 100), sums[:, -1])
    fit = partial(_fitted, kernel=kernel, weights=weights)
    seen = known.select("doc_id", "statistics").mapInArrow(fit, "doc_id long, fitted double").join(
        known.select("doc_id", "label").distinct(), "doc_id").toPandas()
    corners, levels = isotonic(seen["fitted"].to_numpy(), seen["label"].to_numpy())

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fit(batches):
            yield batch.set_column(1, "score", pa.array(np.interp(batch.column("fitted").to_numpy(), corners, levels)))

    return statistics.mapInArrow(calibrate, "doc_id long, score double")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels of two thirds of the ids; the rest is held out."""
    return table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, with the held-out ones marked."""
    scores = quality_scores(table(spark, folder, "documents"), training_labels(spark, folder))
    return scores.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
