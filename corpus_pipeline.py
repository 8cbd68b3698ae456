"""From raw documents to a training mix: filter by quality, drop repeats and benchmark texts, weigh sources.

Each stage gets what the one before kept, written out and read again, so that a stopped
run loses one stage at most and no stage carries the plan of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contamination
from strata.llm.line_dedup import drop_repeated_passages
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicates
from strata.llm.quality import quality_scores, training_labels
from strata.llm.tables import saved, table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, which grow with the corpus and are not broadcast; documents without an id stay."""
    return docs.join(saved(dropped.select("doc_id"), "dropped").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad."""
    return without(docs, quality_scores(docs, training_labels(spark, folder)).where("score < 0.5"))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each passage of several lines only where it comes first."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates, and one row of those equal in doc_id and text."""
    left = without(docs, near_duplicates(docs).where("not kept"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = left.groupBy("doc_id", "text").agg(F.min(F.struct(*others)).alias("others"))
    return rows.select(*(F.col("others")[c].alias(c) if c in others else c for c in docs.columns))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    return without(docs, find_contamination(docs, table(spark, folder, "benchmark")).where("contaminated"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many copies of each document the mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("line dedup", unrepeated_passages),
    ("near dedup", one_of_each),
    ("decontamination", uncontaminated),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in ``folder`` through all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
