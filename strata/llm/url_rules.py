"""Allow and block rules for web addresses, found by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"
SHORT_HASH = 8  # hex digits, 32 bits

# host, path, verdict
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    rows = [F.struct(F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _url_part(url: Column, part: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict, a row for each row.

    ``rules`` has rule_host, rule_path and verdict.  A rule fits its host and all
    subdomains where the path starts with its own; the longest one wins, and where none
    fits, rule is null and the verdict is ``allow``.  The host runs from the first ``://``
    to ``/``, ``?`` or ``#`` with A-Z lower-cased, the path from there to ``?`` or ``#``; a
    null url and one without ``://`` have neither.

    Each address is looked up once however many pages have it, under the expressions
    that some rule could have: suffixes of as many labels and prefixes of such lengths
    as occur among the rules.
    """
    pages = pages.select("page_id", F.translate(_url_part(F.col("url"), 1), UPPER, LOWER).alias("host"), _url_part(F.col("url"), 2).alias("path"))
    shapes = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.length("rule_path")).alias("lengths"))
    labels, lengths = ([F.lit(n) for n in found or [1]] for found in shapes.first())
    known = rules.select(F.concat("rule_host", "rule_path").alias("rule"), "verdict").withColumn("rule_digest", F.sha2("rule", 256))
    asked = (
        pages.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array(*labels)).alias("n"))
        .where(F.size(F.split("host", r"\.")) >= F.col("n"))
        .select("host", "path", F.expr("substring_index(host, '.', -n)").alias("suffix"), F.explode(F.array(*lengths)).alias("m"))
        .where(F.length("path") >= F.col("m"))
        .select("host", "path", F.sha2(F.concat("suffix", F.expr("left(path, m)")), 256).alias("digest")))
    found = (
        asked.withColumn("short", F.left("digest", F.lit(SHORT_HASH)))
        .join(known.withColumn("short", F.left("rule_digest", F.lit(SHORT_HASH))), "short").where("digest = rule_digest")
        .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(table(spark, folder, "pages"), rule_table(spark))
