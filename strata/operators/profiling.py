"""Column profiling: value classes, type votes, completeness and column sets.

Every profile is computed from the cells of a table turned into long form,
``(table_name, column_name, value)``.  The long form is first reduced to one
row per distinct value with its count (a partial aggregation, so repeated
values such as flags or a hot id shrink on the map side before the shuffle);
the per-value rules then run once per distinct value, and a second
aggregation sums the counts per column.  Nothing is collected to the driver
except results whose size is bounded by the number of columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.classify import class_of, classify_value, has_fraction_or_exponent, is_number, is_vote_missing
from strata.functions.values import is_stripped_number, strip_ws

RUN_COLUMN = "execution_date"

# Inferred classes in the order they win a vote, and the share a class needs.
VOTE_ORDER = ("date", "boolean", "int", "double")
VOTE_THRESHOLD = 0.8
CLASS_NAMES = (*VOTE_ORDER, "string")


def text_cells(df: DataFrame, table: str, exclude: Sequence[str] = (RUN_COLUMN,)) -> DataFrame:
    """Every cell of ``df`` as ``(table_name, column_name, value)``, the value in its text form."""
    columns = [c for c in df.columns if c not in exclude]
    cells = (F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
             if columns else F.lit(None).cast("array<struct<column_name:string,value:string>>"))
    return df.select(F.inline(cells)).select(F.lit(table).alias("table_name"), "column_name", "value")


def value_counts(cells: DataFrame) -> DataFrame:
    """One row per table, column and distinct value (NULL included) with its row count."""
    return cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def classify_distinct(counts: DataFrame) -> DataFrame:
    """The distinct non-blank values with the class each one takes."""
    kept = counts.where(F.col("value").isNotNull() & (strip_ws(F.col("value")) != ""))
    return kept.select("table_name", "column_name", "value", classify_value(F.col("value")).alias("value_class"),
                       "occurrences")


def _winner(votes: dict[str, Column], total: Column, threshold: float) -> Column:
    chosen = None
    for name in VOTE_ORDER:
        wins = (total > 0) & (votes[name] / total >= F.lit(threshold))
        chosen = F.when(wins, F.lit(name)) if chosen is None else chosen.when(wins, F.lit(name))
    return chosen.otherwise(F.lit("string"))


def column_flags(counts: DataFrame) -> DataFrame:
    """Per column: non-missing count and whether a CSV reader would make the whole column float.

    A column whose non-missing values are all numbers is read as float when
    any value has a fraction or exponent or any value is missing; all its
    values then vote double.
    """
    v, n = F.col("value"), F.col("occurrences")
    missing = is_vote_missing(v)
    present = ~missing
    flags = counts.groupBy("table_name", "column_name").agg(
        F.sum(F.when(present, n).otherwise(0)).alias("non_missing"),
        F.sum(F.when(missing, n).otherwise(0)).alias("missing"),
        F.sum(F.when(present & ~is_number(v), n).otherwise(0)).alias("non_numbers"),
        F.sum(F.when(present & is_number(v) & has_fraction_or_exponent(v), n).otherwise(0)).alias("fractions"))
    float_column = (F.col("non_numbers") == 0) & ((F.col("fractions") > 0) | (F.col("missing") > 0))
    return flags.select("table_name", "column_name", "non_missing", float_column.alias("float_column"))


def class_votes(counts: DataFrame) -> DataFrame:
    """Per column: votes of each class over the non-missing values (and how many voted)."""
    v, n = F.col("value"), F.col("occurrences")
    voting = counts.where(~is_vote_missing(v)).withColumn("_class", classify_value(v))
    return voting.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("voters"),
        *[F.sum(F.when(F.col("_class") == name, n).otherwise(0)).alias(f"{name}_votes") for name in CLASS_NAMES])


def vote_types(flags: DataFrame, votes: DataFrame, threshold: float = VOTE_THRESHOLD) -> DataFrame:
    """Combine column flags and class votes into the inferred type of each column.

    In a float column every voter votes double; otherwise each voter votes
    its own class.  The first class of date, boolean, int, double holding at
    least ``threshold`` of the votes wins, else string.
    """
    return _decide(flags.join(votes, ["table_name", "column_name"], "left"), threshold)


def _decide(joined: DataFrame, threshold: float, kept: Sequence[str] = ()) -> DataFrame:
    float_column = F.col("float_column")
    voters = F.coalesce(F.col("voters"), F.lit(0)).cast("bigint")
    final = {}
    for name in CLASS_NAMES:
        raw = F.coalesce(F.col(f"{name}_votes"), F.lit(0)).cast("bigint")
        final[name] = F.when(float_column, voters if name == "double" else F.lit(0).cast("bigint")).otherwise(raw)
    shaped = joined.select("table_name", "column_name", F.col("non_missing").cast("bigint").alias("non_missing"),
                           *[final[name].alias(f"{name}_votes") for name in CLASS_NAMES], voters.alias("voters"), *kept)
    winner = _winner({name: F.col(f"{name}_votes") for name in VOTE_ORDER}, F.col("voters"), threshold)
    return shaped.select("table_name", "column_name", "non_missing",
                         *[f"{name}_votes" for name in CLASS_NAMES], "voters", winner.alias("inferred_type"), *kept)


def column_votes(counts: DataFrame, figures: Mapping[str, Column] | None = None) -> DataFrame:
    """Column flags and class votes of every column in one aggregation over the value counts.

    The same figures as :func:`column_flags` and :func:`class_votes` (over
    all values), without a second aggregation and a join.  ``figures`` are
    further aggregates by name, over ``value`` and ``_text``, the trimmed value.
    """
    figures = figures or {}
    v, n = F.col("value"), F.col("occurrences")
    # Each step is worked out once for a value, then used by name.
    text = F.col("_text")
    trimmed = counts.select("table_name", "column_name", v, n, is_vote_missing(v).alias("_missing"), strip_ws(v).alias("_text"))
    read = trimmed.select("*", F.coalesce(is_stripped_number(text), F.lit(False)).alias("_number"), has_fraction_or_exponent(text).alias("_fraction"))
    marked = read.select("table_name", "column_name", v, "_text", n, "_missing", "_number", "_fraction",
                         F.when(~F.col("_missing"), class_of(text, F.col("_number"), F.col("_fraction"))).alias("_class"))
    m, num = F.col("_missing"), F.col("_number")
    stats = marked.groupBy("table_name", "column_name").agg(
        F.sum(F.when(~m, n).otherwise(0)).alias("non_missing"),
        F.sum(F.when(m, n).otherwise(0)).alias("missing"),
        F.sum(F.when(~m & ~num, n).otherwise(0)).alias("non_numbers"),
        F.sum(F.when(~m & num & F.col("_fraction"), n).otherwise(0)).alias("fractions"),
        *[F.sum(F.when(F.col("_class") == name, n).otherwise(0)).alias(f"{name}_votes") for name in CLASS_NAMES],
        *[figure.alias(name) for name, figure in figures.items()])
    float_column = (F.col("non_numbers") == 0) & ((F.col("fractions") > 0) | (F.col("missing") > 0))
    return stats.select("table_name", "column_name", "non_missing", float_column.alias("float_column"),
                        F.col("non_missing").alias("voters"), *[f"{name}_votes" for name in CLASS_NAMES], *figures)


def infer_types(counts: DataFrame, threshold: float = VOTE_THRESHOLD, figures: Mapping[str, Column] | None = None) -> DataFrame:
    """Vote over every value of every column (see :func:`column_flags` and the class rule).

    ``figures`` of the same pass (see :func:`column_votes`) follow as columns.
    """
    return _decide(column_votes(counts, figures), threshold, list(figures or ())).drop("voters")


def infer_cell_types(cells: DataFrame, threshold: float = VOTE_THRESHOLD, figures: Mapping[str, Column] | None = None) -> DataFrame:
    """As :func:`infer_types`, each cell classified where it is read.

    Only one row of vote counts for each column leaves a task, so long or
    ever-different values are never shuffled.
    """
    return infer_types(cells.withColumn("occurrences", F.lit(1).cast("bigint")), threshold, figures)


def sample_per_column(cells: DataFrame, n: int = 1000, seed: int = 42, oversample: float = 3.0) -> DataFrame:
    """At most ``n`` non-missing cells per column, drawn without replacement by a seeded hash.

    ``cells`` carry a row number ``row_id``.  Each cell gets a pseudo-random
    key in [0, 1) from a seeded hash of its row number and column; the sample
    is the ``n`` cells with the smallest keys (a bottom-k sample).  Instead of
    ranking whole columns, cells are first thinned to those whose key lies
    below a per-column bound that keeps about ``oversample * n`` of them; a
    column the bound would thin below ``n`` (very unlikely) is ranked in
    full, so the sample is exact either way.  Only per-column counts, one row
    per column, are broadcast.
    """
    keys = ["table_name", "column_name"]
    present = cells.where(~is_vote_missing(F.col("value")))
    u = (F.xxhash64(F.lit(seed), F.col("row_id"), F.col("column_name")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
         / F.lit(float(2 ** 63)))
    keyed = present.withColumn("_u", u)
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_bound", F.least(F.lit(1.0), F.lit(oversample * n) / F.col("_size")))
    kept = (keyed.join(F.broadcast(sizes), keys).where(F.col("_u") <= F.col("_bound"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("_kept")))
    bounds = (sizes.join(kept, keys, "left")
              .withColumn("_bound", F.when(F.coalesce(F.col("_kept"), F.lit(0)) < F.least(F.col("_size"), F.lit(n)),
                                           F.lit(1.0)).otherwise(F.col("_bound")))
              .select(*keys, "_bound"))
    candidates = keyed.join(F.broadcast(bounds), keys).where(F.col("_u") <= F.col("_bound"))
    w = Window.partitionBy(*keys).orderBy("_u", "row_id")
    return (candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
            .drop("_rank", "_u", "_bound"))


def completeness(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, non-NULL count, non-blank count and percent filled, in one aggregation.

    A missing value counts as non-blank (only present, white-space-only text
    is blank), so a column of only NULLs and blanks keeps a non-blank count.
    """
    columns = list(df.columns)
    stats = []
    for i, c in enumerate(columns):
        text = F.col(c).cast("string")
        stats += [F.count(F.col(c)).alias(f"nn{i}"),
                  F.count_if(text.isNull() | (strip_ws(text) != "")).alias(f"nb{i}")]
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *stats)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                                 F.col(f"nn{i}").alias("non_null"), F.col(f"nb{i}").alias("non_blank"))
                        for i, c in enumerate(columns)])
    cells = agg.select("rows", F.inline(entries))
    return cells.select(F.lit(table).alias("table_name"), "column_name", "ordinal", "rows", "non_null", "non_blank",
                        (F.lit(100.0) * F.try_divide(F.col("non_null"), F.col("rows"))).alias("completeness_pct"))


def columns_with_data(df: DataFrame, group: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Per group, the columns that have a non-NULL value and a non-blank count above zero, numbered in order; the group columns count too."""
    columns = [c for c in df.columns if c not in exclude]
    stats = []
    for i, c in enumerate(columns):
        text = F.col(c).cast("string")
        stats += [F.count(F.col(c)).alias(f"nn{i}"),
                  F.count_if(text.isNull() | (strip_ws(text) != "")).alias(f"nb{i}")]
    agg = df.groupBy(*group).agg(*stats) if group else df.agg(*stats)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                                 ((F.col(f"nn{i}") > 0) & (F.col(f"nb{i}") > 0)).alias("kept"))
                        for i, c in enumerate(columns)])
    kept = agg.select(*group, F.inline(entries)).where("kept")
    w = Window.partitionBy(*group).orderBy("ordinal") if group else Window.orderBy("ordinal")
    return kept.select(*group, "column_name", F.row_number().over(w).cast("int").alias("position"))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that hold no data (only NULLs, or only blanks)."""
    kept = [r.column_name for r in columns_with_data(df).orderBy("position").collect()]
    return df.select(*kept)


# ---------------------------------------------------------------- column sets and manifests

def split_listing(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(table_name, column_name)`` pairs from ``table,column`` text lines.

    Each line splits at its first comma and both parts lose surrounding
    spaces and double quotes; the header line, blank lines and lines without
    a comma are dropped.
    """
    parts = F.split(F.col(value), ",", 2)
    pairs = lines.where(F.col(value).contains(",")).select(
        F.btrim(parts[0], F.lit(' "')).alias("table_name"), F.btrim(parts[1], F.lit(' "')).alias("column_name"))
    header = (F.col("table_name") == "table_name") & (F.col("column_name") == "column_name")
    return pairs.where(~header & (F.col("table_name") != "") & (F.col("column_name") != ""))


def column_sets(pairs: DataFrame) -> DataFrame:
    """One row per table with the sorted distinct list of its column names."""
    return pairs.groupBy("table_name").agg(F.array_sort(F.collect_set("column_name")).alias("columns"))


def record_keys(records: DataFrame, json_column: str = "record") -> DataFrame:
    """Sorted distinct keys of every JSON object record, per table, with their count."""
    keys = records.select("table_name", F.explode(F.json_object_keys(F.col(json_column))).alias("column_name"))
    return column_sets(keys.distinct()).select("table_name", "columns",
                                               F.size("columns").cast("int").alias("column_count"))


def column_drift(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Missing and extra ``(table_name, column_name)`` pairs, names compared lower-cased."""
    def lowered(df):
        return df.select(F.lower("table_name").alias("table_name"),
                         F.lower("column_name").alias("column_name")).distinct()
    obs, exp = lowered(observed), lowered(expected)
    missing = exp.join(obs, ["table_name", "column_name"], "left_anti").withColumn("drift", F.lit("missing"))
    extra = obs.join(exp, ["table_name", "column_name"], "left_anti").withColumn("drift", F.lit("extra"))
    return missing.unionByName(extra)


def manifest_document(sets: DataFrame, value: str = "columns") -> DataFrame:
    """One JSON text mapping each table name to its value (column list or type map)."""
    return sets.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("table_name", value)))).alias("document"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row document frame as a single text file."""
    doc.coalesce(1).write.mode("errorifexists").text(path)


def read_document(spark: SparkSession, path: str) -> dict:
    """A JSON document written by :func:`write_document`, keys lower-cased for lookups."""
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return {k.lower(): v for k, v in json.loads(text).items()}
