"""Metadata documents as tables: JSON Schemas, the record catalog, API descriptions, custom records.

An ERP publishes its metadata as JSON: a catalog listing every record type
with links to its descriptions, a JSON Schema per record type, and an
OpenAPI description per record type.  These operators turn such documents,
held one per row, into plain rows with ``from_json`` and ``explode``, so any
number of documents is flattened in parallel and nothing is parsed on the
driver.  A document that does not parse yields no rows and is counted as a
failure, never as an error of the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROPERTY_DDL = ("type string, format string, description string, nullable boolean, maxLength int, "
                "enum array<string>")
SCHEMA_DOC_DDL = f"properties map<string, struct<{PROPERTY_DDL}>>, required array<string>"

CATALOG_DOC_DDL = "items array<struct<name string, links array<struct<rel string, href string, mediaType string>>>>"
OPENAPI_DOC_DDL = "paths map<string, map<string, string>>"


def _type_and_nullable(type_text):
    """A property's type and whether the type itself admits null.

    JSON Schema writes the type as a name (``"string"``) or a list of names
    (``["string", "null"]``); the first name other than ``null`` is the type.
    """
    as_list = F.when(type_text.startswith("["), F.from_json(type_text, "array<string>"))
    named = F.coalesce(F.get(F.filter(as_list, lambda t: t != "null"), 0), F.when(as_list.isNull(), type_text))
    return named, F.coalesce(F.array_contains(as_list, "null"), F.lit(False))


def flatten_json_schema(docs: DataFrame, table: str = "table_name", doc: str = "document") -> DataFrame:
    """One row per property of every table's JSON Schema document.

    Columns: table_name, column_name, data_type (``unknown`` when absent),
    format, description, required (listed in ``required``), nullable (true
    unless the property says false; a ``null`` member of a type list also
    makes it nullable), max_length and enum_values.
    """
    parsed = docs.select(F.col(table).alias("table_name"), F.from_json(F.col(doc), SCHEMA_DOC_DDL).alias("_d"))
    props = parsed.select("table_name", F.col("_d.required").alias("_required"),
                          F.explode("_d.properties").alias("column_name", "_p"))
    data_type, type_nullable = _type_and_nullable(F.col("_p.type"))
    return props.select(
        "table_name", "column_name",
        F.coalesce(data_type, F.lit("unknown")).alias("data_type"),
        F.col("_p.format").alias("format"),
        F.col("_p.description").alias("description"),
        F.coalesce(F.array_contains("_required", F.col("column_name")), F.lit(False)).alias("required"),
        (F.coalesce(F.col("_p.nullable"), F.lit(True)) | type_nullable).alias("nullable"),
        F.col("_p.maxLength").alias("max_length"),
        F.col("_p.enum").alias("enum_values"),
    )


def schema_summary(docs: DataFrame, table: str = "table_name", doc: str = "document") -> DataFrame:
    """Per document: its property count and whether it parsed (``ok``) or not (``failed``)."""
    parsed = F.from_json(F.col(doc), SCHEMA_DOC_DDL)
    return docs.select(
        F.col(table).alias("table_name"),
        F.coalesce(F.size(parsed["properties"]), F.lit(-1)).alias("_n"),
    ).select("table_name", F.greatest(F.col("_n"), F.lit(0)).alias("columns"),
             F.when(F.col("_n") >= 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))


def catalog_links(catalog: DataFrame, doc: str = "document") -> DataFrame:
    """Named catalog items with each of their links; nameless items are dropped, link-less ones kept."""
    items = catalog.select(F.explode(F.from_json(F.col(doc), CATALOG_DOC_DDL)["items"]).alias("_i"))
    named = items.where(F.col("_i.name").isNotNull() & (F.trim(F.col("_i.name")) != ""))
    return named.select(F.col("_i.name").alias("table_name"), F.explode_outer("_i.links").alias("_l")).select(
        "table_name", F.col("_l.rel").alias("rel"), F.col("_l.href").alias("href"),
        F.col("_l.mediaType").alias("media_type"))


def api_operations(api_docs: DataFrame, table: str = "table_name", doc: str = "document") -> DataFrame:
    """Per OpenAPI description: the number of endpoints (paths) and its distinct operations, sorted."""
    paths = F.from_json(F.col(doc), OPENAPI_DOC_DDL)["paths"]
    methods = F.transform(F.flatten(F.transform(F.map_values(paths), lambda ops: F.map_keys(ops))), F.lower)
    return api_docs.select(
        F.col(table).alias("table_name"),
        F.coalesce(F.size(paths), F.lit(0)).alias("endpoints"),
        F.coalesce(F.array_sort(F.array_distinct(methods)), F.array().cast("array<string>")).alias("operations"),
    )


def flatten_catalog(catalog: DataFrame, api_docs: DataFrame) -> DataFrame:
    """Catalog links per named table, with the endpoint count and operations of the table's API description.

    Tables without a description get zero endpoints and no operations.
    """
    ops = api_operations(api_docs)
    joined = catalog_links(catalog).join(ops, "table_name", "left")
    return joined.select("table_name", "rel", "href", "media_type",
                         F.coalesce(F.col("endpoints"), F.lit(0)).alias("endpoints"),
                         F.coalesce(F.col("operations"), F.array().cast("array<string>")).alias("operations"))


def custom_record_types(records: DataFrame) -> DataFrame:
    """Custom record types as (name, script_id, internal_id, description), sorted by name."""
    return records.select(F.col("name"), F.col("scriptid").alias("script_id"),
                          F.col("internalid").cast("string").alias("internal_id"),
                          F.col("description")).orderBy(F.col("name").asc_nulls_last(), "script_id")
