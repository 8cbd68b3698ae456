"""Metadata flattening on documents made up for the test."""

from __future__ import annotations

import json

from strata.operators import catalog

# Made-up schema documents: a type list with null, a property without a type,
# an explicit nullable false, an enum, and one document that does not parse.
SCHEMA = {"type": "object", "required": ["id"], "properties": {
    "id": {"type": "integer", "nullable": False},
    "memo": {"type": ["string", "null"], "maxLength": 4000, "description": "Memo"},
    "status": {"type": "string", "enum": ["A", "B"]},
    "odd": {},
    "trandate": {"type": "string", "format": "date"},
}}


def docs(spark):
    return spark.createDataFrame([("transaction", json.dumps(SCHEMA)), ("broken", '{"properties": [1,')],
                                 "table_name string, document string")


def test_flatten_json_schema(spark):
    got = {r.column_name: r for r in catalog.flatten_json_schema(docs(spark)).collect()}
    assert set(got) == {"id", "memo", "status", "odd", "trandate"}
    assert (got["id"].data_type, got["id"].required, got["id"].nullable) == ("integer", True, False)
    assert (got["memo"].data_type, got["memo"].nullable, got["memo"].max_length, got["memo"].description) == \
        ("string", True, 4000, "Memo")
    assert got["status"].enum_values == ["A", "B"] and got["status"].required is False
    assert (got["odd"].data_type, got["odd"].nullable) == ("unknown", True)
    assert got["trandate"].format == "date"


def test_schema_summary_counts_failures(spark):
    got = {(r.table_name, r.columns, r.status) for r in catalog.schema_summary(docs(spark)).collect()}
    assert got == {("transaction", 5, "ok"), ("broken", 0, "failed")}


def test_flatten_catalog(spark):
    # Made-up catalog: a named item with two links, a nameless item, a named item without links.
    cat = {"items": [
        {"name": "invoice", "links": [{"rel": "describedby", "href": "/c/invoice", "mediaType": "a/schema"},
                                      {"rel": "alternate", "href": "/c/invoice", "mediaType": "a/openapi"}]},
        {"links": [{"rel": "self", "href": "/c"}]},
        {"name": "customer"}]}
    api = {"paths": {"/invoice": {"get": {}, "post": {}}, "/invoice/{id}": {"GET": {}, "patch": {}, "delete": {}}}}
    catalog_df = spark.createDataFrame([(json.dumps(cat),)], "document string")
    api_df = spark.createDataFrame([("invoice", json.dumps(api))], "table_name string, document string")
    got = sorted(tuple(r) for r in catalog.flatten_catalog(catalog_df, api_df).collect())
    ops = ["delete", "get", "patch", "post"]
    assert got == [("customer", None, None, None, 0, []),
                   ("invoice", "alternate", "/c/invoice", "a/openapi", 2, ops),
                   ("invoice", "describedby", "/c/invoice", "a/schema", 2, ops)]


def test_custom_record_types_sorted_by_name(spark):
    # Made-up custom record listing.
    rows = [("Zeta", "customrecord_z", 12, "last"), ("Alpha", "customrecord_a", 7, None), (None, "customrecord_n", 3, "x")]
    df = spark.createDataFrame(rows, "name string, scriptid string, internalid int, description string")
    got = [tuple(r) for r in catalog.custom_record_types(df).collect()]
    assert got == [("Alpha", "customrecord_a", "7", None), ("Zeta", "customrecord_z", "12", "last"),
                   (None, "customrecord_n", "3", "x")]
