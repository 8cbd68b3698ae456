"""CSV tables are read as written, and typed as their config document says."""

from __future__ import annotations

import json

from strata.operators.profiling import read_document
from strata.plans.csv_silver import load_csv_folder, load_csv_table, write_type_config
from strata.sources.csv_tables import csv_tables, read_csv_table, write_csv_table

# Made up: values with everything that a careless CSV reader changes.
ODD = ['a "quoted" one', 'ends with "', '"', "comma, comma", "back\\slash\\", 'both\\"', "line\nbreak", "cr\r\nlf", "\rcr", "  outer  ", "\t", " ", "null", "#x", "'", ",,", "é𝄞", "x" * 50_000]


def test_csv_values_survive(spark, tmp_path):
    rows = [(str(n), text, None) for n, text in enumerate(ODD)] + [("98", "", ""), ("99", None, "last")]
    write_csv_table(spark.createDataFrame(rows, "id string, `odd, name` string, other string").repartition(3), str(tmp_path), "odd")
    assert csv_tables(spark, str(tmp_path)) == ["odd"]
    read = read_csv_table(spark, str(tmp_path), "odd")
    assert read.columns == ["id", "odd, name", "other"]
    assert sorted(map(tuple, read.collect())) == sorted((i, text or None, other or None) for i, text, other in rows)


def test_foreign_csv_file(spark, tmp_path):
    (tmp_path / "Foreign.csv").write_text('id,name\n1,plain\n2,"two\nlines"\n3,""\n4,\n', newline="")
    assert list(map(tuple, read_csv_table(spark, str(tmp_path), "Foreign").collect())) == [("1", "plain"), ("2", "two\nlines"), ("3", None), ("4", None)]


def test_folder_to_silver(spark, tmp_path):
    lines = ["id,day,amount,flag,note"] + [f"{n},{n:02d}/01/2024, {n}.50 ,yes,n{n}" for n in range(1, 10)]
    lines += ["10,soon,1e400,maybe,null", "10,later,-,perhaps,nan", "1,1/1/2024,1.5,Y,n1"]
    (tmp_path / "Sales.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "none.csv").write_text("a,b\n")
    (tmp_path / "README.txt").write_text("not a table")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_csv_folder(spark, str(tmp_path), str(tmp_path / "types"), str(tmp_path / "silver")).collect()}
    # The last row types like the first one, the two before it like each other.
    assert report == {
        ("Sales", "id"): ("int", 10, 10, 0), ("Sales", "day"): ("date", 10, 9, 2), ("Sales", "amount"): ("double", 10, 9, 2),
        ("Sales", "flag"): ("boolean", 10, 9, 2), ("Sales", "note"): ("string", 10, 9, 0),
        ("none", "a"): ("string", 0, 0, 0), ("none", "b"): ("string", 0, 0, 0)}
    assert dict(spark.read.parquet(str(tmp_path / "silver" / "Sales")).dtypes) == {
        "id": "bigint", "day": "date", "amount": "double", "flag": "boolean", "note": "string"}


def test_config_decides(spark, tmp_path):
    (tmp_path / "Sales.csv").write_text("id,amount\n12,2\n13,3\n")
    write_type_config(spark, str(tmp_path), str(tmp_path / "types"))
    assert read_document(spark, str(tmp_path / "types")) == {"sales": {"id": "int", "amount": "int"}}
    (tmp_path / "corrected.json").write_text(json.dumps({"SALES": {"id": "double"}}))
    config = read_document(spark, str(tmp_path / "corrected.json"))
    report = load_csv_table(spark, str(tmp_path), "Sales", config, str(tmp_path / "silver")).collect()
    assert [(r.column_name, r.data_type) for r in report] == [("id", "double"), ("amount", "string")]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "silver" / "Sales")).collect())) == [(12.0, "2"), (13.0, "3")]
