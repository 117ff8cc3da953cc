"""Sources and sinks: read modes, typed loads, lossless round trips, JDBC slices, catalog."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit import tables
from tablekit.operators.compare import same_rows
from tablekit.operators.records import SchemaMismatch, conform_schema, declared
from tablekit.plans import stocks
from tablekit.sources import files


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_json_read_modes_count_fully_parsed_lines(spark, tmp_path):
    # Made-up lines: one good, one single-quoted with a bad date, one broken.
    folder = str(tmp_path / "json")
    _write_lines(folder, "a.json", ['{"a":1,"d":"2001-02-03"}', "{'a':2,'d':'nope'}", "{broken"])
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("d", T.DateType())])
    report = {r.mode: (r.rows, r.failed) for r in files.count_under_read_modes(spark, folder, schema, date_format="yyyy-MM-dd").collect()}
    assert report == {"permissive": (3, False), "dropMalformed": (1, False), "failFast": (None, True)}
    permissive = files.read_json(spark, folder, schema, date_format="yyyy-MM-dd").collect()
    assert sorted(map(tuple, permissive), key=str) == sorted([(1, __import__("datetime").date(2001, 2, 3)), (2, None), (None, None)], key=str)


def test_json_records_fail_on_missing_column_and_null_required(spark, tmp_path):
    schema = declared(T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]), ["id"])
    ok = str(tmp_path / "ok")
    _write_lines(ok, "a.json", ['{"id":1,"name":"x"}', '{"id":2}'])
    assert sorted(map(tuple, files.read_json_records(spark, ok, schema, ["id"]).collect()), key=str) == [(1, "x"), (2, None)]
    missing = str(tmp_path / "missing")
    _write_lines(missing, "a.json", ['{"id":1}'])
    with pytest.raises(SchemaMismatch):
        files.read_json_records(spark, missing, schema, ["id"])
    null_id = str(tmp_path / "null_id")
    _write_lines(null_id, "a.json", ['{"id":1,"name":"x"}', '{"name":"y"}'])
    with pytest.raises(Exception):
        files.read_json_records(spark, null_id, schema, ["id"]).collect()


def test_json_keys_match_exactly(spark, tmp_path):
    folder = str(tmp_path / "case")
    _write_lines(folder, "a.json", ['{"IMDB_Rating": 7.5}'])
    schema = T.StructType([T.StructField("imdb_rating", T.DoubleType())])
    assert files.read_json(spark, folder, schema).collect()[0][0] is None


def test_conform_schema_binds_by_name(spark):
    df = spark.createDataFrame([("x", 1)], "name string, id bigint")
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType())])
    assert conform_schema(df, schema).columns == ["id", "name"]
    with pytest.raises(SchemaMismatch):
        conform_schema(df.drop("name"), schema)


def test_delimited_round_trip_is_lossless(spark, tmp_path):
    # Made-up awkward values: empty, null, padding, tab, line breaks, quotes, backslashes.
    values = ["", None, " x ", "a\tb", "line\nbreak", 'q"uote', "back\\slash", "\\N", "Zoë", '"', "\r\n", ",", "#c"]
    df = spark.createDataFrame([(v, i, float(i) / 3) for i, v in enumerate(values)], "s string, i bigint, x double")
    out = str(tmp_path / "tsv")
    files.write_delimited(df, out)
    back = files.read_delimited(spark, out, df.schema)
    assert same_rows(df, back).first()["same"]


def test_text_to_records_drops_only_header_lines(spark, tmp_path):
    folder = str(tmp_path / "csv")
    _write_lines(folder, "a.csv", ["symbol,date,price", "AAAAA,Jan 03 2000,1.5", "bbbbb,,2.0"])
    _write_lines(folder, "b.csv", ["symbol,date,price", "symbol,Feb 29 2000,", "CCCCC,Xyz 99 2000,3"])
    got = sorted(map(tuple, stocks.load_text_records(spark, folder).collect()), key=str)
    import datetime as dt

    assert got == sorted(
        [("AAAAA", dt.date(2000, 1, 3), 1.5), ("bbbbb", None, 2.0), ("symbol", dt.date(2000, 2, 29), None), ("CCCCC", None, 3.0)],
        key=str,
    )
    typed = stocks.load_csv(spark, folder)
    assert same_rows(typed, stocks.load_text_records(spark, folder)).first()["same"]


def test_save_modes(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "v int")
    report = {r.mode: (r.failed, r.rows) for r in stocks.save_mode_report(spark, df).collect()}
    assert report == {
        "overwrite": (False, 5), "append": (False, 10), "ignore": (False, 5), "errorifexists": (True, 5),
    }


def test_repartition_and_coalesce_rewrites(spark, tmp_path):
    df = spark.range(0, 1000).repartition(20).select(F.col("id").cast("string").alias("symbol"))
    rp = stocks.repartition_rewrite(spark, df, 7, str(tmp_path / "rp"))
    co = stocks.coalesce_rewrite(spark, df, 3, str(tmp_path / "co"))
    assert same_rows(df, rp).first()["same"] and same_rows(df, co).first()["same"]
    assert files.data_file_count(spark, str(tmp_path / "rp")).first()["files"] <= 7
    assert files.data_file_count(spark, str(tmp_path / "co")).first()["files"] <= 3
    # Merging parts plans no shuffle of its own.
    assert "Exchange" not in spark.range(0, 100, numPartitions=9).coalesce(3)._jdf.queryExecution().executedPlan().toString()


def test_parquet_folders_read_as_one_table(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "Name string")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    files.write_parquet(df, a, codec="snappy")
    files.write_parquet(df, b, codec="gzip")
    assert spark.read.parquet(a, b).count() == 6


def test_stock_schema_constants():
    assert [f.name for f in tables.STOCKS_TYPED.fields] == ["symbol", "date", "price"]
