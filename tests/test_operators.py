"""Generic operators on small made-up frames, checked by hand-computed answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import text
from tessera.operators import changes as ch
from tessera.operators import metrics as m
from tessera.operators import relational as rel
from tessera.operators.udf import map_rows
from tessera.sources import catalog

UTC = dt.timezone.utc


def test_unwind_keeps_empty_with_positions(spark):
    df = spark.createDataFrame([(1, [10, 20]), (2, []), (3, None)], "id int, xs array<int>")
    got = sorted(tuple(r) for r in rel.unwind(df, "xs", keep_empty=True, position="pos").collect())
    assert got == [(1, 10, 1), (1, 20, 2), (2, None, None), (3, None, None)]
    assert rel.unwind(df, "xs").count() == 2


def test_filter_array_modes(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"]), (3, None)], "id int, t array<string>")

    def ids(d):
        return sorted(r["id"] for r in d.collect())

    assert ids(rel.filter_array(df, "t", "contains", "a")) == [1]
    assert ids(rel.filter_array(df, "t", "all", ["a", "b"])) == [1]
    assert ids(rel.filter_array(df, "t", "overlaps", ["b", "z"])) == [1, 2]
    assert ids(rel.filter_array(df, "t", "size", 1)) == [2]
    assert ids(rel.filter_array(df, "t", "element", lambda x: x == "b")) == [1, 2]


def test_sql_binds_parameters(spark):
    df = spark.createDataFrame([(1, "x'y"), (2, "z")], "id int, s string")
    out = catalog.sql(spark, "SELECT id FROM t WHERE s = :s", {"s": "x'y"}, {"t": df}).collect()
    assert [r["id"] for r in out] == [1]


def test_gauge_series_segments(spark):
    # Made-up gauge operations in time order.
    rows = [(1, "inc", 5.0), (2, "set", 10.0), (3, "dec", 3.0), (4, "inc", 1.0), (5, "set", 2.0), (6, "dec", 1.0)]
    df = spark.createDataFrame([("g", dt.datetime(2026, 1, 1, 0, t, tzinfo=UTC), op, v) for t, op, v in rows],
                               "name string, ts timestamp, op string, v double")
    got = [r["gauge"] for r in m.gauge_series(df, ["name"], "ts", "op", "v").orderBy("ts").collect()]
    assert got == [5.0, 10.0, 7.0, 8.0, 2.0, 1.0]


def test_check_constraints(spark):
    t = spark.createDataFrame([(1, "a", 7), (2, "a", None), (3, "b", 9)], "id int, email string, ref int")
    refs = spark.createDataFrame([(7,)], "k int")
    got = {tuple(r) for r in ch.check_constraints(t, "t", "id", unique=["email"], not_null=["ref"],
                                                  references=[("ref", refs, "k")]).collect()}
    assert got == {("t.unique.email", "1", "a"), ("t.unique.email", "2", "a"), ("t.not_null.ref", "2", None),
                   ("t.references.ref", "3", "9")}


def test_map_rows_records_failures(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 0.0)], "id long, x double")
    out = map_rows(df, lambda r: {"inv": 1.0 / r["x"]}, T.StructType([T.StructField("inv", T.DoubleType())]))
    rows = {r["id"]: r for r in out.collect()}
    assert rows[1]["inv"] == 0.5 and rows[1]["error"] is None
    assert rows[2]["inv"] is None and rows[2]["error"].startswith("ZeroDivisionError")


def test_parse_line_and_xml(spark):
    df = spark.createDataFrame([("GET /a 200 5ms",), ("noise",)], "msg string")
    p = df.select(text.parse_line(F.col("msg"), r"^(\w+) (\S+) (\d+) (\d+)ms",
                                  {"method": "string", "path": "string", "status": "int", "ms": "bigint"}).alias("p"))
    got = [tuple(r["p"]) for r in p.collect()]
    assert got == [(True, "GET", "/a", 200, 5), (False, None, None, None, None)]
    x = spark.createDataFrame([("<n><name>x</name><region>1</region></n>",)], "doc string")
    r = x.select(text.xml_extract(F.col("doc"), {"name": "/n/name", "region": "/n/region"}).alias("v")).first()["v"]
    assert (r["name"], r["region"]) == ("x", "1")


def test_expire_rows(spark):
    now = dt.datetime(2026, 1, 1, 1, 0, tzinfo=UTC)
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, 0, 30, tzinfo=UTC), 3600),
                                (2, dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC), 60),
                                (3, dt.datetime(2020, 1, 1, tzinfo=UTC), None)], "id int, w timestamp, ttl int")
    got = {r["id"]: r["seconds_left"] for r in ch.expire_rows(df, "w", F.col("ttl"), now).collect()}
    assert got == {1: 1800, 3: None}


def test_drop_nested_fields(spark):
    df = spark.createDataFrame([(1, (("x", "y"), "z"))], "id int, a struct<b: struct<c: string, d: string>, e: string>")
    out = rel.drop_columns(df, ["a.b.c", "a.e"])
    assert out.schema.simpleString() == "struct<id:int,a:struct<b:struct<d:string>>>"
    assert rel.drop_columns(df, ["id"]).columns == ["a"]
