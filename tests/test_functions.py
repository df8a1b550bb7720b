"""Scalar helpers, the UDF surface, step pipelines, describe and format handling."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.functions.scalars import age_band, row_sum, safe_divide
from tablesmith.functions.udfs import arrow_udf, capture_errors, min_max_scale_groups, register_sql_function, vectorised
from tablesmith.operators.steps import StepRegistry, apply_named
from tablesmith.operators.quality import describe, fill_with_mean, profile, rule_report
from tablesmith.session import new_work_dir
from tablesmith.sources.writers import read_table, write_table


def test_age_bands_and_safe_divide(spark):
    df = spark.createDataFrame([(17, 7, 2), (18, -7, 2), (64, 1, 0), (65, None, 3), (None, 4, None)],
                               "age int, a long, b long")
    got = df.select(age_band(F.col("age")).alias("band"), safe_divide(F.col("a"), F.col("b"), integral=True).alias("q"),
                    row_sum([F.col("a"), F.col("b")]).alias("s")).collect()
    assert [tuple(r) for r in got] == [("minor", 3, 9), ("adult", -3, -5), ("adult", None, 1), ("senior", None, None),
                                       ("unknown", None, None)]


def test_udf_surface(spark):
    df = spark.createDataFrame([("a",), (None,), ("bc",)], "s string")
    upper = arrow_udf(lambda s: s.upper() if s is not None else None, "string")
    lengths = vectorised(lambda s: s.str.len().astype("float64"), "double")
    out = df.select(upper("s").alias("u"), lengths("s").alias("n")).collect()
    assert [r["u"] for r in out] == ["A", None, "BC"]
    assert [r["n"] for r in out][0] == 1.0 and [r["n"] for r in out][2] == 2.0
    register_sql_function(spark, "shout", lambda s: (s or "") + "!", "string")
    assert spark.sql("SELECT shout('hi') AS x").first()["x"] == "hi!"


def test_capture_errors(spark):
    # Made-up JSON payloads for the test, one deliberately broken.
    df = spark.createDataFrame([('{"ms": 3}',), ("{broken",), (None,)], "props string")
    parse = capture_errors(lambda v: int(json.loads(v)["ms"]), "int")
    got = df.select(parse("props").alias("r")).select("r.result", "r.error").collect()
    assert got[0]["result"] == 3 and got[0]["error"] is None
    assert got[1]["result"] is None and got[1]["error"].startswith("JSONDecodeError")
    assert got[2]["result"] is None and got[2]["error"] is None


def test_grouped_scale(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "g string, v double")
    out = sorted((r["g"], r["v"], r["scaled"]) for r in min_max_scale_groups(df, "g", "v").collect())
    assert out == [("a", 1.0, 0.0), ("a", 3.0, 1.0), ("b", 5.0, 0.0), ("b", 5.0, 0.0)]


def test_named_steps(spark):
    steps = StepRegistry()
    steps.register("double")(lambda df: df.withColumn("x", F.col("x") * 2))
    steps.register("positive")(lambda df: df.where("x > 0"))
    df = spark.createDataFrame([(1,), (-1,)], "x int")
    assert [r["x"] for r in apply_named(df, steps, ["double", "positive"]).collect()] == [2]
    with pytest.raises(KeyError):
        steps.get("missing")


def test_reports_on_small_rows(spark):
    df = spark.createDataFrame([(1, "a@x", 10), (2, None, -5), (3, "bad", None), (4, "d@y", 200)],
                               "id long, email string, age int")
    rules = [("email_ok", F.col("email").contains("@")), ("age_ok", F.col("age").between(0, 150))]
    rep = {r["rule"]: r for r in rule_report(df, rules).collect()}
    assert (rep["email_ok"]["invalid_count"], rep["email_ok"]["unknown_count"]) == (1, 1)
    assert rep["age_ok"]["valid_percentage"] == pytest.approx(50.0)
    empty = rule_report(df.limit(0), rules).collect()
    assert all(r["valid_percentage"] is None for r in empty)
    prof = {r["column_name"]: r for r in profile(df).collect()}
    assert prof["email"]["null_count"] == 1 and prof["email"]["cardinality"] == pytest.approx(0.75)
    desc = {r["column_name"]: r for r in describe(df, ["age"]).collect()}
    assert desc["age"]["count"] == 3 and desc["age"]["min"] == -5.0 and desc["age"]["max"] == 200.0
    filled = fill_with_mean(df, "age").orderBy("id").collect()
    assert filled[2]["age"] == int((10 - 5 + 200) / 3)
    all_null = spark.createDataFrame([(1, None)], "id long, v double")
    assert fill_with_mean(all_null, "v").first()["v"] is None


def test_formats_round_trip_and_modes(spark):
    # Made-up rows with blanks, NULLs and non-ASCII text.
    df = spark.createDataFrame([(1, " padded ", None), (2, "", "ünïcode"), (3, None, "x")], "id long, a string, b string")
    root = new_work_dir(spark, "formats")
    for fmt in ("parquet", "orc", "json", "csv"):
        opts = {"header": "true"} if fmt == "csv" else None
        write_table(df, f"{root}/{fmt}", fmt=fmt, options=opts)
        back = read_table(spark, f"{root}/{fmt}", fmt, df.schema, opts)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    write_table(df, f"{root}/parquet", mode="append")
    assert spark.read.parquet(f"{root}/parquet").count() == 6
    write_table(df.limit(1), f"{root}/parquet", mode="ignore")
    assert spark.read.parquet(f"{root}/parquet").count() == 6
    with pytest.raises(Exception):
        write_table(df, f"{root}/parquet", mode="error")
    with pytest.raises(ValueError):
        read_table(spark, f"{root}/parquet", "xml")


def test_inferred_csv(spark):
    root = new_work_dir(spark, "infer")
    os.makedirs(root)
    pd.DataFrame({"id": [1, 2], "name": ["a", "b"]}).to_csv(f"{root}/people.csv", index=False)
    df = read_table(spark, f"{root}/people.csv", "csv", options={"header": "true"}, infer_sample=1.0)
    assert dict(df.dtypes) == {"id": "int", "name": "string"}


def test_json_object_alone(spark):
    from tablesmith.operators.events import is_json_object

    cases = {'{"a": 1}': True, ' {"a": {}} ': True, '{"a": 1} xyz': False, '{"a": 1}, {"b": 2}': False, "[1]": False, "": False, '{"a"': False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases
