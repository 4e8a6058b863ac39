"""Column profiles, storage-type inference, DDL and fitting values to stored types."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ratewire.operators import profile as P


def types_of(spark, df, name="t"):
    return {r.column_name: r.sql_type for r in P.infer_sql_types(P.column_profile(df, name)).collect()}


@pytest.mark.parametrize(
    "values, expected",
    [([0, 255], "TINYINT"), ([-1, 255], "SMALLINT"), ([0, 32768], "INT"), ([0, 2147483648], "BIGINT"),
     ([None], "TINYINT")],
)
def test_integer_ranges(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    assert types_of(spark, df)["n"] == expected


@pytest.mark.parametrize(
    "values, expected",
    [([1.2345, 10.5], "DECIMAL(10,2)"), ([0.1234], "DECIMAL(10,4)"), ([123456789.125], "DECIMAL(12,3)"),
     ([None], "DECIMAL(10,2)")],
)
def test_float_precision_and_scale(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert types_of(spark, df)["x"] == expected


@pytest.mark.parametrize("length, expected", [(0, "VARCHAR(50)"), (4000, "VARCHAR(4810)"), (4001, "VARCHAR(MAX)")])
def test_text_lengths(spark, length, expected):
    df = spark.createDataFrame([("x" * length,)], "s string")
    assert types_of(spark, df)["s"] == expected


def test_name_rules_and_other_kinds(spark):
    df = spark.createDataFrame([(3, "abc", True)], "estructura int, fecha_carga string, flag boolean")
    assert types_of(spark, df) == {"estructura": "VARCHAR(20)", "fecha_carga": "DATETIME", "flag": "VARCHAR(MAX)"}


def test_profile_statistics(spark):
    df = spark.createDataFrame([(1, -2.5, "ab"), (None, 1.0, None)], "a int, b double, c string")
    got = {r.column_name: r for r in P.column_profile(df, "t").collect()}
    assert (got["a"].kind, got["a"].min_int, got["a"].max_int, got["a"].max_len) == ("integer", 1, 1, 1)
    assert (got["b"].kind, got["b"].max_abs, got["b"].min_int) == ("float", 2.5, None)
    assert (got["c"].kind, got["c"].max_len, got["c"].ordinal) == ("text", 2, 3)


def test_ddl_shape(spark):
    types = spark.createDataFrame(
        [("rates", "b", 2, "INT"), ("rates", "a", 1, "VARCHAR(36)")],
        "table_name string, column_name string, ordinal int, sql_type string",
    )
    ddl = P.table_ddl(types, "dbo").first().ddl
    assert ddl == "CREATE TABLE [dbo].[RATES] (\n    [a] VARCHAR(36) NULL,\n    [b] INT NULL\n);"


def test_values_that_do_not_fit_fail(spark):
    df = spark.createDataFrame([(300, "abcd", 12345678.5)], "n int, s string, d double")
    ok = P.fit_to_types(df, [("n", "SMALLINT"), ("s", "VARCHAR(4)"), ("d", "DECIMAL(10,2)")]).first()
    assert ok.n == 300 and ok.s == "abcd"
    for types in ([("n", "TINYINT")], [("s", "VARCHAR(3)")], [("d", "DECIMAL(9,2)")]):
        with pytest.raises(Exception):
            P.fit_to_types(df.select(types[0][0]), types).collect()
    assert isinstance(P.spark_type("TINYINT"), T.ShortType)
