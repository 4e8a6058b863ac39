"""Column profiles, storage-type inference and CREATE TABLE statements.

A new target table gets its storage types from the data: one pass computes, for every
column at once, the integer range, the largest absolute value and the longest text; a
``when`` chain turns each profile row into a SQL type; the types fold into DDL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name fragments of identifier columns, which stay text whatever their content.
IDENTIFIER_NAMES = ["ruc", "cedula", "identificacion", "pasaporte"]
# Name fragment of load-time columns, which are always DATETIME.
LOAD_TIME_NAME = "FECHA_CARGA"
# Longest VARCHAR before VARCHAR(MAX).
MAX_VARCHAR = 4000


def column_kind(dtype: T.DataType) -> str:
    """``integer``, ``float``, ``text``, ``time`` or ``other`` for a Spark type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return "other"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Profile every column of ``df`` in one aggregate pass.

    Output: table_name, column_name, ordinal (1-based), kind, min_int, max_int (integer
    kind), max_abs (float kind), max_len (length of the values written as text, any kind).
    Nulls are ignored; a statistic over only nulls is null.
    """
    aggs = []
    meta = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        kind = column_kind(field.dataType)
        p = f"c{i}_"
        if kind == "integer":
            aggs += [F.min(c).cast("long").alias(p + "min"), F.max(c).cast("long").alias(p + "max")]
        else:
            aggs += [F.lit(None).cast("long").alias(p + "min"), F.lit(None).cast("long").alias(p + "max")]
        if kind == "float":
            aggs.append(F.max(F.abs(c)).cast("double").alias(p + "abs"))
        else:
            aggs.append(F.lit(None).cast("double").alias(p + "abs"))
        aggs.append(F.max(F.length(c.cast("string"))).cast("int").alias(p + "len"))
        meta.append((field.name, i + 1, kind, p))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(kind).alias("kind"),
                F.col(p + "min").alias("min_int"),
                F.col(p + "max").alias("max_int"),
                F.col(p + "abs").alias("max_abs"),
                F.col(p + "len").alias("max_len"),
            )
            for name, ordinal, kind, p in meta
        ]
    )
    return one.select(F.inline(rows))


def _decimal_type(max_abs: Column) -> Column:
    """DECIMAL(p,s) from the largest absolute value, rounded to 4 places.

    s counts its decimals without trailing zeros (at least 2); p is its integer digits
    (0 counts as one) plus s, at least 10 and at most 38.
    """
    m = F.round(F.coalesce(max_abs, F.lit(0.0)), 4).cast("decimal(38,4)").cast("string")
    int_part = F.regexp_replace(F.split(m, r"\.").getItem(0), "^-", "")
    frac = F.regexp_replace(F.coalesce(F.get(F.split(m, r"\."), 1), F.lit("")), "0+$", "")
    int_digits = F.greatest(F.length(F.regexp_replace(int_part, "^0+", "")), F.lit(1))
    scale = F.greatest(F.length(frac), F.lit(2))
    precision = F.least(F.greatest(int_digits + scale, F.lit(10)), F.lit(38))
    return F.format_string("DECIMAL(%d,%d)", precision, scale)


def infer_sql_types(profile: DataFrame) -> DataFrame:
    """A storage type per profiled column; the first matching rule wins.

    1. identifier names -> VARCHAR(max(L, 20)), VARCHAR(MAX) above 4000;
    2. load-time names or time kind -> DATETIME;
    3. integers -> TINYINT (0..255), SMALLINT, INT or BIGINT;
    4. floats -> DECIMAL(p,s) from the largest absolute value;
    5. text -> VARCHAR(50) when empty, VARCHAR(MAX) above 4000, else VARCHAR(floor(1.2 L) + 10);
    6. anything else -> VARCHAR(MAX).
    Null statistics count as 0.
    """
    name = F.col("column_name")
    length = F.coalesce(F.col("max_len"), F.lit(0))
    lo = F.coalesce(F.col("min_int"), F.lit(0))
    hi = F.coalesce(F.col("max_int"), F.lit(0))
    identifier = F.lit(False)
    for fragment in IDENTIFIER_NAMES:
        identifier = identifier | F.lower(name).contains(fragment)
    varchar = F.when(length > MAX_VARCHAR, F.lit("VARCHAR(MAX)"))
    sql_type = (
        F.when(
            identifier,
            varchar.otherwise(F.format_string("VARCHAR(%d)", F.greatest(length, F.lit(20)))),
        )
        .when(F.upper(name).contains(LOAD_TIME_NAME) | (F.col("kind") == "time"), F.lit("DATETIME"))
        .when(
            F.col("kind") == "integer",
            F.when((lo >= 0) & (hi <= 255), F.lit("TINYINT"))
            .when((lo >= -32768) & (hi <= 32767), F.lit("SMALLINT"))
            .when((lo >= -2147483648) & (hi <= 2147483647), F.lit("INT"))
            .otherwise(F.lit("BIGINT")),
        )
        .when(F.col("kind") == "float", _decimal_type(F.col("max_abs")))
        .when(
            F.col("kind") == "text",
            F.when(length == 0, F.lit("VARCHAR(50)")).otherwise(
                varchar.otherwise(
                    F.format_string("VARCHAR(%d)", (F.floor(length * F.lit(1.2)) + 10).cast("int"))
                )
            ),
        )
        .otherwise(F.lit("VARCHAR(MAX)"))
    )
    return profile.select("table_name", "column_name", "ordinal", sql_type.alias("sql_type"))


INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def wider_type(inferred: str, declared: str) -> str:
    """The storage type that holds the values of both; ``declared`` where they are of two kinds."""
    if inferred in INTEGER_TYPES and declared in INTEGER_TYPES:
        return max(inferred, declared, key=INTEGER_TYPES.index)
    kinds = [sql_type.partition("(") for sql_type in (inferred, declared)]
    if kinds[0][0] != kinds[1][0] or inferred == declared:
        return declared
    if "VARCHAR(MAX)" in (inferred, declared):
        return "VARCHAR(MAX)"
    sizes = [[int(x) for x in size.strip(")").split(",")] for _, _, size in kinds]
    if kinds[0][0] == "VARCHAR":
        return f"VARCHAR({max(sizes)[0]})"
    whole, scale = max(p - q for p, q in sizes), max(q for _, q in sizes)
    return f"DECIMAL({min(whole + scale, 38)},{scale})"


def table_ddl(types: DataFrame, schema: str) -> DataFrame:
    """One ``CREATE TABLE [schema].[NAME]`` statement per table, columns in ordinal order."""
    line = F.concat(F.lit("    ["), F.col("column_name"), F.lit("] "), F.col("sql_type"), F.lit(" NULL"))
    folded = types.groupBy("table_name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("ordinal", line.alias("line")))), lambda x: x["line"]),
            ",\n",
        ).alias("body")
    )
    head = F.concat(F.lit(f"CREATE TABLE [{schema}].["), F.upper("table_name"), F.lit("] (\n"))
    return folded.select("table_name", F.concat(head, F.col("body"), F.lit("\n);")).alias("ddl"))


def spark_type(sql_type: str) -> T.DataType:
    """The Spark type that stores a SQL storage type (TINYINT needs a short: 0..255)."""
    s = sql_type.strip().upper()
    if s in ("TINYINT", "SMALLINT"):
        return T.ShortType()
    if s == "INT":
        return T.IntegerType()
    if s == "BIGINT":
        return T.LongType()
    if s.startswith("DECIMAL"):
        p, q = s[s.index("(") + 1 : s.index(")")].split(",")
        return T.DecimalType(int(p), int(q))
    if s == "DATETIME":
        return T.TimestampType()
    return T.StringType()


def fit_to_types(df: DataFrame, column_types: list[tuple[str, str]]) -> DataFrame:
    """Cast ``df`` to stored SQL types, failing (never nulling) values that do not fit.

    Casts run in ANSI mode semantics through ``cast``; ranges that Spark types cannot
    express (TINYINT's 0..255, VARCHAR(n) lengths) are checked with ``raise_error``.
    """
    cols = []
    for name, sql_type in column_types:
        c = F.col(f"`{name}`")
        target = spark_type(sql_type)
        s = sql_type.strip().upper()
        checked = c
        if s == "TINYINT":
            checked = F.when(
                c.isNull() | ((c >= 0) & (c <= 255)), c
            ).otherwise(F.raise_error(F.concat(F.lit(f"value out of TINYINT range in {name}: "), c.cast("string"))))
        elif s.startswith("VARCHAR(") and s != "VARCHAR(MAX)":
            limit = int(s[len("VARCHAR(") : -1])
            checked = F.when(
                c.isNull() | (F.length(c.cast("string")) <= limit), c
            ).otherwise(F.raise_error(F.lit(f"value longer than {sql_type} in {name}")))
        if isinstance(target, T.DecimalType):
            as_dec = checked.cast(T.DecimalType(38, target.scale))
            fits = as_dec.isNull() | (F.abs(as_dec) < F.lit(10 ** (target.precision - target.scale)))
            checked = F.when(fits, as_dec).otherwise(
                F.raise_error(F.lit(f"value does not fit {sql_type} in {name}"))
            )
        cols.append(checked.cast(target).alias(name))
    return df.select(*cols)
