"""Target tables in a relational database through Spark's JDBC writer.

The Parquet targets in ``targets`` are the tested path.  These functions write the same
batches to a database table instead: appends in batches of 10,000 rows, and creation
with the inferred storage types passed as ``createTableColumnTypes``.  The JDBC driver
for the database must be on the cluster's classpath.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Rows per JDBC insert batch.
BATCH_SIZE = 10_000


def spark_column_type(sql_type: str) -> str:
    """A storage type as Spark's ``createTableColumnTypes`` accepts it."""
    s = sql_type.strip().upper()
    if s == "DATETIME":
        return "TIMESTAMP"
    if s == "VARCHAR(MAX)":
        return "STRING"
    if re.fullmatch(r"(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|VARCHAR\(\d+\))", s):
        return s
    raise ValueError(f"no JDBC column type for {sql_type}")


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: list[tuple[str, str]] | None = None,
) -> int:
    """Append ``df`` to a database table; creates it with ``column_types`` if missing.

    Returns the number of rows written, observed during the write.
    """
    options = {**(properties or {}), "batchsize": str(BATCH_SIZE)}
    writer_df = df.observe(obs := Observation("jdbc"), F.count(F.lit(1)).alias("rows"))
    writer = writer_df.write.mode("append")
    if column_types:
        writer = writer.option(
            "createTableColumnTypes",
            ", ".join(f"{name} {spark_column_type(t)}" for name, t in column_types),
        )
    writer.jdbc(url, table, properties=options)
    return int(obs.get.get("rows", 0))
