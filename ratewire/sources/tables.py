"""Declared schemas of the workload's tables and readers that enforce them.

Reading with a declared schema (instead of trusting whatever the files carry) keeps a job's
plan stable and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATE_SOURCES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("source_code", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("declared_charset", T.StringType()),
        T.StructField("base_period", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

PAGE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LOADED_MAX_RATES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("max_rate", T.DecimalType(10, 2)),
        T.StructField("ref_rate", T.DecimalType(10, 2)),
        T.StructField("period", T.IntegerType()),
    ]
)

LOADED_OTHER_RATES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("rate", T.DecimalType(10, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("period", T.IntegerType()),
    ]
)

INGEST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("exit_code", T.IntegerType()),
    ]
)

RUN_LOADS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("processed", T.LongType()),
        T.StructField("loaded", T.LongType()),
    ]
)

RUN_ERRORS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

RUN_LOG_LINES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "rate_sources": RATE_SOURCES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "loaded_max_rates": LOADED_MAX_RATES,
    "loaded_other_rates": LOADED_OTHER_RATES,
    "ingest_runs": INGEST_RUNS,
    "run_loads": RUN_LOADS,
    "run_errors": RUN_ERRORS,
    "run_log_lines": RUN_LOG_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (file or directory)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the workload's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path, its loads included, with the declared schema of
    ``name``."""
    return spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(path)
