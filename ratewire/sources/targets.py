"""Stored target tables: Parquet folders with their SQL storage types kept beside the data.

A target is a folder of Parquet files.  Every load is written by Spark into a partition folder
named after its batch, which appears whole or not at all and replaces the rows of an earlier
attempt at the same batch.  Files that were stored before, outside such partitions, belong to the
target too.  The batch is no column of the table.

A rewritten target is a numbered folder under ``_versions``.  Readers and later loads take the
newest complete one, so a rewrite that was stopped changes nothing.  Storage types (``NAME TYPE``
per column, as inferred or given when the target was created) live in ``_storage_types``.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPES_FOLDER = "_storage_types"
VERSIONS_FOLDER = "_versions"
BATCH = "batch_name"


def _types_path(path: str) -> str:
    return path.rstrip("/") + "/" + TYPES_FOLDER


def _current(spark: SparkSession, path: str) -> str:
    """The folder that holds the target's rows: its newest complete version, if it has any."""
    path = path.rstrip("/")
    complete = [
        name for name in folder_names(spark, f"{path}/{VERSIONS_FOLDER}")
        if target_exists(spark, f"{path}/{VERSIONS_FOLDER}/{name}/_SUCCESS")
    ]
    return f"{path}/{VERSIONS_FOLDER}/{max(complete)}" if complete else path


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an existing target as they are stored, in all its batches."""
    return spark.read.option("recursiveFileLookup", "true").parquet(_current(spark, path))


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored rows in ``schema``'s types, or None when the target does not exist.

    A target created from inferred storage types may store narrower types (a SMALLINT
    column as short), so files are read as written and cast up.  Errors other than a
    missing path propagate.
    """
    if not target_exists(spark, path):
        return None
    try:
        stored = stored_rows(spark, path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return stored.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def target_exists(spark: SparkSession, path: str) -> bool:
    """Whether a target folder exists, asked of its file system (errors propagate)."""
    fs, place = _files(spark, path)
    return bool(fs.exists(place(path)))


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and what turns a text into its kind of path."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders inside ``path``, in order; none if it does not exist."""
    fs, place = _files(spark, path)
    if not fs.exists(place(path)):
        return []
    return sorted(str(x.getPath().getName()) for x in fs.listStatus(place(path)) if x.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made."""
    fs, place = _files(spark, path)
    fs.delete(place(path), True)


def stored_types(spark: SparkSession, path: str) -> list[tuple[str, str]] | None:
    """The storage types recorded when the target was created, or None if none were."""
    if not target_exists(spark, _types_path(path)):
        return None
    text = spark.read.text(_types_path(path)).collect()
    if not text:
        return None
    return [tuple(x) for x in json.loads(text[0][0])]


def sql_type_of(dtype: T.DataType) -> str:
    """A storage type describing a Spark type, for targets created without recorded types."""
    if isinstance(dtype, T.ShortType):
        return "SMALLINT"
    if isinstance(dtype, T.IntegerType):
        return "INT"
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "DATETIME"
    return "VARCHAR(MAX)"


def write_types(spark: SparkSession, path: str, column_types: list[tuple[str, str]]) -> None:
    """Record a target's storage types (a one-line file in the types folder)."""
    payload = json.dumps([list(x) for x in column_types])
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("overwrite").text(
        _types_path(path)
    )


def has_batch(spark: SparkSession, path: str, batch: str) -> bool:
    """Whether the target holds the rows of a load named ``batch``."""
    return target_exists(spark, f"{_current(spark, path)}/{BATCH}={batch}")


def append(df: DataFrame, path: str, batch: str | None = None) -> int:
    """Append ``df`` to the target as the load ``batch`` and return the number of rows written.

    Appending under the same name again replaces the rows of the earlier attempt; without rows
    it leaves them.  By default every load has a name of its own.  The count is observed while
    writing, so the batch is computed once.  A failed write raises and leaves the target as it was.
    """
    batch = batch or uuid.uuid4().hex
    if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
        raise ValueError(f"a batch name has letters, digits, dots, dashes and underscores only: {batch!r}")
    obs = Observation("append")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .withColumn(BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(_current(df.sparkSession, path))
    )
    return int(obs.get.get("rows", 0))


def rewrite(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole content of the target at ``path``, in the target's stored types.

    It counts once it is written in full; the earlier content stays below it.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if target_exists(spark, path):
        kept = stored_rows(spark, path).schema.fields
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in kept])
    last = max(folder_names(spark, f"{path}/{VERSIONS_FOLDER}"), default="0")
    df.write.parquet(f"{path}/{VERSIONS_FOLDER}/{int(last) + 1:06d}")
