"""A compact form of the snapshot archive that holds every page body once.

Crawlers fetch an unchanged bulletin again and again, so most of an archive is repeated bytes.
The compact form is two tables: the distinct bodies, and the fetches with a reference to theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewire.functions.text import utc_month
from ratewire.operators.extract import BODY


def distinct_contents(snapshots: DataFrame) -> DataFrame:
    """Every non-null content once, empty ones included, with its size and the fetch that brought it
    first (earliest fetched_at, then smallest snapshot_id).

    Repeats are dropped inside each task first, so a body that holds a large share of all fetches
    crosses the shuffle once per task.
    """
    fetched = F.col("fetched_at")
    brought = F.struct(fetched.isNull().alias("undated"), "fetched_at", "snapshot_id", "source_id")
    return (
        snapshots.where(F.col("content").isNotNull())
        .groupBy(F.sha2("content", 256).alias(BODY))
        .agg(F.any_value("content").alias("content"), F.min(brought).alias("brought"))
        .select(
            BODY, "content", F.length("content").cast("long").alias("bytes"),
            F.col("brought.source_id").alias("source_id"), F.col("brought.fetched_at").alias("fetched_at"),
            F.col("brought.snapshot_id").alias("snapshot_id"),
        )
    )


def restore_snapshots(bodies: DataFrame, fetches: DataFrame) -> DataFrame:
    """The snapshots that a compact archive was made from, in any row order."""
    return fetches.join(bodies.select(BODY, "content"), BODY, "left").drop(BODY)


def unrestored(snapshots: DataFrame, bodies: DataFrame, fetches: DataFrame) -> DataFrame:
    """Rows that the compact archive lacks (``missing`` above 0) or has too many (below 0).

    Contents are compared by digests, worked out anew from the stored bodies, so only narrow rows
    are shuffled; repeated rows are counted.
    """
    digest = F.sha2("content", 256)
    before = snapshots.withColumns({"content": digest, "missing": F.lit(1)})
    after = restore_snapshots(bodies.withColumn("content", digest), fetches).withColumn("missing", F.lit(-1))
    return (
        before.unionByName(after).groupBy(*snapshots.columns).agg(F.sum("missing").alias("missing"))
        .where("missing != 0")
    )


def space_report(bodies: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per publisher and UTC month of fetching: the fetches with the bytes they came to, and the bodies
    first seen in them with the bytes these take now. A later fetch of a known body adds no new body."""
    sizes = bodies.select(BODY, "bytes")
    zero = F.lit(0).cast("long")
    fetched = fetches.join(sizes, BODY, "left").select(
        "source_id", "fetched_at", F.lit(1).alias("fetches"), F.coalesce("bytes", zero).alias("bytes"),
        zero.alias("new_bodies"), zero.alias("new_bytes"),
    )
    new = bodies.select(
        "source_id", "fetched_at", zero.alias("fetches"), zero.alias("bytes"),
        F.lit(1).alias("new_bodies"), F.col("bytes").alias("new_bytes"),
    )
    return fetched.unionByName(new).groupBy("source_id", utc_month("fetched_at").alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("fetches", "bytes", "new_bodies", "new_bytes")]
    )


def compact_archive(spark: SparkSession, snapshots: DataFrame, bodies_path: str, fetches_path: str) -> DataFrame:
    """Write the compact form of ``snapshots`` to two new tables, and return its ``space_report``.

    Fails when the written tables don't give back every snapshot, so the original may be dropped
    once this returns.
    """
    distinct_contents(snapshots).write.parquet(bodies_path)
    snapshots.withColumn(BODY, F.sha2("content", 256)).drop("content").write.parquet(fetches_path)
    bodies, fetches = spark.read.parquet(bodies_path), spark.read.parquet(fetches_path)
    wrong = unrestored(snapshots, bodies, fetches).select("snapshot_id", "missing").head(5)
    if wrong:
        raise RuntimeError(f"the compact archive does not restore all snapshots, such as {[tuple(r) for r in wrong]}")
    return space_report(bodies, fetches)
