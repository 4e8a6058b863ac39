"""Period gating: stored marks, the whole-batch gate and the replay gate over a history.

A target accepts a publisher's rows only for a period strictly newer than the newest it
already stores (its high-water mark); a publisher with nothing stored uses its base period.

Skew: one publisher can own a large share of all snapshots, so the replay gate never
orders a publisher's whole history in one task.  ``prior_max`` splits the history by
day, runs the ordered window inside each (publisher, day) and carries the maximum of
earlier days through a small per-day table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewire.functions.text import utc_date


def high_water_marks(
    sources: DataFrame, stored: DataFrame, target: str, default_base: int, every_publisher: bool = False
) -> DataFrame:
    """Per publisher of ``sources``: the newest stored period and the mark to gate with.

    ``stored`` is null when the target holds nothing for the publisher; the mark is the
    stored period, else the publisher's ``base_period``, else ``default_base``.  The base
    replaces a missing mark only; it never raises an existing one.  With ``every_publisher``
    also those that the target holds but ``sources`` does not get their mark, as loads need it.
    """
    newest = stored.groupBy("source_id").agg(F.max("period").alias("stored"))
    return (
        sources.select("source_id", "base_period")
        .join(newest, "source_id", "full" if every_publisher else "left")
        .select(
            F.lit(target).alias("target"),
            "source_id",
            F.col("stored").cast("int").alias("stored"),
            F.coalesce(F.col("stored"), F.col("base_period"), F.lit(default_base)).cast("int").alias("mark"),
        )
    )


def mark_for(marks: DataFrame, default_base: int) -> Column:
    """The mark column after a left join to ``marks`` (publishers unknown to it use the default)."""
    return F.coalesce(F.col("mark"), F.lit(default_base))


def period_gate(batch: DataFrame, marks: DataFrame, default_base: int) -> DataFrame:
    """Pass a publisher's whole batch when its newest period is strictly above its mark.

    Older periods and repeated snapshots of a passing batch pass too; an equal period
    never opens the gate.  Marks are per publisher, so the join key is the publisher and
    the mark table (one row per publisher) is small next to the batch.
    """
    newest = batch.groupBy("source_id").agg(F.max("period").alias("batch_period"))
    verdict = newest.join(marks.select("source_id", "mark"), "source_id", "left").select(
        "source_id", "batch_period", mark_for(marks, default_base).alias("mark")
    )
    passing = verdict.where(F.col("batch_period") > F.col("mark")).select("source_id")
    return batch.join(passing, "source_id", "left_semi")


def gate_verdicts(batch: DataFrame, marks: DataFrame, default_base: int) -> DataFrame:
    """Per publisher with batch rows: batch_period, mark, passes, rows."""
    newest = batch.groupBy("source_id").agg(
        F.max("period").alias("batch_period"), F.count(F.lit(1)).alias("rows")
    )
    return newest.join(marks.select("source_id", "mark"), "source_id", "left").select(
        "source_id",
        "batch_period",
        mark_for(marks, default_base).alias("mark"),
        "rows",
    ).withColumn("passes", F.coalesce(F.col("batch_period") > F.col("mark"), F.lit(False)))


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
) -> DataFrame:
    """Add ``prior``: the largest ``value`` of rows with the same keys strictly before each row.

    Rows are ordered by ``order``; ``bucket`` must be non-decreasing in that order (a day of
    the fetch time).  The ordered window runs per (keys, bucket); earlier buckets contribute
    through a per-bucket maximum, so no task holds a key's whole history.
    """
    keys = list(keys)
    # Shuffle by (keys, bucket) explicitly: a child already hash-partitioned by the keys
    # alone would otherwise satisfy the window and leave a dominant key in one task.
    b = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    earlier_in_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    b = b.withColumn("_in_bucket", F.max(value).over(earlier_in_bucket))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier_buckets = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = per_bucket.withColumn("_before", F.max("_bucket_max").over(earlier_buckets)).drop(
        "_bucket_max"
    )
    out = b.join(per_bucket, [*keys, "_bucket"], "left")
    return out.withColumn("prior", F.greatest("_in_bucket", "_before")).drop(
        "_bucket", "_in_bucket", "_before"
    )


def fetch_day(fetched_at: str = "fetched_at") -> Column:
    """Day bucket of a fetch, for ``prior_max``."""
    return F.unix_date(utc_date(fetched_at))


def replay_gate(
    considered: DataFrame, marks: DataFrame, default_base: int, keys: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Accept exactly the snapshots one run per snapshot, in fetch order, would have loaded.

    ``considered``: snapshot_id, source_id, fetched_at, period (one row per snapshot that
    gives rows to the target).  A snapshot is accepted when its period is strictly above
    the publisher's mark and above every period of earlier considered snapshots, so
    repeats of a loaded month, corrections and late re-crawls are refused.  ``keys`` tell what has a
    mark of its own, such as a publisher's part in each of several targets.
    """
    ranked = prior_max(considered, keys, ["fetched_at", "snapshot_id"], "period", fetch_day())
    # Marks join last, where no later step needs a partitioning: adaptive execution
    # broadcasts the per-publisher marks when their measured size allows, or splits a
    # dominant publisher's rows in a shuffle join.
    ranked = ranked.join(marks.select(*keys, "mark"), list(keys), "left")
    bar = F.greatest(mark_for(marks, default_base), F.col("prior"))
    return ranked.select(
        "snapshot_id",
        *keys,
        "fetched_at",
        "period",
        F.coalesce(F.col("period") > bar, F.lit(False)).alias("accepted"),
    )
