"""Structured Streaming forms of the ingest and of the crawl and run monitors.

Streams read new files of a table folder with the declared schema.  Results are kept as
changelogs: each micro-batch writes its rows into its own ``batch_id=N`` folder with
dynamic partition overwrite, so a batch replayed after a restart replaces its own rows
instead of adding them again.  The current result is a query over the changelog.

Extraction (HTML parse, windows, joins) is not a streaming operator, so the ingest and
the mark tracker run their batch code on each micro-batch through ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratewire.functions.text import utc_hour_start
from ratewire.operators import audit as A
from ratewire.plans import load_jobs as L
from ratewire.plans.bulletins import Bulletins
from ratewire.sources.tables import PAGE_SNAPSHOTS, RUN_LOG_LINES
from ratewire.sources.targets import folder_names, has_batch, target_exists


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream, read with a declared schema.

    Files count however old they are: archives are often copied with their old times, and by
    default the source skips what is a week older than its newest file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def snapshot_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return table_stream(spark, folder, PAGE_SNAPSHOTS, files_per_batch)


def log_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return table_stream(spark, folder, RUN_LOG_LINES, files_per_batch)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing a replayed batch's rows."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a micro-batch already committed its rows to a changelog."""
    return target_exists(spark, f"{path.rstrip('/')}/batch_id={batch_id}")


def drain(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> StreamingQuery:
    """Run a stream until every available file is processed, then stop."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a changelog (empty when no batch has written yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not any(name.startswith("batch_id=") for name in folder_names(spark, path)):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


# -- hourly fetch health -----------------------------------------------------------------------

FETCH_HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("fetches", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def fetch_health_updates(snapshots: DataFrame) -> DataFrame:
    """Hourly fetch and failure counts per publisher."""
    return snapshots.groupBy("source_id", utc_hour_start("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum((F.col("http_status") != 200).cast("long")).alias("failed"),
    )


def run_fetch_health(spark: SparkSession, source_folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain hourly fetch health over the snapshot stream; returns the current result.

    Each micro-batch adds its own counts, so every snapshot counts however late it arrives, and no
    batch has to load and save the counts of all hours before it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(fetch_health_updates(batch), batch_id, out)

    drain(snapshot_stream(spark, source_folder, files_per_batch), handle, checkpoint)
    return current_fetch_health(spark, out)


def current_fetch_health(spark: SparkSession, out: str) -> DataFrame:
    """Counts per publisher and hour: the sums over all batches."""
    log = read_changelog(spark, out, FETCH_HEALTH_SCHEMA)
    return log.groupBy("source_id", "window_start").agg(
        F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed")
    )


# -- newest valid month per publisher ------------------------------------------------------------

MARK_CANDIDATES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("neg_fetched_us", T.LongType()),
        T.StructField("neg_snapshot_id", T.LongType()),
    ]
)


def best_mark_candidates(pages: DataFrame) -> DataFrame:
    """Per publisher, its best page: largest period, then earliest fetch, then smallest id.

    Expressed as a maximum of (period, -fetch time, -id), so merging batches in any
    order gives the same answer.
    """
    best = F.max(
        F.struct(
            F.col("period"),
            (-F.unix_micros("fetched_at")).alias("neg_fetched_us"),
            (-F.col("snapshot_id")).alias("neg_snapshot_id"),
        )
    ).alias("b")
    return pages.groupBy("source_id").agg(best).select("source_id", "b.*")


def run_high_water_marks(spark: SparkSession, source_folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Track the newest valid bulletin month per publisher while snapshots stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = Bulletins(batch).accepted_pages()
        write_batch(best_mark_candidates(pages), batch_id, out)

    drain(snapshot_stream(spark, source_folder, files_per_batch), handle, checkpoint)
    return current_high_water_marks(spark, out)


def current_high_water_marks(spark: SparkSession, out: str) -> DataFrame:
    log = read_changelog(spark, out, MARK_CANDIDATES)
    return best_mark_candidates_merge(log)


def best_mark_candidates_merge(candidates: DataFrame) -> DataFrame:
    best = F.max(F.struct("period", "neg_fetched_us", "neg_snapshot_id")).alias("b")
    return candidates.groupBy("source_id").agg(best).select(
        "source_id",
        F.col("b.period").alias("period"),
        (-F.col("b.neg_snapshot_id")).alias("snapshot_id"),
        F.timestamp_micros(-F.col("b.neg_fetched_us")).alias("fetched_at"),
    )


# -- run verdicts from streamed console lines -----------------------------------------------------

LINE_CANDIDATES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def verdict_candidates(lines: DataFrame, tail: int = 5) -> DataFrame:
    """The only lines a verdict can depend on: each run's last summary line and last lines.

    The newest summary line and the last ``tail`` lines overall are always among the
    union of each batch's own, so verdicts computed from the kept candidates equal
    verdicts computed from every line, whatever the arrival order.
    """
    summary = (
        lines.where(F.col("line").contains(A.SUMMARY_MARK))
        .groupBy("run_id")
        .agg(F.max_by(F.struct("line_no", "line"), "line_no").alias("s"))
        .select("run_id", "s.line_no", "s.line")
    )
    # Ranked before repeated lines are dropped, so that each task sends only its last lines on.
    w = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    last = (
        lines.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= tail)
        .dropDuplicates(["run_id", "line_no"]).select("run_id", "line_no", "line")
    )
    return summary.unionByName(last)


def current_log_status(spark: SparkSession, out: str) -> DataFrame:
    """Verdict per run from the kept candidate lines."""
    kept = read_changelog(spark, out, LINE_CANDIDATES).select("run_id", "line_no", "line")
    parsed = A.log_run_status(kept).select(*A.VERDICT_COLUMNS)
    return parsed.unionByName(A.log_crash_tail(kept).select(*A.VERDICT_COLUMNS))


def run_log_status(spark: SparkSession, source_folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each run's wrapper verdict current while console lines stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(verdict_candidates(batch), batch_id, out)

    drain(log_line_stream(spark, source_folder, files_per_batch), handle, checkpoint)
    return current_log_status(spark, out)


# -- ingest --------------------------------------------------------------------------------------

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("segment_rows", T.LongType()),
        T.StructField("other_rows", T.LongType()),
    ]
)


def run_stream_ingest(
    spark: SparkSession,
    source_folder: str,
    sources: DataFrame,
    warehouse: L.Warehouse,
    outcomes: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest snapshots as they arrive: extract, quarantine, gate and append per micro-batch.

    Each batch is gated against the stored marks, which already hold every period that
    earlier batches appended.  A batch's outcome is recorded before its appends.  When a batch is
    replayed after a stop, its recorded outcome is kept, and what was left to write is finished.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The stream's own id, which its checkpoint keeps over restarts.
        name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        L.finish_stopped_runs(spark, warehouse)
        if has_batch(spark, warehouse.ingest_runs, name):
            return
        plan = L.plan_ingest(spark, batch, sources, warehouse)
        if not batch_written(spark, outcomes, batch_id):
            write_batch(plan.outcome, batch_id, outcomes)
        L.apply_ingest(spark, plan, warehouse, name=name)

    drain(snapshot_stream(spark, source_folder, files_per_batch), handle, checkpoint)
    return read_changelog(spark, outcomes, OUTCOME_SCHEMA).drop("batch_id")
