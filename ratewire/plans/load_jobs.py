"""Loading jobs: gates, appends, table creation, the whole ingest run and a history rebuild.

Targets are Parquet folders (see ``ratewire.sources.targets``).  Every job reads the
stored marks and checkpoints them *before* writing: a plan that re-read the target after
appending to it would see its own output and refuse what it just loaded.

Re-running a job on the same input appends nothing more, because the marks it reads have
moved past every period it loaded.  Loads can be given a batch name: a repeated load of that
name replaces its own rows.  An ingest run stores what it is going to write before it writes any
of it, so the next run first finishes one that was stopped, run tables included.
"""

from __future__ import annotations

import uuid
import warnings
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewire.operators import gate as G
from ratewire.operators import profile as P
from ratewire.operators import rates as R
from ratewire.operators.extract import BODY
from ratewire.operators.extract import for_snapshots
from ratewire.plans.audit_queries import notifications, run_outbox_rows
from ratewire.plans.bulletins import Bulletins
from ratewire.plans.extraction_queries import conform_other_rates, conform_segment_rates
from ratewire.plans.stored_queries import DEFAULT_BASE_PERIOD
from ratewire.session import materialize
from ratewire.sources import targets as TG
from ratewire.sources.tables import (
    INGEST_RUNS,
    LOADED_MAX_RATES,
    LOADED_OTHER_RATES,
    RUN_LOADS,
    read_table,
)

TARGET_SCHEMAS = {"max": LOADED_MAX_RATES, "other": LOADED_OTHER_RATES}


def _stored(spark: SparkSession, path: str, target: str) -> DataFrame:
    rows = TG.read_target(spark, path, TARGET_SCHEMAS[target])
    if rows is None:
        rows = spark.createDataFrame([], TARGET_SCHEMAS[target])
    return rows


def _one_row(spark: SparkSession, schema: str, row: tuple) -> DataFrame:
    return spark.createDataFrame([row], schema)


# -- gates without writes ------------------------------------------------------------------


def period_gate(
    spark: SparkSession, tables_dir: str, default_base: int = DEFAULT_BASE_PERIOD
) -> DataFrame:
    """other_rates rows of publishers whose batch is newer than their stored mark."""
    b = Bulletins(read_table(spark, tables_dir, "page_snapshots"))
    marks = G.high_water_marks(
        read_table(spark, tables_dir, "rate_sources"),
        read_table(spark, tables_dir, "loaded_other_rates"),
        "other",
        default_base,
    )
    return G.period_gate(b.other_rates(), marks, default_base).select(
        "source_id", "snapshot_id", "label", "rate", "category", "period"
    )


def considered_snapshots(b: Bulletins, target: str) -> DataFrame:
    """Snapshots giving at least one row to a target's output, with fetch time and period."""
    rows = b.body_segment_rates if target == "max" else b.body_other_rates
    bodies = rows.select(BODY, "period").distinct()
    return for_snapshots(bodies, b.page_bodies).select("snapshot_id", "source_id", "fetched_at", "period")


def replay_verdicts(
    considered: dict[str, DataFrame], sources: DataFrame, stored: dict[str, DataFrame], default_base: int
) -> DataFrame:
    """replay_gate of each target's considered snapshots: target, snapshot_id, source_id, period, accepted.

    The targets go through one gate together, which takes half the stages of a gate for each.
    """
    marks = [
        G.high_water_marks(sources, rows, target, default_base, every_publisher=True) for target, rows in stored.items()
    ]
    pages = [rows.withColumn("target", F.lit(target)) for target, rows in considered.items()]
    verdicts = G.replay_gate(
        reduce(DataFrame.unionByName, pages), reduce(DataFrame.unionByName, marks), default_base, ("source_id", "target")
    )
    return verdicts.select("target", "snapshot_id", "source_id", "period", "accepted")


def replay_gate(
    spark: SparkSession, tables_dir: str, default_base: int = DEFAULT_BASE_PERIOD
) -> DataFrame:
    """Over the whole snapshot history, the pages one run per snapshot would have loaded."""
    b = Bulletins(read_table(spark, tables_dir, "page_snapshots"), reuse_results=True)
    stored = {
        "max": read_table(spark, tables_dir, "loaded_max_rates"),
        "other": read_table(spark, tables_dir, "loaded_other_rates"),
    }
    considered = {target: considered_snapshots(b, target) for target in stored}
    return replay_verdicts(considered, read_table(spark, tables_dir, "rate_sources"), stored, default_base)


# -- appends -------------------------------------------------------------------------------


def append_rows(batch: DataFrame, target_path: str, name: str | None = None) -> DataFrame:
    """Append every batch row to a target; one row with the number written.

    Appending a batch of the same ``name`` again replaces its rows."""
    n = TG.append(batch, target_path, name)
    return _one_row(batch.sparkSession, "appended bigint", (n,))


def append_segment_rates(
    spark: SparkSession, tables_dir: str, target_path: str, name: str | None = None
) -> DataFrame:
    """Append segment_rates of every snapshot of ``tables_dir`` to the target at ``target_path``."""
    b = Bulletins(read_table(spark, tables_dir, "page_snapshots"))
    return append_rows(conform_segment_rates(b.segment_rates()), target_path, name)


def inferred_types(batch: DataFrame, table_name: str) -> list[tuple[str, str]]:
    types = P.infer_sql_types(P.column_profile(batch, table_name)).orderBy("ordinal").collect()
    return [(r["column_name"], r["sql_type"]) for r in types]


def create_and_load(
    batch: DataFrame,
    target_path: str,
    table_name: str,
    column_types: list[tuple[str, str]] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Create the target from given or inferred storage types when missing, then append.

    An existing target keeps its types; values that do not fit them fail the job rather
    than turning into nulls.  Loading a batch of the same ``name`` again replaces its rows.
    Output: table_name, created, column_types, appended.
    """
    spark = batch.sparkSession
    created = not TG.target_exists(spark, target_path)
    if created:
        if column_types is None:
            column_types = inferred_types(batch, table_name)
        TG.write_types(spark, target_path, column_types)
    else:
        column_types = TG.stored_types(spark, target_path)
        if column_types is None:
            existing = TG.stored_rows(spark, target_path)
            column_types = [(f.name, TG.sql_type_of(f.dataType)) for f in existing.schema.fields]
    n = TG.append(P.fit_to_types(batch, column_types), target_path, name)
    listing = ", ".join(f"{name} {sql}" for name, sql in column_types)
    return _one_row(
        spark,
        "table_name string, created boolean, column_types string, appended bigint",
        (table_name, created, listing, n),
    )


def create_and_load_other_rates(
    spark: SparkSession,
    tables_dir: str,
    target_path: str,
    table_name: str = "loaded_other_rates",
    column_types: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """create_and_load of the conformed other_rates of ``tables_dir``."""
    b = Bulletins(read_table(spark, tables_dir, "page_snapshots"))
    return create_and_load(conform_other_rates(b.other_rates()), target_path, table_name, column_types)


def incremental_load(
    spark: SparkSession,
    tables_dir: str,
    target_path: str,
    default_base: int = DEFAULT_BASE_PERIOD,
    name: str | None = None,
) -> DataFrame:
    """Append each publisher's segment-rate batch when it is newer than the target's mark.

    The batch is segment_rates of every snapshot; a passing publisher appends all its
    rows (older periods and repeats included).  Output per publisher with a batch:
    batch_period, mark, appended (0 when refused).
    """
    b = Bulletins(read_table(spark, tables_dir, "page_snapshots"))
    batch = b.segment_rates()
    marks = G.high_water_marks(
        read_table(spark, tables_dir, "rate_sources"), _stored(spark, target_path, "max"), "max", default_base, every_publisher=True
    )
    verdicts = materialize(G.gate_verdicts(batch, marks, default_base))
    passing = verdicts.where("passes").select("source_id")
    TG.append(conform_segment_rates(batch.join(passing, "source_id", "left_semi")), target_path, name)
    return verdicts.select(
        "source_id",
        "batch_period",
        "mark",
        F.when(F.col("passes"), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("appended"),
    )


# -- the ingest run ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Warehouse:
    """Where an ingest run reads and writes its tables."""

    max_rates: str
    other_rates: str
    quarantine: str
    ingest_runs: str
    run_loads: str
    run_errors: str
    outbox: str
    scratch: str

    @classmethod
    def under(cls, root: str, scratch: str) -> Warehouse:
        root = root.rstrip("/")
        return cls(
            max_rates=f"{root}/loaded_max_rates",
            other_rates=f"{root}/loaded_other_rates",
            quarantine=f"{root}/page_rejects",
            ingest_runs=f"{root}/ingest_runs",
            run_loads=f"{root}/run_loads",
            run_errors=f"{root}/run_errors",
            outbox=f"{root}/outbox",
            scratch=scratch,
        )


TARGET_TABLE_NAMES = {"max": "TASA_MAXIMA_SEGMENTO", "other": "OTRAS_TASAS_REF"}


def _append_target(rows: DataFrame, path: str, target: str, name: str | None = None) -> int:
    """Append to a target, creating it if it does not exist yet.

    A first batch may be small, so its values alone can't set the types that later loads need: a
    new target gets the inferred types, widened to those of the declared schema.  No rows create
    no target.
    """
    types = None
    if not TG.target_exists(rows.sparkSession, path):
        if rows.isEmpty():
            return 0
        inferred = dict(inferred_types(rows, TARGET_TABLE_NAMES[target]))
        types = [(f.name, P.wider_type(inferred[f.name], TG.sql_type_of(f.dataType))) for f in TARGET_SCHEMAS[target].fields]
    out = create_and_load(rows, path, TARGET_TABLE_NAMES[target], types, name).first()
    return int(out["appended"])


@dataclass
class IngestPlan:
    """What an ingest run decided before writing: outcome per snapshot and the rows to append."""

    outcome: DataFrame
    rejects: DataFrame
    segment_rows: DataFrame
    other_rows: DataFrame
    started: object


def plan_ingest(
    spark: SparkSession,
    snapshots: DataFrame,
    sources: DataFrame,
    warehouse: Warehouse,
    default_base: int = DEFAULT_BASE_PERIOD,
) -> IngestPlan:
    """Extract, quarantine and gate a snapshot batch against the stored marks; write nothing.

    All results are checkpointed here, so appending afterwards cannot change what was decided.  The
    gate needs only to know which pages give rows; the rows are built for the accepted ones alone.
    """
    started = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    b = Bulletins(snapshots)
    stored = {"max": _stored(spark, warehouse.max_rates, "max"), "other": _stored(spark, warehouse.other_rates, "other")}
    fetches = materialize(b.fetches())
    pages = fetches.select("snapshot_id", "source_id", "fetched_at", "period", "has_segments", "has_others")
    considered = {
        target: pages.where(gives).drop("has_segments", "has_others")
        for target, gives in (("max", "has_segments"), ("other", "has_others"))
    }
    accepted = materialize(
        replay_verdicts(considered, sources, stored, default_base).where("accepted")
        .join(fetches.select("snapshot_id", BODY), "snapshot_id")
        .select("target", "snapshot_id", "source_id", "period", BODY)
    )

    def records_for(target: str) -> tuple[DataFrame, DataFrame]:
        loading = accepted.where(F.col("target") == target).drop("target")
        return loading, R.summary_records(b.summaries.join(loading.select(BODY), BODY, "left_semi"))

    loading, records = records_for("max")
    seg = materialize(for_snapshots(R.segment_join(R.numeric_rows(R.record_slice(records, b.layout))), loading).select(
        "source_id", "snapshot_id", "segment", "max_rate", "ref_rate", "period"
    ))
    loading, records = records_for("other")
    pairs = R.label_value_pairs(R.keyword_tokens(records, b.layout))
    oth = materialize(for_snapshots(R.other_rate_rows(pairs, b.layout), loading).select(
        "source_id", "snapshot_id", "label", "rate", "category", "period"
    ))
    counts = (
        seg.select("snapshot_id", F.lit(1).alias("segment"), F.lit(0).alias("other"))
        .unionByName(oth.select("snapshot_id", F.lit(0).alias("segment"), F.lit(1).alias("other")))
        .groupBy("snapshot_id").agg(F.sum("segment").alias("segment_rows"), F.sum("other").alias("other_rows"))
    )
    rejected = F.col("reason").isNotNull()
    outcome = fetches.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        "source_id",
        F.when(~rejected, F.col("period")).alias("period"),
        F.when(rejected, F.lit("rejected"))
        .when(F.col("segment_rows").isNotNull(), F.lit("loaded"))
        .otherwise(F.lit("refused"))
        .alias("outcome"),
        F.coalesce("segment_rows", F.lit(0)).cast("long").alias("segment_rows"),
        F.coalesce("other_rows", F.lit(0)).cast("long").alias("other_rows"),
    )
    rejects = fetches.where(rejected).select("snapshot_id", "source_id", "reason")
    return IngestPlan(materialize(outcome), rejects, seg, oth, started)


def apply_ingest(
    spark: SparkSession,
    plan: IngestPlan,
    warehouse: Warehouse,
    host: str = "spark",
    notify: bool = True,
    name: str | None = None,
) -> None:
    """Write a planned run: quarantine, both targets, then the run tables.

    All that will be written is stored first under the warehouse's scratch folder, for
    ``finish_stopped_runs``.  Snapshots that the quarantine table holds already are not added again.
    A failure is recorded as a run error, beside the loads that were done before it, and raised
    again.  With ``notify``, publishers' runs that loaded something or failed queue a notification,
    if the warehouse has an outbox table.  ``name`` is the run's batch name in all tables.
    """
    publishers = plan.outcome.select("source_id").distinct()
    runs = publishers.select(
        (F.row_number().over(Window.orderBy("source_id")) + F.lit(_last_run_id(spark, warehouse))).alias("run_id"),
        "source_id",
        F.lit(host).alias("host"),
        F.lit(plan.started).cast("timestamp").alias("started_at"),
        F.lit(name or uuid.uuid4().hex).alias("name"),
        F.lit(notify).alias("notify"),
    )
    folder = f"{_planned_runs(warehouse)}/{uuid.uuid4().hex}"
    plan.rejects.write.parquet(f"{folder}/rejects")
    conform_segment_rates(plan.segment_rows).write.parquet(f"{folder}/max")
    conform_other_rates(plan.other_rows).write.parquet(f"{folder}/other")
    runs.write.parquet(f"{folder}/runs")  # last: the plan is whole once this is
    _carry_out(spark, warehouse, folder)
    TG.remove_folder(spark, folder)


def _planned_runs(warehouse: Warehouse) -> str:
    return f"{warehouse.scratch.rstrip('/')}/planned-runs"


def finish_stopped_runs(spark: SparkSession, warehouse: Warehouse) -> None:
    """Write what runs that were stopped had still to write, and record them."""
    for name in TG.folder_names(spark, _planned_runs(warehouse)):
        folder = f"{_planned_runs(warehouse)}/{name}"
        if TG.target_exists(spark, f"{folder}/runs/_SUCCESS"):
            _carry_out(spark, warehouse, folder)


def _carry_out(spark: SparkSession, warehouse: Warehouse, folder: str) -> None:
    """Write a stored run, without what an earlier attempt has written; the run rows come last."""
    runs = spark.read.parquet(f"{folder}/runs")
    run = runs.first()
    if run is None or TG.has_batch(spark, warehouse.ingest_runs, run.name):
        return
    errors: list[str] = []
    loaded: dict[str, DataFrame] = {}
    try:
        if not TG.has_batch(spark, warehouse.quarantine, run.name):
            rejects = spark.read.parquet(f"{folder}/rejects")
            held = TG.read_target(spark, warehouse.quarantine, rejects.schema)
            if held is not None:
                rejects = rejects.join(held.select("snapshot_id"), "snapshot_id", "left_anti").select(rejects.columns)
            TG.append(rejects, warehouse.quarantine, run.name)
        for target, path in (("max", warehouse.max_rates), ("other", warehouse.other_rates)):
            rows = spark.read.parquet(f"{folder}/{target}")
            if not TG.has_batch(spark, path, run.name):
                # Months of this run are stored only if a repair has taken them from the archive since.
                months = _stored(spark, path, target).select("source_id", "period")
                new = rows.join(months, ["source_id", "period"], "left_anti").select(rows.columns)
                _append_target(new, path, target, run.name)
            loaded[target] = rows
    except Exception as exc:
        errors.append(f"{type(exc).__name__}: {exc}")
        raise
    finally:
        _record_run(spark, warehouse, runs, loaded, errors)


def _record_run(
    spark: SparkSession, warehouse: Warehouse, planned: DataFrame, loaded: dict[str, DataFrame], errors: list[str]
) -> None:
    """Write a run to the run tables: one run row per publisher, its loads, errors and notification."""
    run = planned.first()
    ids = planned.select("run_id", "source_id")
    runs = planned.select(
        F.col("run_id").cast("long"), "source_id", "host", "started_at", F.current_timestamp().alias("ended_at"),
        F.lit(1 if errors else 0).alias("exit_code"),
    )
    loads = spark.createDataFrame([], RUN_LOADS)
    for seq, (target, rows) in enumerate(loaded.items(), start=1):
        counts = rows.groupBy("source_id").agg(F.max("period").alias("period"), F.count(F.lit(1)).alias("processed"))
        loads = loads.unionByName(counts.join(ids, "source_id").select(
            F.col("run_id").cast("long"),
            F.lit(seq).alias("seq"),
            F.lit(TARGET_TABLE_NAMES[target]).alias("table_name"),
            F.col("period").cast("int"),
            "processed",
            F.col("processed").alias("loaded"),
        ))
    loads = materialize(loads)  # also read for the notifications
    messages = spark.createDataFrame(list(enumerate(errors, start=1)), "seq int, message string")
    failed = ids.select(F.col("run_id").cast("long")).crossJoin(F.broadcast(messages))
    TG.append(loads, warehouse.run_loads, run.name)
    if errors or not TG.target_exists(spark, warehouse.run_errors):
        TG.append(failed, warehouse.run_errors, run.name)
    if run.notify and TG.target_exists(spark, warehouse.outbox):
        queue_outbox(notifications(runs, loads, failed), warehouse.outbox, run.name)
    TG.append(runs, warehouse.ingest_runs, run.name)


def _last_run_id(spark: SparkSession, warehouse: Warehouse) -> int:
    runs = TG.read_target(spark, warehouse.ingest_runs, INGEST_RUNS)
    top = runs.agg(F.max("run_id")).first()[0] if runs is not None else None
    return int(top or 0)


def bulletin_ingest(
    spark: SparkSession,
    snapshots: DataFrame,
    sources: DataFrame,
    warehouse: Warehouse,
    host: str = "spark",
    default_base: int = DEFAULT_BASE_PERIOD,
    notify: bool = True,
) -> DataFrame:
    """One whole ingest run over a snapshot table, after finishing runs that were stopped.

    Extracts both rate tables, quarantines bad pages, gates each publisher and target by
    replaying its snapshots in fetch order against the stored mark, appends the accepted
    rows to both targets (creating a missing one), records the run in the run tables and
    queues notifications.  Returns one row per snapshot: snapshot_id, source_id, period,
    outcome (``rejected``, ``loaded`` or ``refused``), segment_rows, other_rows.  One run at a
    time may write to a warehouse.
    """
    finish_stopped_runs(spark, warehouse)
    plan = plan_ingest(spark, snapshots, sources, warehouse, default_base)
    apply_ingest(spark, plan, warehouse, host, notify)
    return plan.outcome


# -- run tables --------------------------------------------------------------------------------


def unrecorded_loads(stored: dict[str, DataFrame], runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Publishers' months of which a target (``max`` or ``other``) holds more rows than the runs
    recorded: target, source_id, period, stored_rows, recorded_rows, missing_rows.

    Exact repeats in ``loads`` count once.
    """
    names = F.create_map(*[F.lit(x) for target, name in TARGET_TABLE_NAMES.items() for x in (name, target)])
    recorded = (
        loads.distinct().join(runs.select("run_id", "source_id"), "run_id")
        .groupBy(names[F.col("table_name")].alias("target"), "source_id", "period")
        .agg(F.sum("loaded").alias("recorded_rows"))
    )
    counts = [
        rows.groupBy(F.lit(target).alias("target"), "source_id", "period").agg(F.count("*").alias("stored_rows"))
        for target, rows in stored.items()
    ]
    held = F.coalesce("recorded_rows", F.lit(0))
    return (
        reduce(DataFrame.unionByName, counts).join(recorded, ["target", "source_id", "period"], "left")
        .select("target", "source_id", "period", "stored_rows", held.cast("long").alias("recorded_rows"),
                (F.col("stored_rows") - held).cast("long").alias("missing_rows"))
        .where("missing_rows > 0")
    )


def record_missing_loads(spark: SparkSession, warehouse: Warehouse, host: str = "spark") -> DataFrame:
    """Complete the run tables, so that their totals match the targets again.

    Every publisher with unrecorded rows gets a new run with a load for each of its months. Returns
    ``unrecorded_loads``; a second time there are none. The runs are written before their loads, so
    a job that was stopped between them can be started again.
    """

    def held(path: str, schema) -> DataFrame:
        rows = TG.read_target(spark, path, schema)
        return spark.createDataFrame([], schema) if rows is None else rows

    stored = {"max": _stored(spark, warehouse.max_rates, "max"), "other": _stored(spark, warehouse.other_rates, "other")}
    missing = materialize(unrecorded_loads(stored, held(warehouse.ingest_runs, INGEST_RUNS), held(warehouse.run_loads, RUN_LOADS)))
    number = F.row_number().over(Window.orderBy("source_id")) + F.lit(_last_run_id(spark, warehouse))
    ids = materialize(missing.select("source_id").distinct().select("source_id", number.cast("long").alias("run_id")))
    now = F.current_timestamp()
    runs = ids.select(
        "run_id", "source_id", F.lit(host).alias("host"), now.alias("started_at"), now.alias("ended_at"), F.lit(0).alias("exit_code")
    )
    own = Window.partitionBy("run_id").orderBy("target", "period")
    loads = missing.join(ids, "source_id").select(
        "run_id", F.row_number().over(own).alias("seq"),
        F.when(F.col("target") == "max", TARGET_TABLE_NAMES["max"]).otherwise(TARGET_TABLE_NAMES["other"]).alias("table_name"),
        "period", F.col("missing_rows").alias("processed"), F.col("missing_rows").alias("loaded"),
    )
    TG.append(runs, warehouse.ingest_runs)
    TG.append(loads, warehouse.run_loads)
    return missing


# -- rebuild ---------------------------------------------------------------------------------


def history_rebuild(
    spark: SparkSession,
    snapshots: DataFrame,
    sources: DataFrame,
    max_path: str,
    other_path: str,
    quarantine_path: str,
    default_base: int = DEFAULT_BASE_PERIOD,
) -> DataFrame:
    """Rebuild both targets from the whole archive as if nothing had been stored.

    Marks are the publishers' base periods (else ``default_base``).  Writes the two rebuilt
    targets and the quarantine as new tables and returns their rows as one table: target,
    source_id, snapshot_id, label, rate, ref_rate, category, period.
    """
    b = Bulletins(snapshots, reuse_results=True)
    empty = {t: spark.createDataFrame([], TARGET_SCHEMAS[t]) for t in ("max", "other")}
    considered = {target: considered_snapshots(b, target) for target in empty}
    verdicts = materialize(replay_verdicts(considered, sources, empty, default_base))
    acc = verdicts.where("accepted")
    seg = b.segment_rates().join(acc.where(F.col("target") == "max").select("snapshot_id"), "snapshot_id", "left_semi")
    oth = b.other_rates().join(acc.where(F.col("target") == "other").select("snapshot_id"), "snapshot_id", "left_semi")
    rows = seg.select(
        F.lit("max").alias("target"), "source_id", "snapshot_id", F.col("segment").alias("label"),
        F.col("max_rate").alias("rate"), "ref_rate", F.lit(None).cast("string").alias("category"), "period",
    ).unionByName(
        oth.select(
            F.lit("other").alias("target"), "source_id", "snapshot_id", "label", "rate",
            F.lit(None).cast("double").alias("ref_rate"), "category", "period",
        )
    )
    rows = materialize(rows)
    rebuilt_max = rows.where(F.col("target") == "max").select(
        "source_id", F.col("label").alias("segment"), F.col("rate").alias("max_rate"), "ref_rate", "period"
    )
    conform_segment_rates(rebuilt_max).write.mode("errorifexists").parquet(max_path)
    conform_other_rates(rows.where(F.col("target") == "other")).write.mode("errorifexists").parquet(other_path)
    b.rejects().write.mode("errorifexists").parquet(quarantine_path)
    return rows


# -- notifications -----------------------------------------------------------------------------


def queue_outbox(rows: DataFrame, outbox_path: str, name: str | None = None) -> DataFrame:
    """Append notification rows to the outbox; a failed write is a warning, not a failure."""
    try:
        TG.append(rows, outbox_path, name)
    except Exception as exc:
        warnings.warn(f"could not queue notifications in {outbox_path}: {exc}", stacklevel=2)
    return rows


def run_outbox(spark: SparkSession, tables_dir: str, outbox_path: str, **settings) -> DataFrame:
    """Queue one notification per run that loaded something or failed."""
    rows = materialize(run_outbox_rows(spark, tables_dir, **settings))
    return queue_outbox(rows, outbox_path)
