"""Loading jobs against targets in fresh temporary folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewire.plans import load_jobs as L
from ratewire.sources.tables import LOADED_MAX_RATES, LOADED_OTHER_RATES, RATE_SOURCES, read_path
from tests.pages import GOLDEN, snapshot_rows, snapshots_df

JULY = GOLDEN.replace("Junio 2025", "Julio 2025")


def tables_folder(spark, root, pages, stored_max=(), base=202501):
    """A folder of input tables: snapshots of ``pages``, one publisher, stored targets."""
    snapshots_df(spark, snapshot_rows(pages)).write.parquet(f"{root}/page_snapshots.parquet")
    spark.createDataFrame([(10, "X", "Pub", "u", "EC", None, base, None)], RATE_SOURCES).write.parquet(
        f"{root}/rate_sources.parquet"
    )
    spark.createDataFrame(list(stored_max), LOADED_MAX_RATES).write.parquet(f"{root}/loaded_max_rates.parquet")
    spark.createDataFrame([], LOADED_OTHER_RATES).write.parquet(f"{root}/loaded_other_rates.parquet")
    return str(root)


def test_append_rows_adds_exactly_the_batch(spark, tmp_path):
    target = str(tmp_path / "target")
    spark.createDataFrame([(1, "A", None, None, 202401)], LOADED_MAX_RATES).write.parquet(target)
    batch = spark.createDataFrame([(1, "A", None, None, 202402)] * 3, LOADED_MAX_RATES)
    assert L.append_rows(batch, target).first().appended == 3
    assert read_path(spark, target, "loaded_max_rates").count() == 4


def test_create_then_keep_types_and_fail_on_misfit(spark, tmp_path):
    target = str(tmp_path / "new_target")
    batch = spark.createDataFrame([(1, "PLAZO 30-60", 5.1, "TASAS POR PLAZO", 202506)],
                                  "source_id bigint, label string, rate double, category string, period int")
    first = L.create_and_load(batch, target, "otras").first()
    assert first.created and first.appended == 1
    assert first.column_types == ("source_id TINYINT, label VARCHAR(23), rate DECIMAL(10,2), "
                                  "category VARCHAR(28), period INT")
    again = L.create_and_load(batch, target, "otras").first()
    assert not again.created and again.column_types == first.column_types
    too_long = batch.withColumn("label", F.lit("X" * 40))
    with pytest.raises(Exception):
        L.create_and_load(too_long, target, "otras")
    assert spark.read.parquet(target).count() == 2


def test_incremental_load_gates_per_publisher(spark, tmp_path):
    tables = tables_folder(spark, tmp_path / "in", [GOLDEN, JULY], stored_max=[(10, "A", None, None, 202506)])
    target = str(tmp_path / "target")
    spark.read.parquet(f"{tables}/loaded_max_rates.parquet").write.parquet(target)
    row = L.incremental_load(spark, tables, target).first()
    assert (row.batch_period, row.mark, row.appended) == (202507, 202506, 6)
    again = L.incremental_load(spark, tables, target).first()
    assert (again.mark, again.appended) == (202507, 0)


def ingest(spark, tables, wh):
    return L.bulletin_ingest(
        spark,
        spark.read.parquet(f"{tables}/page_snapshots.parquet"),
        spark.read.parquet(f"{tables}/rate_sources.parquet"),
        wh,
    )


def warehouse(tmp_path, name):
    return L.Warehouse.under(str(tmp_path / name), str(tmp_path / f"{name}-scratch"))


def target_rows(spark, wh):
    seg = sorted(tuple(r) for r in read_path(spark, wh.max_rates, "loaded_max_rates").collect())
    oth = sorted(tuple(r) for r in read_path(spark, wh.other_rates, "loaded_other_rates").collect())
    return seg, oth


def test_ingest_loads_once_and_creates_missing_targets(spark, tmp_path):
    tables = tables_folder(spark, tmp_path / "in", [GOLDEN, GOLDEN, JULY, GOLDEN])
    wh = warehouse(tmp_path, "wh")
    out = {r.snapshot_id: (r.outcome, r.period, r.segment_rows, r.other_rows) for r in ingest(spark, tables, wh).collect()}
    assert out == {
        1: ("loaded", 202506, 3, 5),
        2: ("refused", 202506, 0, 0),
        3: ("loaded", 202507, 3, 5),
        4: ("refused", 202506, 0, 0),
    }
    seg, oth = target_rows(spark, wh)
    assert len(seg) == 6 and len(oth) == 10
    again = ingest(spark, tables, wh)
    assert {r.outcome for r in again.collect()} == {"refused"}
    assert target_rows(spark, wh) == (seg, oth)
    assert spark.read.parquet(wh.ingest_runs).count() == 2
    assert spark.read.parquet(wh.run_loads).where("loaded > 0").count() == 2


def test_restart_after_a_stop_between_targets(spark, tmp_path):
    tables = tables_folder(spark, tmp_path / "in", [GOLDEN, JULY])
    whole = warehouse(tmp_path, "whole")
    ingest(spark, tables, whole)
    stopped = warehouse(tmp_path, "stopped")
    plan = L.plan_ingest(
        spark,
        spark.read.parquet(f"{tables}/page_snapshots.parquet"),
        spark.read.parquet(f"{tables}/rate_sources.parquet"),
        stopped,
    )
    L._append_target(L.conform_segment_rates(plan.segment_rows), stopped.max_rates, "max")
    ingest(spark, tables, stopped)
    assert target_rows(spark, stopped) == target_rows(spark, whole)


def test_history_rebuild_ignores_stored_rows(spark, tmp_path):
    tables = tables_folder(spark, tmp_path / "in", [GOLDEN, JULY, GOLDEN], stored_max=[(10, "A", None, None, 209912)])
    rows = L.history_rebuild(
        spark,
        spark.read.parquet(f"{tables}/page_snapshots.parquet"),
        spark.read.parquet(f"{tables}/rate_sources.parquet"),
        str(tmp_path / "max"), str(tmp_path / "other"), str(tmp_path / "rejects"),
    )
    got = sorted((r.target, r.snapshot_id) for r in rows.select("target", "snapshot_id").distinct().collect())
    assert got == [("max", 1), ("max", 2), ("other", 1), ("other", 2)]
    assert spark.read.parquet(str(tmp_path / "max")).count() == 6
