"""Loads of a target beside its readers, repeated loads and stopped runs.

All pages and rates here are made up for the tests.
"""

from __future__ import annotations

import threading

import pytest

from ratewire.operators.profile import wider_type
from ratewire.plans import load_jobs as L
from ratewire.plans.audit_queries import run_outbox_rows
from ratewire.sources import targets as TG
from ratewire.sources.tables import LOADED_MAX_RATES, RATE_SOURCES
from tests.pages import GOLDEN, snapshot_rows, snapshots_df


def month(spark, period):
    return spark.createDataFrame([(1, "A", None, None, period)] * 3, LOADED_MAX_RATES)


def test_readers_beside_a_writer_see_whole_loads(spark, tmp_path):
    path = str(tmp_path / "target")
    month(spark, 202401).write.parquet(path)  # stored before, outside any load
    seen, errors, done = [], [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.append(TG.read_target(spark, path, LOADED_MAX_RATES).count())
            except Exception as exc:
                errors.append(exc)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(12):
        assert TG.append(month(spark, 202402 + i), path) == 3
    done.set()
    reader.join()
    assert not errors and seen
    assert all(count % 3 == 0 for count in seen) and seen == sorted(seen)
    assert TG.read_target(spark, path, LOADED_MAX_RATES).count() == 39


def test_a_repeated_load_replaces_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "target")
    L.append_rows(month(spark, 202401), path)
    for _ in range(2):
        assert L.append_rows(month(spark, 202402), path, "february").first().appended == 3
    assert TG.has_batch(spark, path, "february") and not TG.has_batch(spark, path, "march")
    assert TG.read_target(spark, path, LOADED_MAX_RATES).count() == 6
    with pytest.raises(ValueError):
        L.append_rows(month(spark, 202402), path, "../february")


def test_a_run_stopped_at_any_write_is_finished_by_the_next(spark, sf_small, tmp_path, monkeypatch):
    pages = [GOLDEN, GOLDEN.replace("Junio 2025", "Julio 2025"), "no bulletin"]
    snaps, sources = snapshots_df(spark, snapshot_rows(pages)), spark.createDataFrame([], RATE_SOURCES)
    plan = L.plan_ingest(spark, snaps, sources, L.Warehouse.under(str(tmp_path / "none"), str(tmp_path / "s")))
    append, tables = TG.append, ("max_rates", "other_rates", "quarantine", "run_loads", "run_errors", "outbox", "ingest_runs")

    class Stopped(BaseException):
        """The process was killed: nothing is written from here on."""

    def run(writes):
        """The rows of every table after a run that was stopped after so many writes, and the next."""
        wh = L.Warehouse.under(str(tmp_path / f"{writes}"), str(tmp_path / f"{writes}-scratch"))
        run_outbox_rows(spark, sf_small).limit(0).write.parquet(wh.outbox)
        left = [writes]

        def stopping(*args):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
            return append(*args)

        monkeypatch.setattr(TG, "append", stopping)
        try:
            L.apply_ingest(spark, plan, wh)
        except Stopped:
            assert writes < len(tables)
        monkeypatch.setattr(TG, "append", append)
        for _ in range(2):  # finishing twice changes nothing
            L.finish_stopped_runs(spark, wh)
        found = {}
        for name in tables:
            rows = TG.stored_rows(spark, getattr(wh, name)) if name != "run_errors" else None
            found[name] = rows and sorted(map(str, rows.drop("started_at", "ended_at", "queued_at").collect()))
        return found

    whole = run(len(tables))
    assert [len(whole[name]) for name in tables if name != "run_errors"] == [6, 10, 1, 2, 1, 1]
    for writes in (0, 2, 3, 6):
        assert run(writes) == whole, writes


def test_wider_types():
    for inferred, declared, wider in (
        ("TINYINT", "BIGINT", "BIGINT"), ("BIGINT", "INT", "BIGINT"), ("VARCHAR(20)", "VARCHAR(MAX)", "VARCHAR(MAX)"),
        ("VARCHAR(20)", "VARCHAR(50)", "VARCHAR(50)"), ("DECIMAL(12,4)", "DECIMAL(10,2)", "DECIMAL(12,4)"),
        ("DECIMAL(10,4)", "DECIMAL(10,2)", "DECIMAL(12,4)"), ("DATETIME", "DATETIME", "DATETIME"), ("VARCHAR(20)", "BIGINT", "BIGINT"),
    ):
        assert wider_type(inferred, declared) == wider
