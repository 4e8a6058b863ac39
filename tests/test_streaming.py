"""Streaming jobs end where the batch jobs end, whatever the micro-batch boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewire.operators import audit as A
from ratewire.plans import load_jobs as L
from ratewire.plans.bulletins import Bulletins
from ratewire.sources.tables import read_path, read_table
from ratewire.streaming import streams as S
from tests.sqlcheck import spark_rows


def split_by_time(spark, snaps, dest, chunks=4):
    """Snapshots written as consecutive fetch-time files, one after another."""
    micros = F.unix_micros("fetched_at")
    lo, hi = snaps.agg(F.min(micros), F.max(micros)).first()
    width = (hi - lo) // chunks + 1
    for i in range(chunks):
        snaps.where(F.floor((micros - F.lit(lo)) / F.lit(width)) == i).coalesce(1).write.mode("append").parquet(dest)
    return dest


@pytest.fixture(scope="module")
def snaps(spark, sf_small):
    return read_table(spark, sf_small, "page_snapshots")


def test_fetch_health(spark, snaps, tmp_path):
    src = split_by_time(spark, snaps, str(tmp_path / "in"))
    got = S.run_fetch_health(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=1)
    want = S.fetch_health_updates(snaps)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_fetch_health_adds_up_batches_without_state(spark, snaps, tmp_path):
    folders = [str(tmp_path / name) for name in ("in", "out", "ck")]
    for _ in range(2):  # the same hours twice, the second time late
        snaps.coalesce(1).write.mode("append").parquet(folders[0])
        got = S.run_fetch_health(spark, *folders)
    assert spark_rows(got) == spark_rows(S.fetch_health_updates(snaps.union(snaps)).select(*got.columns))
    assert not (tmp_path / "ck" / "state").exists()


def test_high_water_marks(spark, snaps, tmp_path):
    src = split_by_time(spark, snaps, str(tmp_path / "in"))
    got = S.run_high_water_marks(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=2)
    want = S.best_mark_candidates_merge(S.best_mark_candidates(Bulletins(snaps).accepted_pages()))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_log_status_in_any_order(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "run_log_lines")
    lines.repartition(7).write.parquet(str(tmp_path / "in"))
    got = S.run_log_status(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=2)
    want = A.log_run_status(lines).select(*A.VERDICT_COLUMNS).unionByName(
        A.log_crash_tail(lines).select(*A.VERDICT_COLUMNS)
    )
    assert spark_rows(got) == spark_rows(want)


def test_stream_ingest_equals_batch_ingest(spark, sf_small, snaps, tmp_path):
    sources = read_table(spark, sf_small, "rate_sources")

    def seeded(name):
        wh = L.Warehouse.under(str(tmp_path / name), str(tmp_path / f"{name}-s"))
        read_table(spark, sf_small, "loaded_max_rates").write.parquet(wh.max_rates)
        read_table(spark, sf_small, "loaded_other_rates").write.parquet(wh.other_rates)
        return wh

    batch_wh = seeded("batch")
    want = L.bulletin_ingest(spark, snaps, sources, batch_wh)
    stream_wh = seeded("stream")
    src = split_by_time(spark, snaps, str(tmp_path / "in"))
    got = S.run_stream_ingest(spark, src, sources, stream_wh, str(tmp_path / "outcomes"), str(tmp_path / "ck"), 1)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    for name in ("max_rates", "other_rates"):
        table = "loaded_" + name
        a = read_path(spark, getattr(stream_wh, name), table)
        b = read_path(spark, getattr(batch_wh, name), table)
        assert spark_rows(a) == spark_rows(b)


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, sf_small, snaps, tmp_path):
    sources = read_table(spark, sf_small, "rate_sources")

    def seeded(name):
        wh = L.Warehouse.under(str(tmp_path / name), str(tmp_path / f"{name}-s"))
        read_table(spark, sf_small, "loaded_max_rates").write.parquet(wh.max_rates)
        read_table(spark, sf_small, "loaded_other_rates").write.parquet(wh.other_rates)
        return wh

    batch_wh = seeded("batch")
    want = L.bulletin_ingest(spark, snaps, sources, batch_wh)
    micros = F.unix_micros("fetched_at")
    cut = snaps.agg(F.percentile_approx(micros, 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    snaps.where(micros <= cut).coalesce(1).write.parquet(landing)
    stream_wh = seeded("stream")
    args = (sources, stream_wh, str(tmp_path / "outcomes"), str(tmp_path / "ck"), 1)
    S.run_stream_ingest(spark, landing, *args)
    snaps.where(micros > cut).coalesce(1).write.mode("append").parquet(landing)
    got = S.run_stream_ingest(spark, landing, *args)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    for name in ("max_rates", "other_rates"):
        table = "loaded_" + name
        a = read_path(spark, getattr(stream_wh, name), table)
        b = read_path(spark, getattr(batch_wh, name), table)
        assert spark_rows(a) == spark_rows(b)
