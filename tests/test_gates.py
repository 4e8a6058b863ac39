"""Period gates and marks on small built batches."""

from __future__ import annotations

import datetime as dt

from ratewire.operators import gate as G

SOURCES = "source_id bigint, base_period int"
STORED = "source_id bigint, period int"


def marks(spark, sources, stored, default_base=0):
    return G.high_water_marks(
        spark.createDataFrame(sources, SOURCES), spark.createDataFrame(stored, STORED), "max", default_base
    )


def test_marks_fall_back_to_base_only_when_nothing_stored(spark):
    m = marks(spark, [(1, 202501), (2, 202501), (3, None)], [(1, 202403), (1, 202400)], default_base=199001)
    got = sorted((r.source_id, r.stored, r.mark) for r in m.collect())
    assert got == [(1, 202403, 202403), (2, None, 202501), (3, None, 199001)]


def batch(spark, periods):
    return spark.createDataFrame([(1, p) for p in periods], "source_id bigint, period int")


def test_period_gate_is_strict_and_passes_whole_batch(spark):
    m = marks(spark, [(1, 202501)], [])
    assert G.period_gate(batch(spark, [202501]), m, 0).count() == 0
    assert G.period_gate(batch(spark, [202502]), m, 0).count() == 1
    m = marks(spark, [(1, None)], [(1, 202505)])
    assert sorted(r.period for r in G.period_gate(batch(spark, [202504, 202506]), m, 0).collect()) == [202504, 202506]
    assert G.period_gate(batch(spark, []), m, 0).count() == 0


def test_replay_gate_accepts_what_one_run_per_page_would(spark):
    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    pages = [(i + 1, 1, t0 + dt.timedelta(days=i), p) for i, p in enumerate([202505, 202505, 202507, 202506])]
    considered = spark.createDataFrame(pages, "snapshot_id bigint, source_id bigint, fetched_at timestamp, period int")
    m = marks(spark, [(1, None)], [(1, 202504)])
    got = sorted((r.snapshot_id, r.accepted) for r in G.replay_gate(considered, m, 0).collect())
    assert got == [(1, True), (2, False), (3, True), (4, False)]


def test_prior_max_is_independent_of_bucketing(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1 + i % 2, t0 + dt.timedelta(hours=7 * i), (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "snapshot_id bigint, source_id bigint, fetched_at timestamp, period int")
    from pyspark.sql import functions as F

    by_day = G.prior_max(df, ["source_id"], ["fetched_at", "snapshot_id"], "period", G.fetch_day())
    one_bucket = G.prior_max(df, ["source_id"], ["fetched_at", "snapshot_id"], "period", F.lit(0))
    a = sorted((r.snapshot_id, r.prior) for r in by_day.collect())
    b = sorted((r.snapshot_id, r.prior) for r in one_bucket.collect())
    brute = {}
    for sid, src, ts, p in rows:
        earlier = [q for s2, src2, ts2, q in rows if src2 == src and (ts2, s2) < (ts, sid)]
        brute[sid] = max(earlier) if earlier else None
    assert a == b == sorted(brute.items())
