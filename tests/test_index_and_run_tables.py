"""The market rate index and the repair of the run tables, with rows worked out by hand.

All rates and runs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ratewire.plans import load_jobs as L
from ratewire.plans.stored_queries import rate_index
from ratewire.sources import targets as TG
from ratewire.sources.tables import INGEST_RUNS, LOADED_MAX_RATES, LOADED_OTHER_RATES, RUN_LOADS

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def max_rates(spark, rows):
    return spark.createDataFrame([(s, g, Decimal(r), None, p) for s, g, r, p in rows], LOADED_MAX_RATES)


def test_only_rate_movements_change_the_index(spark):
    rows = [
        (1, "A", "10.00", 202411), (2, "A", "20.00", 202411), (2, "A", "15.00", 202411),  # the larger counts
        (1, "A", "11.00", 202501), (2, "A", "22.00", 202501), (3, "A", "90.00", 202501),  # a publisher joins
        (3, "A", "45.00", 202502),  # two leave
        (4, "A", "7.00", 202503), (4, "A", "0.00", 202504), (4, "A", "1.00", 202505), (4, "A", "9.00", 202500),
        (1, "B", "5.00", 202502),
    ]
    got = {(r.segment, r.period): (r.chain, r.publishers, r.rate_index) for r in rate_index(max_rates(spark, rows + rows[:2])).collect()}
    want = {
        ("A", 202411): (1, 0, 100), ("A", 202501): (1, 2, 110), ("A", 202502): (1, 1, 55), ("A", 202503): (2, 0, 100),
        ("A", 202504): (3, 1, 100), ("A", 202505): (4, 1, 100), ("B", 202502): (1, 0, 100),
    }
    assert got == {key: (chain, n, pytest.approx(index)) for key, (chain, n, index) in want.items()}
    assert rate_index(max_rates(spark, rows).where("false")).count() == 0


def test_missing_loads_are_recorded_once(spark, tmp_path):
    wh = L.Warehouse.under(str(tmp_path / "wh"), str(tmp_path / "scratch"))
    TG.append(max_rates(spark, [(1, "A", "1.00", 202400)] * 3 + [(1, "A", "1.00", 202401), (2, "A", "1.00", 202401)]), wh.max_rates)
    TG.append(spark.createDataFrame([(1, "P", Decimal(1), "C", 202401)], LOADED_OTHER_RATES), wh.other_rates)
    TG.append(spark.createDataFrame([(7, 1, "h", T0, T0, 0), (8, 2, "h", T0, T0, 0)], INGEST_RUNS), wh.ingest_runs)
    loads = [(7, 1, "TASA_MAXIMA_SEGMENTO", 202400, 1, 1)] * 2 + [(8, 1, "TASA_MAXIMA_SEGMENTO", 202401, 1, 1)]
    TG.append(spark.createDataFrame(loads, RUN_LOADS), wh.run_loads)
    missing = {tuple(r) for r in L.record_missing_loads(spark, wh).collect()}
    assert missing == {("max", 1, 202400, 3, 1, 2), ("max", 1, 202401, 1, 0, 1), ("other", 1, 202401, 1, 0, 1)}
    added = TG.read_target(spark, wh.run_loads, RUN_LOADS).where("run_id > 8").collect()
    assert sorted(map(tuple, added)) == [
        (9, 1, "TASA_MAXIMA_SEGMENTO", 202400, 2, 2), (9, 2, "TASA_MAXIMA_SEGMENTO", 202401, 1, 1), (9, 3, "OTRAS_TASAS_REF", 202401, 1, 1)
    ]
    assert L.record_missing_loads(spark, wh).count() == 0
    assert TG.read_target(spark, wh.ingest_runs, INGEST_RUNS).count() == 3
