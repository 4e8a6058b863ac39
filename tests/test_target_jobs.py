"""Repair, export and checks of the stored targets, against results worked out by hand.

All pages, rates and loans here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ratewire.plans import load_jobs as L
from ratewire.plans import target_jobs as TJ
from ratewire.plans.audit_queries import run_outbox_rows
from ratewire.plans.bulletins import Bulletins
from ratewire.plans.extraction_queries import figure_history
from ratewire.plans.stored_queries import crawl_coverage
from ratewire.sources import targets as TG
from ratewire.sources.tables import LOADED_MAX_RATES, LOADED_OTHER_RATES, RATE_SOURCES
from tests.pages import GOLDEN, T0, snapshot_rows, snapshots_df

CORRECTED = GOLDEN.replace("16,77", "16,50")
WITHOUT_CONSUMO = GOLDEN.replace("Consumo</td></tr><tr><td>16,77", "Consumo</td></tr><tr><td>n.d.")


def max_rates(spark, rows):
    return spark.createDataFrame(
        [(s, g, Decimal(m), Decimal(r), p) for s, g, m, r, p in rows], LOADED_MAX_RATES
    )


def test_repair_restates_adds_and_drops_repeats(spark, tmp_path):
    snaps = snapshots_df(spark, snapshot_rows([GOLDEN, CORRECTED]))
    paths = {t: str(tmp_path / t) for t in ("max", "other")}
    old = (10, "CONSUMO", "12.00", "11.00", 202505)
    TG.append(max_rates(spark, [(10, "CONSUMO", "16.77", "15.90", 202506), old, old]), paths["max"])
    report = {(r.target, r.period): r for r in TJ.repair_targets(spark, snaps, paths).collect()}
    june, may, others = report["max", 202506], report["max", 202505], report["other", 202506]
    assert (june.action, june.stored_rows, june.rows, june.rate_total) == ("replaced", 1, 3, Decimal("37.66"))
    assert (may.action, may.stored_rows, may.rows, may.rate_total) == ("replaced", 2, 1, Decimal("12.00"))
    assert (others.action, others.stored_rows, others.rows) == ("added", 0, 5)
    stored = TG.read_target(spark, paths["max"], LOADED_MAX_RATES)
    assert {(r.segment, r.period): r.max_rate for r in stored.collect()}["CONSUMO", 202506] == Decimal("16.50")
    again = TJ.repair_targets(spark, snaps, paths).collect()
    assert {r.action for r in again} == {"kept"} and len(again) == 3


def test_export_checks_names_before_writing(spark, tmp_path):
    stored = {
        "max": max_rates(spark, [(1, "A", "2.50", "1.00", 202400), (1, "A", "2.50", "1.00", 202400), (2, "A", "1.00", "1.00", 202400)]),
        "other": spark.createDataFrame([], LOADED_OTHER_RATES),
    }
    for wrong in ({"segment": "PERIODO"}, {"segment": "periodo"}, {"segment": ""}, {"segment": None}):
        names = {**TJ.EXPORT_NAMES, "max": {**TJ.EXPORT_NAMES["max"], **wrong}}
        with pytest.raises(ValueError, match="outgoing name"):
            TJ.export_targets(stored, str(tmp_path / "out"), names)
    assert not (tmp_path / "out").exists()
    assert [tuple(r) for r in TJ.export_targets(stored, str(tmp_path / "out")).collect()] == [
        ("max", 202400, 3, 2, Decimal("6.00"))
    ]
    assert spark.read.parquet(str(tmp_path / "out/max")).columns == list(TJ.EXPORT_NAMES["max"].values())


def test_loan_caps(spark):
    rates = max_rates(spark, [
        (1, "A", "10.00", "1.00", 202401), (1, "A", "12.00", "1.00", 202401), (1, "A", "9.00", "1.00", 202400),
        (1, "A", "8.00", "1.00", 202403),
    ])
    loans = spark.createDataFrame(
        [(1, 1, "A", 202402, Decimal("12.01")), (2, 1, "A", 202401, Decimal("12.00")),
         (3, 1, "A", 202312, Decimal("1.00")), (4, 2, "A", 202402, Decimal("1.00")), (5, 1, "A", 202403, Decimal("8.50"))],
        "loan_id long, source_id long, segment string, granted int, rate decimal(10,2)",
    )
    got = {r.loan_id: (r.cap_period, r.cap, r.above) for r in TJ.check_loan_caps(loans, rates).collect()}
    assert got == {
        1: (202401, Decimal("12.00"), True), 2: (202401, Decimal("12.00"), False), 3: (None, None, None),
        4: (None, None, None), 5: (202403, Decimal("8.00"), True),
    }


def test_figure_history_splits_where_figures_change(spark):
    # Twelve hours apart, so equal pages lie on one day and on several.
    pages = [GOLDEN, GOLDEN, GOLDEN + " ", CORRECTED, WITHOUT_CONSUMO, CORRECTED, CORRECTED, GOLDEN]
    b = Bulletins(snapshots_df(spark, snapshot_rows(pages, step_hours=12)))
    rows = figure_history(b).orderBy("segment", "version").collect()

    def at(i):
        return None if i is None else (T0 + dt.timedelta(hours=12 * i)).timestamp()

    got = [
        (r.version, r.max_rate, r.snapshot_id, r.known_from.timestamp(), r.known_to and r.known_to.timestamp())
        for r in rows if r.segment == "CONSUMO"
    ]
    runs = [(1, 16.77, 0, 3), (2, 16.5, 3, 4), (3, 16.5, 5, 7), (4, 16.77, 7, None)]
    assert got == [(v, rate, i + 1, at(i), at(end)) for v, rate, i, end in runs]
    assert [r.version for r in rows if r.segment == "PRODUCTIVO PYMES"] == [1]


def test_crawl_coverage(spark, odd, tmp_path):
    rows = snapshot_rows([GOLDEN, ""], source_id=1) + snapshot_rows([GOLDEN], source_id=2, start_id=9, status=500)
    rows[2] = (*rows[2][:3], dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc), *rows[2][4:])
    snapshots_df(spark, rows).write.parquet(str(tmp_path / "page_snapshots.parquet"))
    sources = spark.createDataFrame([(i, *[None] * 7) for i in (2, 3)], RATE_SOURCES)
    sources.write.parquet(str(tmp_path / "rate_sources.parquet"))
    got = {(r.source_id, r.month): (r.fetches, r.ok, r.fetched) for r in crawl_coverage(spark, str(tmp_path)).collect()}
    none = (0, 0, False)
    want = {(s, m): none for s in (1, 2, 3) for m in (202506, 202507, 202508)}
    assert got == want | {(1, 202506): (2, 1, True), (2, 202508): (1, 0, True)}


def test_a_rewrite_counts_once_it_is_complete(spark, tmp_path):
    path = tmp_path / "target"
    rows = max_rates(spark, [(1, "A", "1.00", "1.00", p) for p in (202401, 202402)])
    rows.limit(1).write.parquet(str(path))
    rows.write.parquet(str(path / "_versions/000001"))
    (path / "_versions/000001/_SUCCESS").unlink()  # as if stopped while writing

    def periods():
        return sorted(r.period for r in TG.read_target(spark, str(path), LOADED_MAX_RATES).collect())

    assert periods() == [202401]
    TG.rewrite(rows, str(path))
    assert periods() == [202401, 202402]
    TG.append(rows.limit(1), str(path))
    assert periods() == [202401, 202401, 202402]


def test_ingest_notifies_where_there_is_an_outbox(spark, sf_small, tmp_path):
    snaps, sources = snapshots_df(spark, snapshot_rows([GOLDEN])), spark.createDataFrame([], RATE_SOURCES)
    queued = []
    for name, outbox, notify in (("a", True, True), ("b", True, False), ("c", False, True)):
        wh = L.Warehouse.under(str(tmp_path / name), str(tmp_path / f"{name}-scratch"))
        if outbox:
            run_outbox_rows(spark, sf_small).limit(0).write.parquet(wh.outbox)
        L.bulletin_ingest(spark, snaps, sources, wh, notify=notify)
        queued.append(spark.read.parquet(wh.outbox).count() if TG.target_exists(spark, wh.outbox) else None)
    assert queued == [1, 0, None]


def test_floating_interest_equals_a_plain_loop(spark):
    stored = [(1, "A", "9.00", r, p) for r, p in (("3.00", 202411), ("2.00", 202411), ("4.00", 202500), ("5.00", 202503), ("5.00", 202504), ("1.00", 202601))]
    rates = max_rates(spark, stored + stored[:2] + [(2, "A", "9.00", "6.00", 202512)])
    rates = rates.union(spark.createDataFrame([(1, "A", Decimal(9), None, 202502), (3, "A", Decimal(9), None, 202401)], LOADED_MAX_RATES))
    loans = [(i, s, "A", g, 1200.0 * i) for i, (s, g) in enumerate([(1, 202410), (1, 202412), (1, 202502), (2, 202501), (2, 202412), (3, 202501), (4, 202501), (1, 202312)])]
    got = {r.loan_id: r for r in TJ.floating_interest(spark.createDataFrame(loans, "loan_id long, source_id long, segment string, granted int, principal double"), rates).collect()}
    assert len(got) == len(loans)
    known = [(1, p, Decimal(r)) for _, _, _, r, p in stored] + [(2, 202512, Decimal(6))]
    for loan_id, source, _, granted, principal in loans:
        months = [granted + i if granted % 100 + i <= 12 else granted + 88 + i for i in range(12)]
        monthly = [max(((p, r) for s, p, r in known if s == source and p <= m), default=(0, None))[1] for m in months]
        row, priced = got[loan_id], [r for r in monthly if r is not None]
        changes = sum(a != b for a, b in zip(monthly, monthly[1:], strict=False) if a is not None and b is not None)
        assert (row.priced_months, row.changes, row.last_rate) == (len(priced), changes, monthly[-1])
        assert row.interest == pytest.approx(sum(principal * float(r) / 1200 for r in priced))
