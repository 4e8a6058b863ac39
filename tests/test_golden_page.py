"""The full extraction on a complete bulletin and on pages that break its layout."""

from __future__ import annotations

import pytest

from ratewire.plans.bulletins import Bulletins
from tests.pages import BROKEN, GOLDEN, GOLDEN_OTHERS, GOLDEN_SEGMENTS, snapshot_rows, snapshots_df


@pytest.fixture(scope="module")
def golden(spark):
    return Bulletins(snapshots_df(spark, snapshot_rows([GOLDEN])))


def test_record_counts(golden):
    counts = {r["table_ord"]: r["count"] for r in golden.records.groupBy("table_ord").count().collect()}
    assert counts == {1: 11, 2: 24}


def test_segment_rates(golden):
    rows = sorted((r.segment, r.max_rate, r.ref_rate, r.period) for r in golden.segment_rates().collect())
    assert rows == sorted(GOLDEN_SEGMENTS)


def test_other_rates(golden):
    rows = sorted((r.label, r.rate, r.category, r.period) for r in golden.other_rates().collect())
    assert rows == sorted(GOLDEN_OTHERS)


def test_golden_page_is_not_rejected(golden):
    assert golden.rejects().count() == 0


def test_unmatched_segments_note_accent_twins(golden):
    from ratewire.operators.rates import accent_twins

    rows = {(r.side, r.segment, r.accent_twin) for r in accent_twins(golden.numeric).collect()}
    assert ("max", "INVERSIÓN PÚBLICA", True) in rows
    assert ("ref", "INVERSION PUBLICA", True) in rows
    assert ("max", "VIVIENDA", False) in rows


def test_each_layout_break_is_quarantined_alone(spark):
    pages = [GOLDEN] + list(BROKEN.values())
    b = Bulletins(snapshots_df(spark, snapshot_rows(pages)))
    rejected = {r.snapshot_id: r.reason for r in b.rejects().collect()}
    assert sorted(rejected) == list(range(2, 2 + len(BROKEN)))
    loaded = {r.snapshot_id for r in b.segment_rates().collect()} | {r.snapshot_id for r in b.other_rates().collect()}
    assert loaded == {1}


def test_failed_and_empty_fetches_are_quarantined(spark):
    rows = snapshot_rows([GOLDEN], start_id=1) + snapshot_rows([GOLDEN], start_id=2, status=503)
    rows += snapshot_rows([b""], start_id=3) + [(4, 10, "u", rows[0][3], 200, None, None)]
    b = Bulletins(snapshots_df(spark, rows))
    assert sorted(r.snapshot_id for r in b.rejects().collect()) == [2, 3, 4]


def test_latin1_and_utf8_bodies_decode_alike(spark):
    from ratewire.operators.extract import page_scan

    rows = snapshot_rows([b"M\xc3\xa1", b"M\xe1"])
    got = sorted((r.charset, r.html) for r in page_scan(snapshots_df(spark, rows)).collect())
    assert got == [("latin-1", "Má"), ("utf-8", "Má")]


def test_repeated_bodies_are_parsed_once_and_fan_out(spark):
    b = Bulletins(snapshots_df(spark, snapshot_rows([GOLDEN] * 5)))
    assert b.bodies.count() == 1
    assert b.segment_rates().count() == 5 * len(GOLDEN_SEGMENTS)
