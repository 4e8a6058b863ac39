"""The tolerant reading of quarantined bulletins.

All pages here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewire.plans.bulletins import Bulletins
from ratewire.plans.recovery import recover_quarantine, tolerant_period, tolerant_rates
from ratewire.sources.tables import read_table
from tests.pages import BROKEN, GOLDEN, GOLDEN_OTHERS, GOLDEN_SEGMENTS, snapshot_rows, snapshots_df
from tests.sqlcheck import spark_rows


def test_small_breaks_are_recovered(spark, tmp_path):
    lost = [
        GOLDEN.replace("Junio 2025", "Junio Julio 2025"), GOLDEN.replace("<td>% anual</td>", "<td>anual</td>", 1),
        "<p>maintenance</p>", "",
    ]
    names = [*BROKEN, "setiembre"]
    pages = [*BROKEN.values(), GOLDEN.replace("Junio 2025", "Setiembre de 2025"), *lost, GOLDEN]
    snaps = snapshots_df(spark, snapshot_rows(pages))
    rows = recover_quarantine(spark, snaps, str(tmp_path / "rates"), str(tmp_path / "left")).collect()
    for i, name in enumerate(names, start=1):
        period = 202509 if name == "setiembre" else 202506
        got = [r for r in rows if r.snapshot_id == i]
        segments = sorted((r.label, r.rate, r.ref_rate, r.period) for r in got if r.target == "max")
        others = sorted((r.label, r.rate, r.category, r.period) for r in got if r.target == "other")
        assert segments == sorted((*row[:3], period) for row in GOLDEN_SEGMENTS)
        missing = {"text_in_pair": {"PLAZO 30-60"}, "record_23_missing": {r[0] for r in GOLDEN_OTHERS if "TASA " in r[0]}}
        assert others == sorted((*row[:3], period) for row in GOLDEN_OTHERS if row[0] not in missing.get(name, ()))
    left = {r.snapshot_id for r in spark.read.parquet(str(tmp_path / "left")).collect()}
    assert left == set(range(len(names) + 1, len(names) + len(lost) + 1))
    assert {r.snapshot_id for r in rows} == set(range(1, len(names) + 1))


def test_accepted_pages_read_the_same(spark, sf_small):
    b = Bulletins(read_table(spark, sf_small, "page_snapshots"), reuse_results=True)
    accepted = b.cells.join(b.body_rejects, "body_key", "left_anti")
    rates = tolerant_rates(accepted)
    segments = rates.where("target = 'max'").select("body_key", "label", "rate", "ref_rate", "period")
    others = rates.where("target = 'other'").select("body_key", "label", "rate", "category", "period")
    assert spark_rows(segments) == spark_rows(b.body_segment_rates.select("body_key", "segment", "max_rate", "ref_rate", "period"))
    assert spark_rows(others) == spark_rows(b.body_other_rates.select("body_key", "label", "rate", "category", "period"))


@pytest.mark.parametrize(
    "heading, period",
    [("Junio 2025", 202506), ("2025 JUNIO", 202506), ("Tasas de setiembre de 2025", 202509), ("junio 25", 2506),
     ("junio", None), ("junio 2025 2026", None), ("junio julio 2025", None), ("Enero de 2O25", None), ("", None), (None, None)],
)
def test_tolerant_period(spark, heading, period):
    assert spark.createDataFrame([(heading,)], "v string").select(tolerant_period(F.col("v"))).first()[0] == period
