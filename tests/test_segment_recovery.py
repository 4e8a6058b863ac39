"""Segments that a page spells in two ways. All pages here are made up for the tests."""

from __future__ import annotations

import pytest

from ratewire.operators.rates import segment_stem
from ratewire.plans.bulletins import Bulletins
from ratewire.plans.extraction_queries import recovered_segment_rates
from tests.pages import BROKEN, GOLDEN, snapshot_rows, snapshots_df

ACCENTED = "Inversi&oacute;n P&uacute;blica</td><td>9,33"
SECOND = "Inversion Publica</td><td>8,50"


def test_spellings_meet_by_stem(spark):
    numbered = GOLDEN.replace(SECOND, "Inversión Pública 2</td><td>8,50")
    ambiguous = GOLDEN.replace("Vivienda</td><td>10,40", "Inversion Publica 1</td><td>10,40").replace(SECOND, "INVERSIÓN PUBLICA</td><td>8,50")
    # Both tables agree here, so this spelling is a published one; fetched twice it is the usual one.
    plain = GOLDEN.replace(ACCENTED, "Inversion Publica</td><td>9,33")
    accented = GOLDEN.replace(SECOND, "Inversi&oacute;n P&uacute;blica</td><td>8,50")
    quarantined = BROKEN["header_case"]

    def recovered(*pages):
        b = Bulletins(snapshots_df(spark, snapshot_rows(pages)))
        return sorted(tuple(r)[1:] for r in recovered_segment_rates(b).collect())

    def match(i, segment):
        return (i, segment, 9.33, 8.5, 202506)

    assert recovered(GOLDEN, numbered, ambiguous, quarantined) == [match(i, "INVERSIÓN PÚBLICA") for i in (1, 2)]
    assert recovered(GOLDEN, plain, plain, accented) == [match(1, "INVERSION PUBLICA")]
    assert recovered(numbered, plain, accented, accented) == [match(1, "INVERSIÓN PÚBLICA")]
    assert recovered(numbered, plain, accented) == [match(1, "INVERSION PUBLICA")]  # a tie
    assert recovered(plain) == []


@pytest.mark.parametrize(
    "segment, stem",
    [("INVERSIÓN PÚBLICA 1", "INVERSION PUBLICA"), ("PYMES 1 2", "PYMES 1"), ("12", "12"), ("TRAMO2", "TRAMO2"), ("", ""),
     ("A  B", "A B"), ("NIVEL ٣", "NIVEL ٣"), (None, None)],
)
def test_segment_stem(spark, segment, stem):
    assert spark.createDataFrame([(segment,)], "s string").select(segment_stem("s")).first()[0] == stem
