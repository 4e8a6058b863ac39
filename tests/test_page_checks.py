"""Which pages are accepted, and how much work deciding it takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratewire.functions.text import locale_value, with_locale_value
from ratewire.plans.bulletins import Bulletins
from ratewire.sources.html_cells import scan_cells
from tests.pages import BROKEN, GOLDEN, snapshot_rows, snapshots_df


def test_accepted_pages_need_one_join(spark):
    pages = Bulletins(snapshots_df(spark, snapshot_rows([GOLDEN, *BROKEN.values(), "no table", GOLDEN]))).accepted_pages()
    # Only the snapshots are joined to their bodies; all rules are checked in one aggregate.
    assert pages._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    last = len(BROKEN) + 3
    assert sorted((r.snapshot_id, r.period) for r in pages.collect()) == [(1, 202506), (last, 202506)]


def test_value_column_equals_the_expression(spark):
    texts = ["1.234,56", "n.d.", "", "1e999", "NaN", "-0,5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    both = with_locale_value(rows, "text", "v").select("v", locale_value("text").alias("w"))
    assert both.columns == ["v", "w"]
    assert both.where(~F.col("v").eqNullSafe(F.col("w"))).count() == 0


def test_plain_tags_read_like_any_other():
    plain = '<table><tr><td colspan="3">a<b>b</b></td><td>1</td></tr></table><script><td></td></script>'
    other = plain.replace(">", " >").replace('"3"', "'3'")
    assert scan_cells(plain) == scan_cells(other) == [(0, 0, "3", "ab"), (0, 1, None, "1")]
