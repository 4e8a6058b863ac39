"""One row per page body tells what an ingest run needs, from one reading of its cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratewire.operators import extract as X
from ratewire.operators import rates as R
from ratewire.plans import load_jobs as L
from ratewire.plans.bulletins import Bulletins
from ratewire.sources.tables import RATE_SOURCES
from tests.pages import BROKEN, GOLDEN, snapshot_rows, snapshots_df
from tests.sqlcheck import spark_rows


def made_up_pages():
    """The sample bulletin, each of its broken forms, a page without tables and the next month."""
    return [GOLDEN, *BROKEN.values(), "no table", GOLDEN.replace("Junio 2025", "Julio 2025")]


def test_fetches_agree_with_the_step_by_step_extraction(spark):
    b = Bulletins(snapshots_df(spark, snapshot_rows(made_up_pages())))
    fetches = b.fetches()
    rejects = fetches.where("reason is not null").select("snapshot_id", "source_id", "reason")
    assert spark_rows(rejects) == spark_rows(b.rejects())
    accepted = fetches.where("reason is null")
    assert spark_rows(accepted.select("snapshot_id", "period")) == spark_rows(b.accepted_pages().select("snapshot_id", "period"))
    for flag, rows in (("has_segments", b.segment_rates()), ("has_others", b.other_rates())):
        assert spark_rows(fetches.where(flag).select("snapshot_id")) == spark_rows(rows.select("snapshot_id").distinct())


def test_kept_records_are_those_of_the_page(spark):
    b = Bulletins(snapshots_df(spark, snapshot_rows(made_up_pages())))
    usable = b.summaries.where("reason is null").select(X.BODY)
    want = b.records.where(F.col("table_ord") <= 2).join(usable, X.BODY, "left_semi")
    assert spark_rows(R.summary_records(b.summaries).select(want.columns)) == spark_rows(want)


def test_an_ingest_plan_parses_pages_in_one_checkpoint(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr("ratewire.plans.bulletins.materialize", lambda df: kept.append(df) or df.localCheckpoint())
    warehouse = L.Warehouse.under(str(tmp_path / "wh"), str(tmp_path / "s"))
    plan = L.plan_ingest(spark, snapshots_df(spark, snapshot_rows([GOLDEN])), spark.createDataFrame([], RATE_SOURCES), warehouse)
    assert [r.outcome for r in plan.outcome.collect()] == ["loaded"]
    assert len(kept) == 1
