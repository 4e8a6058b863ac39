"""Plan shape: no row-at-a-time Python, no cartesian products, no single-partition windows."""

from __future__ import annotations

import pytest

from ratewire.plans import audit_queries as audit
from ratewire.plans import extraction_queries as extraction
from ratewire.plans import stored_queries as stored

JOBS = [
    extraction.segment_rates,
    extraction.other_rates,
    extraction.page_rejects,
    extraction.late_snapshots,
    extraction.archive_period_gaps,
    stored.snapshot_dedup,
    audit.log_crash_tail,
    audit.wrapper_status,
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf_small, job):
    plan = executed_plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad


def test_parse_happens_once_per_extraction(spark, sf_small):
    plan = executed_plan(extraction.segment_rates(spark, sf_small))
    assert "MapInArrow" not in plan


def test_scan_prunes_columns(spark, sf_small):
    df = stored.fetch_health_daily(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_log_tail_limits_rows_before_the_shuffle(spark, sf_small):
    plan = executed_plan(audit.log_crash_tail(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_replay_window_is_shuffled_by_publisher_and_day(spark, sf_small):
    from ratewire.plans import load_jobs as L

    plan = executed_plan(L.replay_gate(spark, sf_small)).split("== Initial Plan ==")[0]
    lines = plan.split("\n")
    windows = [i for i, line in enumerate(lines) if "Window [max(period" in line]
    assert windows
    for i in windows:
        below = lines[i + 1:]
        first_exchange = next(j for j, line in enumerate(below) if "Exchange" in line)
        assert not any("Join" in line for line in below[:first_exchange])
        assert "hashpartitioning(source_id" in below[first_exchange] and "_bucket" in below[first_exchange]
