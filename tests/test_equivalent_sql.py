"""Each query that has equivalent SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from ratewire.plans import audit_queries as audit
from ratewire.plans import extraction_queries as extraction
from ratewire.plans import stored_queries as stored
from tests.sqlcheck import duck, duck_rows, spark_rows

CASES = [
    (audit.load_metrics, audit.LOAD_METRICS_SQL),
    (audit.run_summary, audit.RUN_SUMMARY_SQL),
    (audit.log_run_status, audit.LOG_RUN_STATUS_SQL),
    (audit.log_crash_tail, audit.LOG_CRASH_TAIL_SQL),
    (audit.run_error_digest, audit.RUN_ERROR_DIGEST_SQL),
    (audit.log_level_counts, audit.LOG_LEVEL_COUNTS_SQL),
    (audit.run_duration_stats, audit.RUN_DURATION_STATS_SQL),
    (audit.hung_runs, audit.HUNG_RUNS_SQL),
    (stored.high_water_mark, stored.HIGH_WATER_MARK_SQL),
    (stored.rate_month_over_month, stored.RATE_MONTH_OVER_MONTH_SQL),
    (stored.segment_rate_summary, stored.SEGMENT_RATE_SUMMARY_SQL),
    (stored.missing_periods, stored.MISSING_PERIODS_SQL),
    (stored.current_rates, stored.CURRENT_RATES_SQL),
    (stored.target_duplicates, stored.TARGET_DUPLICATES_SQL),
    (stored.snapshot_dedup, stored.SNAPSHOT_DEDUP_SQL),
    (stored.fetch_health_daily, stored.FETCH_HEALTH_DAILY_SQL),
    (extraction.charset_audit, extraction.CHARSET_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    df = job(spark, tables)
    assert spark_rows(df) == duck_rows(duck(tables), sql, df.columns)
