"""Run-audit jobs over a folder of tables, with equivalent SQL for each.

The ``*_SQL`` constants state the same results in plain SQL over the tables registered
as views under their own names (DuckDB dialect); the tests run both and compare them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewire.operators import audit as A
from ratewire.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: tables loaded in order and processed, loaded and discarded totals."""
    return A.load_metrics(_t(spark, tables_dir, "run_loads")).select(
        "run_id", "tables", "processed", "loaded", "discarded"
    )


LOAD_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_loads)
SELECT run_id,
       list(table_name ORDER BY seq) AS tables,
       sum(processed)::BIGINT AS processed,
       sum(loaded)::BIGINT AS loaded,
       (sum(processed) - sum(loaded))::BIGINT AS discarded
FROM d GROUP BY run_id
"""


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per ingest run, as its closing summary line reports it."""
    return A.run_summary(
        _t(spark, tables_dir, "ingest_runs"),
        _t(spark, tables_dir, "run_loads"),
        _t(spark, tables_dir, "run_errors"),
    )


RUN_SUMMARY_SQL = """
WITH l AS (
  SELECT run_id, string_agg(table_name, ', ' ORDER BY seq) AS tables,
         sum(processed)::BIGINT AS processed, sum(loaded)::BIGINT AS loaded
  FROM (SELECT DISTINCT * FROM run_loads) GROUP BY run_id),
e AS (
  SELECT run_id, string_agg(rn || '. ' || message, '; ' ORDER BY seq) AS errors
  FROM (SELECT run_id, seq, any_value(message) AS message,
               row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn
        FROM run_errors GROUP BY run_id, seq)
  GROUP BY run_id),
j AS (
  SELECT r.run_id,
         CASE WHEN e.errors IS NOT NULL THEN 'ERROR' ELSE 'OK' END AS status,
         coalesce(l.tables, 'NINGUNA') AS tables,
         coalesce(l.processed, 0)::BIGINT AS processed,
         coalesce(l.loaded, 0)::BIGINT AS loaded,
         CASE WHEN r.ended_at IS NULL THEN NULL ELSE
           floor((epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1000000)::BIGINT END AS secs,
         e.errors
  FROM ingest_runs r LEFT JOIN l USING (run_id) LEFT JOIN e USING (run_id))
SELECT run_id, status, tables, processed, loaded, (processed - loaded)::BIGINT AS discarded,
       CASE WHEN secs IS NULL THEN NULL ELSE
         printf('%02d:%02d:%02d', ((secs // 3600) % 24)::INT, ((secs % 3600) // 60)::INT, (secs % 60)::INT) END AS duration,
       errors,
       CASE WHEN secs IS NULL THEN NULL ELSE
         '[RESUMEN] | ' || status || ' | ' || tables || ' | procesados=' || processed || ' cargados=' || loaded
         || ' descartados=' || (processed - loaded) || ' | '
         || printf('%02d:%02d:%02d', ((secs // 3600) % 24)::INT, ((secs % 3600) // 60)::INT, (secs % 60)::INT)
         || CASE WHEN status = 'ERROR' THEN ' | ' || errors ELSE '' END END AS line
FROM j
"""

# Defaults for the notification queue when no settings are given.
OUTBOX_DEFAULTS = {
    "recipient_name": "Equipo de datos",
    "recipient_users": "ingenieria&operaciones",
    "success_subject": "Carga de boletines terminada",
    "error_subject": "Carga de boletines con errores",
}


def notifications(
    runs: DataFrame, loads: DataFrame, errors: DataFrame, queued_at: _dt.datetime | None = None, **settings: str
) -> DataFrame:
    """Notification rows: one per run that loaded something or recorded errors."""
    opts = {**OUTBOX_DEFAULTS, **settings}
    when = F.lit(queued_at) if queued_at is not None else F.current_timestamp()
    return A.outbox_rows(
        runs, loads, errors, opts["recipient_name"], opts["recipient_users"], when,
        opts["success_subject"], opts["error_subject"],
    )


def run_outbox_rows(
    spark: SparkSession,
    tables_dir: str,
    queued_at: _dt.datetime | None = None,
    **settings: str,
) -> DataFrame:
    """``notifications`` for all recorded runs of ``tables_dir``."""
    runs, loads, errors = (_t(spark, tables_dir, name) for name in ("ingest_runs", "run_loads", "run_errors"))
    return notifications(runs, loads, errors, queued_at, **settings)


def log_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's last summary line parsed into its fields."""
    return A.log_run_status(_t(spark, tables_dir, "run_log_lines"))


LOG_RUN_STATUS_SQL = r"""
WITH last AS (
  SELECT run_id, arg_max(line, line_no) AS line
  FROM run_log_lines WHERE contains(line, '[RESUMEN]') GROUP BY run_id),
t AS (
  SELECT run_id, string_split('[RESUMEN]' || split_part(line, '[RESUMEN]', -1), '|') AS p FROM last),
f AS (
  SELECT run_id,
    regexp_replace(trim(coalesce(p[2], ''), E' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]+', ' ', 'g') AS status,
    regexp_replace(trim(coalesce(p[3], ''), E' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]+', ' ', 'g') AS tables,
    regexp_replace(trim(coalesce(p[4], ''), E' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]+', ' ', 'g') AS metrics,
    regexp_replace(trim(coalesce(p[5], ''), E' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]+', ' ', 'g') AS duration,
    CASE WHEN len(p) >= 6 THEN
      regexp_replace(trim(array_to_string(p[6:], '|'), E' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]+', ' ', 'g') END AS detail
  FROM t)
SELECT run_id, status, tables, metrics, duration, nullif(detail, '') AS detail,
  CASE WHEN regexp_matches(regexp_extract(metrics, '(^|[^A-Za-z])procesados=([^ ]*)', 2), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_extract(metrics, '(^|[^A-Za-z])procesados=([^ ]*)', 2) AS BIGINT) END AS processed,
  CASE WHEN regexp_matches(regexp_extract(metrics, '(^|[^A-Za-z])cargados=([^ ]*)', 2), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_extract(metrics, '(^|[^A-Za-z])cargados=([^ ]*)', 2) AS BIGINT) END AS loaded,
  CASE WHEN regexp_matches(regexp_extract(metrics, '(^|[^A-Za-z])descartados=([^ ]*)', 2), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_extract(metrics, '(^|[^A-Za-z])descartados=([^ ]*)', 2) AS BIGINT) END AS discarded
FROM f
"""


def log_crash_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose output has no summary line, reported with their last five lines."""
    return A.log_crash_tail(_t(spark, tables_dir, "run_log_lines"))


LOG_CRASH_TAIL_SQL = """
WITH d AS (SELECT DISTINCT run_id, line_no, line FROM run_log_lines),
c AS (SELECT * FROM d WHERE run_id NOT IN
        (SELECT run_id FROM d WHERE contains(line, '[RESUMEN]'))),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS rn FROM c)
SELECT run_id, 'CRITICAL_ERROR' AS status, 'DESCONOCIDA' AS tables,
       'procesados=? cargados=? descartados=?' AS metrics, '??:??:??' AS duration,
       replace(string_agg(line || ' ', '' ORDER BY line_no), '|', ' - ') AS detail
FROM r WHERE rn <= 5 GROUP BY run_id
"""


def wrapper_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wrapper's verdict for every run: parsed summary, crash report or lost output."""
    return A.wrapper_status(_t(spark, tables_dir, "ingest_runs"), _t(spark, tables_dir, "run_log_lines"))


def log_vs_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed verdict and counts against what the audit tables recorded, per run."""
    return A.log_vs_audit(
        _t(spark, tables_dir, "ingest_runs"),
        _t(spark, tables_dir, "run_loads"),
        _t(spark, tables_dir, "run_errors"),
        _t(spark, tables_dir, "run_log_lines"),
    )


def run_error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded run errors grouped into templates, with counts and first and last occurrence."""
    return A.run_error_digest(_t(spark, tables_dir, "run_errors"), _t(spark, tables_dir, "ingest_runs"))


RUN_ERROR_DIGEST_SQL = r"""
WITH e AS (
  SELECT run_id,
         regexp_replace(regexp_replace(split_part(message, ' | ', 1), '[0-9]+', '#', 'g'),
                        '^[\s ]+|[\s ]+$', '', 'g') AS template
  FROM run_errors)
SELECT template, count(*)::BIGINT AS occurrences, count(DISTINCT e.run_id)::BIGINT AS runs,
       min(r.started_at) AS first_seen, max(r.started_at) AS last_seen
FROM e LEFT JOIN ingest_runs r USING (run_id) GROUP BY template
"""


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured lines per run and log level (null for bare traceback lines)."""
    return A.log_level_counts(_t(spark, tables_dir, "run_log_lines"))


LOG_LEVEL_COUNTS_SQL = r"""
WITH d AS (SELECT DISTINCT run_id, line_no, line FROM run_log_lines),
s AS (SELECT run_id, string_split(line, ' | ') AS p FROM d)
SELECT run_id,
       CASE WHEN len(p) >= 4 THEN regexp_replace(p[2], '^[\s ]+|[\s ]+$', '', 'g') END AS level,
       count(*)::BIGINT AS lines
FROM s GROUP BY ALL
"""


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, finished and crashed runs and their durations per publisher and month of start."""
    return A.run_duration_stats(_t(spark, tables_dir, "ingest_runs"))


RUN_DURATION_STATS_SQL = """
WITH r AS (
  SELECT source_id,
         (year(started_at AT TIME ZONE 'UTC') * 100 + month(started_at AT TIME ZONE 'UTC'))::INT AS month,
         CASE WHEN ended_at IS NOT NULL THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 END AS secs
  FROM ingest_runs)
SELECT source_id, month, count(*)::BIGINT AS runs, count(secs)::BIGINT AS finished,
       count(*) FILTER (WHERE secs IS NULL)::BIGINT AS unfinished,
       avg(secs)::DOUBLE AS avg_seconds, max(secs)::DOUBLE AS max_seconds
FROM r GROUP BY source_id, month
"""


def hung_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that never recorded an end, with how much output they left and their last line."""
    return A.hung_runs(_t(spark, tables_dir, "ingest_runs"), _t(spark, tables_dir, "run_log_lines"))


HUNG_RUNS_SQL = """
WITH d AS (SELECT DISTINCT run_id, line_no, line FROM run_log_lines),
o AS (SELECT run_id, count(*)::BIGINT AS lines, max(line_no) AS last_line_no,
             arg_max(line, line_no) AS last_line FROM d GROUP BY run_id)
SELECT r.run_id, r.source_id, r.started_at, coalesce(o.lines, 0)::BIGINT AS lines,
       o.last_line_no, o.last_line
FROM ingest_runs r LEFT JOIN o USING (run_id) WHERE r.ended_at IS NULL
"""


def run_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per publisher."""
    return A.run_duration_percentiles(_t(spark, tables_dir, "ingest_runs"))
