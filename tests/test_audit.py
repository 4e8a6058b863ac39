"""Run summaries, notifications and console-log verdicts on small built runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratewire.operators import audit as A
from ratewire.sources.tables import INGEST_RUNS, RUN_ERRORS, RUN_LOADS, RUN_LOG_LINES

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def runs(spark, rows):
    return spark.createDataFrame(rows, INGEST_RUNS)


def test_summary_without_loads_or_errors(spark):
    r = runs(spark, [(1, 7, "h", T0, T0 + dt.timedelta(seconds=90061.7), 0)])
    loads = spark.createDataFrame([], RUN_LOADS)
    errors = spark.createDataFrame([], RUN_ERRORS)
    row = A.run_summary(r, loads, errors).first()
    assert (row.status, row.tables, row.processed, row.loaded, row.discarded, row.duration) == (
        "OK", "NINGUNA", 0, 0, 0, "01:01:01")
    assert row.line == "[RESUMEN] | OK | NINGUNA | procesados=0 cargados=0 descartados=0 | 01:01:01"


def test_summary_with_loads_and_errors(spark):
    r = runs(spark, [(1, 7, "h", T0, T0 + dt.timedelta(seconds=5), 0), (2, 7, "h", T0, None, None)])
    loads = spark.createDataFrame(
        [(1, 2, "B", 202506, 3, 3), (1, 1, "A", 202506, 5, 4), (1, 1, "A", 202506, 5, 4)], RUN_LOADS
    )
    errors = spark.createDataFrame([(1, 2, "second"), (1, 1, "first")], RUN_ERRORS)
    got = {r.run_id: r for r in A.run_summary(r, loads, errors).collect()}
    one = got[1]
    assert (one.status, one.tables, one.processed, one.loaded, one.discarded) == ("ERROR", "A, B", 8, 7, 1)
    assert one.errors == "1. first; 2. second"
    assert one.line.endswith("| 00:00:05 | 1. first; 2. second")
    assert got[2].duration is None and got[2].line is None


def test_outbox_rows(spark):
    r = runs(spark, [(i, 7, "h", T0, T0, 0) for i in (1, 2, 3)])
    loads = spark.createDataFrame([(1, 1, "TASAS", 202506, 1234, 1234), (3, 1, "TASAS", 202506, 0, 0)], RUN_LOADS)
    long_error = "<" + "x" * 600  # made-up error text for the test
    errors = spark.createDataFrame([(2, 1, long_error)], RUN_ERRORS)
    out = {
        r.run_id: r
        for r in A.outbox_rows(r, loads, errors, "Ana", "a&b", F.lit(T0), "ok", "fail").collect()
    }
    assert sorted(out) == [1, 2]
    assert out[1].subject == "ok" and "TASAS" in out[1].body and "1,234" in out[1].body and "202506" in out[1].body
    # The detail is "1. <" followed by the x's, cut to 500 characters: 496 x's remain.
    assert out[2].subject == "fail" and "1. &lt;" + "x" * 496 + "<" in out[2].body
    assert "x" * 497 not in out[2].body
    assert out[1].sent == 0 and out[1].recipient_users == "a&b"


def test_outbox_detail_of_a_run_with_many_errors(spark):
    import html

    r = runs(spark, [(5, 7, "h", T0, T0, 0)])
    loads = spark.createDataFrame([], RUN_LOADS)
    # Made-up errors: more than the detail can show, shuffled, with copies and one-letter
    # messages so that the bound on kept errors is reached.
    rows = [(5, seq, "e" if seq % 2 else "") for seq in range(1, 801)]
    errors = spark.createDataFrame(rows[::-1] + rows[:50], RUN_ERRORS)
    body = A.outbox_rows(r, loads, errors, "Ana", "a", F.lit(T0), "ok", "fail").first().body
    full = "; ".join(f"{seq}. {message}" for _, seq, message in rows)
    assert f"<td>Detalle</td><td>{html.escape(full[:500], quote=True)}</td>" in body


def lines(spark, rows):
    return spark.createDataFrame(rows, RUN_LOG_LINES)


def test_last_summary_line_wins_and_fields_are_squeezed(spark):
    ln = lines(spark, [
        (1, 1, "t | INFO | x | [RESUMEN] | OK | A | procesados=1 cargados=1 descartados=0 | 00:00:01"),
        (1, 5, 't | WARNING | x | [RESUMEN] |  ERROR | A,  B | procesados=9 cargados=x descartados=0 | 00:00:02 | 1. "a" | b'),
        (1, 3, "plain"),
    ])
    row = A.log_run_status(ln).first()
    assert (row.status, row.tables, row.duration, row.detail) == ("ERROR", "A, B", "00:00:02", '1. "a" | b')
    assert (row.processed, row.loaded, row.discarded) == (9, None, 0)


def test_crash_tail_takes_last_five_lines(spark):
    ln = lines(spark, [(7, i, f"line {i} | x") for i in range(1, 8)] + [(7, 7, "line 7 | x")])
    row = A.log_crash_tail(ln).first()
    assert row.status == "CRITICAL_ERROR"
    assert row.detail == "".join(f"line {i}  -  x " for i in range(3, 8))


def test_wrapper_status_covers_runs_without_output(spark):
    r = runs(spark, [(1, 7, "h", T0, T0, 0), (2, 7, "h", T0, None, None)])
    ln = lines(spark, [(1, 1, "[RESUMEN] | OK | NINGUNA | procesados=0 cargados=0 descartados=0 | 00:00:00")])
    got = {r.run_id: r for r in A.wrapper_status(r, ln).collect()}
    assert got[1].status == "OK"
    assert got[2].status == "CRITICAL_ERROR" and got[2].detail == A.NO_OUTPUT_DETAIL
