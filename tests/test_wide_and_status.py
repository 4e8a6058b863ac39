"""Wide records, promoted headers, freshness and log reconciliation, with rows worked out by hand.

All pages, runs and rates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ratewire.operators import audit as A
from ratewire.operators import extract as X
from ratewire.plans.bulletins import Bulletins
from ratewire.plans.stored_queries import source_freshness
from ratewire.sources.tables import (
    INGEST_RUNS,
    LOADED_MAX_RATES,
    LOADED_OTHER_RATES,
    RATE_SOURCES,
    RUN_ERRORS,
    RUN_LOADS,
    RUN_LOG_LINES,
)
from ratewire.streaming.streams import verdict_candidates
from tests.pages import BROKEN, GOLDEN, T0, snapshot_rows, snapshots_df

RAGGED = """<table><tr><td>lost</td><td colspan=3>A</td><td>1,5</td><td>x</td><td></td></tr>
<tr><td colspan=3>B</td></tr><tr><td colspan=4>C</td><td>2</td></tr></table>"""


def records(spark, page):
    return Bulletins(snapshots_df(spark, snapshot_rows([page]))).records


def test_records_wide_pads_ragged_records(spark):
    rows = X.records_wide(records(spark, RAGGED)).orderBy("record_idx").collect()
    values = [[v and (v.num, v.txt) for v in (r.value_1, r.value_2, r.value_3)] for r in rows]
    assert [r.concept for r in rows] == ["A", "B", "C"]
    assert values == [[(1.5, None), (None, "x"), (None, "")], [None] * 3, [(2.0, None), None, None]]
    assert X.records_wide(records(spark, "<p>no table</p>")).columns[-1] == "concept"
    assert "value_2" not in X.records_wide(records(spark, RAGGED), width=1).columns


def test_promote_header_names_the_positions_below(spark):
    rows = {
        (r.table_ord, r.record_idx, r.position): (r.header_text, r.column_name, r.num, r.txt)
        for r in X.promote_header(records(spark, GOLDEN)).collect()
    }
    assert rows[1, 5, 0] == ("Segmento", "SEGMENTO", None, "Productivo Corporativo")
    assert rows[1, 5, 1] == ("% anual", "ANUAL", 9.33, None)
    assert rows[2, 6, 1] == ("% anual", "ANUAL", 8.1, None)
    assert rows[2, 22, 2][:2] == (None, None)  # further right than the header reaches
    assert not any(ordinal == 1 and record < 5 for ordinal, record, _ in rows)
    # Too few records for a header: the data stays, without names.
    short = X.promote_header(records(spark, RAGGED.replace("</table>", "<tr>" + "<td colspan=3>k</td>" * 3 + "</tr></table>")))
    assert {(r.txt, r.header_text) for r in short.collect()} == {("k", "k")}


def test_source_freshness(spark, tmp_path):
    rows = snapshot_rows([GOLDEN, BROKEN["colspan_px"].replace("Junio", "Agosto")], source_id=1)
    snapshots_df(spark, rows).write.parquet(str(tmp_path / "page_snapshots.parquet"))
    tables = {
        "rate_sources": ([(i, *[None] * 7) for i in (1, 2)], RATE_SOURCES),
        "loaded_max_rates": ([(1, "A", Decimal(1), None, p) for p in (202411, 202412)] + [(2, "A", Decimal(1), None, 202400)], LOADED_MAX_RATES),
        "loaded_other_rates": ([], LOADED_OTHER_RATES),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.source_id: r for r in source_freshness(spark, str(tmp_path)).collect()}
    assert got[1].last_fetch.timestamp() == (T0 + dt.timedelta(hours=1)).timestamp()
    assert tuple(got[1])[2:] == (202506, 202412, None, 6)
    assert tuple(got[2])[1:] == (None, None, 202400, None, None)


def test_log_vs_audit(spark):
    head = "08:00:00 | INFO | run | "
    printed = {
        1: "[RESUMEN] | OK | T | procesados=5 cargados=5 descartados=0 | 00:00:01",
        2: "[RESUMEN] | OK | T | procesados=5 cargados=4 descartados=1 | 00:00:01",
        3: "Traceback",
        5: "[RESUMEN] | OK | T | procesados=1 cargados=1 descartados=0 | 00:00:01",
    }
    lines = spark.createDataFrame([(run, 1, head + text) for run, text in printed.items()], RUN_LOG_LINES)
    runs = spark.createDataFrame([(i, 7, "h", T0, T0, 0) for i in (1, 2, 3, 4)], INGEST_RUNS)
    loads = spark.createDataFrame([(i, 1, "T", 202506, 5, 5) for i in (1, 2, 3)], RUN_LOADS)
    got = {tuple(r) for r in A.log_vs_audit(runs, loads, spark.createDataFrame([], RUN_ERRORS), lines).collect()}
    crashed = next(r for r in got if r[0] == 3)
    assert got - {crashed} == {(1, "OK", "OK", 5, 5, 5, 5, True), (2, "OK", "OK", 5, 5, 4, 5, False)}
    assert crashed[2:] == ("OK", None, 5, None, 5, False)


def test_stream_candidates_are_limited_before_the_shuffle(spark):
    lines = spark.createDataFrame([(1, i // 2, f"line {i // 2}") for i in range(40)] + [(1, 3, "[RESUMEN] | OK")], RUN_LOG_LINES)
    kept = verdict_candidates(lines, tail=5)
    assert sorted((r.line_no, r.line) for r in kept.collect()) == [(3, "[RESUMEN] | OK")] + [(i, f"line {i}") for i in range(15, 20)]
    plan = kept._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan
