"""The quarantine trend and the publisher spread, against plain-Python versions."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from ratewire.plans import extraction_queries as ex
from ratewire.plans import stored_queries as st
from tests.bruteforce import extract


def test_quarantine_trend(spark, sf_small):
    got = {(r.source_id, r.month): r.snapshots for r in
           ex.quarantine_trend(spark, sf_small).groupBy("source_id", "month").sum("snapshots")
           .withColumnRenamed("sum(snapshots)", "snapshots").collect()}
    rows = pq.read_table(f"{sf_small}/page_snapshots.parquet").to_pylist()
    want = Counter()
    for r in rows:
        if extract(r["content"], r["http_status"])[0]:
            ts = r["fetched_at"]
            want[(r["source_id"], ts.year * 100 + ts.month)] += 1
    assert got == dict(want)


def test_publisher_rate_spread_uses_the_median(spark, odd):
    got = st.publisher_rate_spread(spark, odd).collect()
    rows = {tuple(r.values()) for r in pq.read_table(f"{odd}/loaded_max_rates.parquet").to_pylist()}
    groups: dict = {}
    for source_id, segment, max_rate, ref_rate, period in rows:
        groups.setdefault((period, segment), []).append(float(max_rate))
    for r in got:
        values = sorted(groups[(r.period, r.segment)])
        median = values[(len(values) + 1) // 2 - 1]
        assert r.median_rate == median
        assert abs(r.deviation - (r.max_rate - median)) < 1e-9
    assert len(got) == len(rows)


def test_distinct_bodies_estimate_is_close(spark, sf_mid):
    from pyspark.sql import functions as F

    from ratewire.functions.text import utc_month
    from ratewire.sources.tables import read_table

    got = {r.month: (r.snapshots, r.distinct_bodies) for r in st.distinct_bodies_approx(spark, sf_mid).collect()}
    s = read_table(spark, sf_mid, "page_snapshots").where("http_status = 200 AND length(content) > 0")
    exact = {
        r.month: (r.n, r.d)
        for r in s.groupBy(utc_month("fetched_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("content").alias("d"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for month, (n, d) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - d) <= 0.05 * d


def _rank_ok(values, got, q):
    """``got`` is a member whose 1-based ascending rank lies within 0.01 n of ceil(q n)."""
    import math

    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_run_duration_percentiles(spark, sf_mid):
    import pyarrow.parquet as pq

    from ratewire.plans import audit_queries as au

    rows = pq.read_table(f"{sf_mid}/ingest_runs.parquet").to_pylist()
    by_source: dict = {}
    for r in rows:
        if r["ended_at"] is not None:
            secs = (r["ended_at"] - r["started_at"]).total_seconds()
            by_source.setdefault(r["source_id"], []).append(secs)
    got = au.run_duration_percentiles(spark, sf_mid).collect()
    assert {r.source_id for r in got} == set(by_source)
    for r in got:
        values = by_source[r.source_id]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_segment_rate_quantiles(spark, odd):
    got = st.segment_rate_quantiles(spark, odd).collect()
    rows = {tuple(r.values()) for r in pq.read_table(f"{odd}/loaded_max_rates.parquet").to_pylist()}
    groups: dict = {}
    for source_id, segment, max_rate, ref_rate, period in rows:
        groups.setdefault((period, segment), []).append(max_rate)
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.period, r.segment)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)



def _period_of(month_index):
    return ((month_index - 1) // 12) * 100 + (month_index - 1) % 12 + 1


def _utc_rows(rows):
    """Timestamps as aware UTC (Spark returns naive local times, Arrow aware ones)."""
    import datetime as dt

    return {tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows}


def _gaps_by_hand(rows):
    """Missing months per publisher between published ones, from (source_id, fetched_at, period)."""
    first: dict = {}
    for source_id, fetched_at, period in rows:
        if period is None or not 1 <= abs(period) % 100 <= 12:
            continue
        key = (source_id, (period // 100) * 12 + period % 100)
        first[key] = min(first.get(key, fetched_at), fetched_at)
    by_source: dict = {}
    for source_id, m in first:
        by_source.setdefault(source_id, []).append(m)
    out = set()
    for source_id, ms in by_source.items():
        ms.sort()
        for lo, hi in zip(ms, ms[1:]):
            for gap in range(lo + 1, hi):
                out.add((source_id, _period_of(gap), _period_of(lo), _period_of(hi),
                         first[(source_id, lo)], first[(source_id, hi)], hi - lo - 1))
    return _utc_rows(out)


def test_published_month_gaps_on_built_rows(spark):
    import datetime as dt

    def day(d):
        return dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc)

    # Made-up accepted pages: repeats of a month, a year boundary, an invalid month and a
    # publisher with a single month.
    rows = [
        (1, day(3), 202410), (1, day(1), 202410), (1, day(5), 202502), (1, day(2), 202502),
        (1, day(9), 202503), (1, day(4), 202513),
        (2, day(1), 202501),
        (3, day(6), 202412), (3, day(7), 202412), (3, day(8), 202501), (3, day(9), 202504),
    ]
    df = spark.createDataFrame(rows, "source_id int, fetched_at timestamp, period int")
    got = _utc_rows(ex.published_month_gaps(df).collect())
    assert got == _gaps_by_hand(rows)
    assert {(r[0], r[1]) for r in got} == {
        (1, 202411), (1, 202412), (1, 202501), (3, 202502), (3, 202503)
    }


def test_archive_period_gaps_against_plain_extraction(spark, sf_small):
    rows = []
    for r in pq.read_table(f"{sf_small}/page_snapshots.parquet").to_pylist():
        reason, period, _, _ = extract(r["content"], r["http_status"])
        if reason is None:
            rows.append((r["source_id"], r["fetched_at"], period))
    got = _utc_rows(ex.archive_period_gaps(spark, sf_small).collect())
    assert got == _gaps_by_hand(rows)


def test_late_snapshots_against_plain_extraction(spark, odd):
    import datetime as dt

    accepted = []
    for r in pq.read_table(f"{odd}/page_snapshots.parquet").to_pylist():
        reason, period, _, _ = extract(r["content"], r["http_status"])
        if reason is None:
            accepted.append((r["source_id"], r["fetched_at"], r["snapshot_id"], period))
    accepted.sort()
    want = set()
    newest: dict = {}
    for source_id, fetched_at, snapshot_id, period in accepted:
        before = newest.get(source_id)
        if before is not None and period < before:
            months = (before // 100 * 12 + before % 100) - (period // 100 * 12 + period % 100)
            want.add((snapshot_id, source_id, fetched_at.astimezone(dt.timezone.utc), period, before, months))
        newest[source_id] = period if before is None else max(before, period)
    got = _utc_rows(ex.late_snapshots(spark, odd).collect())
    assert want and got == want


def test_period_corrections_against_plain_extraction(spark, sf_small, odd):
    import datetime as dt

    found = 0
    for tables in (sf_small, odd):
        groups: dict = {}
        for r in pq.read_table(f"{tables}/page_snapshots.parquet").to_pylist():
            reason, period, segs, _ = extract(r["content"], r["http_status"])
            if reason is not None or not segs:
                continue
            version = tuple(sorted((s, m, ref) for s, m, ref, _ in segs))
            g = groups.setdefault((r["source_id"], period), [set(), 0, [], []])
            g[0].add(version)
            g[1] += 1
            g[2].append(r["fetched_at"])
        want = {
            (source_id, period, len(v), n, min(ts).astimezone(dt.timezone.utc), max(ts).astimezone(dt.timezone.utc))
            for (source_id, period), (v, n, ts, _) in groups.items()
            if len(v) >= 2
        }
        got = _utc_rows(ex.period_corrections(spark, tables).collect())
        assert got == want, tables
        found += len(want)
    assert found


def test_rate_sanity_against_plain_extraction(spark, odd):
    want = Counter()
    for r in pq.read_table(f"{odd}/page_snapshots.parquet").to_pylist():
        reason, period, segs, _ = extract(r["content"], r["http_status"])
        if reason is not None:
            continue
        for segment, max_rate, ref_rate, _ in segs:
            below = max_rate < ref_rate
            out = not (0 < max_rate < 100) or not (0 < ref_rate < 100)
            if below or out:
                want[(r["snapshot_id"], r["source_id"], segment, max_rate, ref_rate, period, below, out)] += 1
    got = Counter(tuple(r) for r in ex.rate_sanity(spark, odd).collect())
    assert got == want


def test_stored_vs_published_against_plain_extraction(spark, odd):
    from decimal import ROUND_HALF_EVEN, Decimal

    published: dict = {}
    for r in pq.read_table(f"{odd}/page_snapshots.parquet").to_pylist():
        reason, period, segs, _ = extract(r["content"], r["http_status"])
        if reason is not None:
            continue
        for segment, max_rate, _, _ in segs:
            value = Decimal(repr(max_rate)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
            published.setdefault((r["source_id"], segment, period), set()).add(value)
    stored = {(r["source_id"], r["segment"], r["period"], r["max_rate"])
              for r in pq.read_table(f"{odd}/loaded_max_rates.parquet").to_pylist()}
    want = {
        (source_id, segment, period, value, len(published[(source_id, segment, period)]),
         value in published[(source_id, segment, period)])
        for source_id, segment, period, value in stored
        if (source_id, segment, period) in published
    }
    got = {tuple(r) for r in ex.stored_vs_published(spark, odd).collect()}
    assert want and got == want


def test_implausible_rates_on_built_pages(spark):
    from ratewire.plans.bulletins import Bulletins
    from tests.pages import GOLDEN, snapshot_rows, snapshots_df

    # Made-up bulletins: one maximum under its referential rate, one above 100 percent.
    below = GOLDEN.replace("<td>9,33</td>", "<td>7,00</td>", 1)
    too_high = GOLDEN.replace("<td>16,77</td>", "<td>160,5</td>", 1)
    rows = snapshot_rows([GOLDEN, below, too_high])
    b = Bulletins(snapshots_df(spark, rows))
    got = {(r.snapshot_id, r.segment, r.max_rate, r.below_ref, r.out_of_range)
           for r in ex.implausible_rates(b.segment_rates()).collect()}
    assert got == {
        (2, "PRODUCTIVO CORPORATIVO", 7.0, True, False),
        (3, "CONSUMO", 160.5, False, True),
    }


def test_segment_vocabulary_against_plain_extraction(spark, odd):
    seen: dict = {}
    for r in pq.read_table(f"{odd}/page_snapshots.parquet").to_pylist():
        reason, period, segs, _ = extract(r["content"], r["http_status"])
        if reason is not None:
            continue
        for segment, _, _, _ in segs:
            s = seen.setdefault(segment, [set(), set(), []])
            s[0].add(r["snapshot_id"])
            s[1].add(r["source_id"])
            s[2].append(period)
    want = {(seg, len(p), len(src), min(per), max(per)) for seg, (p, src, per) in seen.items()}
    got = {tuple(r) for r in ex.segment_vocabulary(spark, odd).collect()}
    assert want and got == want


def test_layout_signatures_against_plain_scan(spark, odd):
    import datetime as dt

    from ratewire.sources.html_cells import scan_cells
    from tests.bruteforce import INTEGER, decode

    groups: dict = {}
    for r in pq.read_table(f"{odd}/page_snapshots.parquet").to_pylist():
        if r["http_status"] != 200 or not r["content"]:
            continue
        cells = scan_cells(decode(r["content"]))
        if any(c is not None and c.strip() and not INTEGER.fullmatch(c.strip()) for _, _, c, _ in cells):
            sig = "invalid"
        else:
            keys: dict = {}
            for t, _, c, _ in cells:
                is_key = c is not None and INTEGER.fullmatch(c.strip() or "x") is not None and int(c.strip()) >= 3
                keys[t] = keys.get(t, 0) + int(is_key)
            sig = "-".join(str(keys[t]) for t in sorted(keys) if keys[t])
        g = groups.setdefault(sig, [0, set(), []])
        g[0] += 1
        g[1].add(r["source_id"])
        g[2].append(r["fetched_at"].astimezone(dt.timezone.utc))
    want = {(sig, n, len(src), min(ts), max(ts)) for sig, (n, src, ts) in groups.items()}
    got = _utc_rows(ex.layout_signatures(spark, odd).collect())
    assert len(want) > 1 and got == want
