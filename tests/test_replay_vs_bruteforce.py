"""The replay gate agrees with replaying every publisher's snapshots one by one in Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ratewire.plans import load_jobs as L
from tests.bruteforce import extract


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_replay_gate(spark, request, folder):
    tables = request.getfixturevalue(folder)
    snaps = pq.read_table(f"{tables}/page_snapshots.parquet").to_pylist()
    sources = {r["source_id"]: r["base_period"] for r in pq.read_table(f"{tables}/rate_sources.parquet").to_pylist()}
    stored = {}
    for target, table in (("max", "loaded_max_rates"), ("other", "loaded_other_rates")):
        for r in pq.read_table(f"{tables}/{table}.parquet").to_pylist():
            key = (target, r["source_id"])
            stored[key] = max(stored.get(key, r["period"]), r["period"])
    want = {}
    for target in ("max", "other"):
        considered = []
        for r in snaps:
            reason, period, segs, others = extract(r["content"], r["http_status"])
            if not reason and (segs if target == "max" else others):
                considered.append((r["source_id"], r["fetched_at"], r["snapshot_id"], period))
        bar = {}
        for source_id, _, snapshot_id, period in sorted(considered):
            mark = stored.get((target, source_id))
            if mark is None:
                mark = sources.get(source_id) if sources.get(source_id) is not None else 0
            current = max(bar.get(source_id, mark), mark)
            want[(target, snapshot_id)] = period > current
            bar[source_id] = max(current, period)
    got = {(r.target, r.snapshot_id): r.accepted for r in L.replay_gate(spark, tables).collect()}
    assert got == want
