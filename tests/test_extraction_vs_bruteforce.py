"""The Spark extraction agrees page by page with a plain-Python extractor of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

from ratewire.plans.bulletins import Bulletins
from ratewire.sources.tables import read_table
from tests.bruteforce import extract


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_pages_agree(spark, request, folder):
    tables = request.getfixturevalue(folder)
    snaps = read_table(spark, tables, "page_snapshots")
    b = Bulletins(snaps)
    want_rejected, want_seg, want_oth = set(), Counter(), Counter()
    for r in snaps.select("snapshot_id", "source_id", "http_status", "content").toLocalIterator():
        reason, _, segs, others = extract(r.content, r.http_status)
        if reason:
            want_rejected.add(r.snapshot_id)
        want_seg.update((r.snapshot_id, *s) for s in segs)
        want_oth.update((r.snapshot_id, *o) for o in others)
    got_rejected = {r.snapshot_id for r in b.rejects().collect()}
    got_seg = Counter((r.snapshot_id, r.segment, r.max_rate, r.ref_rate, r.period) for r in b.segment_rates().collect())
    got_oth = Counter((r.snapshot_id, r.label, r.rate, r.category, r.period) for r in b.other_rates().collect())
    assert got_rejected == want_rejected
    assert got_seg == want_seg
    assert got_oth == want_oth
