"""The table-cell scanner on hand-written pages, and its Spark wrapper."""

from __future__ import annotations

import pyarrow as pa

from ratewire.operators import extract as X
from ratewire.sources import html_cells
from ratewire.sources.html_cells import scan_cells


def cells(html):
    return sorted(scan_cells(html))


def test_text_fragments_join_without_separator():
    assert cells('<table><td colspan="4">Tasa <b>Legal</b></td></table>') == [(0, 0, "4", "TasaLegal")]


def test_entities_comments_scripts_and_styles():
    html = (
        "<table><tr><td>a&amp;b&nbsp;</td><td>x<!-- y --> z</td>"
        "<td>k<script>var s='<td>';</script><style>td{}</style></td></tr></table>"
        "<!-- <table><td>hidden</td></table> -->"
    )
    assert cells(html) == [(0, 0, None, "a&b"), (0, 1, None, "xz"), (0, 2, None, "k")]


def test_nested_tables_count_cells_in_both():
    html = "<table><tr><td>a<table><tr><td colspan='3'>b</td></tr></table></td><td>c</td></tr></table>"
    assert cells(html) == [(0, 0, None, "ab"), (0, 1, "3", "b"), (0, 2, None, "c"), (1, 0, "3", "b")]


def test_unclosed_cells_nest_and_close_with_row():
    html = "<table><tr><td>a<td>b</tr><tr><td>c</td></tr></table>"
    assert cells(html) == [(0, 0, None, "ab"), (0, 1, None, "b"), (0, 2, None, "c")]


def test_case_bare_attributes_and_no_tables():
    assert cells("<TABLE><TR><TD COLSPAN>x</TD><th>h</th></TR></TABLE>") == [(0, 0, "", "x")]
    assert cells("<p>no tables here</p>") == []
    assert cells("") == []


def test_spark_wrapper_matches_scanner(spark):
    pages = [
        ("k1", "<table><td colspan=3>A</td><td>1,5</td></table><table><td>x</td></table>"),
        ("k2", "<html><body>maintenance</body></html>"),
        ("k3", "<table><td colspan='3px'>bad</td></table>"),
    ]
    df = spark.createDataFrame(pages, "body_key string, html string")
    got = sorted(tuple(r) for r in X.html_cells(df).collect())
    want = sorted((k, *c) for k, h in pages for c in scan_cells(h))
    assert got == want


def test_cells_of_many_pages_are_handed_on_in_parts(monkeypatch):
    pages = {str(i): f"<table><tr><td>{i}<td colspan=3>b</table>" for i in range(100)}
    monkeypatch.setattr(html_cells, "TOGETHER", 400)
    batch = pa.RecordBatch.from_pydict({"k": list(pages), "html": list(pages.values())})
    parts = list(html_cells.cells_from_batches("k", pa.string())(iter([batch])))
    assert max(part.num_rows for part in parts) <= 22
    got = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert got == [(k, *cell) for k, html in pages.items() for cell in html_cells.scan_cells(html)]
