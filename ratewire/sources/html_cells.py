"""Table-cell scanner for HTML pages, run on executors through ``mapInArrow``.

Spark has no HTML parser (``xpath`` rejects ordinary HTML and regular expressions cannot
follow nesting), so this is the one step that runs Python on executors.  It is a thin
tokenizer: the standard library's ``html.parser`` with a stack of open elements.  It only
emits cells; cutting them into records, ordinals and rates is done by Spark operators.

Semantics, matching how a tree built by ``html.parser`` is searched recursively:

* every ``<table>`` gets an index in document order, nested tables included;
* every ``<td>`` is numbered, per table, in document order, and belongs to every table
  that is open around it, so a nested cell appears under the inner and the outer table;
* an end tag closes the most recent open element of that name and everything opened
  after it; an end tag with no open element of that name is ignored; an unclosed ``<td>``
  therefore nests under the previous one;
* a cell's text joins the stripped text nodes inside it (nested ones included) with no
  separator; character references are decoded; comments, scripts and styles give no text;
* ``colspan`` is the raw attribute value (``""`` for a bare attribute), None when absent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

CELL_FIELDS = [
    ("table_idx", pa.int32()),
    ("cell_idx", pa.int32()),
    ("colspan", pa.string()),
    ("text", pa.string()),
]

# Elements that never hold content, so they are not kept on the open-element stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose text is not page text.
SILENT_ELEMENTS = frozenset(["script", "style", "template"])

# Most tags of a bulletin: one of these names, and at most a number as colspan. Reading them with one
# match gives what the parser's own, far slower search for attributes gives.
PLAIN_NAMES = "td|tr|table|tbody|thead|th|div|span|strong|b|i|em|p|a|li|ul"
PLAIN_START = re.compile(f'<({PLAIN_NAMES})(?: colspan="([0-9]+)")?>')
PLAIN_END = re.compile(f"</({PLAIN_NAMES})>")

# Cells of about so many characters of HTML are held at once, which bounds a task's memory.
TOGETHER = 1_000_000


class _CellScanner(HTMLParser):
    """Collects (table_idx, cell_idx, colspan, text) for every cell of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements as (tag, payload); cells and tables also have their own stacks so
        # text handling never walks the whole element stack.
        self.stack: list[tuple[str, object]] = []
        self.open_tables: list[int] = []
        self.open_cells: list[list[str]] = []
        self.silent = 0
        self.cells_per_table: list[int] = []
        self.pending: list[str] = []
        self.rows: list[tuple[int, int, str | None, str]] = []

    # -- reading ----------------------------------------------------------------------
    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def parse_starttag(self, i: int) -> int:
        plain = PLAIN_START.match(self.rawdata, i)
        if not plain:
            return super().parse_starttag(i)
        tag, colspan = plain.groups()
        self.handle_starttag(tag, [] if colspan is None else [("colspan", colspan)])
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        plain = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if not plain:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    # -- text -------------------------------------------------------------------------
    def _flush_text(self) -> None:
        fragment = "".join(self.pending).strip()
        self.pending = []
        if fragment:
            for fragments in self.open_cells:
                fragments.append(fragment)

    def handle_data(self, data: str) -> None:
        # Text outside every cell, or inside a script or style, is never page text.
        if self.open_cells and not self.silent:
            self.pending.append(data)

    def _boundary(self) -> None:
        if self.pending:
            self._flush_text()

    def handle_comment(self, data: str) -> None:
        self._boundary()

    def handle_decl(self, decl: str) -> None:
        self._boundary()

    def handle_pi(self, data: str) -> None:
        self._boundary()

    def unknown_decl(self, data: str) -> None:
        self._boundary()

    # -- elements ---------------------------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.pending:
            self._flush_text()
        if tag in VOID_ELEMENTS:
            return
        if tag == "td":
            colspan = None
            for name, value in attrs:
                if name == "colspan":
                    colspan = "" if value is None else value
            owners = []
            for table_idx in self.open_tables:
                owners.append((table_idx, self.cells_per_table[table_idx]))
                self.cells_per_table[table_idx] += 1
            fragments: list[str] = []
            self.open_cells.append(fragments)
            self.stack.append((tag, (owners, colspan, fragments)))
        elif tag == "table":
            table_idx = len(self.cells_per_table)
            self.cells_per_table.append(0)
            self.open_tables.append(table_idx)
            self.stack.append((tag, table_idx))
        else:
            if tag in SILENT_ELEMENTS:
                self.silent += 1
            self.stack.append((tag, None))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.pending:
            self._flush_text()
        stack = self.stack
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == tag:
                while len(stack) > depth:
                    self._close(*stack.pop())
                return

    def _close(self, tag: str, payload: object) -> None:
        if tag == "td":
            owners, colspan, fragments = payload
            self.open_cells.pop()
            text = "".join(fragments)
            for table_idx, cell_idx in owners:
                self.rows.append((table_idx, cell_idx, colspan, text))
        elif tag == "table":
            self.open_tables.pop()
        elif tag in SILENT_ELEMENTS:
            self.silent -= 1

    def finish(self) -> list[tuple[int, int, str | None, str]]:
        self.close()
        if self.pending:
            self._flush_text()
        while self.stack:
            self._close(*self.stack.pop())
        return self.rows


def scan_cells(html: str) -> list[tuple[int, int, str | None, str]]:
    """All table cells of one page as (table_idx, cell_idx, colspan, text)."""
    scanner = _CellScanner()
    scanner.feed(html)
    return scanner.finish()


def cells_from_batches(key: str, key_type: pa.DataType):
    """Build the ``mapInArrow`` function that turns (key, html) batches into cell batches.

    A batch can hold thousands of pages, so their cells are handed on after every ``TOGETHER``
    characters of HTML; a page is never split.
    """
    schema = pa.schema([(key, key_type)] + CELL_FIELDS)

    def cell_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(columns, schema)], schema=schema
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, read = [], 0
            for page_key, page in zip(batch.column(key), batch.column("html")):
                html = page.as_py()
                if not html or "<" not in html:
                    continue
                own = page_key.as_py()
                found += [(own, *cell) for cell in scan_cells(html)]
                read += len(html)
                if read >= TOGETHER:
                    yield cell_batch(found)
                    found, read = [], 0
            yield cell_batch(found)

    return scan
