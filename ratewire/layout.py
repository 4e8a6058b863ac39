"""Where the figures sit on a bulletin page.

Indexes are 0-based and count records (a key cell and the plain cells after it), not
visual rows.  ``table_ord`` numbers a page's key tables from 1.  The defaults describe the
monthly bulletin layout; pass another ``Layout`` when a publisher's pages differ.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    # A cell whose colspan is at least this opens a record.
    key_colspan: int = 3
    # Page table index expected for key tables 1 and 2.
    first_table_idx: int = 0
    second_table_idx: int = 1
    # Key table 1: period text in record 0, header in record 3, maximum rates from record 5.
    period_record: int = 0
    max_header_record: int = 3
    max_first_record: int = 5
    # Key table 2: header in record 4, referential rates from record 6.
    ref_header_record: int = 4
    ref_first_record: int = 6
    # Key table 2: term rates and other rates as label/value cells in one record each.
    term_record: int = 22
    term_keyword: str = "Plazo"
    term_category: str = "TASAS POR PLAZO"
    other_record: int = 23
    other_keyword: str = "Tasa"
    other_category: str = "OTRAS TASAS"
    # The rate column header, compared exactly.
    rate_header: str = "% anual"


DEFAULT_LAYOUT = Layout()
