"""Hand-made bulletin pages for the tests (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ratewire.sources.tables import PAGE_SNAPSHOTS

# A complete bulletin: 11 records in key table 1 and 24 in key table 2.
GOLDEN = """<html><body>
<table>
<tr><td>before the first key</td><td colspan="4">Junio 2025</td></tr>
<tr><td colspan="4">TASAS ACTIVAS</td></tr>
<tr><td colspan="4">Vigentes</td></tr>
<tr><td colspan="3">Segmento</td><td>% anual</td></tr>
<tr><td colspan="4"></td></tr>
<tr><td colspan="3">Productivo Corporativo</td><td>9,33</td></tr>
<tr><td colspan="3">Productivo   PYMES*</td><td>11,83</td></tr>
<tr><td colspan="3">Consumo</td></tr><tr><td>16,77</td></tr>
<tr><td colspan="3">Inversi&oacute;n P&uacute;blica</td><td>9,33</td></tr>
<tr><td colspan="3">Educativo</td><td>n.d.</td></tr>
<tr><td colspan="3">Vivienda</td><td>10,40</td></tr>
</table>
<table>
<tr><td colspan="4">t0</td><td colspan="4">t1</td><td colspan="4">t2</td><td colspan="4">t3</td></tr>
<tr><td colspan="3">Segmento</td><td>% anual</td></tr>
<tr><td colspan="4"></td></tr>
<tr><td colspan="3">Productivo Corporativo</td><td>8,10</td></tr>
<tr><td colspan="3">productivo pymes</td><td>10,875</td></tr>
<tr><td colspan="3">Consumo</td><td>15,90</td></tr>
<tr><td colspan="3">Inversion Publica</td><td>8,50</td></tr>
<tr><td colspan="3">Educativo</td><td>8,90</td></tr>
<tr><td colspan="3">n11</td><td colspan="3">n12</td><td colspan="3">n13</td><td colspan="3">n14</td></tr>
<tr><td colspan="3">n15</td><td colspan="3">n16</td><td colspan="3">n17</td><td colspan="3">n18</td></tr>
<tr><td colspan="3">n19</td><td colspan="3">n20</td><td colspan="3">n21</td></tr>
<tr><td colspan="4">DEPÓSITOS</td></tr>
<tr><td>Plazo 30-60</td><td>5,10</td><td></td><td>Plazo 61-90</td><td>5,125</td></tr>
<tr><td colspan="2">Plazo 361 y más</td><td>7,80</td></tr>
<tr><td colspan="4">OTRAS TASAS</td></tr>
<tr><td>Tasa Legal</td><td>8,10</td><td>Tasa Máx. Convencional</td><td>9,33</td><td>Tasa Suelta</td></tr>
</table>
</body></html>"""

GOLDEN_SEGMENTS = [
    ("PRODUCTIVO CORPORATIVO", 9.33, 8.1, 202506),
    ("PRODUCTIVO PYMES", 11.83, 10.875, 202506),
    ("CONSUMO", 16.77, 15.9, 202506),
]

GOLDEN_OTHERS = [
    ("PLAZO 30-60", 5.1, "TASAS POR PLAZO", 202506),
    ("PLAZO 61-90", 5.12, "TASAS POR PLAZO", 202506),
    ("PLAZO 361 Y MÁS", 7.8, "TASAS POR PLAZO", 202506),
    ("TASA LEGAL", 8.1, "OTRAS TASAS", 202506),
    ("TASA MÁX CONVENCIONAL", 9.33, "OTRAS TASAS", 202506),
]

# Layout breaks that must each send the page to quarantine.
BROKEN = {
    "colspan_px": GOLDEN.replace('<td colspan="3">Consumo</td>', '<td colspan="3px">Consumo</td>', 1),
    "plain_table_first": GOLDEN.replace("<body>", "<body><table><tr><td>menu</td></tr></table>", 1),
    "record_23_missing": GOLDEN.replace('<tr><td colspan="4">OTRAS TASAS</td></tr>', "", 1),
    "header_case": GOLDEN.replace("<td>% anual</td>", "<td>% Anual</td>", 1),
    "text_in_pair": GOLDEN.replace("<td>5,10</td>", "<td>n.d.</td>", 1),
    "period_order": GOLDEN.replace("Junio 2025", "2025 Junio", 1),
}

T0 = dt.datetime(2025, 6, 2, 8, 0, tzinfo=dt.timezone.utc)


def snapshot_rows(pages, source_id=10, start_id=1, status=200, step_hours=1):
    """page_snapshots rows for a list of HTML texts (bytes are kept as given)."""
    rows = []
    for i, page in enumerate(pages):
        body = page.encode("utf-8") if isinstance(page, str) else page
        rows.append(
            (start_id + i, source_id, "https://example.test/tasas", T0 + dt.timedelta(hours=step_hours * i),
             status, "text/html", body)
        )
    return rows


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SNAPSHOTS)
