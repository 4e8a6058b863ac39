"""A page-at-a-time extractor written straight from the bulletin rules, in plain Python.

It shares only the cell scanner with the library and is used by the tests to check the
Spark jobs page by page: same quarantine decision, same segment and other-rate rows.
"""

from __future__ import annotations

import math
import re
import unicodedata

from ratewire.sources.html_cells import scan_cells

MONTHS = {
    name: f"{i:02d}"
    for i, name in enumerate(
        ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
         "septiembre", "octubre", "noviembre", "diciembre"],
        start=1,
    )
}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def decode(content: bytes) -> str:
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def clean_text(s: str) -> str:
    s = re.sub(r"\s+", " ", s)
    s = re.sub(r"[^\w\s.,%-]", "", s)
    return s.strip().upper()


def strip_accents(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def spanish_period(text: str):
    parts = text.strip().split()
    if len(parts) != 2:
        return 0
    month = MONTHS.get(strip_accents(parts[0]).lower(), "00")
    digits = parts[1] + month
    if not INTEGER.fullmatch(digits):
        return None
    value = int(digits)
    return value if -(2**31) <= value < 2**31 else None


def locale(text: str):
    r = text.replace(".", "").replace(",", ".")
    if NUMBER.fullmatch(r):
        v = float(r)
        if math.isfinite(v):
            return (v, None)
    return (None, r)


def rint2(x: float) -> float:
    return round(x * 100.0) / 100.0


def extract(content: bytes | None, status: int):
    """(reason or None, period, segment rows, other rows) for one snapshot."""
    if status != 200 or not content:
        return ("fetch", None, [], [])
    cells = scan_cells(decode(content))
    for _, _, colspan, _ in cells:
        if colspan is not None and colspan.strip() and not INTEGER.fullmatch(colspan.strip()):
            return ("colspan", None, [], [])
    tables: dict[int, list] = {}
    for t, c, colspan, text in cells:
        is_key = colspan is not None and INTEGER.fullmatch(colspan.strip() or "x") is not None and int(colspan.strip()) >= 3
        tables.setdefault(t, []).append((c, is_key, text))
    key_tables = [t for t in sorted(tables) if any(k for _, k, _ in tables[t])]
    if len(key_tables) < 2 or key_tables[0] != 0 or key_tables[1] != 1:
        return ("placement", None, [], [])
    records = {}
    for ordinal, t in enumerate(key_tables[:2], start=1):
        recs = []
        for _, is_key, text in sorted(tables[t]):
            if is_key:
                recs.append([text, []])
            elif recs:
                recs[-1][1].append(locale(text))
        records[ordinal] = recs
    t1, t2 = records[1], records[2]
    if len(t1) <= 3 or len(t2) <= 23:
        return ("missing", None, [], [])

    def first(rec):
        return rec[1][0] if rec[1] else (None, None)

    if first(t1[3])[1] != "% anual" or first(t2[4])[1] != "% anual":
        return ("header", None, [], [])
    period = spanish_period(t1[0][0])
    if period is None or not 1 <= abs(period) % 100 <= 12:
        return ("period", None, [], [])
    others = []
    for idx, keyword, category in ((22, "Plazo", "TASAS POR PLAZO"), (23, "Tasa", "OTRAS TASAS")):
        concept, vals = t2[idx]
        tokens = [(None, concept)] + vals
        kept = []
        for num, txt in tokens:
            if num is not None:
                kept.append((num, None))
            elif txt is not None and keyword in txt:
                kept.append((None, txt.strip().replace("\r\n", " ")))
        for k in range(0, len(kept) - 1, 2):
            label, value = kept[k], kept[k + 1]
            if label[0] is not None or value[1] is not None:
                return ("pairs", None, [], [])
            others.append((clean_text(label[1]), rint2(value[0]), category, period))
    maxes = [(clean_text(c), first((c, v))[0]) for c, v in t1[5:] if first((c, v))[0] is not None]
    refs = [(clean_text(c), first((c, v))[0]) for c, v in t2[6:] if first((c, v))[0] is not None]
    segs = [(s, m, r, period) for s, m in maxes for s2, r in refs if s == s2]
    return (None, period, segs, others)
