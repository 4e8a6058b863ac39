"""Column expressions for bulletin text: cleaning, accents, names, periods, numbers.

Everything here is a native Spark expression (regexes, ``translate``, casts), so it runs
inside whole-stage code generation with no Python on executors.

Java regexes differ from Python's in two ways that matter here: ``\\w`` is ASCII-only and
``\\s`` misses no-break and other Unicode spaces.  The classes below spell out what Python's
Unicode ``\\w`` and ``\\s`` match, so results agree with text handled by Python tools.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: Unicode separators, C0 controls 9-13 and
# 28-31, and NEL.
WS_CHARS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
WS = f"[{WS_CHARS}]"
# Python's Unicode word characters: letters, numbers and underscore.
WORD_CHARS = r"\p{L}\p{N}_"

# Spanish month names in calendar order; their 1-based position is the month number.
SPANISH_MONTHS = [
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
]

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim Unicode white space (Spark's ``trim`` removes only the space character)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def clean_text(c: Column | str) -> Column:
    """Normalise a label for matching, keeping accents.

    Runs of white space become one space; every character that is not a letter, number,
    ``_``, white space, ``.``, ``,``, ``%`` or ``-`` is deleted; the result is trimmed and
    upper-cased with full case mapping.  Applied once (it is not idempotent:
    ``A / B`` keeps two spaces).
    """
    collapsed = F.regexp_replace(_col(c), f"{WS}+", " ")
    kept = F.regexp_replace(collapsed, f"[^{WORD_CHARS}{WS_CHARS}.,%-]", "")
    return F.upper(trim_ws(kept))


# Hangul syllables decompose by rule: a leading, a middle and perhaps a trailing letter.
FIRST_SYLLABLE, LAST_SYLLABLE = 0xAC00, 0xD7A3
LEADING, MIDDLE, TRAILING = ("".join(map(chr, range(a, b))) for a, b in ((0x1100, 0x1113), (0x1161, 0x1176), (0x11A8, 0x11C3)))


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str, dict[str, str]]:
    """What canonical decomposition without nonspacing marks makes of single characters: (from,
    to) strings for ``translate``, where the marks come last and have no counterpart, and the
    characters that become several, Hangul syllables aside."""
    src, dst, marks, several = [], [], [], {}
    for cp in range(0xC0, sys.maxunicode + 1):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn")
        if not base:
            marks.append(ch)
        elif base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif base != ch and not FIRST_SYLLABLE <= cp <= LAST_SYLLABLE:
            several[ch] = base
    return "".join(src + marks), "".join(dst), several


def strip_accents(c: Column | str) -> Column:
    """Canonical decomposition with nonspacing marks dropped (``Máxima año`` -> ``Maxima ano``).

    Precomposed letters map to their base letters through a table generated from the Unicode
    database, which also tells the marks.  Characters with no canonical decomposition (``ł``,
    ``ß``, ``²``) are unchanged.
    """
    src, dst, several = _accent_map()
    plain = F.translate(_col(c), src, dst)
    # Only texts with such a character are taken apart.
    pieces = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])

    def letters(ch: Column) -> Column:
        place = F.ascii(ch) - FIRST_SYLLABLE
        tail = place % 28
        syllable = F.concat(
            F.substring(F.lit(LEADING), F.floor(place / 588).cast("int") + 1, 1),
            F.substring(F.lit(MIDDLE), F.floor(place % 588 / 28).cast("int") + 1, 1),
            F.when(tail > 0, F.substring(F.lit(TRAILING), tail, 1)).otherwise(""),
        )
        return F.when(ch.between(chr(FIRST_SYLLABLE), chr(LAST_SYLLABLE)), syllable).otherwise(F.coalesce(pieces[ch], ch))

    composed = f"[{chr(FIRST_SYLLABLE)}-{chr(LAST_SYLLABLE)}{''.join(several)}]"
    return F.when(plain.rlike(composed), F.array_join(F.transform(F.split(plain, ""), letters), "")).otherwise(plain)


def normalize_name(c: Column | str) -> Column:
    """Header text to an UPPER_SNAKE_CASE name without accents or digits.

    CR/LF become spaces, accents are stripped, digit runs deleted, other symbols become
    spaces, white space runs become ``_``, ``_`` runs collapse and are trimmed, then the
    name is upper-cased.  ``% anual`` -> ``ANUAL``; ``Tasa Máxima (2)`` -> ``TASA_MAXIMA``.
    """
    x = F.translate(_col(c), "\r\n", "  ")
    x = strip_accents(x)
    x = F.regexp_replace(x, r"\p{Nd}+", "")
    x = F.regexp_replace(x, f"[^{WORD_CHARS}{WS_CHARS}]", " ")
    x = F.regexp_replace(trim_ws(x), f"{WS}+", "_")
    x = F.regexp_replace(x, "_+", "_")
    x = F.regexp_replace(x, "^_+|_+$", "")
    return F.upper(x)


def month_number(c: Column | str) -> Column:
    """Two-digit month of a Spanish month name (accents and case ignored), ``00`` if unknown."""
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    # Characters that decompose into several letters give none that a month name has, so they can stay.
    src, dst, _ = _accent_map()
    pos = F.array_position(months, F.lower(F.translate(_col(c), src, dst)))
    return F.lpad(pos.cast("string"), 2, "0")


def spanish_period(c: Column | str) -> Column:
    """``Junio 2025`` -> 202506 as an int.

    The trimmed text must be exactly two white-space separated tokens, else 0.  The month
    name maps to 01..12 (``00`` when unknown); the year is not checked.  The result is the
    year token followed by the month digits read as an integer, null when that is not one.
    """
    tokens = F.split(trim_ws(c), f"{WS}+")
    two = (F.size(tokens) == 2) & (F.get(tokens, 0) != F.lit(""))
    digits = F.concat(F.get(tokens, 1), month_number(F.get(tokens, 0)))
    as_int = F.when(digits.rlike(INTEGER_PATTERN), digits.try_cast("int"))
    return F.when(_col(c).isNull(), F.lit(None).cast("int")).when(two, as_int).otherwise(F.lit(0))


def locale_rewrite(c: Column | str) -> Column:
    """Delete every ``.`` and turn every ``,`` into ``.`` (``1.234,56`` -> ``1234.56``)."""
    return F.translate(_col(c), ",.", ".")


def finite(number: Column) -> Column:
    """The number, or null when it is infinite or not a number."""
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def locale_number(c: Column | str) -> Column:
    """Parse a decimal-comma cell: a finite double, or null when the rewrite is not a number."""
    rewritten = locale_rewrite(c)
    return finite(F.when(rewritten.rlike(NUMBER_PATTERN), rewritten.try_cast("double")))


def locale_value(c: Column | str) -> Column:
    """A cell as ``struct(num, txt)``: the number when it parses, else the rewritten text."""
    num = locale_number(c)
    txt = F.when(num.isNull(), locale_rewrite(c))
    return F.struct(num.alias("num"), txt.alias("txt"))


def with_locale_value(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``locale_value`` of the column ``text`` as column ``name``.

    The steps are columns of their own, so the text is rewritten, matched and read once per row;
    inside one expression that happens again wherever a step is used.
    """
    rewritten, parsed = f"{name}_rewritten", f"{name}_parsed"
    return (
        df.withColumn(rewritten, locale_rewrite(text))
        .withColumn(parsed, F.when(F.col(rewritten).rlike(NUMBER_PATTERN), F.col(rewritten).try_cast("double")))
        .withColumn(parsed, finite(F.col(parsed)))
        .withColumn(name, F.struct(F.col(parsed).alias("num"), F.when(F.col(parsed).isNull(), F.col(rewritten)).alias("txt")))
        .drop(rewritten, parsed)
    )


def round_rate(c: Column | str) -> Column:
    """Two decimals, ties to even, on the binary double (``1.015`` -> 1.01, ``0.125`` -> 0.12)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def to_rate_decimal(c: Column | str) -> Column:
    """Store a double rate as decimal(10,2), rounding half to even.

    ``bround`` works on the decimal expansion of the double, which is what a decimal
    column receiving the value stores.
    """
    return F.bround(_col(c).cast("decimal(38,18)"), 2).cast("decimal(10,2)")


def period_months(c: Column | str) -> Column:
    """A ``YYYYMM`` period counted in months (year * 12 + month)."""
    p = _col(c)
    return F.floor(p / 100) * 12 + F.pmod(p, F.lit(100))


def months_period(c: Column | str) -> Column:
    """The ``YYYYMM`` period of a count of months, the inverse of ``period_months``."""
    index = _col(c) - 1
    return (F.floor(index / 12) * 100 + F.pmod(index, F.lit(12)) + 1).cast("int")


def valid_period(c: Column | str) -> Column:
    """True when the period's last two digits are a month 01..12."""
    m = F.pmod(F.abs(_col(c)), F.lit(100))
    return _col(c).isNotNull() & (m >= 1) & (m <= 12)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """``YYYYMM`` integer of a timestamp in UTC."""
    d = utc_date(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_hour_start(c: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))
