"""Column expressions for text, numbers, periods and rounding, on small hand-made inputs."""

from __future__ import annotations

import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from ratewire.functions import text as X


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, num, txt",
    [
        ("1.234,56", 1234.56, None),
        ("9.33", 933.0, None),
        ("-0,5", -0.5, None),
        ("9,33%", None, "9.33%"),
        ("n.d.", None, "nd"),
        ("1d", None, "1d"),
        ("", None, ""),
        ("Tasa Máx. 1,5", None, "Tasa Máx 1.5"),
        ("1e999", None, "1e999"),
        ("0x1p3", None, "0x1p3"),
    ],
)
def test_locale_number(spark, raw, num, txt):
    got = one(spark, X.locale_value, raw)
    assert got["num"] == num
    assert got["txt"] == txt


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Inversión Pública (1)", "INVERSIÓN PÚBLICA 1"),
        ("A / B", "A  B"),
        ("Productivo   PYMES*", "PRODUCTIVO PYMES"),
        ("straße x\r\ny", "STRASSE X Y"),
        ("  tasa-1,5%  ", "TASA-1,5%"),
    ],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, X.clean_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Máxima año", "Maxima ano"),
        ("ł ß ²", "ł ß ²"),
        ("Crédito", "Credito"),
        ("ÀÉÎÕÜ ç", "AEIOU c"),
    ],
)
def test_strip_accents(spark, raw, expected):
    assert one(spark, X.strip_accents, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("% anual", "ANUAL"),
        ("Tasa Máxima (2)", "TASA_MAXIMA"),
        ("Valor1", "VALOR"),
        ("123", ""),
        ("Tasa\r\nEfectiva  Máxima", "TASA_EFECTIVA_MAXIMA"),
    ],
)
def test_normalize_name(spark, raw, expected):
    assert one(spark, X.normalize_name, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Junio 2025", 202506),
        ("JUNIO 2025", 202506),
        ("  junio   2025 ", 202506),
        ("Junio de 2025", 0),
        ("Setiembre 2025", 202500),
        ("Junio 25", 2506),
        ("2025 Junio", None),
        ("", 0),
        ("Diciembre 1999", 199912),
    ],
)
def test_spanish_period(spark, raw, expected):
    assert one(spark, X.spanish_period, raw) == expected


@pytest.mark.parametrize(
    "raw, expected", [(0.125, 0.12), (1.015, 1.01), (8.345, 8.35), (5.125, 5.12), (None, None)]
)
def test_round_rate(spark, raw, expected):
    assert one(spark, X.round_rate, raw, "double") == expected


def test_to_rate_decimal_rounds_half_even(spark):
    from decimal import Decimal

    assert one(spark, X.to_rate_decimal, 10.875, "double") == Decimal("10.88")
    assert one(spark, X.to_rate_decimal, 5.125, "double") == Decimal("5.12")


def test_strip_accents_of_every_character(spark):
    def plain(text):
        return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")

    points = [c for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["|".join(map(chr, points[i : i + 500])) for i in range(0, len(points), 500)]
    texts += ["각 ñ 한글", "a\u0301\u0323", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", X.strip_accents("v").alias("r")).collect()
    assert [r.v for r in rows if r.r != plain(r.v)] == []
