"""From records to the two rate tables, the page periods and the quarantine list.

All steps here are per page (keyed by ``body_key``) and use native expressions: array
higher-order functions for tokens and pairs, an inner equi-join for segments, and one
aggregate per page for the layout checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewire.functions.text import (
    WS,
    clean_text,
    round_rate,
    spanish_period,
    strip_accents,
    trim_ws,
    valid_period,
)
from ratewire.layout import DEFAULT_LAYOUT, Layout
from ratewire.operators.extract import BODY


# The columns of a record, besides its body.
RECORD = ("table_idx", "table_ord", "record_idx", "concept", "vals")

# Why a page without the two rate tables is unusable.
NO_RATE_TABLES = "key tables not at the expected page positions"


def record_side(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The rate table a record gives data to, ``max`` or ``ref``; null for other records."""
    return (
        F.when(
            (F.col("table_ord") == 1) & (F.col("record_idx") >= layout.max_first_record),
            F.lit("max"),
        ).when(
            (F.col("table_ord") == 2) & (F.col("record_idx") >= layout.ref_first_record),
            F.lit("ref"),
        )
    )


def record_slice(records: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Key and first value of the data records of both rate tables.

    Side ``max``: records from ``max_first_record`` of key table 1; side ``ref``: records
    from ``ref_first_record`` of key table 2.  num/txt are null when the record has no value.
    """
    first = F.get(F.col("vals"), 0)
    return (
        records.withColumn("side", record_side(layout))
        .where(F.col("side").isNotNull())
        .select(BODY, "side", "record_idx", "concept", first["num"].alias("num"), first["txt"].alias("txt"))
    )


def numeric_rows(slices: DataFrame) -> DataFrame:
    """Slice rows whose first value is a finite number (notes, ``n.d.``, ``9.33%`` drop out)."""
    return slices.where(F.col("num").isNotNull() & ~F.isnan("num")).select(
        BODY, "side", "record_idx", "concept", F.col("num").alias("rate")
    )


def segment_join(numeric: DataFrame) -> DataFrame:
    """Inner join of maximum and referential rates on the cleaned segment, inside a page.

    Case and spacing are folded by ``clean_text``; accents are not, so
    ``INVERSION PUBLICA`` does not meet ``INVERSIÓN PÚBLICA``.  Repeats pair m x n.
    """
    seg = numeric.withColumn("segment", clean_text("concept"))
    left = seg.where(F.col("side") == "max").select(BODY, "segment", F.col("rate").alias("max_rate"), F.col("record_idx").alias("max_record"))
    right = seg.where(F.col("side") == "ref").select(BODY, "segment", F.col("rate").alias("ref_rate"), F.col("record_idx").alias("ref_record"))
    return left.join(right, [BODY, "segment"], "inner")


def page_periods(records: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each page's heading (record 0 of key table 1) and its ``YYYYMM`` period."""
    return records.where(
        (F.col("table_ord") == 1) & (F.col("record_idx") == layout.period_record)
    ).select(BODY, F.col("concept").alias("period_text"), spanish_period("concept").alias("period"))


def stamp_period(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Put each page's period on its rows (null when the page has no heading record)."""
    return rows.join(periods.select(BODY, "period"), BODY, "left")


def has_tokens(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Whether a record is the term-rate or the other-rate record."""
    return (F.col("table_ord") == 2) & F.col("record_idx").isin(layout.term_record, layout.other_record)


def record_tokens(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The tokens that ``keyword_tokens`` keeps of a record."""
    keyword = F.when(F.col("record_idx") == layout.term_record, F.lit(layout.term_keyword)).otherwise(
        F.lit(layout.other_keyword)
    )
    key_token = F.struct(F.lit(None).cast("double").alias("num"), F.col("concept").alias("txt"))
    tokens = F.concat(F.array(key_token), F.col("vals"))
    kept = F.filter(
        tokens,
        lambda t: t["num"].isNotNull()
        | (t["txt"].isNotNull() & F.coalesce(F.instr(t["txt"], keyword) > 0, F.lit(False))),
    )
    return F.transform(
        kept,
        lambda t: F.struct(
            t["num"].alias("num"),
            F.when(t["num"].isNull(), F.replace(trim_ws(t["txt"]), F.lit("\r\n"), F.lit(" "))).alias("txt"),
        ),
    )


def keyword_tokens(records: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Numbers and keyword-bearing texts of the term-rate and other-rate records, in order.

    Tokens are the record's key followed by its values.  A number is kept; a text is kept
    when it contains the record's keyword (case-sensitive), trimmed and with CRLF turned
    into a space.  Output keeps one ``tokens`` array per record.
    """
    return records.where(has_tokens(layout)).select(BODY, "record_idx", record_tokens(layout).alias("tokens"))


def explode_tokens(tokens: DataFrame) -> DataFrame:
    """One row per kept token: body_key, record_idx, pos, num, txt."""
    return tokens.select(BODY, "record_idx", F.posexplode("tokens").alias("pos", "t")).select(
        BODY, "record_idx", "pos", F.col("t.num").alias("num"), F.col("t.txt").alias("txt")
    )


def token_pairs(tokens: str) -> Column:
    """An array of tokens as the array of its pairs, which ``label_value_pairs`` describes."""
    t = F.col(tokens)
    indexed = F.transform(
        t, lambda x, i: F.struct(i.alias("i"), x.alias("label"), F.get(t, i + 1).alias("value"))
    )
    return F.filter(indexed, lambda p: (p["i"] % 2 == 0) & (p["i"] + 1 < F.size(t)))


def label_value_pairs(tokens: DataFrame) -> DataFrame:
    """Pair tokens by position: 2k is the label and 2k+1 the value of pair k.

    An odd last token is dropped; content is not looked at, so one missing token shifts
    every later pair.  Built with indexed ``transform``/``filter``, with no shuffle.
    """
    return tokens.select(BODY, "record_idx", F.posexplode(token_pairs("tokens")).alias("pair_idx", "p")).select(
        BODY,
        "record_idx",
        "pair_idx",
        F.col("p.label.txt").alias("label_txt"),
        F.col("p.label.num").alias("label_num"),
        F.col("p.value.num").alias("value_num"),
        F.col("p.value.txt").alias("value_txt"),
    )


def other_rate_rows(pairs: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The other-rates rows that pairs give: label, rate and category."""
    category = F.when(F.col("record_idx") == layout.term_record, F.lit(layout.term_category)).otherwise(
        F.lit(layout.other_category)
    )
    return pairs.select(
        BODY, "record_idx", "pair_idx", clean_text("label_txt").alias("label"),
        round_rate("value_num").alias("rate"), category.alias("category"),
    )


def category_union(pairs: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Tag term-rate and other-rate pairs with their category, in one pass.

    Keeps pairs whose label is text and value a number; label is as found, rate rounded.
    """
    record = F.col("record_idx")
    category = F.when(record == layout.term_record, layout.term_category).when(
        record == layout.other_record, layout.other_category
    )
    return pairs.where(
        category.isNotNull() & F.col("label_txt").isNotNull() & F.col("value_num").isNotNull()
    ).select(
        BODY,
        category.alias("category"),
        "pair_idx",
        F.col("label_txt").alias("label"),
        round_rate("value_num").alias("rate"),
    )


def record_facts(layout: Layout = DEFAULT_LAYOUT) -> tuple[Column, list[Column]]:
    """What single records tell about their page: whether a record tells anything, and the facts."""
    ord_, rec = F.col("table_ord"), F.col("record_idx")
    needed = {
        "r_period": (1, layout.period_record),
        "r_max_hdr": (1, layout.max_header_record),
        "r_ref_hdr": (2, layout.ref_header_record),
        "r_term": (2, layout.term_record),
        "r_other": (2, layout.other_record),
    }
    is_ = {name: (ord_ == table) & (rec == record) for name, (table, record) in needed.items()}
    first_txt = F.coalesce(F.get(F.col("vals"), 0)["txt"], F.lit("\u0000"))
    return reduce(Column.__or__, is_.values()), [
        *[hit.alias(name) for name, hit in is_.items()],
        F.when(is_["r_max_hdr"], first_txt).alias("max_hdr"),
        F.when(is_["r_ref_hdr"], first_txt).alias("ref_hdr"),
        F.when(is_["r_period"], F.col("concept")).alias("heading"),
    ]


def broken_rule(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The first layout rule that a page breaks, by what is known of it (null when usable)."""

    def no(c: str) -> Column:
        return ~F.coalesce(F.col(c), F.lit(False))

    return (
        F.when(F.coalesce(F.col("page_bad"), F.lit(False)), F.lit("malformed colspan"))
        .when(
            ~F.coalesce(
                (F.col("t1") == layout.first_table_idx) & (F.col("t2") == layout.second_table_idx),
                F.lit(False),
            ),
            F.lit(NO_RATE_TABLES),
        )
        .when(
            no("r_period") | no("r_max_hdr") | no("r_ref_hdr") | no("r_term") | no("r_other"),
            F.lit("required record missing"),
        )
        .when(
            ~F.coalesce(
                (F.col("max_hdr") == layout.rate_header) & (F.col("ref_hdr") == layout.rate_header),
                F.lit(False),
            ),
            F.lit("rate header is not '" + layout.rate_header + "'"),
        )
        .when(~valid_period(F.col("period")), F.lit("heading is not a valid month"))
        .when(F.coalesce(F.col("misaligned"), F.lit(False)), F.lit("misaligned label/value pairs"))
    )


def body_checks(
    stats: DataFrame,
    records: DataFrame,
    pairs: DataFrame,
    bodies: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Every page body with its period and the first layout rule it breaks (null when usable).

    Rules, in order: malformed colspan; key tables not at the expected page positions;
    a required record missing; a rate header that is not exactly ``% anual``; a heading
    that is not a valid month; a pair whose label is a number or whose rate is a text.

    What tables, records and pairs tell is brought together in one aggregate by body, which
    needs a single shuffle.  Output: body_key, period, reason.
    """
    key_table = F.when(F.col("key_cells") > 0, F.col("table_idx"))
    # The second key table is the next one after the first, if that is where it should be.
    tables = stats.select(
        BODY, "page_bad", key_table.alias("t1"),
        F.when(key_table > layout.first_table_idx, key_table).alias("t2"),
    )
    tells, facts_of_record = record_facts(layout)
    found = records.where(tells).select(BODY, *facts_of_record)
    aligned = pairs.select(BODY, (F.col("label_num").isNotNull() | F.col("value_txt").isNotNull()).alias("misaligned"))
    facts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [bodies.select(BODY), tables, found, aligned]
    )
    smallest = ("t1", "t2")
    j = facts.groupBy(BODY).agg(
        *[(F.min(c) if c in smallest else F.max(c)).alias(c) for c in facts.columns if c != BODY]
    )
    j = j.withColumn("period", spanish_period("heading"))
    return j.select(BODY, "period", broken_rule(layout).alias("reason"))


def body_summaries(records: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``body_checks`` and what a page could load, in one row per body that has ``page_records``.

    A body that is missing here has no rate tables.  One aggregate by body gives everything, and
    needs no shuffle, as records are already together by body.  Output: body_key, period, reason,
    has_segments and has_others (whether the usable page gives segment rates and other rates), and
    ``records``, the records of its rate tables, from which ``summary_records`` gives rows again.
    """
    _, facts = record_facts(layout)
    bad = F.col("page_bad")
    first = F.get(F.col("vals"), 0)["num"]
    segment = F.when(first.isNotNull() & ~F.isnan(first), clean_text("concept"))
    side = record_side(layout)
    known = (
        records.withColumn("tokens", F.when(~bad & has_tokens(layout), record_tokens(layout)))
        .withColumn("pairs", token_pairs("tokens"))
        .select(
            BODY, "page_bad", *facts,
            F.when(~bad, F.col("table_idx")).alias("t1"),
            F.when(~bad & (F.col("table_idx") > layout.first_table_idx), F.col("table_idx")).alias("t2"),
            F.exists("pairs", lambda p: p["label"]["num"].isNotNull() | p["value"]["txt"].isNotNull()).alias("misaligned"),
            (F.size("pairs") > 0).alias("has_others"),
            F.when(side == "max", segment).alias("max_segment"),
            F.when(side == "ref", segment).alias("ref_segment"),
            F.when(~bad & F.col("table_ord").isin(1, 2), F.struct(*RECORD)).alias("record"),
        )
    )
    smallest, listed = ("t1", "t2"), ("max_segment", "ref_segment", "record")
    j = known.groupBy(BODY).agg(
        *[(F.min(c) if c in smallest else F.max(c)).alias(c) for c in known.columns if c != BODY and c not in listed],
        F.collect_set("max_segment").alias("max_segments"),
        F.collect_set("ref_segment").alias("ref_segments"),
        F.collect_list("record").alias("records"),
    )
    j = j.withColumn("period", spanish_period("heading")).withColumn("reason", broken_rule(layout))
    usable = F.col("reason").isNull()
    return j.select(
        BODY, "period", "reason",
        (usable & F.arrays_overlap("max_segments", "ref_segments")).alias("has_segments"),
        (usable & F.coalesce("has_others", F.lit(False))).alias("has_others"),
        F.when(usable, F.col("records")).alias("records"),
    )


def summary_records(summaries: DataFrame) -> DataFrame:
    """The records that ``body_summaries`` keeps, as ``key_value_records`` gives them."""
    return summaries.select(BODY, F.inline("records"))


def accent_twins(numeric: DataFrame) -> DataFrame:
    """Numeric slice rows whose segment has no partner on the other side of the page.

    ``accent_twin`` tells whether a partner exists once accents are stripped on both sides.
    The rate stays with its row.
    """
    seg = numeric.withColumn("segment", clean_text("concept")).withColumn(
        "plain", strip_accents("segment")
    )
    other = seg.select(
        BODY,
        F.col("side").alias("o_side"),
        F.col("segment").alias("o_segment"),
        F.col("plain").alias("o_plain"),
    ).distinct()
    exact = other.select(BODY, "o_side", "o_segment").distinct()
    unmatched = seg.join(
        exact,
        (seg[BODY] == exact[BODY]) & (seg["side"] != exact["o_side"]) & (seg["segment"] == exact["o_segment"]),
        "left_anti",
    )
    twins = other.select(BODY, "o_side", "o_plain").distinct().withColumn("twin", F.lit(True))
    return unmatched.join(
        twins,
        (unmatched[BODY] == twins[BODY]) & (unmatched["side"] != twins["o_side"]) & (unmatched["plain"] == twins["o_plain"]),
        "left",
    ).select(
        unmatched[BODY], "side", "record_idx", "segment", "rate", F.coalesce("twin", F.lit(False)).alias("accent_twin")
    )


def segment_stem(segment: Column | str) -> Column:
    """What two spellings of a segment share: its words without accents and without a footnote
    number at the end (``INVERSIÓN PÚBLICA 1`` gives ``INVERSION PUBLICA``)."""
    words = trim_ws(F.regexp_replace(strip_accents(segment), f"{WS}+", " "))
    return F.regexp_replace(words, " [0-9]+$", "")


def stem_matches(unmatched: DataFrame) -> DataFrame:
    """Pairs of a maximum and a referential rate that alone on their page share a stem.

    ``unmatched`` are rows of ``accent_twins``. A stem with more rows on either side is ambiguous
    and gives nothing. Output: body_key, stem, segment (as on the maximum side), max_rate, ref_rate.
    """

    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    return (
        unmatched.withColumn("stem", segment_stem("segment")).groupBy(BODY, "stem")
        .agg(
            F.count("*").alias("rows"), of("max", "segment").alias("segment"),
            of("max", "rate").alias("max_rate"), of("ref", "rate").alias("ref_rate"),
        )
        .where("rows = 2 and max_rate is not null and ref_rate is not null").drop("rows")
    )
