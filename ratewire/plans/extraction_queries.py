"""Extraction jobs over a folder of tables, one function per output, keyed by snapshot.

Each function takes ``(spark, tables_dir)``, reads ``page_snapshots`` (and other tables
where needed) with declared schemas, and returns a DataFrame.  Pages are parsed once per
distinct body (see ``Bulletins``) and expanded to snapshots at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewire.functions.text import (
    clean_text,
    months_period,
    normalize_name,
    period_months,
    round_rate,
    strip_accents,
    to_rate_decimal,
    utc_month,
    valid_period,
)
from ratewire.operators import extract as X
from ratewire.operators import rates as R
from ratewire.operators.extract import BODY
from ratewire.operators.gate import fetch_day, prior_max
from ratewire.plans.bulletins import Bulletins
from ratewire.sources.tables import read_table


def bulletins(spark: SparkSession, tables_dir: str, shared: bool = True) -> Bulletins:
    """The extraction steps over ``page_snapshots`` of ``tables_dir``."""
    return Bulletins(read_table(spark, tables_dir, "page_snapshots"), shared=shared)


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot bytes decoded to page text, the charset chosen from the bytes."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.pages.select("snapshot_id", "source_id", "fetched_at", "charset", "html")


def html_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table cell of every page, with colspan and text, in document order."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.cells).select("snapshot_id", "table_idx", "cell_idx", "colspan", "text")


def key_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the tables holding at least one key cell (pages with a malformed colspan give none)."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.key_tables).select("snapshot_id", "table_idx", "key_cells", "cells")


def table_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's key tables numbered from 1 in document order, with their page index."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.ordinals).select("snapshot_id", "table_idx", "table_ord")


def key_value_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key tables cut into records: a key cell and the plain cells after it."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.records).select(
        "snapshot_id", "table_idx", "table_ord", "record_idx", "concept", "vals"
    )


def records_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records exported wide: concept plus value columns padded to the longest record."""
    b = bulletins(spark, tables_dir)
    wide = X.records_wide(b.records)
    return b.per_snapshot(wide).drop(BODY)


def record_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and first value of the data records of both rate tables, per page."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.slices).select("snapshot_id", "side", "record_idx", "concept", "num", "txt")


def promote_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of both rate tables, each value named by the header record above it."""
    b = bulletins(spark, tables_dir)
    return b.per_snapshot(X.promote_header(b.records)).select(
        "snapshot_id", "table_idx", "table_ord", "record_idx", "position",
        "header_text", "column_name", "num", "txt",
    )


def numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice rows whose rate is a finite number."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.numeric).select("snapshot_id", "side", "record_idx", "concept", "rate")


def keyword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and keyword-bearing labels of the term-rate and other-rate records, in order."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(R.explode_tokens(b.tokens)).select(
        "snapshot_id", "record_idx", "pos", "num", "txt"
    )


def label_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens paired by position into label/value rows; an odd last token is dropped."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.pairs).select(
        "snapshot_id", "record_idx", "pair_idx", "label_txt", "label_num", "value_num", "value_txt"
    )


def locale_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plain cell read as a decimal-comma number, or its rewritten text."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(X.locale_cells(b.cells)).select(
        "snapshot_id", "table_idx", "cell_idx", "text", "num", "txt"
    )


def clean_text_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record key normalised for matching (spacing, odd characters, case; accents kept)."""
    b = bulletins(spark, tables_dir, shared=False)
    keys = b.records.select(BODY, "table_idx", "record_idx", "concept", clean_text("concept").alias("cleaned"))
    return b.per_snapshot(keys).select("snapshot_id", "table_idx", "record_idx", "concept", "cleaned")


def strip_accents_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record key with accents removed by canonical decomposition."""
    b = bulletins(spark, tables_dir, shared=False)
    keys = b.records.select(BODY, "table_idx", "record_idx", "concept", strip_accents("concept").alias("plain"))
    return b.per_snapshot(keys).select("snapshot_id", "table_idx", "record_idx", "concept", "plain")


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts turned into UPPER_SNAKE_CASE column names (key at position 0, text values after)."""
    b = bulletins(spark, tables_dir, shared=False)
    texts = F.concat(
        F.array(F.col("concept")),
        F.transform("vals", lambda v: v["txt"]),
    )
    rows = b.records.select(BODY, "table_idx", "record_idx", F.posexplode(texts).alias("position", "source_text"))
    rows = rows.where(F.col("source_text").isNotNull()).withColumn("name", normalize_name("source_text"))
    return b.per_snapshot(rows).select("snapshot_id", "table_idx", "record_idx", "position", "source_text", "name")


def spanish_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's Spanish month heading as a YYYYMM integer."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(b.periods).select("snapshot_id", "period_text", "period")


def round_rate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired rate values rounded to two decimals, ties to even."""
    b = bulletins(spark, tables_dir, shared=False)
    rows = b.pairs.where(F.col("value_num").isNotNull()).select(
        BODY, "record_idx", "pair_idx", "value_num", round_rate("value_num").alias("rounded")
    )
    return b.per_snapshot(rows).select("snapshot_id", "record_idx", "pair_idx", "value_num", "rounded")


def segment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum and referential rates matched by cleaned segment inside each page."""
    b = bulletins(spark, tables_dir)
    return b.per_snapshot(b.joined).select("snapshot_id", "segment", "max_rate", "ref_rate")


def stamp_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched segment rates with their page's period."""
    b = bulletins(spark, tables_dir)
    rows = R.stamp_period(b.joined, b.periods)
    return b.per_snapshot(rows).select("snapshot_id", "segment", "max_rate", "ref_rate", "period")


def category_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term-rate and other-rate pairs tagged with their category and stacked."""
    b = bulletins(spark, tables_dir, shared=False)
    return b.per_snapshot(R.category_union(b.pairs)).select(
        "snapshot_id", "category", "pair_idx", "label", "rate"
    )


def segment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum and referential rate per credit segment of every accepted page, with its period."""
    return bulletins(spark, tables_dir).segment_rates()


def other_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term and other rates per label of every accepted page, with category and period."""
    return bulletins(spark, tables_dir).other_rates()


def page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: every snapshot that cannot yield rates, with the first rule it breaks."""
    return bulletins(spark, tables_dir).rejects()


def conform_other_rates(other: DataFrame) -> DataFrame:
    """Other-rate rows in the stored target's columns and types, ready to append."""
    return other.select(
        "source_id",
        "label",
        to_rate_decimal("rate").alias("rate"),
        "category",
        "period",
    )


def conform_segment_rates(seg: DataFrame) -> DataFrame:
    """Segment-rate rows in the stored target's columns and types, ready to append."""
    return seg.select(
        "source_id",
        "segment",
        to_rate_decimal("max_rate").alias("max_rate"),
        to_rate_decimal("ref_rate").alias("ref_rate"),
        "period",
    )


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """other_rates renamed, cast and ordered to the stored target's schema."""
    return conform_other_rates(other_rates(spark, tables_dir))


def unmatched_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric segment rows with no partner on the other side, noting accent-only mismatches."""
    b = bulletins(spark, tables_dir)
    numeric = b.numeric.join(b.body_rejects, BODY, "left_anti")
    return b.per_snapshot(R.accent_twins(numeric)).select(
        "snapshot_id", "side", "record_idx", "segment", "accent_twin"
    )


def recovered_segment_rates(b: Bulletins) -> DataFrame:
    """Segment rates that the exact join loses because a page spells a segment in two ways.

    The rows of ``unmatched_segments`` are matched by their stem (see ``segment_stem``), each at most
    once. A match gets the spelling that most published segment rates with its stem have, or else
    that of its maximum rate. Spellings are counted per body and weighed by its fetches.
    """
    matches = R.stem_matches(R.accent_twins(b.numeric.join(b.body_rejects, BODY, "left_anti")))
    fetches = b.page_bodies.groupBy(BODY).agg(F.count("*").alias("fetches"))
    usual = (
        b.body_segment_rates.join(fetches, BODY)
        .groupBy("segment").agg(F.sum("fetches").alias("rows"))
        .groupBy(R.segment_stem("segment").alias("stem"))
        .agg(F.min(F.struct((-F.col("rows")).alias("order"), "segment"))["segment"].alias("usual"))
    )
    named = R.stamp_period(matches.join(usual, "stem", "left"), b.periods).withColumn(
        "segment", F.coalesce("usual", "segment")
    )
    return X.for_snapshots(named, b.page_bodies).select(
        "source_id", "snapshot_id", "segment", "max_rate", "ref_rate", "period"
    )


def segment_match_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rates of accepted pages that only differ in accents or a footnote number between tables."""
    return recovered_segment_rates(bulletins(spark, tables_dir))


def segment_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published segment label with how many pages and publishers used it, and when."""
    return segment_rates(spark, tables_dir).groupBy("segment").agg(
        F.countDistinct("snapshot_id").alias("pages"),
        F.countDistinct("source_id").alias("sources"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def rate_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted segment rates that cannot be right: maximum below referential, or outside (0, 100)."""
    return implausible_rates(segment_rates(spark, tables_dir))


def implausible_rates(s: DataFrame) -> DataFrame:
    """Segment-rate rows flagged ``below_ref`` (maximum under referential) or ``out_of_range``."""
    below = F.col("max_rate") < F.col("ref_rate")
    out = (
        (F.col("max_rate") <= 0) | (F.col("max_rate") >= 100)
        | (F.col("ref_rate") <= 0) | (F.col("ref_rate") >= 100)
    )
    return s.select(
        "snapshot_id", "source_id", "segment", "max_rate", "ref_rate", "period",
        below.alias("below_ref"), out.alias("out_of_range"),
    ).where(F.col("below_ref") | F.col("out_of_range"))


def period_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months a publisher republished with different figures, which the strict gate ignores.

    A version is the multiset of (segment, max_rate, ref_rate) rows of one page body.  Rows
    are fingerprinted per body (sorted array of the rows, then hashed), so comparing
    versions never gathers a publisher's snapshots into one group.
    """
    b = bulletins(spark, tables_dir)
    fp = b.body_segment_rates.groupBy(BODY).agg(
        F.sha2(
            F.to_json(F.array_sort(F.collect_list(F.struct("segment", "max_rate", "ref_rate")))), 256
        ).alias("version"),
        F.max("period").alias("period"),
    )
    snaps = X.for_snapshots(fp, b.page_bodies)
    return (
        snaps.groupBy("source_id", "period")
        .agg(
            F.countDistinct("version").alias("versions"),
            F.count(F.lit(1)).alias("snapshots"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("versions") >= 2)
    )


def late_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose month is older than a month the publisher already showed earlier.

    The running maximum of earlier months runs per publisher and fetch day, with earlier
    days carried by a per-day maximum, so a publisher holding most snapshots is spread
    over many tasks instead of one ordered window.
    """
    b = bulletins(spark, tables_dir)
    pages = b.accepted_pages()
    seen = prior_max(pages, ["source_id"], ["fetched_at", "snapshot_id"], "period", fetch_day()).withColumnRenamed(
        "prior", "newest_before"
    )
    return seen.where(F.col("period") < F.col("newest_before")).select(
        "snapshot_id",
        "source_id",
        "fetched_at",
        "period",
        "newest_before",
        (period_months("newest_before") - period_months("period")).cast("int").alias("months_late"),
    )


def layout_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages grouped by the record counts of their key tables, to spot layout changes."""
    b = bulletins(spark, tables_dir)
    counts = b.records.groupBy(BODY, "table_ord").agg(F.count(F.lit(1)).alias("n"))
    sig = counts.groupBy(BODY).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("table_ord", "n"))), lambda x: x["n"].cast("string")),
            "-",
        ).alias("sig")
    )
    bad = b.stats.where(F.col("page_bad")).select(BODY).distinct().withColumn("invalid", F.lit(True))
    per_body = b.body_keys.join(sig, BODY, "left").join(bad, BODY, "left").select(
        BODY,
        F.when(F.col("invalid"), F.lit("invalid")).otherwise(F.coalesce("sig", F.lit(""))).alias("signature"),
    )
    return X.for_snapshots(per_body, b.page_bodies).groupBy("signature").agg(
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct("source_id").alias("sources"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def charset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher, pages whose declared charset is missing or contradicts the bytes.

    The declared charset is the content type's text after ``charset=``, trimmed and
    lower-cased, with the usual spellings of Latin-1 and UTF-8 folded together.
    """
    snaps = read_table(spark, tables_dir, "page_snapshots")
    pages = X.page_scan(snaps, keep=("content_type",))
    ct = F.lower(F.col("content_type"))
    raw = F.when(ct.contains("charset="), F.trim(F.regexp_extract(ct, "charset=(.*)$", 1)))
    declared = (
        F.when(raw.isin("iso-8859-1", "latin1", "latin-1"), F.lit("latin-1"))
        .when(raw.isin("utf8", "utf-8"), F.lit("utf-8"))
        .otherwise(raw)
    )
    p = pages.withColumn("declared", declared)
    return p.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.col("charset") == "latin-1").cast("long")).alias("latin1_pages"),
        F.sum(F.col("declared").isNull().cast("long")).alias("undeclared"),
        F.sum(F.coalesce(F.col("declared") != F.col("charset"), F.lit(False)).cast("long")).alias("mismatched"),
    )


CHARSET_AUDIT_SQL = """
WITH p AS (
  SELECT source_id, lower(content_type) AS ct,
         CASE WHEN try(decode(content)) IS NOT NULL THEN 'utf-8' ELSE 'latin-1' END AS charset
  FROM page_snapshots
  WHERE http_status = 200 AND content IS NOT NULL AND octet_length(content) > 0),
d AS (
  SELECT source_id, charset,
         CASE WHEN ct IS NULL OR position('charset=' IN ct) = 0 THEN NULL
              ELSE trim(substr(ct, position('charset=' IN ct) + 8)) END AS raw
  FROM p),
n AS (
  SELECT source_id, charset,
         CASE WHEN raw IN ('iso-8859-1', 'latin1', 'latin-1') THEN 'latin-1'
              WHEN raw IN ('utf8', 'utf-8') THEN 'utf-8' ELSE raw END AS declared
  FROM d)
SELECT source_id, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE charset = 'latin-1')::BIGINT AS latin1_pages,
       count(*) FILTER (WHERE declared IS NULL)::BIGINT AS undeclared,
       count(*) FILTER (WHERE declared IS NOT NULL AND declared <> charset)::BIGINT AS mismatched
FROM n GROUP BY source_id
"""


def stored_vs_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored segment rates reconciled with what archived bulletins published for the same month."""
    stored = read_table(spark, tables_dir, "loaded_max_rates").select(
        "source_id", "segment", "period", F.col("max_rate").alias("stored_max_rate")
    ).distinct()
    published = (
        segment_rates(spark, tables_dir)
        .select("source_id", "segment", "period", to_rate_decimal("max_rate").alias("pub"))
        .distinct()
    )
    pub_stats = published.groupBy("source_id", "segment", "period").agg(
        F.count(F.lit(1)).alias("published_values")
    )
    joined = stored.join(pub_stats, ["source_id", "segment", "period"])
    hit = published.select("source_id", "segment", "period", F.col("pub").alias("stored_max_rate")).withColumn(
        "matches", F.lit(True)
    )
    return joined.join(hit, ["source_id", "segment", "period", "stored_max_rate"], "left").select(
        "source_id",
        "segment",
        "period",
        "stored_max_rate",
        "published_values",
        F.coalesce("matches", F.lit(False)).alias("matches"),
    )



def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined snapshots per publisher, reason and fetch month, to see which breaks grow."""
    b = bulletins(spark, tables_dir)
    snaps = read_table(spark, tables_dir, "page_snapshots").select("snapshot_id", "fetched_at")
    return (
        b.rejects()
        .join(snaps, "snapshot_id")
        .groupBy("source_id", "reason", utc_month("fetched_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )


def published_month_gaps(accepted: DataFrame) -> DataFrame:
    """Months a publisher's bulletins skipped, between two months it did publish.

    ``accepted`` holds one row per accepted page: source_id, fetched_at, period.  Pages
    are first reduced to (publisher, month, first fetch), an aggregate that combines map
    side, so the window that pairs each month with the next published one sees at most
    one row per publisher and month, however many snapshots a publisher has.
    Output: source_id, period (the missing month), before_period, after_period,
    before_first_fetch, after_first_fetch and gap_months (length of the run of missing
    months it belongs to).
    """
    months = (
        accepted.where(valid_period("period"))
        .groupBy("source_id", period_months("period").cast("int").alias("m"))
        .agg(F.min("fetched_at").alias("first_fetch"))
    )
    w = Window.partitionBy("source_id").orderBy("m")
    paired = months.select(
        "source_id",
        "m",
        "first_fetch",
        F.lead("m").over(w).alias("next_m"),
        F.lead("first_fetch").over(w).alias("next_fetch"),
    ).where(F.col("next_m") - F.col("m") > 1)

    missing = paired.select(
        "*", F.explode(F.sequence(F.col("m") + 1, F.col("next_m") - 1)).alias("missing_m")
    )
    return missing.select(
        "source_id",
        months_period("missing_m").alias("period"),
        months_period("m").alias("before_period"),
        months_period("next_m").alias("after_period"),
        F.col("first_fetch").alias("before_first_fetch"),
        F.col("next_fetch").alias("after_first_fetch"),
        (F.col("next_m") - F.col("m") - 1).cast("int").alias("gap_months"),
    )


def archive_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each publisher's archived bulletins, with the months around them.

    Unlike the stored-history gaps, this reads what the crawl actually fetched: a gap
    here means no accepted page of that publisher ever carried the month, so the
    bulletin was skipped by the publisher, missed by the crawl or quarantined.
    """
    return published_month_gaps(bulletins(spark, tables_dir).accepted_pages())


def published_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rates each publisher showed for a month and segment, from when until when."""
    return figure_history(bulletins(spark, tables_dir))


def figure_history(b: Bulletins) -> DataFrame:
    """One row per publisher, month, segment and unbroken run of snapshots with equal figures.

    Only snapshots whose page differs from the one before can begin or end a run. They are
    found per fetch day first and then among what the days left, so no task orders all
    snapshots of a publisher that is fetched very often. Of several rows of a segment on one
    page, the largest maximum rate counts, then the largest referential rate.
    """
    figures = b.body_segment_rates.groupBy(BODY, "period", "segment").agg(
        F.max(F.struct("max_rate", "ref_rate")).alias("figure")
    )
    pages = b.page_bodies.join(figures.select(BODY, "period").distinct(), BODY).withColumn("day", fetch_day())
    for keys in (["source_id", "period", "day"], ["source_id", "period"]):
        order = Window.partitionBy(*keys).orderBy("fetched_at", "snapshot_id")
        # Dealt by all keys: the join above leaves the pages dealt by body.
        pages = (
            pages.repartition(*keys).withColumn("before", F.lag(BODY).over(order))
            .where(F.col("before").isNull() | (F.col("before") != F.col(BODY)))
        )
    pages = pages.withColumns({"place": F.row_number().over(order), "next_at": F.lead("fetched_at").over(order)})
    by_segment = Window.partitionBy("source_id", "period", "segment").orderBy("place")
    goes_on = (F.lag("place").over(by_segment) == F.col("place") - 1) & (F.lag("figure").over(by_segment) == F.col("figure"))
    return (
        pages.join(figures, [BODY, "period"])
        .withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("version", F.sum("begins").over(by_segment).cast("int"))
        .groupBy("source_id", "period", "segment", "version")
        .agg(
            F.first("figure").alias("figure"),
            F.min_by("snapshot_id", "place").alias("snapshot_id"),
            F.min_by("fetched_at", "place").alias("known_from"),
            F.max_by("next_at", "place").alias("known_to"),
        )
        .select("source_id", "period", "segment", "version", "figure.*", "snapshot_id", "known_from", "known_to")
    )
