"""From landed snapshots to key/value records.

Pages are processed once per distinct body: crawlers fetch the same bulletin many times,
so snapshots are hashed (SHA-256 of the bytes) and only distinct bodies are parsed.  Every
per-page result is keyed by ``body_key`` and joined back to snapshots at the end
(``for_snapshots``).  The record windows and groupings all partition by ``body_key``, so
building records shuffles the cells once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewire.functions.text import INTEGER_PATTERN, locale_value, normalize_name, trim_ws, with_locale_value
from ratewire.layout import DEFAULT_LAYOUT, Layout
from ratewire.sources import html_cells as _html_cells

BODY = "body_key"

# Ship the scanner by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_html_cells)


def is_page() -> Column:
    """Whether a snapshot holds a page: it has status 200 and a non-empty body."""
    content = F.col("content")
    return (F.col("http_status") == 200) & content.isNotNull() & (F.length(content) > 0)


def page_scan(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode fetched bodies into page text, choosing the charset from the bytes.

    Only snapshots with status 200 and a non-empty body are pages.  Valid UTF-8 decodes as
    UTF-8; anything else as ISO-8859-1, which maps every byte, so nothing is dropped or
    replaced.  The declared content type is ignored: publishers often declare it wrongly.
    Adds ``body_key``, the SHA-256 of the bytes, to find repeated bodies.  Columns named
    in ``keep`` are passed through.
    """
    content = F.col("content")
    as_utf8 = content.cast("string")
    valid = F.is_valid_utf8(as_utf8)
    return snapshots.where(is_page()).select(
        "snapshot_id",
        "source_id",
        "fetched_at",
        F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("charset"),
        F.when(valid, as_utf8).otherwise(F.decode(content, "ISO-8859-1")).alias("html"),
        F.sha2(content, 256).alias(BODY),
        *keep,
    )


def distinct_bodies(pages: DataFrame) -> DataFrame:
    """One row per distinct page body (``body_key``, ``html``).

    Duplicates are first dropped inside each map task, so a body fetched many times
    crosses the shuffle at most once per task.
    """
    return pages.select(BODY, "html").dropDuplicates([BODY])


def snapshot_bodies(pages: DataFrame) -> DataFrame:
    """Which body each page snapshot carries: (snapshot_id, source_id, fetched_at, body_key)."""
    return pages.select("snapshot_id", "source_id", "fetched_at", BODY)


def fetched_bodies(snapshots: DataFrame) -> DataFrame:
    """Every snapshot without its content: its status and which body it carries (null if it is no page)."""
    return snapshots.select(
        "snapshot_id", "source_id", "fetched_at", "http_status", F.when(is_page(), F.sha2("content", 256)).alias(BODY)
    )


def html_cells(bodies: DataFrame) -> DataFrame:
    """Every ``<td>`` of every ``<table>`` of each body, in document order.

    Output: body_key, table_idx, cell_idx, colspan (raw, null when absent), text.
    The only Python step of the extraction; see ``ratewire.sources.html_cells``.  The
    bodies arrive hash-partitioned by ``body_key`` from the dedup, so each page's cells are
    produced in one task.
    """
    scan = _html_cells.cells_from_batches(BODY, pa.string())
    schema = f"{BODY} string, table_idx int, cell_idx int, colspan string, text string"
    return bodies.select(BODY, "html").mapInArrow(scan, schema)


def classify_cells(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Flag key cells and malformed colspans.

    A key cell's colspan, trimmed, is an optional sign and ASCII digits worth at least
    ``layout.key_colspan``.  A colspan that is present, not blank and not such an integer
    is malformed and makes the whole page unusable.
    """
    trimmed = trim_ws(F.col("colspan"))
    is_int = F.coalesce(trimmed.rlike(INTEGER_PATTERN), F.lit(False))
    is_key = is_int & (trimmed.try_cast("double") >= F.lit(float(layout.key_colspan)))
    bad = F.col("colspan").isNotNull() & (trimmed != F.lit("")) & ~is_int
    return cells.withColumn("is_key", F.coalesce(is_key, F.lit(False))).withColumn(
        "bad_colspan", F.coalesce(bad, F.lit(False))
    )


def table_stats(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per body and table: key_cells, cells and whether the page has a malformed colspan."""
    stats = (
        classify_cells(cells, layout)
        .groupBy(BODY, "table_idx")
        .agg(
            F.sum(F.col("is_key").cast("long")).alias("key_cells"),
            F.count(F.lit(1)).alias("cells"),
            F.max("bad_colspan").alias("table_bad"),
        )
    )
    page_bad = F.max("table_bad").over(Window.partitionBy(BODY))
    return stats.withColumn("page_bad", page_bad).drop("table_bad")


def key_tables(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Tables holding at least one key cell, on pages without malformed colspans."""
    return (
        table_stats(cells, layout)
        .where((F.col("key_cells") > 0) & ~F.col("page_bad"))
        .select(BODY, "table_idx", "key_cells", "cells")
    )


def table_ordinals(key_tables_df: DataFrame) -> DataFrame:
    """Number each page's key tables from 1 in document order, keeping their page index."""
    w = Window.partitionBy(BODY).orderBy("table_idx")
    return key_tables_df.select(BODY, "table_idx", F.row_number().over(w).alias("table_ord"))


def key_value_records(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Cut key tables into records.

    Each key cell opens a record (``record_idx`` from 0 per table); the plain cells after it,
    up to the next key, are its values as ``struct(num, txt)`` from ``locale_value``.  Cells
    before the first key are dropped; pages with a malformed colspan give no records.
    Output: body_key, table_idx, table_ord, record_idx, concept, vals.
    """
    return page_records(cells, layout).where(~F.col("page_bad")).drop("page_bad")


def page_records(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``key_value_records`` with the pages that have a malformed colspan.

    Such a page has ``page_bad`` set, and rows for its malformed cells only, which are no records.

    The cells are shuffled once, by ``body_key``; every window here partitions by
    ``body_key`` (plus table) and the grouping keys start with it, so they all reuse that
    one exchange.  All windows are ordered by (table_idx, cell_idx), so one sort serves
    them all.  The value is parsed in projections before the aggregate: the collecting
    aggregate has no generated code, and parsing inside it would run the pattern match
    several times per cell.
    """
    c = classify_cells(cells.repartition(BODY), layout)
    by_cell = Window.partitionBy(BODY, "table_idx").orderBy("cell_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_page = Window.partitionBy(BODY).orderBy("table_idx", "cell_idx").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Cells before a table's first key have no record, so tables without a key drop out whole.
    c = (
        c.withColumn("record_idx", F.sum(F.col("is_key").cast("int")).over(by_cell) - 1)
        .withColumn("page_bad", F.max("bad_colspan").over(by_page))
        .where(F.col("bad_colspan") | (~F.col("page_bad") & (F.col("record_idx") >= 0)))
    )
    c = with_locale_value(
        c.withColumn("table_ord", F.dense_rank().over(Window.partitionBy(BODY).orderBy("table_idx"))), "text", "_v"
    ).withColumn("_value", F.when(~F.col("is_key"), F.struct("cell_idx", F.col("_v").alias("v"))))
    records = c.groupBy(BODY, "page_bad", "table_idx", "table_ord", "record_idx").agg(
        F.max(F.when(F.col("is_key"), F.col("text"))).alias("concept"),
        F.sort_array(F.collect_list("_value")).alias("_vals"),
    )
    return records.select(
        BODY,
        "page_bad",
        "table_idx",
        "table_ord",
        "record_idx",
        "concept",
        F.transform("_vals", lambda x: x["v"]).alias("vals"),
    )


def locale_cells(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every plain (non-key) cell with its text parsed as a decimal-comma number."""
    c = classify_cells(cells, layout).where(~F.col("is_key"))
    v = locale_value("text")
    return c.select(BODY, "table_idx", "cell_idx", "text", v["num"].alias("num"), v["txt"].alias("txt"))


def records_wide(records: DataFrame, width: int | None = None) -> DataFrame:
    """Records as a wide table: concept plus ``value_1..value_n`` padded with nulls.

    ``width`` defaults to the longest record, found with one aggregate.  Each value column
    is a ``struct(num, txt)``.  Meant for export; the jobs keep values as arrays.
    """
    if width is None:
        width = records.agg(F.max(F.size("vals"))).first()[0] or 0
    cols = [F.get(F.col("vals"), i).alias(f"value_{i + 1}") for i in range(width)]
    return records.select(BODY, "table_idx", "table_ord", "record_idx", "concept", *cols)


def promote_header(records: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Use each rate table's header record as names for the records below it.

    Spark schemas cannot take names from data, so the header stays data: one row per data
    record and position, with the header text found at that position and its
    UPPER_SNAKE_CASE column name.  Position 0 is the key column.
    """
    spec = F.array(
        F.struct(F.lit(1).alias("ord"), F.lit(layout.max_header_record).alias("hdr"),
                 F.lit(layout.max_first_record).alias("first")),
        F.struct(F.lit(2).alias("ord"), F.lit(layout.ref_header_record).alias("hdr"),
                 F.lit(layout.ref_first_record).alias("first")),
    )
    tables = records.where(F.col("table_ord").isin(1, 2))

    def cells_of(df: DataFrame) -> DataFrame:
        tokens = F.concat(
            F.array(F.struct(F.lit(None).cast("double").alias("num"), F.col("concept").alias("txt"))),
            F.col("vals"),
        )
        return df.select("*", F.posexplode(tokens).alias("position", "cell"))

    layout_rows = records.sparkSession.range(1).select(F.inline(spec))
    marked = tables.join(F.broadcast(layout_rows), F.col("table_ord") == F.col("ord"))
    headers = cells_of(marked.where(F.col("record_idx") == F.col("hdr"))).select(
        BODY,
        "table_idx",
        "position",
        F.coalesce(F.col("cell.txt"), F.col("cell.num").cast("string")).alias("header_text"),
    )
    data = cells_of(marked.where(F.col("record_idx") >= F.col("first"))).select(
        BODY, "table_idx", "table_ord", "record_idx", "position",
        F.col("cell.num").alias("num"), F.col("cell.txt").alias("txt"),
    )
    return data.join(headers, [BODY, "table_idx", "position"], "left").withColumn(
        "column_name", normalize_name("header_text")
    )


def for_snapshots(per_body: DataFrame, snapshots_of_bodies: DataFrame) -> DataFrame:
    """Expand per-body rows to every snapshot carrying that body.

    A hot body (one bulletin fetched very often) is a skewed join key; adaptive execution
    splits it on the snapshot side, whose rows are narrow.
    """
    return snapshots_of_bodies.join(per_body, BODY).drop(BODY)
