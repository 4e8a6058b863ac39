"""Jobs over the stored targets and the crawl log, with equivalent SQL where SQL can state the result.

The ``*_SQL`` constants compute the same results in plain SQL (DuckDB dialect) over the
tables registered as views under their own names; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewire.functions.text import months_period, period_months, utc_date, utc_month, valid_period
from ratewire.operators import gate as G
from ratewire.operators import profile as P
from ratewire.plans.extraction_queries import bulletins
from ratewire.session import materialize
from ratewire.sources.tables import read_table

# Base period used for a publisher with nothing stored and no base of its own.
DEFAULT_BASE_PERIOD = 0
# Schema name written into generated DDL.
DEFAULT_DDL_SCHEMA = "dbo"
# The two stored targets and their short names.
TARGETS = {"max": "loaded_max_rates", "other": "loaded_other_rates"}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- marks -------------------------------------------------------------------------------


def high_water_mark(
    spark: SparkSession, tables_dir: str, default_base: int = DEFAULT_BASE_PERIOD
) -> DataFrame:
    """Per publisher and target, the newest stored period and the mark used to gate loads."""
    sources = _t(spark, tables_dir, "rate_sources")
    parts = [
        G.high_water_marks(sources, _t(spark, tables_dir, table), target, default_base)
        for target, table in TARGETS.items()
    ]
    return parts[0].unionByName(parts[1])


HIGH_WATER_MARK_SQL = """
SELECT t.target, s.source_id, m.stored::INT AS stored,
       coalesce(m.stored, s.base_period, 0)::INT AS mark
FROM rate_sources s
CROSS JOIN (VALUES ('max'), ('other')) t(target)
LEFT JOIN (
  SELECT 'max' AS target, source_id, max(period) AS stored FROM loaded_max_rates GROUP BY source_id
  UNION ALL
  SELECT 'other', source_id, max(period) FROM loaded_other_rates GROUP BY source_id
) m ON m.target = t.target AND m.source_id = s.source_id
"""


# -- stored history ------------------------------------------------------------------------


def rate_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored segment rate next to the previous stored month's rate and the change."""
    rows = (
        _t(spark, tables_dir, "loaded_max_rates")
        .groupBy("source_id", "segment", "period")
        .agg(F.max("max_rate").alias("max_rate"))
    )
    w = Window.partitionBy("source_id", "segment").orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_rate = F.lag("max_rate").over(w)
    return rows.select(
        "source_id",
        "segment",
        "period",
        "max_rate",
        prev_period.alias("prev_period"),
        prev_rate.alias("prev_max_rate"),
    ).withColumn("change", (F.col("max_rate") - F.col("prev_max_rate")).cast("decimal(11,2)"))


RATE_MONTH_OVER_MONTH_SQL = """
WITH r AS (SELECT source_id, segment, period, max(max_rate) AS max_rate
           FROM loaded_max_rates GROUP BY ALL)
SELECT source_id, segment, period, max_rate,
       lag(period) OVER w AS prev_period, lag(max_rate) OVER w AS prev_max_rate,
       (max_rate - lag(max_rate) OVER w)::DECIMAL(11,2) AS change
FROM r WINDOW w AS (PARTITION BY source_id, segment ORDER BY period)
"""


def segment_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and segment across publishers: spread of maximum rates and gap to the referential."""
    d = _t(spark, tables_dir, "loaded_max_rates").distinct()
    gap = (F.col("max_rate") - F.col("ref_rate")).cast("double")
    return d.groupBy("period", "segment").agg(
        F.countDistinct("source_id").alias("sources"),
        F.min("max_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
        F.avg(F.col("max_rate").cast("double")).alias("avg_rate"),
        F.avg(gap).alias("avg_gap"),
    )


SEGMENT_RATE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM loaded_max_rates)
SELECT period, segment, count(DISTINCT source_id)::BIGINT AS sources,
       min(max_rate) AS min_rate, max(max_rate) AS max_rate,
       avg(max_rate::DOUBLE) AS avg_rate, avg((max_rate - ref_rate)::DOUBLE) AS avg_gap
FROM d GROUP BY period, segment
"""


def missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each publisher's stored history between its first and last month."""
    stored = _t(spark, tables_dir, "loaded_max_rates").where(valid_period("period"))
    months = stored.select("source_id", period_months("period").cast("int").alias("m")).distinct()
    span = months.groupBy("source_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi")).where(
        F.col("hi") - F.col("lo") >= 2
    )
    every = span.select("source_id", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("m"))
    gaps = every.join(months, ["source_id", "m"], "left_anti")
    month_index = F.col("m") - 1
    return gaps.select(
        "source_id",
        (F.floor(month_index / 12) * 100 + F.pmod(month_index, F.lit(12)) + 1).cast("int").alias("period"),
    )


MISSING_PERIODS_SQL = """
WITH m AS (SELECT DISTINCT source_id, (period // 100) * 12 + period % 100 AS m
           FROM loaded_max_rates WHERE period % 100 BETWEEN 1 AND 12),
s AS (SELECT source_id, min(m) AS lo, max(m) AS hi FROM m GROUP BY source_id),
e AS (SELECT source_id, unnest(range(lo + 1, hi)) AS m FROM s WHERE hi - lo >= 2)
SELECT source_id, (((m - 1) // 12) * 100 + ((m - 1) % 12) + 1)::INT AS period
FROM e WHERE (source_id, m) NOT IN (SELECT source_id, m FROM m)
"""


def current_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher and segment, the rates of its newest stored month."""
    d = _t(spark, tables_dir, "loaded_max_rates").distinct()
    # Struct ordering: newest period, then largest max_rate, then largest ref_rate (null lowest).
    best = F.max(F.struct("period", "max_rate", "ref_rate")).alias("best")
    return d.groupBy("source_id", "segment").agg(best).select(
        "source_id", "segment", "best.period", "best.max_rate", "best.ref_rate"
    )


CURRENT_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM loaded_max_rates),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id, segment
        ORDER BY period DESC, max_rate DESC, ref_rate DESC NULLS LAST) AS rn FROM d)
SELECT source_id, segment, period, max_rate, ref_rate FROM r WHERE rn = 1
"""


def target_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month batches stored more than once, per target, publisher and period."""
    parts = []
    for target, table in TARGETS.items():
        t = _t(spark, tables_dir, table)
        every = F.struct(*[F.col(c) for c in t.columns])
        parts.append(
            t.groupBy("source_id", "period")
            .agg(F.count(F.lit(1)).alias("stored_rows"), F.countDistinct(every).alias("distinct_rows"))
            .where(F.col("stored_rows") > F.col("distinct_rows"))
            .select(F.lit(target).alias("target"), "source_id", "period", "stored_rows", "distinct_rows")
        )
    return parts[0].unionByName(parts[1])


TARGET_DUPLICATES_SQL = """
SELECT 'max' AS target, source_id, period, count(*)::BIGINT AS stored_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_max_rates x
          WHERE x.source_id = t.source_id AND x.period = t.period))::BIGINT AS distinct_rows
FROM loaded_max_rates t GROUP BY source_id, period
HAVING count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_max_rates x
          WHERE x.source_id = t.source_id AND x.period = t.period))
UNION ALL
SELECT 'other', source_id, period, count(*)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_other_rates x
          WHERE x.source_id = t.source_id AND x.period = t.period))::BIGINT
FROM loaded_other_rates t GROUP BY source_id, period
HAVING count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_other_rates x
          WHERE x.source_id = t.source_id AND x.period = t.period))
"""


def segment_rate_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stored maximum rates per month and segment."""
    d = _t(spark, tables_dir, "loaded_max_rates").distinct()
    q = F.percentile_approx("max_rate", [0.5, 0.9], accuracy)
    return d.groupBy("period", "segment").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "period", "segment", "n",
        F.get("q", 0).cast("decimal(10,2)").alias("p50"),
        F.get("q", 1).cast("decimal(10,2)").alias("p90"),
    )


# -- profiles and types -----------------------------------------------------------------

PROFILED_TABLES = ["rate_sources", "loaded_max_rates", "loaded_other_rates"]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the stored tables profiled in one pass per table."""
    parts = [P.column_profile(_t(spark, tables_dir, name), name) for name in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def infer_sql_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A storage type for every profiled column."""
    return P.infer_sql_types(column_profile(spark, tables_dir))


def table_ddl(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_DDL_SCHEMA) -> DataFrame:
    """One CREATE TABLE statement per profiled table."""
    return P.table_ddl(infer_sql_types(spark, tables_dir), schema)


# -- crawl log -----------------------------------------------------------------------------


def _ok_pages(snaps: DataFrame) -> DataFrame:
    return snaps.where(
        (F.col("http_status") == 200) & F.col("content").isNotNull() & (F.length("content") > 0)
    )


def snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per publisher and distinct page body, keeping the first fetch.

    Bodies are compared by SHA-256, so the shuffle carries a 64-character key instead of
    the body; the first fetch is a struct minimum, combined map-side.
    """
    snaps = _ok_pages(_t(spark, tables_dir, "page_snapshots"))
    g = snaps.groupBy("source_id", F.sha2("content", 256).alias("body")).agg(
        F.min(F.struct("fetched_at", "snapshot_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return g.select(
        F.col("first.snapshot_id").alias("snapshot_id"),
        "source_id",
        F.col("first.fetched_at").alias("fetched_at"),
        "last_fetched",
        "copies",
    )


SNAPSHOT_DEDUP_SQL = """
WITH p AS (SELECT * FROM page_snapshots
           WHERE http_status = 200 AND content IS NOT NULL AND octet_length(content) > 0),
g AS (SELECT source_id, content, arg_min(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
             min(fetched_at) AS fetched_at, max(fetched_at) AS last_fetched, count(*)::BIGINT AS copies
      FROM p GROUP BY source_id, content)
SELECT snapshot_id, source_id, fetched_at, last_fetched, copies FROM g
"""


def fetch_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher and UTC day: fetches, failures, empty bodies, good fetches, distinct bodies."""
    s = _t(spark, tables_dir, "page_snapshots")
    failed = F.col("http_status") != 200
    empty = ~failed & (F.col("content").isNull() | (F.length("content") == 0))
    ok = ~failed & ~empty
    return s.select(
        "source_id",
        utc_date("fetched_at").alias("day"),
        failed.alias("f"),
        empty.alias("e"),
        ok.alias("o"),
        F.when(ok, F.sha2("content", 256)).alias("body"),
    ).groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.col("f").cast("long")).alias("failed"),
        F.sum(F.col("e").cast("long")).alias("empty"),
        F.sum(F.col("o").cast("long")).alias("ok"),
        F.countDistinct("body").alias("distinct_bodies"),
    )


FETCH_HEALTH_DAILY_SQL = """
SELECT source_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE http_status <> 200)::BIGINT AS failed,
       count(*) FILTER (WHERE http_status = 200 AND (content IS NULL OR octet_length(content) = 0))::BIGINT AS empty,
       count(*) FILTER (WHERE http_status = 200 AND content IS NOT NULL AND octet_length(content) > 0)::BIGINT AS ok,
       count(DISTINCT CASE WHEN http_status = 200 AND content IS NOT NULL AND octet_length(content) > 0
                           THEN content END)::BIGINT AS distinct_bodies
FROM page_snapshots GROUP BY ALL
"""


def distinct_bodies_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per fetch month: snapshots (exact) and distinct bodies (HyperLogLog, about 1% error)."""
    s = _ok_pages(_t(spark, tables_dir, "page_snapshots"))
    return s.groupBy(utc_month("fetched_at").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.approx_count_distinct("content", rsd).alias("distinct_bodies"),
    )


def source_freshness(
    spark: SparkSession, tables_dir: str, default_base: int = DEFAULT_BASE_PERIOD
) -> DataFrame:
    """Per publisher: newest fetch, newest accepted bulletin month, stored marks, months behind."""
    sources = _t(spark, tables_dir, "rate_sources")
    snaps = _t(spark, tables_dir, "page_snapshots")
    last_fetch = snaps.groupBy("source_id").agg(F.max("fetched_at").alias("last_fetch"))
    last_period = (
        bulletins(spark, tables_dir).accepted_pages().groupBy("source_id").agg(F.max("period").alias("last_period"))
    )
    marks = high_water_mark(spark, tables_dir, default_base)
    stored = marks.groupBy("source_id").agg(
        F.max(F.when(F.col("target") == "max", F.col("stored"))).alias("stored_max"),
        F.max(F.when(F.col("target") == "other", F.col("stored"))).alias("stored_other"),
    )
    j = sources.select("source_id").join(last_fetch, "source_id", "left").join(
        last_period, "source_id", "left"
    ).join(stored, "source_id", "left")
    behind = F.when(
        valid_period("last_period") & valid_period("stored_max"),
        (period_months("last_period") - period_months("stored_max")).cast("int"),
    )
    return j.select(
        "source_id", "last_fetch", "last_period", "stored_max", "stored_other", behind.alias("months_behind")
    )


def publisher_rate_spread(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Each stored maximum rate against the median of all publishers for that month and segment.

    Medians come from one approximate-percentile aggregate per (period, segment), joined
    back to the stored rows; ``deviation`` is the rate minus that median.
    """
    d = _t(spark, tables_dir, "loaded_max_rates").distinct()
    medians = d.groupBy("period", "segment").agg(
        F.percentile_approx(F.col("max_rate").cast("double"), 0.5, accuracy).alias("median_rate"),
        F.countDistinct("source_id").alias("publishers"),
    )
    return d.join(medians, ["period", "segment"]).select(
        "source_id",
        "segment",
        "period",
        F.col("max_rate").cast("double").alias("max_rate"),
        "median_rate",
        "publishers",
        (F.col("max_rate").cast("double") - F.col("median_rate")).alias("deviation"),
    )


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher and month, how often it was fetched and how often with a page.

    Months run without gaps from the first to the last fetch of any publisher, so a month
    without a row's worth of fetches shows a crawl outage and not a skipped bulletin.
    """
    ok = F.coalesce((F.col("http_status") == 200) & (F.length("content") > 0), F.lit(False))
    fetched = materialize(
        _t(spark, tables_dir, "page_snapshots")
        .groupBy("source_id", period_months(utc_month("fetched_at")).cast("int").alias("m"))
        .agg(F.count("*").alias("fetches"), F.sum(ok.cast("long")).alias("ok"))
    )
    first, last = fetched.agg(F.min("m"), F.max("m")).first()
    publishers = _t(spark, tables_dir, "rate_sources").select("source_id").union(fetched.select("source_id")).distinct()
    months = F.array().cast("array<int>") if first is None else F.sequence(F.lit(first), F.lit(last))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("fetches", "ok")}
    return (
        publishers.withColumn("m", F.explode(months)).join(fetched, ["source_id", "m"], "left").withColumns(counts)
        .select("source_id", months_period("m").alias("month"), "fetches", "ok", (F.col("fetches") > 0).alias("fetched"))
    )


def rate_index(rates: DataFrame) -> DataFrame:
    """A monthly index of stored maximum rates per segment that only true rate movements change.

    Each month is compared with the segment's month before it, over the publishers that have a rate
    in both (the largest, if there are several), and the ratios are chained from 100. A new chain
    begins where no publisher has both, or a sum is not above 0. Odd periods take no part.
    """
    own = rates.where(valid_period("period")).groupBy("segment", "source_id", "period").agg(
        F.max("max_rate").alias("rate")
    )
    by_month = Window.partitionBy("segment").orderBy("period")
    months = own.select("segment", "period").distinct().withColumn("before", F.lag("period").over(by_month))
    earlier = own.select("segment", "source_id", F.col("period").alias("before"), F.col("rate").alias("then"))
    sums = (
        own.join(months, ["segment", "period"]).join(earlier, ["segment", "source_id", "before"], "left")
        .groupBy("segment", "period").agg(
            F.count("then").alias("publishers"),
            F.sum(F.when(F.col("then").isNotNull(), F.col("rate"))).cast("double").alias("now"),
            F.sum("then").cast("double").alias("then"),
        )
    )
    goes_on = F.coalesce((F.col("now") > 0) & (F.col("then") > 0), F.lit(False))
    chained = sums.withColumn("ratio", F.when(goes_on, F.col("now") / F.col("then"))).withColumn(
        "chain", F.sum(F.col("ratio").isNull().cast("int")).over(by_month).cast("int")
    )
    in_chain = Window.partitionBy("segment", "chain").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return chained.select(
        "segment", "period", "chain", "publishers",
        (F.product(F.coalesce("ratio", F.lit(1.0))).over(in_chain) * 100).alias("rate_index"),
    )


def market_rate_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rate_index`` of the stored maximum rates."""
    return rate_index(_t(spark, tables_dir, "loaded_max_rates"))
