"""A second, tolerant reading of quarantined bulletins.

Pages that break the layout in small ways still carry their figures. This reading accepts such
breaks; on pages that the strict reading accepts it gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewire.functions.text import (
    INTEGER_PATTERN,
    SPANISH_MONTHS,
    WS,
    clean_text,
    round_rate,
    strip_accents,
    trim_ws,
    valid_period,
)
from ratewire.layout import DEFAULT_LAYOUT, Layout
from ratewire.operators import extract as X
from ratewire.operators import rates as R
from ratewire.operators.extract import BODY
from ratewire.plans.bulletins import Bulletins
from ratewire.session import materialize

#: Month names in calendar order, then other spellings with their month.
OTHER_SPELLINGS = {"setiembre": 9}


def tolerant_period(heading: Column | str) -> Column:
    """``YYYYMM`` of a heading with exactly one month name and one whole number, the year, in any
    order among other words; null for others."""
    text = F.col(heading) if isinstance(heading, str) else heading
    words = F.split(trim_ws(text), f"{WS}+")
    numbers = F.filter(words, lambda w: w.rlike(INTEGER_PATTERN))
    names = F.array(*map(F.lit, [*SPANISH_MONTHS, *OTHER_SPELLINGS]))
    calendar = F.array(*map(F.lit, [*range(1, 13), *OTHER_SPELLINGS.values()]))
    places = F.filter(
        F.transform(words, lambda w: F.array_position(names, F.lower(strip_accents(w))).cast("int")), lambda p: p > 0
    )
    month = F.lpad(F.get(calendar, F.get(places, 0) - 1).cast("string"), 2, "0")
    period = F.concat(F.get(numbers, 0), month).try_cast("int")
    return F.when((F.size(places) == 1) & (F.size(numbers) == 1) & valid_period(period), period)


def tolerant_rates(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The rates of page bodies, read with these allowances:

    * a colspan counts as the whole number that it starts with (``3px`` is 3), others as absent;
    * the first two tables with a key cell count, wherever they stand on the page;
    * the rate header matches in any case, and the month as in ``tolerant_period``;
    * a label and the number right behind it are a pair, and other tokens are skipped;
    * a missing record of term or other rates loses only its own rows.

    Bodies that lack anything else give no rows. Output: body_key, target (``max`` or ``other``),
    label, rate, ref_rate, category, period.
    """
    number = F.regexp_extract(trim_ws(F.col("colspan")), "^[+-]?[0-9]+", 0)
    records = materialize(X.key_value_records(cells.withColumn("colspan", number), layout))

    def of_record(table: int, record: int, value: Column) -> Column:
        return F.max(F.when((F.col("table_ord") == table) & (F.col("record_idx") == record), value))

    header = F.lower(F.get("vals", 0)["txt"])
    usable = records.groupBy(BODY).agg(
        of_record(1, layout.max_header_record, header).alias("max_header"),
        of_record(2, layout.ref_header_record, header).alias("ref_header"),
        of_record(1, layout.period_record, tolerant_period("concept")).alias("period"),
    ).where(
        (F.col("max_header") == layout.rate_header.lower()) & (F.col("ref_header") == layout.rate_header.lower())
        & F.col("period").isNotNull()
    ).select(BODY, "period")

    segments = R.segment_join(R.numeric_rows(R.record_slice(records, layout))).select(
        BODY, F.lit("max").alias("target"), F.col("segment").alias("label"), F.col("max_rate").alias("rate"), "ref_rate",
        F.lit(None).cast("string").alias("category"),
    )
    tokens = F.col("tokens")
    behind = F.transform(tokens, lambda t, i: F.struct(t["txt"].alias("label"), F.get(tokens, i + 1)["num"].alias("rate")))
    pairs = F.filter(behind, lambda p: p["label"].isNotNull() & p["rate"].isNotNull())
    others = R.keyword_tokens(records, layout).select(BODY, "record_idx", F.explode(pairs).alias("pair")).select(
        BODY, F.lit("other").alias("target"), clean_text("pair.label").alias("label"), round_rate("pair.rate").alias("rate"),
        F.lit(None).cast("double").alias("ref_rate"),
        F.when(F.col("record_idx") == layout.term_record, layout.term_category).otherwise(layout.other_category).alias("category"),
    )
    return segments.unionByName(others).join(usable, BODY)


def recover_quarantine(spark: SparkSession, snapshots: DataFrame, rates_path: str, quarantine_path: str) -> DataFrame:
    """Write the rates that quarantined snapshots give after all to ``rates_path``, and the snapshots
    that still give none, with the rule they broke first, to ``quarantine_path`` (both new tables).

    Returns the recovered rows: target, source_id, snapshot_id, label, rate, ref_rate, category,
    period. Only quarantined bodies are read again, each once however often it was fetched.
    """
    b = Bulletins(snapshots, reuse_results=True)
    rates = tolerant_rates(b.cells.join(b.body_rejects.select(BODY), BODY, "left_semi"), b.layout)
    X.for_snapshots(rates, b.page_bodies).select(
        "target", "source_id", "snapshot_id", "label", "rate", "ref_rate", "category", "period"
    ).write.parquet(rates_path)
    recovered = spark.read.parquet(rates_path)
    b.rejects().join(recovered.select("snapshot_id").distinct(), "snapshot_id", "left_anti").write.parquet(quarantine_path)
    return recovered
