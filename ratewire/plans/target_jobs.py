"""Jobs that look after the stored rate targets: repair them from the archive, hand them to
other readers, and check loans against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewire.functions.text import months_period, period_months
from ratewire.operators.extract import BODY
from ratewire.plans.bulletins import Bulletins
from ratewire.plans.extraction_queries import conform_other_rates, conform_segment_rates
from ratewire.session import materialize
from ratewire.sources import targets as TG
from ratewire.sources.tables import LOADED_MAX_RATES, LOADED_OTHER_RATES

SCHEMAS = {"max": LOADED_MAX_RATES, "other": LOADED_OTHER_RATES}
RATE = {"max": "max_rate", "other": "rate"}
#: The column names that readers of the original targets know.
EXPORT_NAMES = {
    "max": {
        "source_id": "source_id", "segment": "SEGMENTO_CREDITO", "max_rate": "TASA_EFECTIVA_MAXIMA",
        "ref_rate": "TASA_REFERENCIAL", "period": "PERIODO",
    },
    "other": {
        "source_id": "source_id", "label": "TASAS_REFERENCIALES", "rate": "TASA_PORCENTUAL",
        "category": "CATEGORIA", "period": "PERIODO",
    },
}


# -- repair --------------------------------------------------------------------------------


def latest_batches(b: Bulletins, target: str) -> DataFrame:
    """What the archive says a target should hold: for each publisher and month, all rows of
    the snapshot fetched last (ties: the larger id) that has rows for the target."""
    rows = b.body_segment_rates if target == "max" else b.body_other_rates
    latest = (
        b.page_bodies.join(rows.select(BODY, "period").distinct(), BODY)
        .groupBy("source_id", "period")
        .agg(F.max_by(BODY, F.struct("fetched_at", "snapshot_id")).alias(BODY))
    )
    batch = latest.join(rows.drop("period"), BODY)
    return conform_segment_rates(batch) if target == "max" else conform_other_rates(batch)


def repaired_rows(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """``batches``, and the stored rows of all other months, equal ones once."""
    restated = batches.select("source_id", "period").distinct()
    return batches.unionByName(stored.join(restated, ["source_id", "period"], "left_anti").distinct())


def repair_report(stored: DataFrame, repaired: DataFrame, rate: str) -> DataFrame:
    """Per publisher and month of ``repaired``: the rows before and after, the sum of the rates
    after, and whether the month was ``added``, ``kept`` or ``replaced``.

    Equal rows are counted first, so one aggregate compares both sides with their repeats.
    """
    before, after = F.sum("before"), F.sum("after")
    changes = (
        stored.withColumns({"before": F.lit(1), "after": F.lit(0)})
        .unionByName(repaired.withColumns({"before": F.lit(0), "after": F.lit(1)}))
        .groupBy(*stored.columns).agg(before.alias("before"), after.alias("after"))
    )
    return changes.groupBy("source_id", "period").agg(
        F.when(before == 0, "added")
        .when(F.max(F.col("before") != F.col("after")), "replaced").otherwise("kept").alias("action"),
        before.alias("stored_rows"),
        after.alias("rows"),
        F.sum(F.col(rate) * F.col("after")).cast("decimal(20,2)").alias("rate_total"),
    )


def repair_targets(spark: SparkSession, snapshots: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Bring the stored targets at ``paths`` (``max`` and ``other``) in line with the archive.

    Corrected months are restated, skipped ones added and batches stored twice dropped. A repaired
    target counts once it is written in full, and the old rows stay below it. Returns
    ``repair_report`` of both, with a target column. Repairing again keeps every month, so a
    repair that was stopped can be started again.
    """
    b = Bulletins(snapshots, reuse_results=True)
    reports, repaired = [], {}
    for target, path in paths.items():
        stored = TG.read_target(spark, path, SCHEMAS[target])
        if stored is None:
            stored = spark.createDataFrame([], SCHEMAS[target])
        repaired[path] = materialize(repaired_rows(stored, latest_batches(b, target)))
        report = materialize(repair_report(stored, repaired[path], RATE[target]))
        reports.append(report.select(F.lit(target).alias("target"), "*"))
    for path, rows in repaired.items():
        TG.rewrite(rows, path)
    return reduce(DataFrame.unionByName, reports).select(
        "target", "source_id", "period", "action", "stored_rows", "rows", "rate_total"
    )


# -- export --------------------------------------------------------------------------------


def check_names(columns: list[str], names: dict[str, str]) -> None:
    """Fail unless every column has an outgoing name of its own, whatever the case."""
    outgoing = [(names.get(c) or "").strip() for c in columns]
    if not all(outgoing):
        raise ValueError(f"no outgoing name for {[c for c, n in zip(columns, outgoing, strict=True) if not n]}")
    if len({n.casefold() for n in outgoing}) < len(outgoing):
        raise ValueError(f"outgoing names are not distinct: {outgoing}")


def export_targets(
    stored: dict[str, DataFrame], folder: str, names: dict[str, dict[str, str]] | None = None
) -> DataFrame:
    """Write the stored targets under ``folder`` with the column names their readers know.

    All rows are written as they are; wrong names fail before anything is. Returns control
    totals per target and month: rows, publishers and the sum of the rates.
    """
    names = names or EXPORT_NAMES
    for target, rows in stored.items():
        check_names(rows.columns, names.get(target, {}))
    totals = []
    for target, rows in stored.items():
        out = f"{folder.rstrip('/')}/{target}"
        rows.withColumnsRenamed(names[target]).write.parquet(out)
        # The totals describe what was written, by position, as names may be any.
        written = rows.sparkSession.read.parquet(out).toDF(*rows.columns)
        totals.append(written.groupBy(F.lit(target).alias("target"), "period").agg(
            F.count("*").alias("rows"),
            F.countDistinct("source_id").alias("sources"),
            F.sum(RATE[target]).cast("decimal(20,2)").alias("rate_total"),
        ))
    return reduce(DataFrame.unionByName, totals)


# -- loans ---------------------------------------------------------------------------------


def check_loan_caps(loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Each loan against the maximum rate in force when it was granted.

    ``loans`` has loan_id, source_id, segment, granted (YYYYMM) and rate; ``rates`` are the
    stored maximum rates. In force is the newest stored month not after ``granted``; of several
    rows the largest rate. Adds cap_period, cap and above, null where nothing was stored yet.
    The months of a publisher's segment travel as one short array, so each loan stays one row
    in a plain equality join, which adaptive execution can split or broadcast.
    """
    caps = (
        rates.groupBy("source_id", "segment", "period").agg(F.max("max_rate").alias("cap"))
        .groupBy("source_id", "segment").agg(F.collect_list(F.struct("period", "cap")).alias("caps"))
    )
    in_force = F.array_max(F.filter("caps", lambda x: x["period"] <= F.col("granted")))
    return loans.join(caps, ["source_id", "segment"], "left").withColumn("in_force", in_force).select(
        "loan_id", "source_id", "segment", "granted", "rate",
        F.col("in_force.period").alias("cap_period"), F.col("in_force.cap").alias("cap"),
        (F.col("rate") > F.col("in_force.cap")).alias("above"),
    )


def floating_interest(loans: DataFrame, rates: DataFrame, months: int = 12) -> DataFrame:
    """Interest of floating-rate loans over their first ``months`` months, the month of granting first.

    ``loans`` has loan_id, source_id, segment, granted (YYYYMM) and principal; ``rates`` are the
    stored maximum rates. Every month takes the referential rate of the newest stored month not
    after it; of several rows the largest. Months before any stored rate bear no interest.
    Adds priced_months, changes (months whose rate differs from the month before), last_rate and
    interest. As for the caps, a segment's months travel as one short array.
    """
    stored = (
        rates.where(F.col("ref_rate").isNotNull())
        .groupBy("source_id", "segment", "period").agg(F.max("ref_rate").alias("rate"))
        .groupBy("source_id", "segment").agg(F.collect_list(F.struct("period", "rate")).alias("stored"))
    )

    def in_force(i: Column) -> Column:
        month = months_period(period_months("granted") + i)
        return F.array_max(F.filter("stored", lambda x: x["period"] <= month))["rate"]

    priced = loans.join(stored, ["source_id", "segment"], "left").withColumn(
        "monthly", F.transform(F.sequence(F.lit(0), F.lit(months - 1)), in_force)
    )
    monthly = F.col("monthly")
    changed = F.filter(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.get(monthly, i) != F.get(monthly, i - 1))
    known = F.filter(monthly, lambda r: r.isNotNull())
    interest = F.aggregate(known, F.lit(0.0), lambda total, r: total + F.col("principal") * r.cast("double") / 1200)
    return priced.select(
        "loan_id", "source_id", "segment", "granted",
        F.size(known).alias("priced_months"), F.size(changed).alias("changes"),
        F.get(monthly, F.lit(months - 1)).alias("last_rate"), interest.alias("interest"),
    )
