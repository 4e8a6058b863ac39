"""Extraction of a snapshot table, step by step, with per-snapshot outputs.

``Bulletins`` holds the lazily built DataFrames of one extraction so that every output
(segment rates, other rates, quarantine, the intermediate steps) is built from the same
fragments.  The parsed cells and the records are checkpointed, so the HTML parse and the
record windows run once however many outputs and branches read them.

Per-page work is keyed by the body hash and done once per distinct body; the results
are joined back to snapshots only at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewire.layout import DEFAULT_LAYOUT, Layout
from ratewire.operators import extract as X
from ratewire.operators import rates as R
from ratewire.operators.extract import BODY
from ratewire.session import materialize


@dataclass
class Bulletins:
    """All extraction steps over one snapshot table."""

    snapshots: DataFrame
    layout: Layout = field(default=DEFAULT_LAYOUT)
    # Checkpoint the parsed cells and the records, which feed many branches.  Turn off
    # for single-branch uses (the cells alone) where it would only add a write.
    shared: bool = True
    # Also checkpoint the small per-page results (quarantine reasons, rate rows, periods)
    # for jobs that read them many times, such as the ingest run.
    reuse_results: bool = False

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.reuse_results else df

    # -- pages and bodies -----------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return X.page_scan(self.snapshots)

    @cached_property
    def bodies(self) -> DataFrame:
        return X.distinct_bodies(self.pages)

    @cached_property
    def page_bodies(self) -> DataFrame:
        """snapshot_id, source_id, fetched_at, body_key of every page.

        Checkpointed when shared: every per-snapshot output joins it, and building it
        reads and hashes the bodies, which should happen once.
        """
        index = X.snapshot_bodies(self.pages)
        return materialize(index) if self.shared else index

    @cached_property
    def body_keys(self) -> DataFrame:
        """The distinct page bodies, as keys only."""
        return self.page_bodies.select(BODY).distinct()

    # -- cells, tables, records ------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        cells = X.html_cells(self.bodies)
        return materialize(cells) if self.shared else cells

    @cached_property
    def stats(self) -> DataFrame:
        return X.table_stats(self.cells, self.layout)

    @cached_property
    def key_tables(self) -> DataFrame:
        return self.stats.where((F.col("key_cells") > 0) & ~F.col("page_bad")).select(
            BODY, "table_idx", "key_cells", "cells"
        )

    @cached_property
    def ordinals(self) -> DataFrame:
        return X.table_ordinals(self.key_tables)

    @cached_property
    def records(self) -> DataFrame:
        records = X.key_value_records(self.cells, self.layout)
        return materialize(records) if self.shared else records

    # -- rates ---------------------------------------------------------------------
    @cached_property
    def slices(self) -> DataFrame:
        return R.record_slice(self.records, self.layout)

    @cached_property
    def numeric(self) -> DataFrame:
        return R.numeric_rows(self.slices)

    @cached_property
    def joined(self) -> DataFrame:
        return R.segment_join(self.numeric)

    @cached_property
    def periods(self) -> DataFrame:
        return self._keep(R.page_periods(self.records, self.layout))

    @cached_property
    def tokens(self) -> DataFrame:
        return R.keyword_tokens(self.records, self.layout)

    @cached_property
    def pairs(self) -> DataFrame:
        return R.label_value_pairs(self.tokens)

    @cached_property
    def body_checks(self) -> DataFrame:
        """Every body with its period and why it is unusable: body_key, period, reason (or null)."""
        return self._keep(R.body_checks(self.stats, self.records, self.pairs, self.page_bodies, self.layout))

    @cached_property
    def summaries(self) -> DataFrame:
        """``R.body_summaries`` of all bodies, for jobs that need the rows of few pages only.

        One pass from the parse to one row per body, which is all that is kept.
        """
        return materialize(R.body_summaries(X.page_records(X.html_cells(self.bodies), self.layout), self.layout))

    @cached_property
    def body_rejects(self) -> DataFrame:
        return self.body_checks.where(F.col("reason").isNotNull()).select(BODY, "reason")

    @cached_property
    def body_segment_rates(self) -> DataFrame:
        """Segment rows of usable bodies: body_key, segment, max_rate, ref_rate, period."""
        rows = R.stamp_period(self.joined, self.periods)
        return self._keep(
            rows.join(self.body_rejects, BODY, "left_anti").select(
                BODY, "segment", "max_rate", "ref_rate", "period", "max_record", "ref_record"
            )
        )

    @cached_property
    def body_other_rates(self) -> DataFrame:
        """Other-rate rows of usable bodies: body_key, label, rate, category, period."""
        rows = R.stamp_period(R.other_rate_rows(self.pairs, self.layout), self.periods)
        return self._keep(rows.join(self.body_rejects, BODY, "left_anti"))

    # -- per-snapshot outputs ----------------------------------------------------------
    def rejects(self) -> DataFrame:
        """Quarantine: snapshot_id, source_id, reason for every snapshot that yields no rates.

        Failed fetches come from the status alone.  Empty bodies are the status-200
        snapshots missing from the page index, found with an anti-join on narrow columns,
        so the body column is not read again.
        """
        s = self.snapshots.select("snapshot_id", "source_id", "http_status")
        failed = s.where(F.col("http_status") != 200).select(
            "snapshot_id",
            "source_id",
            F.concat(F.lit("http status "), F.col("http_status").cast("string")).alias("reason"),
        )
        empty = (
            s.where(F.col("http_status") == 200)
            .join(self.page_bodies.select("snapshot_id"), "snapshot_id", "left_anti")
            .select("snapshot_id", "source_id", F.lit("empty body").alias("reason"))
        )
        bad_pages = X.for_snapshots(self.body_rejects, self.page_bodies).select(
            "snapshot_id", "source_id", "reason"
        )
        return failed.unionByName(empty).unionByName(bad_pages)

    def fetches(self) -> DataFrame:
        """Every snapshot with what its page gives: snapshot_id, source_id, fetched_at, body_key, period,
        has_segments, has_others and reason, which tells why a snapshot is in quarantine (else null)."""
        known = F.col("has_segments").isNotNull()
        status = F.col("http_status")
        reason = (
            F.when(status != 200, F.concat(F.lit("http status "), status.cast("string")))
            .when((status == 200) & F.col(BODY).isNull(), F.lit("empty body"))
            .when(F.col(BODY).isNotNull() & ~known, F.lit(R.NO_RATE_TABLES))
            .otherwise(F.col("reason"))
        )
        return (
            X.fetched_bodies(self.snapshots)
            .join(self.summaries.drop("records"), BODY, "left")
            .select("snapshot_id", "source_id", "fetched_at", BODY, "period", "has_segments", "has_others", reason.alias("reason"))
        )

    def accepted_pages(self) -> DataFrame:
        """Page snapshots not in quarantine, with their period: snapshot_id, source_id, fetched_at, period."""
        periods = self.body_checks.where(F.col("reason").isNull()).select(BODY, "period")
        return X.for_snapshots(periods, self.page_bodies)

    def segment_rates(self) -> DataFrame:
        """source_id, snapshot_id, segment, max_rate, ref_rate, period of accepted pages."""
        return X.for_snapshots(self.body_segment_rates, self.page_bodies).select(
            "source_id", "snapshot_id", "segment", "max_rate", "ref_rate", "period"
        )

    def other_rates(self) -> DataFrame:
        """source_id, snapshot_id, label, rate, category, period of accepted pages."""
        return X.for_snapshots(self.body_other_rates, self.page_bodies).select(
            "source_id", "snapshot_id", "label", "rate", "category", "period"
        )

    def per_snapshot(self, per_body: DataFrame) -> DataFrame:
        """Expand any per-body intermediate to the snapshots carrying each body."""
        return X.for_snapshots(per_body, self.page_bodies.select("snapshot_id", BODY))
