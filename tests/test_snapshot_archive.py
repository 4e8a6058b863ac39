"""The compact snapshot archive. All pages here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewire.plans.snapshot_archive import compact_archive, restore_snapshots, unrestored
from ratewire.sources.tables import PAGE_SNAPSHOTS, read_table
from tests.pages import T0, snapshot_rows, snapshots_df
from tests.sqlcheck import spark_rows


def test_bodies_are_stored_once_and_belong_to_their_first_fetch(spark, tmp_path):
    july = (dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc) - T0).total_seconds() / 3600
    rows = snapshot_rows(["new", "old", ""], source_id=1)
    rows += snapshot_rows(["old", "new", "other"], source_id=2, start_id=10, status=500)  # same times
    rows += snapshot_rows(["unused", "old"], source_id=1, start_id=20, step_hours=july)[1:]
    rows.append((*rows[0][:6], None))
    rows.append(rows[0])  # a repeated row
    snaps = snapshots_df(spark, rows)
    paths = str(tmp_path / "bodies"), str(tmp_path / "fetches")
    got = sorted(map(tuple, compact_archive(spark, snaps, *paths).collect()))
    # At the first hour publisher 1 brings "new" and publisher 2 "old".
    assert got == [(1, 202506, 5, 9, 2, 3), (1, 202507, 1, 3, 0, 0), (2, 202506, 3, 11, 2, 8)]
    bodies, fetches = map(spark.read.parquet, paths)
    assert sorted(bytes(r.content) for r in bodies.collect()) == [b"", b"new", b"old", b"other"]
    assert "content" not in fetches.columns and fetches.count() == len(rows)
    assert spark_rows(restore_snapshots(bodies, fetches).select(*snaps.columns)) == spark_rows(snaps)


def test_damage_is_noticed(spark, tmp_path):
    snaps = snapshots_df(spark, snapshot_rows(["a", "a", "b"]))
    paths = str(tmp_path / "bodies"), str(tmp_path / "fetches")
    compact_archive(spark, snaps, *paths)
    bodies, fetches = map(spark.read.parquet, paths)

    def wrong(bodies, fetches):
        return {r.snapshot_id for r in unrestored(snaps, bodies, fetches).collect()}

    first = F.col("content") == F.lit(b"a")
    assert wrong(bodies, fetches) == set()
    assert wrong(bodies.where(~first), fetches) == {1, 2}
    assert wrong(bodies.withColumn("content", F.when(first, F.lit(b"A")).otherwise(F.col("content"))), fetches) == {1, 2}
    assert wrong(bodies, fetches.where("snapshot_id != 3")) == {3}
    assert wrong(bodies, fetches.union(fetches.where("snapshot_id = 3"))) == {3}


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_whole_archives_add_up(spark, tables, request, tmp_path):
    snaps = read_table(spark, request.getfixturevalue(tables), "page_snapshots")
    report = compact_archive(spark, snaps, str(tmp_path / "bodies"), str(tmp_path / "fetches"))
    sums = report.agg(*[F.sum(c) for c in ("fetches", "bytes", "new_bodies", "new_bytes")]).first()
    size = F.length("content")
    assert tuple(sums)[:3] == tuple(snaps.agg(F.count("*"), F.sum(size), F.countDistinct("content")).first())
    assert sums[3] == snaps.select("content").distinct().agg(F.sum(size)).first()[0]


def test_an_empty_archive(spark, tmp_path):
    snaps = spark.createDataFrame([], PAGE_SNAPSHOTS)
    assert not compact_archive(spark, snaps, str(tmp_path / "bodies"), str(tmp_path / "fetches")).collect()
