"""Every stage of the pipeline on rows planted among real documents.

All planted texts and credentials are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COPY = " ".join(f"the number {i} follows the number before it" for i in range(30))


@pytest.fixture(scope="module")
def docs(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/documents.parquet")


def planted(spark, docs, rows):
    """``docs`` with rows of (doc_id, text)."""
    new = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.unionByName(new, allowMissingColumns=True)


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_language_stage_drops_what_is_in_no_language(spark, docs, sf_mid):
    with_odd = planted(spark, docs, [(-1, "Привет, это короткий текст на русском языке. " * 5), (-2, None), (-3, "12 34")])
    kept = pipeline.known_language(spark, with_odd, sf_mid)
    assert kept.columns == docs.columns
    left = set(ids(kept))
    assert not left & {-1, -2, -3} and len(left) > 0.97 * docs.where("text rlike '[a-z]'").count()


def test_toxicity_stage_drops_marked_documents(spark, docs, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    left = set(ids(pipeline.not_toxic(spark, docs, sf_mid)))
    clean = set(ids(labels.where("toxic = 0")))
    assert len(left & clean) > 0.97 * len(clean) and len(left) < docs.count()


def test_one_of_each_group_of_copies_stays(spark, docs, sf_mid):
    rows = [(-1, COPY), (-2, COPY + " end"), (-2, COPY + " end"), (-3, COPY.upper()), (-4, COPY[: len(COPY) // 2])]
    rows += [(None, COPY), (None, COPY), (None, "alone"), (None, "alone"), (-9, None)]
    kept = pipeline.without_near_duplicates(spark, planted(spark, docs.where("false"), rows), sf_mid)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect())
    assert got == [(-9, ""), (-4, "the n"), (-3, "THE N"), (0, "alone")]


def test_secrets_are_blanked_out(spark, docs, sf_mid):
    kept = pipeline.without_secrets(spark, planted(spark, docs.where("false"), [(1, "password = hunter2hunter2 ok"), (2, None)]), sf_mid)
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(1, "[SECRET] ok", 11), (2, None, None)}


def test_whole_pipeline_on_full_and_empty_tables(spark, sf_small, tmp_path):
    packed = pipeline.run(spark, sf_small)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
