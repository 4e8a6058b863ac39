"""Hard negatives and whitening against brute-force versions, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewire.llm import hard_negatives, whitening

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_hard_negatives(rows, anchors):
    """(anchor, positive, rank, negative, scores) by comparing everything."""
    whole = {i: ([int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows}
    found = []
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(whole[a][0], v, strict=True)), i) for i, (v, _) in whole.items() if i != a)
        for positive, p in [(-s, i) for s, i in scores if whole[i][1] == whole[a][1]][:5]:
            near = [(i, -s) for s, i in scores if whole[i][1] != whole[a][1] and 50 * positive <= -100 * s <= 95 * positive]
            found += [(a, p, rank, i, positive, s) for rank, (i, s) in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 100_000])
def test_hard_negatives_equal_plain_search(spark, size):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=6) * size).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(i, rows[0][1], i % 3) for i in range(300, 360)]  # ties
    odd = [(400, None, 1), (450, [1.0] * 6, None), (None, [1.0] * 6, 1), (500, [float("nan")] * 6, 1), (550, [None] * 6, 1)]
    table = spark.createDataFrame(rows + odd + rows[:20], VECTORS).withColumn("id", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0, anchor_block=5, row_block=100)
    assert sorted(map(tuple, got.collect())) == plain_hard_negatives(rows, range(0, 360, 50))
    assert not hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True)).collect()


def test_blocks_meet_in_whichever_task_they_are(spark):
    rng = np.random.default_rng(12)
    rows = [(i, rng.normal(size=6).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(300)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # else so few rows all come to one task
    try:
        found = hard_negatives.mine_hard_negatives(
            spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0, anchor_block=3, row_block=100
        ).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(map(tuple, found)) == plain_hard_negatives(rows, range(0, 300, 50))


def test_rows_share_a_multiplication_exactly():
    rng = np.random.default_rng(9)
    for low, high in ((-3, 3), (-200, 150), (5, 9), (-9, -5), (0, 1), (-(2**25), 2**25)):
        a, b = rng.integers(low, high, (7, 64)), rng.integers(low, high, (11, 64))
        assert (hard_negatives.packed_products(a, b) == a @ b.T).all()


def test_components_are_eigenvectors():
    rng = np.random.default_rng(10)
    turn, _ = np.linalg.qr(rng.normal(size=(20, 20)))
    matrices = [np.zeros((3, 3)), np.eye(4), np.diag([1.0, 2, 3]), np.ones((6, 6)), np.array([[0, 1.0], [1, 0]])]
    matrices += [(turn * np.repeat([1, 1 + 1e-9, 2, 5], 5)) @ turn.T, (turn * 10.0 ** -np.arange(20)) @ turn.T]
    for a in matrices:
        values, vectors = whitening.principal_components(a)
        scale = np.abs(a).max() + 1e-300
        assert np.abs(values - np.linalg.eigvalsh(a)[::-1]).max() < 1e-13 * scale * len(a)
        assert np.abs(a @ vectors.T - vectors.T * values).max() < 1e-13 * scale * len(a)
        assert np.abs(vectors @ vectors.T - np.eye(len(a))).max() < 1e-13


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(11)
    rows = [(i, (rng.normal(size=5) * [3, 2, 1, 0.5, 0.1] + 7).astype(np.float32).tolist(), 1) for i in range(400)]
    odd = [(500, None, 1), (501, [1.0, None, 1.0, 1.0, 1.0], 1), (502, [float("inf")] * 5, 1)]
    table = spark.createDataFrame(rows + rows[:50] + odd, VECTORS).withColumn("whitened", F.lit("x"))
    model = whitening.fit_whitening(table)
    fit = np.array(sorted({tuple(int(np.floor(256 * float(x))) for x in v) for _, v, _ in rows}))
    assert model.n == len(fit) and (model.sums == fit.sum(0)).all() and model.identity_error < 1e-12
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    got = whitening.whiten(table, model).collect()
    assert len(got) == 450
    for row in got:
        x = [int(np.floor(256 * float(v))) for v in row.embedding]
        assert int(row.deviation) == sum((model.n * a - int(s)) ** 2 for a, s in zip(x, model.sums, strict=True))
        white = (np.array(x) - fit.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(row.whitened), np.abs(white), atol=1e-10)


def test_vectors_that_do_not_vary_are_not_whitened(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3 + [(2, [1.0, 2.0], 1)], VECTORS)
    model = whitening.fit_whitening(table)
    assert (model.n, model.identity_error) == (1, None)
    assert {tuple(r.whitened) for r in whitening.whiten(table, model).collect()} == {(None, None)}
    assert whitening.fit_whitening(table.where("false")) is None
