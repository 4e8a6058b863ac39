"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Every anchor is compared with every row, in cells of a bounded number of anchors and rows. The
products are exact and cheap, as several rows share one multiplication: their components are made
non-negative and put into separate fields of one wide integer, so that a sum of products with an
anchor's components holds the sums for all of them side by side (Kronecker's substitution).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratewire.llm.storage import stored
from ratewire.llm.vectors import finite, fixed_point, matrix

#: Floating point numbers hold whole numbers of so many bits exactly.
WIDE = 53
#: Anchors scored at once; bounds the memory of a task.
TOGETHER = 256
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of every anchor with every row (all whole numbers)."""
    width = anchors.shape[1]
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    low_anchor, low_row = min(0, int(anchors.min())), min(0, int(rows.min()))
    largest = (int(anchors.max()) - low_anchor) * (int(rows.max()) - low_row) * width
    bits = max(1, largest.bit_length())
    if bits > WIDE:  # too large to share a multiplication
        return anchors @ rows.T
    fields = WIDE // bits
    digits = np.zeros((-(-len(rows) // fields) * fields, width))
    digits[: len(rows)] = rows - low_row
    wide = np.tensordot(2.0 ** (bits * np.arange(fields)), digits.reshape(-1, fields, width), (0, 1))
    sums = ((anchors - low_anchor).astype(float) @ wide.T).astype(np.int64)
    places = bits * np.arange(fields)
    products = (sums[:, :, None] >> places & (1 << bits) - 1).reshape(len(anchors), -1)[:, : len(rows)]
    # Take back what the shifts to non-negative components added.
    return (
        products + low_row * anchors.sum(1)[:, None] + low_anchor * rows.sum(1) - width * low_anchor * low_row
    )


def largest(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` numbers in ``among`` with the largest scores; of equal ones the first."""
    if len(among) <= k:
        return among
    own = scores[among]
    last = np.partition(own, -k)[-k]
    above = among[own > last]
    return np.concatenate([above, among[own == last][: k - len(above)]])


def against_all(anchors: DataFrame, rows: DataFrame, find: Callable, anchor_block: int, row_block: int) -> DataFrame:
    """``find(anchors, rows)`` for every cell of a block of anchors and a block of rows."""
    across = max(1, -(-anchors.count() // anchor_block))
    down = max(1, -(-rows.count() // row_block))

    def cells(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both sides need the same types, as a long and an int go to different tasks.
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        columns = [F.col(c).alias(c) for c in table.columns]  # new ones, as both sides stem from one table
        return table.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    return (
        cells(anchors, "x", across, "y", down).groupBy("x", "y")
        .cogroup(cells(rows, "y", down, "x", across).groupBy("x", "y"))
        .applyInArrow(find, FOUND)
    )


def mine_hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    low: int = 50, high: int = 95, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    anchor_block: int = 16_384, row_block: int = 8192,
) -> DataFrame:
    """For every anchor and each of its ``positives`` nearest rows of the same label, the
    ``negatives`` nearest rows of other labels that score ``low`` to ``high`` percent of the
    positive.

    A score is the inner product of the vectors in fixed point (see ``fixed_point``) and must fit
    64 bits. Higher scores come first, ties by smaller id. ``is_anchor`` is a condition on the
    columns of ``table``. Returns anchor_id, positive_id, rank from 1, negative_id,
    positive_score and negative_score; anchors without a positive or negative have no rows.

    Rows without an id, a label or a finite vector take no part. Of several rows with one id the
    first by label and vector counts. Shorter vectors count as if they ended in zeros.
    """
    vector = F.col(vector_col)
    rows = stored(
        table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(vector))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_col).alias("label"), fixed_point(vector, scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))).alias("row"))
        .select("id", "row.*"),
        "labelled-vectors",
    )
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def scored(few: pa.Table, many: pa.Table):
        """(number in ``few``, ids, scores and whether the label is the anchor's) with ids in order."""
        many = many.sort_by("id")
        ids, vectors = np.asarray(many["id"]), matrix(many["vector"], width)
        kinds = pa.chunked_array([*few["label"].chunks, *many["label"].chunks]).combine_chunks().dictionary_encode()
        kinds = np.asarray(kinds.indices)
        own = matrix(few["vector"], width)
        for start in range(0, len(own), TOGETHER):
            for i, scores in enumerate(packed_products(own[start : start + TOGETHER], vectors), start):
                yield i, ids, scores, kinds[len(own) :] == kinds[i]

    def result(found: list[tuple]) -> pa.Table:
        names = [column.split()[0] for column in FOUND.split(", ")]
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})

    def same_label(few: pa.Table, many: pa.Table) -> pa.Table:
        found = []
        if few.num_rows and many.num_rows:
            anchor_ids = few["id"].to_pylist()
            for i, ids, scores, same in scored(few, many):
                best = largest(scores, np.flatnonzero(same & (ids != anchor_ids[i])), positives)
                found += [(anchor_ids[i], None, None, int(ids[n]), int(scores[n])) for n in best]
        return result(found)

    def other_label(few: pa.Table, many: pa.Table) -> pa.Table:
        found = []
        if few.num_rows and many.num_rows:
            anchor_ids, pairs = few["id"].to_pylist(), few["positives"].to_pylist()
            for i, ids, scores, same in scored(few, many):
                others = np.flatnonzero(~same)
                own = scores[others]
                for pair in pairs[i]:
                    # low * positive <= 100 * negative <= high * positive, in whole numbers
                    least, most = -(-low * pair["score"] // 100), high * pair["score"] // 100
                    best = largest(scores, others[(own >= least) & (own <= most)], negatives)
                    found += [(anchor_ids[i], pair["found_id"], pair["score"], int(ids[n]), int(scores[n])) for n in best]
        return result(found)

    def ranked(found: DataFrame, per: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*per).orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = ranked(against_all(anchors, rows, same_label, anchor_block, row_block), ["anchor_id"], positives)
    pairs = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    with_pairs = stored(anchors.join(pairs, "id"), "anchors")
    found = against_all(with_pairs, rows, other_label, anchor_block, row_block)
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
