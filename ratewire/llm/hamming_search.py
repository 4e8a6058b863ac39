"""Exact nearest binary codes by multi-index hashing.

A 64-bit code is cut into four segments, and each segment has a table from its value to the
codes that have it. Two codes at distance d agree to within d // 4 bits in some segment. So a
query looks up all segment values within radius 0, then 1 and so on, checks the codes it meets,
and may stop once its k-th distance is below 4 x (radius + 1): nothing nearer is left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewire.llm.block_search import search_blocks

SEGMENTS, BITS = 4, 16
VALUES = np.arange(1 << BITS)
#: Segment values by how many bits they have: what to flip at each radius.
FLIPS = [VALUES[np.bitwise_count(VALUES) == r] for r in range(BITS + 1)]


class SegmentTables:
    """For each segment the codes in order of its value, and where each value starts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = self.segments(codes)
        self.order = np.argsort(parts, axis=1, kind="stable")
        self.starts = np.array(
            [np.searchsorted(np.sort(p), np.arange((1 << BITS) + 1)) for p in parts]
        )

    @staticmethod
    def segments(codes: np.ndarray) -> np.ndarray:
        return np.array([(codes >> np.uint64(BITS * s)) & np.uint64((1 << BITS) - 1) for s in range(SEGMENTS)]).astype(np.int64)

    def nearest(self, query: np.uint64, k: int, left_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of all codes at the distance of the ``k``-th nearest or nearer,
        without those marked in ``left_out``."""
        parts = self.segments(np.array([query]))[:, 0]
        met = np.zeros(len(self.codes), dtype=bool)
        if left_out is not None:
            met[left_out] = True
        counts = np.zeros(64 + 1, dtype=np.int64)
        numbers, distances, kth = [], [], 64
        for radius in range(BITS + 1):
            for s in range(SEGMENTS):
                values = parts[s] ^ FLIPS[radius]
                begin, end = self.starts[s, values], self.starts[s, values + 1]
                full = end > begin
                begin, sizes = begin[full], (end - begin)[full]
                if not len(begin):
                    continue
                places = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found = self.order[s, places]
                found = found[~met[found]]
                met[found] = True
                far = np.bitwise_count(self.codes[found] ^ query).astype(np.int64)
                counts += np.bincount(far, minlength=65)
                numbers.append(found)
                distances.append(far)
            reached = np.cumsum(counts) >= k
            kth = int(reached.argmax()) if reached.any() else 64
            if kth < SEGMENTS * (radius + 1):
                break
        numbers, distances = np.concatenate([[], *numbers]).astype(np.int64), np.concatenate([[], *distances])
        return numbers[distances <= kth], distances[distances <= kth]


def sign_code(vector: Column) -> Column:
    """A 64-bit code of the signs of a vector's first 64 components; null for null vectors."""
    return F.aggregate(
        F.slice(vector, 1, 64), F.lit(0).cast("long"),
        lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long")),
    )


def nearest_codes(
    table: DataFrame, queries: DataFrame, k: int = 20, rows: int = 65536,
    id_col: str = "id", code_col: str = "code",
) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``table`` with the nearest 64-bit codes,
    its own id left out, exactly.

    ``rows`` codes share one set of segment tables. Returns query_id, rank from 1, id and
    distance; ties go to the smaller id. Rows with a null id or code take no part, and repeated
    rows count once.
    """

    def build(ids: pa.Array, codes: pa.Array) -> Callable:
        own = np.asarray(ids)
        tables = SegmentTables(np.asarray(codes).view(np.uint64))

        def find(query_ids: pa.Array, values: pa.Array) -> tuple[list, list, list]:
            numbers, found, distances = [], [], []
            for q, (asked, code) in enumerate(zip(query_ids.to_pylist(), np.asarray(values).view(np.uint64), strict=True)):
                near, far = tables.nearest(code, k, own == asked)
                near = own[near]
                best = np.lexsort((near, far))[:k]
                numbers += [q] * len(best)
                found += near[best].tolist()
                distances += far[best].tolist()
            return numbers, found, distances

        return find

    def usable(rows_: DataFrame) -> DataFrame:
        return rows_.select(
            F.col(id_col).cast("long").alias("id"), F.col(code_col).cast("long").alias("value")
        ).dropna().distinct()

    found = search_blocks(usable(table), usable(queries), build, k, rows)
    return found.withColumn("distance", F.col("distance").cast("int"))
