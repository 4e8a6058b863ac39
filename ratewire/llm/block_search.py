"""Searching all rows for a set of queries, block by block.

Candidates are dealt into blocks of bounded size. A task holds one block at a time, builds an
index over it and lets all queries pass by in batches, so that neither set has to fit into
memory. The best of every block are then ranked together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: An index takes (ids, values) of a block and finds (query number, id, distance) for queries.
Index = Callable[[pa.Array, pa.Array], Callable[[pa.Array, pa.Array], tuple[list, list, list]]]


def found_in_blocks(both: DataFrame, build: Index) -> DataFrame:
    """What the index of each block finds for the queries sent there: query_id, id, distance.

    ``both`` holds candidates (asks 0) and queries (asks 1) with columns block, asks, id, value.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, find = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            start = 0
            keys = list(zip(batch.column("block").to_pylist(), batch.column("asks").to_pylist(), strict=True))
            while start < len(keys):  # stretches of one block's candidates or queries
                end = start + 1
                while end < len(keys) and keys[end] == keys[start]:
                    end += 1
                part = table.slice(start, end - start)
                if keys[start][0] != block:
                    block, held, find = keys[start][0], [], None
                if keys[start][1] == 0:
                    held.append(part)
                elif held:
                    if find is None:
                        whole = pa.concat_tables(held).combine_chunks()
                        find = build(whole["id"].combine_chunks(), whole["value"].combine_chunks())
                    ids = part["id"].combine_chunks()
                    numbers, found, distances = find(ids, part["value"].combine_chunks())
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(numbers, pa.int64())), pa.array(found, pa.int64()), pa.array(distances, pa.float64())],
                        ["query_id", "id", "distance"],
                    )
                start = end

    return (
        both.repartition("block").sortWithinPartitions("block", "asks", "id")
        .mapInArrow(search, "query_id long, id long, distance double")
    )


def search_blocks(
    candidates: DataFrame, queries: DataFrame, build: Index, k: int, rows: int
) -> DataFrame:
    """The ``k`` nearest candidates of each query, by what the index finds in each block.

    Both tables have columns id and value; a query never finds the candidate with its own id.
    Returns query_id, rank, id, distance, nearest first and ties by smaller id. Without
    candidates or queries the result is empty.
    """
    blocks = -(-candidates.count() // rows)
    if not blocks:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    both = candidates.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "id", "value"
    ).union(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1), "id", "value")
    )

    found = found_in_blocks(both, build)
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance"
    )
