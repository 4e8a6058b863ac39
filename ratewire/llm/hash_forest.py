"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long hash string of random hyperplane sides. Vectors that share a
prefix form a node of the tree. A query descends to its longest matches in all trees and then
ascends in step, one character of the prefix at a time, until its nodes together hold enough
vectors; these are ranked by their exact inner products.

How many are enough depends on the data: few where vectors form clusters, most of them where they
are spread evenly. So it is measured first, on a bounded number of queries compared with all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratewire.llm.block_search import found_in_blocks
from ratewire.llm.storage import stored

BITS = 48
#: Rows that the hyperplanes are centred on, and queries that are compared with all rows.
CENTRED_ON, PROBES = 4096, 256
#: Nodes with prefixes up to this length are few enough to be broadcast: under 2 ** 13 a tree.
SHORT = 12
#: Trees are followed this many characters deeper than evenly spread vectors would need.
DEEPER = 8
NODE = ["tree", "length", "prefix"]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


@dataclass
class Hyperplanes:
    """Hash strings of ``trees`` trees, centred on ``sample``; no row is longer than ``longest``."""

    longest: float
    sample: np.ndarray
    trees: int

    def __post_init__(self) -> None:
        self.middle = self.level(self.sample, asks=False).mean(0)
        self.planes = np.random.default_rng(7).normal(size=(len(self.middle), self.trees * BITS))
        self.sample = None  # does not travel to the tasks

    def level(self, vectors: np.ndarray, asks: bool) -> np.ndarray:
        """With one more component all vectors are equally long, and the largest inner product is
        the smallest angle. Queries (``asks``) are stretched to that length instead."""
        squares = (vectors**2).sum(1)
        if asks:
            return np.column_stack([vectors * (self.longest / np.sqrt(squares))[:, None], np.zeros(len(vectors))])
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest**2 - squares))])

    def hashes(self, vectors: np.ndarray, asks: bool) -> np.ndarray:
        sides = ((self.level(vectors, asks) - self.middle) @ self.planes > 0).reshape(len(vectors), self.trees, BITS)
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def add_hashes(self, table: DataFrame, asks: bool) -> DataFrame:
        """(id, value, hashes) with a hash string per tree, as a whole number of BITS bits."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = self.hashes(as_matrix(batch.column("value")), asks)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found))], ["id", "value", "hashes"])

        return table.select("id", "value").mapInArrow(add, "id long, value array<double>, hashes array<long>")


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, value) of rows with an id and a vector that is neither null, empty nor zero and has
    only finite components; repeated rows count once."""
    vector = F.col(vector_col).cast("array<double>")
    return (
        table.select(F.col(id_col).cast("long").alias("id"), vector.alias("value"))
        .where("id is not null")
        .where(F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("value", lambda x: x != 0)).distinct()
    )


def first_places(table: DataFrame, n: int) -> DataFrame:
    """About twice ``n`` rows of a large table: those whose ids have the smallest hashes."""
    count = table.count()
    return table if count <= 4 * n else table.where(F.xxhash64("id") < 2**65 * n // count - 2**63)


def few_of(table: DataFrame, n: int) -> list:
    """Up to ``n`` rows, spread evenly and the same each time.

    Every task sends its own first ``n`` rows to Spark's driver, so most rows are left out before.
    """
    def first(rows: DataFrame) -> list:
        return rows.orderBy(F.xxhash64("id"), "id").limit(n).collect()

    few = first(first_places(table, n))
    return few if len(few) == n else first(table)


# -- how many candidates are enough ----------------------------------------------------------


def measured_need(rows: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """The smallest number of prefix matches with which a sample of ``queries`` finds ``recall`` of
    its true ``k`` nearest rows.

    Every task compares its rows with the sample, and hands on how many share prefixes of each
    length, and the nearest with the longest prefix shared in any tree.
    """
    sample = few_of(queries, PROBES)
    ids = np.array([r.id for r in sample])
    asked, strings = np.array([r.value for r in sample]), np.array([r.hashes for r in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = np.zeros((len(ids), BITS + 1), dtype=np.int64)
        scores, shared = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):  # bounds the memory of the comparison
                part = batch.slice(start, 512)
                own = np.asarray(part.column("hashes").flatten()).reshape(part.num_rows, -1)
                lengths = BITS - np.frexp((strings[:, None] ^ own[None]).astype(np.float64))[1]
                places = lengths + np.arange(len(ids))[:, None, None] * (BITS + 1)
                matches += np.bincount(places.ravel(), minlength=matches.size).reshape(matches.shape)
                near = asked @ as_matrix(part.column("value")).T
                near[ids[:, None] == np.asarray(part.column("id"))[None]] = -np.inf
                scores, shared = np.hstack([scores, near]), np.hstack([shared, lengths.max(2)])
                best = np.argsort(-scores, axis=1)[:, :k]
                scores, shared = np.take_along_axis(scores, best, 1), np.take_along_axis(shared, best, 1)
        query, length = np.nonzero(matches)
        yield pa.RecordBatch.from_pydict(
            {"query": query, "length": length, "matches": matches[query, length], "score": pa.nulls(len(query), pa.float64())}
        )
        query, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_pydict(
            {"query": query, "length": shared[query, place], "matches": pa.nulls(len(query), pa.int64()), "score": scores[query, place]}
        )

    if not sample:
        return k
    # With so many matches some tree has k rows besides the query's own.
    enough = strings.shape[-1] * (k + 1)
    seen = stored(rows.mapInArrow(compare, "query long, length long, matches long, score double"), "forest-probes")
    matches = np.zeros((len(ids), BITS + 1))
    for r in seen.where("score is null").groupBy("query", "length").agg(F.sum("matches").alias("n")).collect():
        matches[r.query, r.length] = r.n
    matches = matches[:, ::-1].cumsum(1)[:, ::-1]  # with a prefix of this length or longer
    nearest = Window.partitionBy("query").orderBy(F.desc("score"))
    true = seen.where("score is not null").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).collect()
    query, shared = np.array([(r.query, r.length) for r in true], dtype=np.int64).reshape(-1, 2).T
    while True:
        reached = np.maximum((matches >= enough).sum(1) - 1, 0)
        if not true or (shared >= reached[query]).mean() >= recall:
            return enough
        enough += enough // 4


# -- nodes -----------------------------------------------------------------------------------


def at_nodes(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join on the node. The few nodes near the root hold the most rows and are broadcast."""
    short = F.col("length") <= SHORT
    return places.where(short).join(F.broadcast(nodes.where(short)), NODE).unionByName(
        places.where(~short).join(nodes.where(~short), NODE)
    )


def on_paths(hashed: DataFrame, lengths: list[int], *columns: str) -> DataFrame:
    """Every row at its nodes with prefixes of the given lengths."""
    return hashed.select(*columns, F.posexplode("hashes").alias("tree", "hash")).select(
        *columns, "tree", "hash", F.explode(F.array(*map(F.lit, lengths))).alias("length")
    ).withColumn("prefix", F.expr(f"shiftright(hash, {BITS} - length)")).drop("hash")


def query_nodes(rows: DataFrame, queries: DataFrame, trees: int, enough: int) -> DataFrame:
    """The nodes that each query ends at: id, tree, length (the same in all trees), prefix, and the
    number of ``rows`` in the node."""
    depth = min(BITS, int(np.log2(1 + trees * rows.count() / enough)) + DEEPER)
    leaves = rows.select(F.posexplode("hashes").alias("tree", "hash")).groupBy(
        "tree", F.shiftright("hash", BITS - depth).alias("leaf")
    ).count()
    sizes = stored(
        leaves.select("tree", "leaf", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("length"))
        .groupBy("tree", "length", F.expr(f"shiftright(leaf, {depth} - length)").alias("prefix"))
        .agg(F.sum("count").alias("rows")), "forest-nodes",
    )
    met = stored(at_nodes(on_paths(queries, list(range(depth + 1)), "id"), sizes), "forest-paths")
    reached = met.groupBy("id", "length").agg(F.sum("rows").alias("matches")).groupBy("id").agg(
        F.coalesce(F.max(F.when(F.col("matches") >= enough, F.col("length"))), F.lit(0)).alias("length")
    )
    return met.join(reached, ["id", "length"])


# -- search ----------------------------------------------------------------------------------


def nearest_in(k: int) -> Callable:
    """An index for ``found_in_blocks``: the ``k`` largest inner products within a block."""

    def build(ids: pa.Array, vectors: pa.Array) -> Callable:
        own, matrix = np.asarray(ids), as_matrix(vectors)
        size = np.sqrt((matrix**2).sum(1).max())

        def find(query_ids: pa.Array, values: pa.Array) -> tuple[list, list, list]:
            asked, numbers, found, distances = as_matrix(values), [], [], []
            for start in range(0, len(asked), 256):  # bounds the memory of the products
                products = asked[start : start + 256] @ matrix.T
                for q, scores in enumerate(products, start):
                    scores[own == query_ids[q].as_py()] = -np.inf
                    last = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    # Rounding differs with the shape of the product, so the last place gets some
                    # room and what is kept is summed again in one fixed order.
                    room = 1e-12 * size * np.sqrt((asked[q] ** 2).sum())
                    near = np.nonzero((scores >= last - room) & (scores > -np.inf))[0]
                    exact = (matrix[near] * asked[q]).sum(1)
                    best = np.lexsort((own[near], -exact))[:k]
                    numbers += [q] * len(best)
                    found += own[near[best]].tolist()
                    distances += (-exact[best]).tolist()
            return numbers, found, distances

        return find

    return build


def nearest_vectors(
    table: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, recall: float = 0.95,
    rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``table`` found with the largest inner
    product, its own id left out.

    The search looks at as many prefix matches as a sample of the queries needs for ``recall``.
    A node with more than ``rows`` vectors is searched in several blocks. Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller id. Vectors that can't be compared (see
    ``usable_vectors``) take no part. All vectors must have the same length.
    """
    # Of equal vectors only the first k + 1 ids can be among the nearest of any query.
    equal = Window.partitionBy("value").orderBy("id")
    usable = usable_vectors(table, id_col, vector_col).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    usable = stored(usable.drop("copy"), "forest-vectors")
    squares = F.aggregate("value", F.lit(0.0), lambda total, x: total + x * x)
    longest = usable.agg(F.sqrt(F.max(squares))).first()[0]
    if longest is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    planes = Hyperplanes(longest, np.array([r.value for r in few_of(usable, CENTRED_ON)]), trees)
    hashed = stored(planes.add_hashes(usable, asks=False), "forest-rows")
    asking = stored(planes.add_hashes(usable_vectors(queries, id_col, vector_col), asks=True), "forest-queries")
    ends = stored(query_nodes(hashed, asking, trees, measured_need(hashed, asking, k, recall)), "forest-ends")

    blocks = F.ceil(F.col("rows") / rows)
    lengths = [r.length for r in ends.select("length").distinct().collect()]  # at most BITS + 1
    nodes = ends.select(*NODE, "rows").distinct()
    split = F.pmod(F.xxhash64("id"), blocks)
    candidates = at_nodes(on_paths(hashed, lengths or [0], "id", "value"), nodes).select(
        F.xxhash64(*NODE, split).alias("block"), F.lit(0).alias("asks"), "id", "value"
    )
    asked = ends.withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).join(
        asking.select("id", "value"), "id"
    ).select(F.xxhash64(*NODE, "split").alias("block"), F.lit(1).alias("asks"), "id", "value")
    found = found_in_blocks(candidates.union(asked), nearest_in(k)).distinct()  # trees find the same rows
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), (-F.col("distance")).alias("score")
    )
