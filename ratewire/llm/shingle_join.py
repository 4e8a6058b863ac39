"""Documents that share nearly all their word shingles, found exactly.

The join has three steps, none of which compares all documents or all copies of one text:

1. A document's shingles become a set of hashes, and equal sets count as one from here on.
   Sets that differ in at most d shingles are equal in one of d + 1 parts, so the hashes of the
   parts bring all sets that may be linked together. Passages that many documents share do not,
   as a part holds shingles from all over the text. Sets with a common part are then compared by
   short sketches, so that only those that are nearly alike form a candidate group: chance
   meetings would else chain most of a large table into one.
2. Inside a group a T-occurrence search (DivideSkip) finds the sets that a given one is linked
   with: the short inverted lists are merged and counted, and only what may still reach the
   required overlap is looked up in the long ones. Large groups are dealt into blocks, and a
   task compares two of them.
3. The links are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratewire.llm.components import connected_components
from ratewire.llm.storage import stored

SETS = "doc_id long, n_shingles long, set_hash long, parts array<long>, sketch binary"
#: Texts are hashed together up to about this many bytes, which bounds the memory.
TOGETHER = 4_000_000
#: Rows, of 64 bits each, in the table that marks the documents of candidate groups.
WORDS = 2**17
ODD = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``words``-word shingles, with A-Z in lower
    case; fewer words make one shingle, and none an empty set."""
    raw = [t.encode("utf-8", "surrogatepass") + b" " for t in texts]
    sizes = np.cumsum([0, *map(len, raw)])
    data = LOWER[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    inside = ~IS_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return [np.array([], dtype=np.uint64)] * len(texts)
    ends = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
    lengths = ends - starts
    powers = np.full(lengths.max(), ODD, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    letters = data[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    word = mixed(np.add.reduceat(BYTES[letters] * powers[place], first) + lengths.astype(np.uint64))
    bounds = np.searchsorted(starts, sizes)
    sets = []
    n = max(0, len(word) - words + 1)
    joined = np.zeros(n, dtype=np.uint64)
    for i in range(words):
        joined = mixed(joined * ODD + word[i : i + n])
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            value = np.array([b - a], dtype=np.uint64)
            for w in word[a:b]:
                value = mixed(value * ODD + w)
            sets.append(value)
        else:
            sets.append(np.array([], dtype=np.uint64))
    return sets


def all_shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= TOGETHER):
            size += len(texts[end])
            end += 1
        yield from shingle_sets(texts[at:end], words)
        at = end


#: Sets are compared within bands of size; each band reaches 1.5 times as far as the last.
BANDS = [1]
while BANDS[-1] < 2**40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 3 // 2))


#: Sets of few parts have all of them compared, larger ones this many.
FEW, COMPARED = 24, 50


def first_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """So many of the set's first hashes that two linked sets always share one of them."""
    n = len(shingles)
    return np.sort(mixed(shingles))[: n - -(-percent * n // 100) + 1]


def part_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets with a similarity of ``percent`` have at least one in common.

    Spread over d + 1 parts, d differences leave more than a third of the parts untouched. So
    of many parts, ``COMPARED`` are enough to miss a link with a probability below 1e-8.
    """
    n, found = len(shingles), []
    band = int(np.searchsorted(BANDS, n, side="right")) - 1
    # A larger partner may be in the next band.
    for band_ in (band, band + 1) if 100 * n >= percent * BANDS[band + 1] else (band,):
        largest = BANDS[band_ + 1] - 1
        parts = 2 * largest * (100 - percent) // (100 + percent) + 1
        splits = [(np.uint64(band_ + 1), 0)]
        while splits:
            seed, depth = splits.pop()
            values = mixed(shingles ^ (seed * ODD))
            part = values % np.uint64(parts)
            if parts > FEW:
                values, part = values[part < COMPARED], part[part < COMPARED]
            order = np.argsort(part, kind="stable")
            filled, first = np.unique(part[order], return_index=True)
            if len(filled):
                sums = np.add.reduceat(mixed(values[order]), first)
                found.append(mixed(sums ^ mixed(filled + seed)))
            # Many sets have the same part empty. Where each part counts, split those anew.
            if parts <= FEW and len(filled) < parts:
                for empty in np.setdiff1d(np.arange(parts, dtype=np.uint64), filled):
                    own = mixed(seed * ODD + empty + np.array([1], dtype=np.uint64))
                    if depth < 2:
                        splits.append((own[0], depth + 1))
                    else:
                        found.append(own)
    return np.concatenate(found)


#: Bytes of a sketch; sets that share a part are compared by sketches if there are at most
#: ``MEETING`` of them, and about ``SKETCHES`` of them in a task's group.
BINS, MEETING, SKETCHES = 128, 500, 20_000


def sketch(shingles: np.ndarray) -> bytes:
    """A byte of the least hash in each of ``BINS`` bins, 0 for an empty one. Each shingle that
    only one of two sets holds makes one byte differ at most."""
    values = np.sort(mixed(shingles ^ ODD))
    filled, first = np.unique(values >> np.uint64(57), return_index=True)
    found = np.zeros(BINS, dtype=np.uint8)
    found[filled.astype(np.int64)] = values[first] % np.uint64(255) + np.uint64(1)
    return found.tobytes()


def maybe_linked(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int, exact: bool) -> np.ndarray:
    """Which of the sets with the sketches ``others`` may be linked with the set of sketch ``one``.

    Linked sets differ in so few shingles that the first test never fails. Of large sets, where it
    says little, linked ones fail the second with a probability below 1e-8.
    """
    differ = np.count_nonzero(others != one, axis=1)
    near = (100 + percent) * differ <= (100 - percent) * (sizes + size)
    if exact:
        return near
    filled = np.count_nonzero(others | one, axis=1)
    return near & ((sizes + size <= 4 * BINS) | (100 * differ <= (128 - percent) * filled))


def set_hash(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def describe_sets(docs: DataFrame, words: int, percent: int, exact: bool) -> DataFrame:
    """doc_id, n_shingles, a hash of the set, its part hashes and sketch (once per task and set)."""
    describing = first_shingles if exact else part_hashes

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            counts, hashes, parts, sketches = [], [], [], []
            with np.errstate(over="ignore"):
                for shingles in all_shingle_sets([t or "" for t in batch.column("text").to_pylist()], words):
                    own = set_hash(shingles)
                    counts.append(len(shingles))
                    hashes.append(own)
                    new = len(shingles) > 0 and own not in seen
                    parts.append(describing(shingles, percent).view(np.int64) if new else None)
                    sketches.append(sketch(shingles) if new else None)
                    seen.add(own)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.int64()),
                    pa.array(parts, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_hash", "parts", "sketch"],
            )

    return docs.mapInArrow(describe, SETS)


def candidate_links(sets: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links (a, b) between set hashes that join all sets which may be linked.

    Where more than ``MEETING`` sets share a part, each is tied to the first of them.
    """
    described = sets.where("parts is not null")
    sharing = Window.partitionBy("part")
    meetings = stored(
        described.select(F.explode("parts").alias("part"), "set_hash")
        .select("part", "set_hash", F.min("set_hash").over(sharing).alias("first"),
                F.max("set_hash").over(sharing).alias("last"), F.count("*").over(sharing).alias("sets"))
        .where("first <> last"),
        "meetings",
    )
    many = meetings.where(F.col("sets") > MEETING).select(F.col("set_hash").alias("a"), F.col("first").alias("b"))
    few = meetings.where(F.col("sets") <= MEETING)
    groups = few.count() // SKETCHES + 1

    def compare(table: pa.Table) -> pa.Table:
        part, own, sizes = (table.column(c).to_numpy() for c in ("part", "set_hash", "n_shingles"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, BINS)
        order = np.argsort(part, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            near, size = sketches[rows], sizes[rows]
            found += [
                (own[rows[a]], own[rows[b]])
                for a, b in spanning_pairs(len(rows), lambda one, left, near=near, size=size: left[
                    maybe_linked(near[one], size[one], near[left], size[left], percent, exact)
                ])
            ]
        a, b = zip(*set(found), strict=True) if found else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sketches = described.groupBy("set_hash").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    near = (
        few.select("part", "set_hash").distinct().join(sketches, "set_hash")
        .groupBy(F.pmod(F.xxhash64("part"), F.lit(groups))).applyInArrow(compare, "a long, b long")
    )
    return many.where("a <> b").union(near)


class InvertedLists:
    """For each shingle the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        self.shingles, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(numbers, kind="stable")
        self.lists = owners[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(self.shingles)))])
        self.held = np.split(numbers, np.cumsum(self.sizes)[:-1])

    def linked(self, one: int, wanted: np.ndarray) -> np.ndarray:
        """The sets marked in ``wanted`` that are linked with set number ``one``."""
        own = self.held[one]
        lengths = self.starts[own + 1] - self.starts[own]
        required = -(-self.percent * len(own) // 100)  # of any partner, at least
        skipped = min(required - 1, int(required / (0.01 * math.log2(lengths.max() + 1) + 1)))
        order = np.argsort(lengths, kind="stable")
        short, long = own[order[: len(own) - skipped]], own[order[len(own) - skipped :]]
        sizes = self.starts[short + 1] - self.starts[short]
        places = np.repeat(self.starts[short] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        shared = np.bincount(self.lists[places], minlength=len(self.sizes))
        near = np.flatnonzero((shared >= required - skipped) & wanted)
        if not len(near):
            return near
        shared = shared[near]
        for i, other in enumerate(near):  # probe the long lists
            at = np.searchsorted(self.held[other], long)
            shared[i] += np.count_nonzero(self.held[other][np.minimum(at, self.sizes[other] - 1)] == long)
        return near[100 * shared >= self.percent * (len(own) + self.sizes[near] - shared)]


def spanning_pairs(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of ``n`` items that are linked, directly or through others.

    ``linked`` picks those linked with an item from the given ones. An item that is reached once
    is not searched for again."""
    left, links = np.arange(n), []
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            found = linked(one, left)
            if len(found):
                left = np.setdiff1d(left, found, assume_unique=True)
                links += [(one, int(other)) for other in found]
                reached += found.tolist()
    return links


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of ``sets`` that are linked, directly or through others."""
    index = InvertedLists(sets, percent)

    def linked(one: int, left: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(sets), dtype=bool)
        wanted[left] = True
        return index.linked(one, wanted)

    return spanning_pairs(len(sets), linked)


def only_near(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose doc_id isn't in ``ids``, so that a join moves few texts.

    The ids are marked in a table of bits whose size is fixed: at most ``WORDS`` rows, which
    every task can hold whatever the number of documents.
    """
    def word(key: Column) -> Column:
        return F.pmod(F.shiftrightunsigned(F.xxhash64(key), 6), F.lit(WORDS))

    def bit(key: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key), F.lit(64)).cast("int"))

    key = F.col(ids.columns[0])
    marks = ids.groupBy(word(key).alias("word")).agg(F.bit_or(bit(key)).alias("bits"))
    own = F.col("doc_id")
    return docs.join(
        F.broadcast(marks), (word(own) == F.col("word")) & (F.col("bits").bitwiseAND(bit(own)) != 0), "left_semi"
    )


def join_similar(
    docs: DataFrame, words: int = 3, percent: int = 90, block: int = 2000, exact: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more; a component is named by its smallest id.
    Documents without words have no shingles and no links. Rows without an id get a count but no
    component. Repeated rows stay, and rows that share an id share a component only if their
    texts are linked.

    Of large sets only ``COMPARED`` parts are compared, which misses a link with a probability
    below 1e-8. With ``exact`` none is missed, but passages that many documents share then bring
    more sets together. Links below 67 percent are always found in the exact way.
    """
    exact = exact or percent < 67  # parts are compared with the next band of sizes only
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(describe_sets(docs, words, percent, exact), "shingle-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))

    # Step 1: sets that may be linked, directly or through others.
    candidates = candidate_links(sets, percent, exact)
    groups = stored(connected_components(candidates).join(classes, F.col("node") == F.col("set_hash")), "groups")

    # Step 2: compare the sets of a group, a task for every two blocks.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    members = (
        groups.join(sizes, "root")
        .select("first_id", "set_hash", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("first_id", "set_hash", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, texts, wanted = (table.column(c).to_pylist() for c in ("first_id", "text", "set_hash"))
        with np.errstate(over="ignore"):
            # Rows that share an id may have other texts than the one that is in this group.
            found = zip(ids, wanted, all_shingle_sets([t or "" for t in texts], words), strict=True)
            shingles = {(one, own): s for one, own, s in found if len(s) and set_hash(s) == own}
            links = spanning_links(list(shingles.values()), percent) if shingles else []
        names = [key[0] for key in shingles]
        return pa.table({
            "a": pa.array([names[x] for x, _ in links], pa.int64()), "b": pa.array([names[y] for _, y in links], pa.int64())
        })

    texts = only_near(docs, groups.select("first_id")).join(
        members, F.col("doc_id") == F.col("first_id")
    ).drop("doc_id")
    links = texts.groupBy("root", "low", "high").applyInArrow(compare, "a long, b long")

    # Step 3.
    roots = connected_components(links)
    named = classes.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("root", "first_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNull(), None).when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return sets.drop("parts", "sketch").join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )
