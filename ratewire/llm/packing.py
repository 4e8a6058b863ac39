"""Packing tokenized documents into sequences of one length with little padding.

A document's ids are cut into pieces no longer than a sequence. Only how many pieces there are
of each length decides how they share sequences (shortest-pack-first histogram packing): the
plan is made on that histogram, whose size the sequence length bounds, and pieces find their
places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from itertools import filterfalse
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ratewire.llm.storage import stored
from ratewire.llm.word_table import WordTable

#: A control character that stands between words which are encoded in one call.
BREAK = "\0"
#: So many words at most are encoded in one call.
TOGETHER = 10_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_into_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize every whole text, add ``end_id`` and cut the ids into pieces of ``capacity``.

    Returns a row per piece: doc_id, start (ids of the document before it), length, ids_crc32
    (over little-endian unsigned 32-bit ids) and doc_tokens. A null text counts as empty: one
    piece with the end id. Repeated rows give repeated pieces. The tokenizer must know
    every byte and drop white space, so that the ids of a text are those of its words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        model = tokenizer.model
        # Where letters are only put in lower case and never parted, the model alone gives their ids.
        letters = ascii_letters
        if tokenizer.normalizer:
            letters = tokenizer.normalizer.normalize_str(letters)
        if tokenizer.pre_tokenizer:
            letters = [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letters)]
        direct = letters == [ascii_letters.lower()]

        def encode(word: str) -> bytes:
            if direct and word.isascii() and word.isalpha():
                ids = [token.id for token in model.tokenize(word.lower())]
            else:
                ids = tokenizer.encode(word, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()

        table = WordTable(encode, most=1_000_000)
        end = np.array([end_id], dtype="<u4").tobytes()
        stop = tokenizer.encode(BREAK, add_special_tokens=False).ids

        def add_new(words: list[str]) -> None:
            """Encode the other words that the table lacks together: for one word, much of a
            call's time goes into the call itself."""
            new = [
                w for w in set(filterfalse(table.__contains__, words))
                if not (direct and w.isascii() and w.isalpha()) and len(w) <= table.longest and BREAK not in w
            ]
            for first in range(0, len(new), TOGETHER):
                some = new[first : first + TOGETHER]
                joined = f" {BREAK} ".join([*some, ""])
                encoded = tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0]
                ids = np.array(encoded.ids, dtype="<u4")
                data, start = ids.tobytes(), 0
                for word, stops in zip(some, (4 * np.flatnonzero(ids == stop[0])).tolist(), strict=True):
                    table[word] = data[start:stops]
                    start = stops + 4

        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                words = (text or "").replace("\n", " ").split(" ")
                if len(stop) == 1:
                    add_new(words)
                ids = b"".join(map(table.__getitem__, words)) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                table.trim()
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return wanted.mapInArrow(cut, PIECES)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first packing of ``histogram`` (pieces by length).

    Lengths are placed longest first, each into the open packs with the least in them, as many
    packs of one pattern at a time as there are pieces left. Returns slots (length, first rank,
    count, first sequence, offset): pieces of that length with ranks from ``first rank`` go to
    the sequences from ``first sequence`` on, one each, at ``offset``.
    """
    packs: list[tuple[int, int, int]] = []  # tokens used, first sequence, count
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, first, count = heapq.heappop(packs)
                taken, depth = min(count, left), 1
                if count > taken:
                    heapq.heappush(packs, (used, first + taken, count - taken))
            else:  # no open pack has room: open some that take as many such pieces as fit
                depth = min(capacity // length, left)
                used, first, taken = 0, sequences, left // depth
                sequences += taken
            for _ in range(depth):
                slots.append((length, rank, taken, first, used))
                used, rank, left = used + length, rank + taken, left - taken
            if used < capacity:
                heapq.heappush(packs, (used, first, taken))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset, gapless from 0 in each sequence.

    ``pieces`` has a length column with values from 1 to ``capacity`` and is read several
    times, so it should be a stored table. An empty table stays empty.
    """
    spark = pieces.sparkSession
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    # Pieces of one length are ranked in parts, as one length may hold a large share of them.
    parts = math.isqrt(sum(histogram.values())) + 1
    keys = [c for c in pieces.columns if c != "length"]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    slots = spark.createDataFrame(
        plan_packs(histogram, capacity),
        "slot_length long, first_rank long, slots long, first_sequence long, offset long",
    )
    in_part = Window.partitionBy("length", "part").orderBy(*keys)
    ranked = (
        dealt.withColumn("place", F.row_number().over(in_part) - 1)
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("slots")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096
) -> DataFrame:
    """Tokenize, cut and pack ``docs``: a row per piece with its sequence_id and offset."""
    pieces = stored(cut_into_pieces(docs, tokenizer_json, end_id, capacity), "pieces")
    return pack_pieces(pieces, capacity)
