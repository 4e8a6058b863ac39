"""SentencePiece encoding and decoding with a table of distinct marked words.

The model marks a space as U+2581 and none of its pieces has a marker after another
character. So merges never cross from one marked word (a run of markers and what follows up
to the next one) into another, and a text's ids are the ids of its marked words in order.
Each task segments a distinct marked word once, with the sentencepiece library, and joins the
ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewire.llm.word_table import WordTable

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


def words_are_separate(model: bytes) -> bool:
    """Whether no piece of the model crosses from one marked word into the next."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return not any(
        re.search(f"[^{MARK}]{MARK}", library.id_to_piece(i)) for i in range(library.vocab_size())
    )


def encode_texts(
    docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids"
) -> DataFrame:
    """``docs`` with the ids of each whole text and the end id, as ``sentencepiece`` gives them.

    A null text counts as empty and gets the end id alone. All columns and rows of ``docs``
    stay, repeated rows too; ``ids_col`` replaces a column of that name. The model must mark
    the start of a text, keep its spaces and pass ``words_are_separate``.
    """
    if not words_are_separate(model):
        raise ValueError("the model has pieces that cross white space; its words depend on each other")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        end = np.array([library.eos_id()], dtype=np.int32).tobytes()

        def segment(word: str) -> bytes:
            # The library puts a marker before any text that isn't empty: the word's own first one.
            ids = library.encode(word[1:]) if len(word) > 1 else [library.piece_to_id(MARK)]
            return np.array(ids, dtype=np.int32).tobytes()

        table = WordTable(segment)
        for batch in batches:
            rows, sizes = [], [0]
            for text in batch.column(text_col).to_pylist():
                words = MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else ()
                ids = b"".join(map(table.__getitem__, words)) + end
                rows.append(ids)
                sizes.append(len(ids) // 4)
                table.trim()
            values = pa.array(np.frombuffer(b"".join(rows), dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)
            kept = [c for c in batch.schema.names if c != ids_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), lists], [*kept, ids_col]
            )

    rest = docs.drop(ids_col)
    return rest.mapInArrow(encode, rest.withColumn(ids_col, F.lit(None).cast("array<int>")).schema)


def decode_ids(
    encoded: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded"
) -> DataFrame:
    """``encoded`` with each row's ids turned back into text; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            # One row's ids at a time: as Python numbers they take ten times the memory.
            texts = [
                library.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else ""
                for ids in batch.column(ids_col)
            ]
            kept = [c for c in batch.schema.names if c != text_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text_col]
            )

    rest = encoded.drop(text_col)
    return rest.mapInArrow(decode, rest.withColumn(text_col, F.lit(None).cast("string")).schema)
