"""Token counts of a byte-level BPE vocabulary by finite-state transducers.

Two transducers replace the tokenizer. The first reads kinds of characters and says where words
begin. It has eight states, so what a chunk of text does can be written down as a map from the
state before it to the state after it. The maps of all chunks are worked out side by side and
composed by a parallel prefix scan, which gives every chunk the state that it starts in.

The second reads the bytes of a word. Its transitions say by how many the tokens of the word grow
or shrink with a byte. They are compiled from the vocabulary's merges when they are first needed,
and each distinct word is read once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewire.llm.word_table import WordTable

#: Characters by what they mean for the beginning of words. An apostrophe may open a suffix of one
#: or two letters, like 's or 'll. A space before text belongs to the next word, other white space
#: before text stands alone, and further white space runs together.
LETTER, NUMBER, OTHER, SUFFIX_1, SUFFIX_2, SPACE, GAP, BLANK, END = range(9)
#: States by what the last character belongs to. After FREE, anything begins a word.
FREE, SPACED, LETTERS, NUMBERS, OTHERS, BLANKS, LAST_1, LAST_2 = range(8)
ENDING = 0x110000
CHUNK, WINDOW = 256, 1 << 20
#: Texts are read together up to about this many characters.
TOGETHER = 2_000_000


def word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a word begins, by character kind x 8 + state."""
    following, begins = np.zeros((9, 8), dtype=np.uint8), np.ones((9, 8), dtype=bool)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SUFFIX_1, OTHERS), (SUFFIX_2, OTHERS)):
        following[kind] = run
        begins[kind, [SPACED, run]] = False
    following[LETTER, [LAST_1, LAST_2]] = FREE, LAST_1
    begins[LETTER, [LAST_1, LAST_2]] = False
    alone = [s for s in range(8) if s not in (SPACED, OTHERS)]
    following[SUFFIX_1, alone], following[SUFFIX_2, alone] = LAST_1, LAST_2
    following[SPACE], following[GAP], following[BLANK], following[END] = SPACED, FREE, BLANKS, FREE
    begins[BLANK, BLANKS] = False
    return following.ravel(), begins.ravel()


def character_kinds(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Letters, numbers, white space and others as the tokenizer itself tells them apart: where
    each stretch of code points of one kind starts, and its kind. From the fourth plane on Unicode
    has none of the first three."""
    kinds = np.full(ENDING + 1, OTHER, dtype=np.uint8)
    kinds[ENDING] = END
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    for start in range(0, 4 << 16, 1 << 14):
        points = np.arange(start, start + (1 << 14))
        points = points[(points < 0xD800) | (points > 0xDFFF)]
        if not len(points):
            continue
        # Between a letter and a number: one of the two borders is missing beside its own kind.
        text = np.column_stack([np.full(len(points), ord("a")), points, np.full(len(points), ord("1"))])
        found = split(text.astype("<u4").tobytes().decode("utf-32-le"))
        borders = np.zeros(text.size, dtype=bool)
        borders[[place[0] for _, place in found]] = True
        borders = borders.reshape(-1, 3)
        kinds[points[~borders[:, 1]]] = LETTER
        kinds[points[~borders[:, 2]]] = NUMBER
    for point in range(4 << 16):
        if chr(point).isspace() and len(split(f"!{chr(point)}!")) > 1:
            kinds[point] = BLANK
    kinds[ord(" ")] = SPACE
    starts = np.flatnonzero(np.diff(kinds, prepend=255))
    return starts, kinds[starts]


class WordBorders:
    """Finds where words begin."""

    def __init__(self, starts: np.ndarray, kinds: np.ndarray):
        self.kinds = np.repeat(kinds, np.diff(starts, append=ENDING + 1))
        self.following, self.begins = word_transducer()

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The kinds of all characters but the last three, which are only looked ahead at."""
        kinds = self.kinds[codes]
        found, after = kinds[:-3].copy(), kinds[1:-2]
        text_next = (after != SPACE) & (after != BLANK) & (after != END)
        found[(found == SPACE) & ~text_next] = BLANK
        found[(found == BLANK) & text_next] = GAP
        quotes = np.flatnonzero(codes[:-3] == ord("'"))
        one, two = codes[quotes + 1], codes[quotes + 2]
        found[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SUFFIX_1
        pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        found[quotes[np.isin(one.astype(np.int64) << 32 | two, pairs)]] = SUFFIX_2
        return found

    def read(self, codes: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Where words begin in ``codes`` without the last three, read from ``state``, and the
        state after them."""
        symbols = self.symbols(codes)
        size = len(symbols)
        chunks = -(-size // CHUNK)
        padded = np.full(chunks * CHUNK, END, dtype=np.uint8)
        padded[:size] = symbols
        steps = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T).astype(np.int64) * 8
        # What each chunk makes of each state, and then of all chunks before it together.
        maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
        for step in steps:
            maps = self.following[step[:, None] + maps]
        reach = 1
        while reach < chunks:
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.int64), axis=1)
            reach *= 2
        states = np.concatenate([[state], maps[:-1, state]]).astype(np.uint8)
        begun = np.zeros(steps.shape, dtype=bool)
        last = (size - 1) % CHUNK
        for i, step in enumerate(steps):
            at = step + states
            begun[i], states = self.begins[at], self.following[at]
            if i == last:
                state = int(states[-1])
        return np.flatnonzero(begun.T.ravel()[:size]), state

    def find(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Where words begin in ``text``. At each of ``ends`` a text ends; words also begin there."""
        found, state = [], FREE
        for start in range(0, len(text), WINDOW):
            window = text[start : start + WINDOW + 3]
            codes = np.full(min(WINDOW, len(text) - start) + 3, ENDING, dtype=np.int64)
            codes[: len(window)] = np.frombuffer(window.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            a, b = np.searchsorted(ends, [start, start + len(codes)])
            codes[ends[a:b] - start] = ENDING
            begun, state = self.read(codes, state)
            found.append(begun + start)
        return np.concatenate([*found, [len(text)]]).astype(np.int64)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones stand for
    themselves, and the letters from 256 on for the others in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTransducer:
    """Counts the tokens of a word byte by byte.

    The tokens of a word are right if every two neighbours are what their own bytes would be
    merged to. So the last token of a longer word follows from the last tokens of its beginnings.
    A state holds the beginnings after which a token may still be under way: what has been read of
    it, the token before it and how many tokens have come since.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], most: int = 200_000):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.starts = {token[:n] for token in self.tokens for n in range(1, len(token) + 1)}
        self.most = most
        self.forget()

    def forget(self) -> None:
        start = (b"", ())
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.stay: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short word by applying one merge after the other."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(pairwise(parts)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def neighbours(self, before: bytes, token: bytes) -> bool:
        known = self.stay.get((before, token))
        if known is None:
            known = self.merged(before + token) == ([before, token] if before else [token])
            self.stay[before, token] = known
        return known

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the change in the number of tokens."""
        last, begun = self.states[state]
        under_way = [
            (read + bytes([byte]), before, since) for read, before, since in (*begun, (b"", last, 0))
        ]
        under_way = [x for x in under_way if x[0] in self.starts]
        last, since = next(
            (read, since) for read, before, since in under_way if read in self.tokens and self.neighbours(before, read)
        )
        more = 1 - since
        new = (last, tuple((read, before, since + more) for read, before, since in under_way))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        step = self.steps[state << 8 | byte] = (self.numbers[new], more)
        return step

    def count(self, word: str) -> int:
        if len(self.states) > self.most:
            self.forget()
        state = total = 0
        steps = self.steps
        for byte in word.encode("utf-8", "surrogatepass"):
            state, more = steps.get(state << 8 | byte) or self.compile(state, byte)
            total += more
        return total


class TokenCounter:
    """Counts the tokens of texts as the vocabulary's own tokenizer would make them."""

    def __init__(self, source: str, kinds: tuple[np.ndarray, np.ndarray]):
        vocabulary = json.loads(source)
        model, letters = vocabulary["model"], byte_letters()
        self.special = [x["content"] for x in vocabulary["added_tokens"]]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.transducer = MergeTransducer([tuple(bytes(map(letters.__getitem__, part)) for part in pair) for pair in pairs])
        self.borders = WordBorders(*kinds)
        self.words = WordTable(self.transducer.count)

    def pieces(self, text: str) -> list[str]:
        """``text`` cut at its special tokens."""
        found = [text]
        for token in self.special:
            found = [part for piece in found for part in piece.split(token)]
        return found

    def count_together(self, texts: list[str]) -> np.ndarray:
        pieces = [self.pieces(text) for text in texts]
        owners = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
        counts = np.array([len(p) - 1 for p in pieces])  # the special tokens themselves
        flat = [part for piece in pieces for part in piece]
        ends = np.cumsum([len(part) + 1 for part in flat]) - 1
        joined = "\n".join(flat) + "\n"
        begun = self.borders.find(joined, ends)
        tokens = np.fromiter((self.words[joined[a:b]] for a, b in pairwise(begun.tolist())), np.int64, len(begun) - 1)
        tokens[np.searchsorted(begun, ends)] = 0  # the ends are no words
        totals = np.concatenate([[0], np.cumsum(tokens)])[np.searchsorted(begun, ends)]
        np.add.at(counts, owners, np.diff(totals, prepend=0))
        self.words.trim()
        return counts

    def count(self, texts: list[str]) -> list[int]:
        counts, at = [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= TOGETHER):
                size += len(texts[end])
                end += 1
            counts += self.count_together(texts[at:end]).tolist()
            at = end
        return counts


def check_vocabulary(source: str) -> None:
    """Fail for vocabularies that other rules belong to."""
    vocabulary = json.loads(source)
    model, split = vocabulary["model"], vocabulary["pre_tokenizer"] or {}
    plain = all(not model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    bytewise = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    exact = not any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in vocabulary["added_tokens"])
    special = [x["content"] for x in vocabulary["added_tokens"]]
    apart = not any(a != b and a in b for a in special for b in special)
    if model["type"] != "BPE" or vocabulary["normalizer"] or not (plain and bytewise and exact and apart):
        raise ValueError("only plain byte-level BPE vocabularies can be compiled")


def count_tokens(docs: DataFrame, source: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``count_col``.

    ``source`` is the text of a byte-level BPE tokenizer file. Special tokens spelled out in a text
    count as one each; none are added. Null and empty texts have no tokens. All rows and other
    columns stay, and a column named ``count_col`` is replaced.
    """
    check_vocabulary(source)
    kinds = character_kinds(Tokenizer.from_str(source))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(source, kinds)
        for batch in batches:
            counts = counter.count([text or "" for text in batch.column(batch.num_columns - 1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], [*names, count_col])

    names = [c for c in docs.columns if c.lower() != count_col.lower()]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = kept.withColumn(count_col, F.lit(None).cast("long")).schema
    return docs.select(*kept.columns, F.col(text_col)).mapInArrow(count, schema)
