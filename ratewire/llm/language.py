"""Language identification by cross-parsing entropy.

Each language is known by a suffix automaton of labelled text. A text is parsed from left to
right into the longest phrases that occur in that text; the language that needs the fewest
phrases for its length wins. Phrases from a small sample are shorter and count for less. The automata are tables of next states, so many texts are parsed
side by side, one character of each at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Long texts are parsed in stretches of this many characters, each on its own.
STRETCH = 256
#: Texts are parsed together up to about this many characters, which bounds the memory.
TOGETHER = 2_000_000
UNKNOWN = "und"
#: The limit of phrases a letter for languages whose passages have too few letters to learn it.
FEW, FEW_LIMIT = 1000, 0.6


WORD = re.compile(r"[^\W\d_]+")


def plain(text: str) -> str:
    """The words in lower case with one space between them; empty if there is no letter."""
    words = " ".join(WORD.findall(text.lower()))
    return words if any(map(str.isalpha, words)) else ""


#: Automata of up to so many states x symbols are kept as a whole table.
WHOLE = 4_000_000


class Transitions:
    """The next state for many states and symbols at once; 0 where there is none."""

    def __init__(self, following: list[dict[int, int]], width: int):
        self.width = np.int64(width)
        keys = np.array([state * width + symbol for state, row in enumerate(following) for symbol in row], dtype=np.int64)
        values = np.array([after for row in following for after in row.values()], dtype=np.int32)
        self.keys = None
        if len(following) * width <= WHOLE:
            self.values = np.zeros(len(following) * width, dtype=np.int32)
            self.values[keys] = values
        else:  # many letters: nearly all of the table would be empty
            order = np.argsort(keys)
            self.keys, self.values = np.append(keys[order], np.int64(2**62)), np.append(values[order], np.int32(0))

    def __call__(self, states: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
        wanted = states * self.width + symbols
        if self.keys is None:
            return self.values[wanted]
        places = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[places] == wanted, self.values[places], 0)


def suffix_automaton(text: str, symbols: dict[str, int]) -> Transitions:
    """Next state by state and symbol, for all phrases of ``text``; 1 is the start, 0 is none."""
    following: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in text:
        symbol, new = symbols[c], len(following)
        following.append({})
        link.append(1)
        length.append(length[last] + 1)
        state = last
        while state and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state:
            known = following[state][symbol]
            if length[known] == length[state] + 1:
                link[new] = known
            else:
                copy = len(following)
                following.append(dict(following[known]))
                link.append(link[known])
                length.append(length[state] + 1)
                link[known] = link[new] = copy
                while state and following[state].get(symbol) == known:
                    following[state][symbol] = copy
                    state = link[state]
        last = new
    return Transitions(following, len(symbols) + 1)


@dataclass
class Languages:
    """Labelled text by language, the phrases a letter up to which a text is in the language
    (any number if not given), and the automata that a task builds from the samples."""

    samples: dict[str, str]
    limits: dict[str, float] = field(default_factory=dict)

    def build(self) -> None:
        self.names = sorted(self.samples)
        letters = sorted({c for sample in self.samples.values() for c in sample})
        symbols = {c: i + 1 for i, c in enumerate(letters)}  # 0: in no sample
        self.codes = np.zeros(0x110000, dtype=np.uint8 if len(letters) < 256 else np.int32)
        self.codes[[ord(c) for c in letters]] = list(symbols.values())
        self.tables = [suffix_automaton(self.samples[name], symbols) for name in self.names]

        # A phrase is one of the places in the sample, or a letter that it lacks.
        sizes = np.array([len(self.samples[name]) for name in self.names])
        self.weights = np.log(sizes + len(letters))
        # As texts in a language are as rare as its sample is small, very short ones need more to be in it.
        self.rarity = np.log(sizes.max(initial=1) / sizes)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """How many phrases each text takes, by language."""
        sizes = np.array([len(t) for t in texts])
        codes = self.codes[np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)]
        owner = np.repeat(np.arange(len(texts)), -(-sizes // STRETCH))
        first = np.concatenate([np.arange(0, n, STRETCH) for n in sizes])
        length = np.minimum(sizes[owner] - first, STRETCH)
        begin = (np.cumsum(sizes) - sizes)[owner] + first
        order = np.argsort(-length, kind="stable")  # those still running stay in front
        owner, length, begin = owner[order], length[order], begin[order]
        running = np.searchsorted(-length, -np.arange(STRETCH), side="left")
        counts = np.zeros((len(texts), len(self.names)))
        for k, table in enumerate(self.tables):
            # From state 0 every symbol begins a phrase; so does what follows an unknown one.
            begun = np.zeros(len(order), dtype=np.int32)
            state = np.zeros(len(order), dtype=np.int32)
            for step in range(STRETCH):
                n = running[step]
                if not n:
                    break
                symbol = codes[begin[:n] + step]
                after = table(state[:n], symbol)
                none = after == 0
                begun[:n] += none
                state[:n] = np.where(none, table(1, symbol), after)
            counts[:, k] = np.bincount(owner, begun, len(texts))
        return counts

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """(language, score, whether the text fits it) of each text; ties go to the first name."""
        cleaned = [plain(t) for t in texts]
        known = [i for i, t in enumerate(cleaned) if t]
        found = [(UNKNOWN, 0.0, False)] * len(texts)
        if not known or not self.names:
            return found
        groups = np.cumsum([len(cleaned[i]) for i in known]) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(known)]
        counts = np.concatenate(
            [self.phrases([cleaned[i] for i in known[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)]
        )
        costs = counts * self.weights + self.rarity
        for i, row, count in zip(known, costs, counts, strict=True):
            best, size = int(row.argmin()), len(cleaned[i])
            # The fewer letters, the more chance there is in the count.
            fits = count[best] <= self.limits.get(self.names[best], np.inf) * size + 2 * np.sqrt(size)
            others = np.delete(row, best)
            score = float(1 - row[best] / (row[best] + others.min())) if len(others) else 1.0
            found[i] = (self.names[best], score, bool(fits))
        return found


def fitting_passages(passages: list[str], sample: int) -> tuple[list[str], float]:
    """The passages that are in the language of most, and the limit of phrases a letter for that.

    Each half of them is parsed against the other. The limit lies halfway between what they need
    and what their letters need in random order.
    """
    if len(passages) < 2 or sum(map(len, passages)) < FEW:
        return passages, FEW_LIMIT
    rng = np.random.default_rng(1)
    shuffled = ["".join(rng.permutation(list(text))) for text in passages]
    rates, random_rates = np.zeros(len(passages)), np.zeros(len(passages))
    sizes = np.array([len(text) for text in passages])
    for half in (0, 1):
        others = Languages({"": " ".join(passages[1 - half :: 2])[:sample]})
        others.build()
        rates[half::2] = others.phrases(passages[half::2])[:, 0] / sizes[half::2]
        random_rates[half::2] = others.phrases(shuffled[half::2])[:, 0] / sizes[half::2]
    limit = float(np.median(rates) + np.median(random_rates)) / 2
    fits = rates <= limit + 2 / np.sqrt(sizes)
    if fits.all() or not fits.any():
        return passages, limit
    # Without those that don't fit, others like them may stand out too.
    return fitting_passages([text for text, fit in zip(passages, fits, strict=True) if fit], sample)


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    texts: int = 150, passage: int = 1000, sample: int = 20_000,
) -> Languages:
    """Gather labelled text: of each language up to ``texts`` distinct texts in the order of
    their hashes, a ``passage`` from the middle of each, at most ``sample`` characters in all.

    Rows without text or language teach nothing, nor do passages unlike the others of their
    language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null"
    ).withColumn("hash", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("hash")
    chosen = (  # at most ``texts`` rows a language
        rows.select("lang", "hash").distinct()
        .withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts).drop("n")
    )
    middle = F.greatest(F.lit(1), ((F.length("text") - passage) / 2).cast("int"))
    found = (
        rows.join(F.broadcast(chosen), ["lang", "hash"])
        .groupBy("lang", "hash").agg(F.min(F.substring("text", middle, F.lit(passage))).alias("text"))
        .orderBy("lang", "hash").collect()
    )
    passages: dict[str, list[str]] = {}
    for row in found:
        if text := plain(row.text):
            passages.setdefault(row.lang, []).append(text)
    fitting = {lang: fitting_passages(own, sample) for lang, own in passages.items()}
    return Languages(
        {lang: " ".join(own)[:sample] for lang, (own, _) in fitting.items()},
        {lang: limit for lang, (_, limit) in fitting.items()},
    )


def identify_languages(docs: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1: how much better than the second best) and
    lang_fits (false for text that takes too many phrases to be in any of the languages).

    Texts that are null or have no letter get ``und``, 0 and false. All rows and other columns stay.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages.build()
        for batch in batches:
            found = languages.predict([t or "" for t in batch.column(text_col).to_pylist()])
            kept = [c for c in batch.schema.names if c not in added]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.bool_())], [*kept, *added],
            )

    added = ["lang_pred", "lang_score", "lang_fits"]
    rest = docs.drop(*added)
    schema = rest.withColumns({
        "lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double"), "lang_fits": F.lit(None).cast("boolean")
    }).schema
    return rest.mapInArrow(identify, schema)
