"""Toxic documents and sentences by multiple-instance learning.

Only whole documents are labelled, and a single sentence can make one toxic. So a sentence's
score comes from its words, a document is toxic unless every sentence is harmless (noisy-or),
and the words' weights are trained through that combination from the documents' labels. The
sentence scores then show where the offence lies. What no known word explains counts once per
document, so harmless sentences add nothing however many there are, and weakly telling ones count
only beyond what clean text of that length holds by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratewire.llm.storage import stored
from ratewire.llm.word_table import WordTable

SENTENCE = re.compile(r"[^.!?\n]+")
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Sentences that score less are weak evidence, of which clean texts hold some by chance.
WEAK = 0.3
SENTENCES = "array<struct<start:int,end:int,score:double>>"


def word_features(word: str) -> tuple[str, ...]:
    """The words in ``word`` (punctuation separates) and their first letters, as stems."""
    found = []
    for part in NOT_LETTERS.split(word):
        if part:
            found.append(part)
            found += [f"{part[:n]}-" for n in range(3, 10) if len(part) > n]
    return tuple(found)


@dataclass
class ToxicWords:
    """How telling each word or stem is, its weight, and the score any document starts from.

    A word counts by its most telling feature alone, so that a stem and its forms share one
    weight.
    """

    weights: dict[str, tuple[float, float]]
    base: float
    #: Mean and variance of the weak evidence in a sentence of clean text.
    chance: tuple[float, float] = (0.0, 0.0)

    def harm(self, evidence: list[float], sentences: int) -> float:
        """-log(1 - score) of a text, from what each telling sentence adds to it.

        Weak evidence counts as far as it exceeds what clean text of that many sentences holds.
        """
        weak = [x for x in evidence if x < -np.log1p(-WEAK)]
        by_chance = self.chance[0] * sentences + 3 * np.sqrt(self.chance[1] * sentences)
        return float(np.logaddexp(0, self.base)) + sum(evidence) - min(sum(weak), by_chance)

    def table(self) -> WordTable:
        known, none = self.weights, (0.0, 0.0)
        starts = {feature[:3] for feature in known}

        def weight(word: str) -> float:
            # Most words are new and start like none of the features.
            letters = word if word[-1:].isalnum() else word[:-1]  # without a mark at the end
            if letters.isalpha() and letters[:3] not in starts:
                return 0.0
            return max((known.get(f, none) for f in word_features(word)), default=none)[1]

        return WordTable(weight)


def telling_features(sets: list[set[str]], labels: np.ndarray) -> dict[str, float]:
    """Features that mark documents labelled 1, by the root of their likelihood ratio, where
    that is beyond what the best of so many features would reach by chance."""
    seen = (Counter(), Counter())
    for found, label in zip(sets, labels, strict=True):
        seen[int(label)].update(found)
    share = labels.mean()
    chance = np.sqrt(2 * np.log(max(2, len(seen[0] | seen[1]))))
    telling = {}
    for feature, a in seen[1].items():
        b = seen[0][feature]
        if a > share * (a + b):
            ratio = a * np.log(a / (share * (a + b))) + (b * np.log(b / ((1 - share) * (a + b))) if b else 0)
            if np.sqrt(2 * ratio) > chance:
                telling[feature] = float(np.sqrt(2 * ratio))
    return telling


def train(
    documents: list[tuple[str, int]], shares: tuple[float, float] = (1, 1), steps: int = 300, rate: float = 0.1
) -> ToxicWords:
    """Fit weights on (text, label) pairs. Only words and stems that clearly mark documents
    labelled 1 carry weight, and no weight is negative: no word excuses another.

    ``shares`` says how much of each label's texts (0, 1) the pairs are. A label of which less
    is there counts for more, so that scores are right for all texts and not for the sample."""
    labels = np.array([label for _, label in documents], dtype=float)
    counts_for = 1 / np.array(shares)[labels.astype(int)]
    counts_for /= counts_for.mean()
    table = WordTable(word_features)
    sentences = [[s.split() for s in SENTENCE.findall(text.lower())] for text, _ in documents]
    telling = telling_features(
        [{f for words in parts for word in words for f in table[word]} for parts in sentences], labels
    )
    if not telling:
        return ToxicWords({}, -10.0)
    numbers = {f: i for i, f in enumerate(telling)}
    best = WordTable(
        lambda word: numbers.get(max(word_features(word), key=lambda f: telling.get(f, 0), default=""), -1)
    )
    # Sentences with a feature, as (sentence, feature) pairs; the others add nothing.
    owner, pairs = [], []
    for doc, parts in enumerate(sentences):
        for part in parts:
            if known := [f for f in map(best.__getitem__, part) if f >= 0]:
                pairs += [(len(owner), f) for f in known]
                owner.append(doc)
    owner, (row, column) = np.array(owner), np.array(pairs).T
    weights, base = np.full(len(numbers), 3.0), -5.0
    means, squares = np.zeros(len(numbers) + 1), np.zeros(len(numbers) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-base - np.bincount(row, weights[column], len(owner))))
        rest = 1 / (1 + np.exp(-base))
        # The base counts once; a sentence adds what its words raise its score above that.
        own = np.log1p(-np.minimum(score, 1 - 1e-9)) - np.log1p(-rest)
        harmless = np.bincount(owner, own, len(labels)) + np.log1p(-rest)
        p = np.clip(-np.expm1(harmless), 1e-9, 1)
        # The loss falls by (label - p) / p for each unit of a sentence's score, as
        # d log(1 - score) / d logit = -score.
        pull = counts_for * (p - labels) / p
        slope = pull[owner] * score
        gradient = np.append(
            np.bincount(column, slope[row], len(numbers)),
            (slope - pull[owner] * rest).sum() + pull.sum() * rest,
        ) / len(labels)
        means = 0.9 * means + 0.1 * gradient
        squares = 0.99 * squares + 0.01 * gradient**2
        move = rate * (means / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-8)
        weights, base = np.maximum(weights - move[:-1], 0), base - move[-1]
    added = np.logaddexp(0, base + np.bincount(row, weights[column], len(owner))) - np.logaddexp(0, base)
    weak = added[(labels[owner] == 0) & (added < -np.log1p(-WEAK))]
    clean = max(1, sum(len(parts) for parts, label in zip(sentences, labels, strict=True) if not label))
    mean = weak.sum() / clean
    chance = (float(mean), float((weak**2).sum() / clean - mean**2))
    return ToxicWords({f: (telling[f], float(weights[i])) for f, i in numbers.items()}, float(base), chance)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most: int = 1000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicWords:
    """Train on the labelled documents, up to ``most`` distinct texts of each label in the
    order of their hashes, weighted by how many texts they stand for. Null texts, ids and
    labels teach nothing."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "label in (0, 1)").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).where(F.col(text_col).isNotNull())
    first = Window.partitionBy("label").orderBy("hash")
    texts = stored(rows.join(marks, "id").groupBy("label", "hash").agg(F.min("id").alias("id")), "labelled-texts")
    sizes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    shares = tuple(min(1, most / sizes.get(label, 1)) for label in (0, 1))
    # At most 2 x ``most`` rows.
    chosen = texts.withColumn("n", F.row_number().over(first)).where(F.col("n") <= most)
    found = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
        .join(F.broadcast(chosen), ["id", "hash"]).select("hash", "text", "label").distinct()
        .orderBy("label", "hash").toArrow()
    )
    return train(list(zip(found["text"].to_pylist(), found["label"].to_pylist(), strict=True)), shares)


def score_toxicity(
    docs: DataFrame, model: ToxicWords, text_col: str = "text", offending: float = 0.3
) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_sentences, those that score ``offending`` or
    more, by their places in the text (end exclusive). Null and empty texts score 0 and have
    no sentences. All rows and other columns stay."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        rest = float(np.logaddexp(0, model.base))  # -log(1 - score) of a text without a known word
        for batch in batches:
            scores, places = [], []
            for text in batch.column(text_col).to_pylist():
                text = text or ""
                evidence, found, count = [], [], 0
                low = text.lower()
                if len(low) != len(text):  # a few capitals become two characters
                    low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
                for count, sentence in enumerate(SENTENCE.finditer(low), 1):
                    weight = sum(map(table.__getitem__, sentence[0].split()))
                    if weight:
                        own = float(np.logaddexp(0, model.base + weight))
                        evidence.append(own - rest)
                        if 1 - np.exp(-own) >= offending:
                            found.append({"start": sentence.start(), "end": sentence.end(), "score": 1 - np.exp(-own)})
                scores.append(float(-np.expm1(-model.harm(evidence, count))) if text else 0.0)
                places.append(found)
                table.trim()
            kept = [c for c in batch.schema.names if c not in added]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(scores, pa.float64()), pa.array(places, kind)],
                [*kept, *added],
            )

    added = ["toxicity", "toxic_sentences"]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    rest = docs.drop(*added)
    schema = rest.withColumns(
        {"toxicity": F.lit(None).cast("double"), "toxic_sentences": F.lit(None).cast(SENTENCES)}
    ).schema
    return rest.mapInArrow(score, schema)
