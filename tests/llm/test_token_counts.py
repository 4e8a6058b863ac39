"""Token counts against the tokenizer that the vocabulary is made for."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ratewire.llm import token_counts


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def counter(source):
    return token_counts.TokenCounter(source, token_counts.character_kinds(Tokenizer.from_str(source)))


def test_counts_equal_the_tokenizer(source, counter, monkeypatch):
    rng = random.Random(5)
    parts = list("aabest lldmrev''''   \n\t  1290!?.-é漢字😀 　ñ\r_\x1c\x85²ⅷ़") + [
        " the", " don't", "'ll", "'re", "'ve", "'LL", "<|endoftext|>", "<|endof"
    ]
    texts = ["", "  ", "'s", "x''s", "x's's", " 's", "a\n\nb", "end  ", "a" * 3000, " " * 700 + "x", "-" * 500]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 80))) for _ in range(4000)]
    texts.append("".join(texts))
    expected = [len(e.ids) for e in Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == expected
    # Borders must not depend on where the text is cut to be read.
    monkeypatch.setattr(token_counts, "WINDOW", 61)
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    assert counter.count(texts) == expected


def test_forgotten_transitions_are_compiled_again(counter):
    counts = [counter.transducer.count(word) for word in (" transducers", "zzyzx")]
    counter.transducer.forget()
    assert counts == [counter.transducer.count(word) for word in (" transducers", "zzyzx")]


def test_tables_with_odd_rows(spark, source):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Two words", "x"), (3, "Two words", "x")], "doc_id long, text string, n_tokens string")
    rows = token_counts.count_tokens(docs, source).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert token_counts.count_tokens(docs.where("false"), source).count() == 0


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.check_vocabulary(file.read())
