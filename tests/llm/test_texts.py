"""Operators on texts against brute-force versions, on rows made up for the tests."""

import base64
import os
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewire.llm import credentials, language, packing, sentence_pieces, toxicity
from ratewire.llm.main_text import main_text

# Made up, with nothing real in it: odd white space, markers, long words and repeated rows.
TEXTS = [
    None, "", " ", "  two  spaces ", "▁mark ▁▁ed", "line\nbreak\ttab", "é😀 ﬁ x　y", "a" * 3000,
    "The same row", "The same row", "<s> </s> <|endoftext|> it's 12 o'clock", "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    # "table" and "length" also name columns inside the operators.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_sentence_pieces_equal_the_library(docs):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.piece_ids == ids
        assert row.decoded == library.decode(ids)


def test_packing_keeps_every_id_once(docs):
    source = vocabulary("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(source)
    rows = packing.pack_documents(docs, source, capacity=100).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for row in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert not packing.pack_documents(docs.where("false"), source).collect()


def test_credentials_against_plain_search(spark):
    # Made-up credentials.
    key = "Ab1/" * 10
    texts = [
        None, "", "é😀 password: token: abcdefgh123 secret = 'zzzzzzzz99'", f"user_id=alice99 and {key} at https://db.example/x",
        f"{key} alone", f"user_id=alice99\n\n{key}", "AKIA" + "A" * 12 + " AKIA1 " + "0a" * 16, "token=12345678 " * 600,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {name: F.lit("kept") for name in ("_low", "_weak", "_spans")}
    )
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    weak = {}
    for row in credentials.find_credentials(docs).collect():
        text = row.text or ""
        expected = sorted(
            [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
            + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
            + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        )
        found = [tuple(x) for x in row.credentials]
        assert [x for x in found if x[1] < credentials.STRONG] == expected
        weak[row.doc_id] = [credentials.KINDS[x[1]] for x in found if x[1] >= credentials.STRONG]
    assert {k: v for k, v in weak.items() if v} == {3: ["identifier", "secret", "endpoint"]}
    redacted = credentials.redact_credentials(docs)
    assert redacted.columns == docs.columns
    clean = {r.doc_id: r.text for r in redacted.where("_low = 'kept' and _weak = 'kept' and _spans = 'kept'").collect()}
    assert clean[3] == "user_id=alice99 and".replace("user_id=alice99", "[SECRET]") + " [SECRET] at [SECRET]"
    assert clean[0] is None and clean[4] == texts[4]


def test_languages_of_held_out_text(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    learned = language.learn_languages(docs.where("doc_id % 4 <> 0"))
    rows = language.identify_languages(docs.where("doc_id % 4 = 0"), learned).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ²!",)], "text string")
    assert {(r.lang_pred, r.lang_score) for r in language.identify_languages(odd, learned).collect()} == {("und", 0.0)}


def test_a_tiny_language_leaves_the_others_their_samples(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    # A made-up language of one text.
    tiny = spark.createDataFrame([(-1, "hello world", "xx")], docs.schema)
    learned = language.learn_languages(docs.where("doc_id % 4 <> 0").union(tiny))
    assert len(learned.samples.pop("xx")) == 11 and min(map(len, learned.samples.values())) > 10_000
    learned.samples["xx"] = "hello world"
    rows = language.identify_languages(docs.where("doc_id % 4 = 0").union(tiny), learned).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert [r.doc_id for r in rows if r.lang_pred == "xx"] == [-1]


def test_text_in_no_known_language_is_rejected(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang").where("text rlike '[a-z]'")
    # Made up: encoded data, random letters and a language without a sample, all labelled as English.
    rng = np.random.default_rng(6)
    odd = [base64.b64encode(rng.bytes(900)).decode() for _ in range(20)]
    odd += ["".join(rng.choice(list("etaoinshrdlu   "), 900)) for _ in range(20)]
    odd += ["Привет, это короткий текст на русском языке. " * 5, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 3]
    rows = [(-1 - i, text, "en") for i, text in enumerate(odd)] + [(-100, "hello world", "xx")]
    both = docs.union(spark.createDataFrame(rows, docs.schema))
    found = language.identify_languages(both, language.learn_languages(both)).collect()
    assert {r.doc_id for r in found if not r.lang_fits} == {-1 - i for i in range(len(odd))}
    assert language.UNKNOWN not in {r.lang_pred for r in found}  # there are letters, so one is the nearest


def test_many_letters_take_little_memory():
    # Made up: a language of 6000 characters beside one of few.
    han = "".join(map(chr, 0x4E00 + np.random.default_rng(3).integers(0, 6000, 20_000)))
    known = language.Languages({"a": "abracadabra " * 50, "c": han})
    known.build()
    assert sum(t.values.nbytes + (0 if t.keys is None else t.keys.nbytes) for t in known.tables) < 60_000_000
    assert [x[0] for x in known.predict([han[500:700], "abra", han[:30]])] == ["c", "a", "c"]


def test_predictions_do_not_depend_on_the_stretches(spark, sf_mid, monkeypatch):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    learned = language.learn_languages(docs.where("doc_id % 4 <> 0"))
    texts = [r.text or "" for r in docs.where("doc_id % 4 = 0").limit(150).collect()]
    learned.build()
    short = learned.predict(texts)
    monkeypatch.setattr(language, "STRETCH", 1 << 18)  # longer than every text
    assert [(x[0], x[2]) for x in learned.predict(texts)] == [(x[0], x[2]) for x in short]


@pytest.mark.parametrize("whole", [0, 10**6])
def test_phrases_are_the_longest_matches(monkeypatch, whole):
    monkeypatch.setattr(language, "WHOLE", whole)
    known = language.Languages({"a": "abracadabra", "b": "banana band"})
    known.build()

    def parse(text, sample):
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
        return count

    texts = ["abra banana", "cadabra", "zzz", "band and bad"]
    assert known.phrases(texts).tolist() == [[parse(t, known.samples[k]) for k in "ab"] for t in texts]


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up words; "vrk" stems mark the toxic documents.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        sentences = [" ".join(f"w{n}" for n in rng.integers(0, 500, 8)) for _ in range(5)]
        if i % 4 == 0:
            sentences[2] += f" vrk{'abcdefgh'[i % 8]}o"
        rows.append((". ".join(sentences), int(i % 4 == 0)))
    model = toxicity.train(rows[:300])
    docs = spark.createDataFrame([*rows[300:], (None, 0), ("", 0)], "text string, label int")
    for row in toxicity.score_toxicity(docs, model).collect():
        assert (row.toxicity >= 0.3) == bool(row.label)
        assert all("vrk" in row.text[s.start : s.end] for s in row.toxic_sentences)
        assert len(row.toxic_sentences) == row.label


def test_main_text_of_a_page():
    page = """<html><head><title>No</title><style>p{}</style></head><body><header>Top</header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><script>var t="</p>";</script>
      <p>First<br>line <b>bold<p>Short.</article><div id="comments"><p>I disagree</p></div><footer>&copy;</footer>"""
    assert main_text(page) == "A & B\n\nFirst line bold\n\nShort."
    assert main_text("") == "" and main_text("just text") == "just text"


def test_names_that_contain_a_listed_word_lose_no_text():
    text = "<h1>Title</h1><p>The first paragraph.</p>"
    for page in (
        f'<main class="no-sidebar">{text}</main>', f'<article class="post has-sidebar">{text}</article>',
        f'<main class="sidebar">{text}</main>', f'<div class="sidebar"><article>{text}</article></div>',
        '<article><div class="entry-header"><h1>Title</h1></div><p>The first paragraph.</article>',
        '<article><div class="post-header"><h2>Title</h2></div><p>The first paragraph.</article>',
        '<article><div class="header"><h1>Title</h1></div><p>The first paragraph.</article>',
        '<article><h2 id="related">Title</h2><div class="footnotes"><p>The first paragraph.</div></article>',
        '<article><h2 id="related-work">Title</h2><p>The first paragraph.</article>',
        f'<article>{text}</article><div id="comments"><article class="comment"><p>I disagree</article></div>',
        f'<article>{text}<div class="related-posts"><h3>More</h3></div><div class="ad">Buy</div></article>',
    ):
        assert main_text(page) == "Title\n\nThe first paragraph.", page


def test_toxicity_scores_fit_all_texts_and_not_the_sample():
    """A made-up word in 30 toxic texts and 10 harmless ones, which stand for 10 or for 100."""
    pairs = [("zorp", 1)] * 30 + [("zorp", 0)] * 10 + [("calm", 0)] * 90
    for share, expected in ((1, 30 / 40), (0.1, 30 / 130)):
        model = toxicity.train(pairs, (share, 1))
        logit = model.base + model.table()["zorp"]
        assert abs(1 / (1 + np.exp(-logit)) - expected) < 0.05


def test_length_alone_makes_no_text_toxic(spark):
    """Made-up texts; some of those marked toxic hold no telling word."""
    pairs = [("zorp here. calm day", 1)] * 40 + [("calm day. " * 30, 1)] * 5 + [("calm day. " * 30, 0)] * 400
    docs = spark.createDataFrame([("calm day. " * 100_000,), ("calm day. " * 100_000 + "zorp here",)], "text string")
    clean, toxic = toxicity.score_toxicity(docs, toxicity.train(pairs)).collect()
    assert clean.toxicity < 0.1 and not clean.toxic_sentences
    assert toxic.toxicity > 0.9 and len(toxic.toxic_sentences) == 1


def test_words_weigh_the_same_with_punctuation():
    """Made-up weights; a word weighs what its most telling feature does."""
    weights = {"a": (1.0, 2.0), "ab": (2.0, 3.0), "坏人": (2.0, 4.0), "zor-": (3.0, 5.0)}
    table = toxicity.ToxicWords(weights, -5.0).table()
    for word in ("a", "a,", "ab", "ab,", "(ab)", "坏人", "坏人。", "zorps!", "zor,", "abc,", "ab1", "7", ",", "b,"):
        known = [weights[f] for f in toxicity.word_features(word) if f in weights]
        assert table[word] == max(known, default=(0, 0.0))[1], word


def test_joined_clean_texts_are_not_toxic(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels)
    marked = toxicity.score_toxicity(docs.join(labels, "doc_id").where("text is not null and toxic in (0, 1)"), model).collect()
    assert np.mean([r.toxicity >= 0.3 for r in marked if r.toxic]) > 0.9
    clean = [r.text for r in marked if not r.toxic and r.toxicity < 0.3]
    joined = spark.createDataFrame([(". ".join(clean[i::30]),) for i in range(30)], "text string")
    assert np.mean([r.toxicity >= 0.3 for r in toxicity.score_toxicity(joined, model).collect()]) < 0.05


def test_elements_without_text_do_not_split_a_paragraph():
    page = '<p>One <script>x</script>two<svg><p>n</svg></p><div class="user-comments"><p>no</div><p class="reader-comments">no<p>Three'
    assert main_text(page) == "One two\n\nThree"


def test_the_article_is_found_without_being_marked(sf_mid, spark):
    pages = [r.html or "" for r in spark.read.parquet(f"{sf_mid}/pages.parquet").select("html").collect()]
    bare = [re.sub(r"<(/?)(?:article|main)\b", r"<\1div", page) for page in pages]
    same = [main_text(a) == main_text(b) for a, b in zip(pages, bare, strict=True)]
    assert np.mean(same) > 0.95


@pytest.mark.parametrize("part", ["<a", "<a '", "<div>", "<div class=", "<!--", "<script>", "</b>", "<p>x</div>", "<"])
def test_malformed_pages_take_linear_time(part):
    page = part * (1_000_000 // len(part)) + ">"
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 10  # seconds; a pattern that tries all ends takes hours
