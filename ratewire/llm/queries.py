"""The corpus jobs over a folder of tables.

Each job takes (spark, tables_dir), works on a whole table and returns a compact account of the
result: counts, digests and links instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewire.llm import (
    archive,
    credentials,
    hamming_search,
    hard_negatives,
    hash_forest,
    language,
    main_text,
    packing,
    sentence_pieces,
    shingle_join,
    token_counts,
    toxicity,
    whitening,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder() -> F.Column:
    """Documents with remainder 2 are held out from all training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def held_out() -> F.Column:
    return F.coalesce(remainder() == 2, F.lit(False)).alias("held_out")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they are."""
    found = credentials.find_credentials(table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("credentials")

    def count(kind: int) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    strong = F.filter(spans, lambda s: s["kind"] < credentials.STRONG)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(credentials.listed(strong), 256).alias("base_sha256"), credentials.listed(spans).alias("spans"),
    )


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to sentence pieces and decoded again, by digest."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    ids = F.col("piece_ids")
    digests = encoded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"), "piece_ids",
    )
    return sentence_pieces.decode_ids(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one, by a hash-prefix forest."""
    vectors = table(spark, tables_dir, "embeddings")
    return hash_forest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, tables_dir, "documents")
    languages = language.learn_languages(docs.where(remainder() != 2))
    return language.identify_languages(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out(), "lang_pred", F.col("lang_score").alias("score")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labels that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, tables_dir, "labels").where(remainder() != 2))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def nearest_sign_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one, exactly, by the Hamming
    distance of their sign codes."""
    codes = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code")
    )
    found = hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "distance")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, text_col="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back through the index."""
    index, folder = archive.archive_pages(table(spark, tables_dir, "pages"))
    return archive.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return shingle_join.join_similar(table(spark, tables_dir, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(
        table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), end_id=2, capacity=4096
    )


def hard_negatives_of_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, after every seventh label was moved on by one,
    so that labels and vectors disagree in places."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it has over 512 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four main components, whitened; a deviation that doesn't fit 64
    bits is null."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return whitening.whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
