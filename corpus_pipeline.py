"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a table that is stored before the next one
reads it. The first three drop documents, the fourth cleans those that stay, the last packs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewire.llm import credentials, language, packing, shingle_join, toxicity
from ratewire.llm.queries import table, tokenizer_file
from ratewire.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are in a language; those without a letter, in a language that no other
    document has, and encoded or random letters go."""
    languages = language.learn_languages(docs)
    found = language.identify_languages(docs, languages)
    return found.where("lang_fits").select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, learned from the labels."""
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.3").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to eight tenths: the one
    with the smallest id, after which the group is named.

    Documents without an id are in the groups too and stay only if no other is. Rows that repeat
    an id and its text count once.
    """
    key = credentials.unused(docs, "_key")
    # Without an id, the text gives one that is larger than any other.
    from_text = F.xxhash64("text").bitwiseAND(F.lit(2**61 - 1)).bitwiseOR(F.lit(2**62))
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), from_text))
    groups = shingle_join.join_similar(keyed, words=5, percent=80, id_col=key)
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(others, key, "left_anti")
    repeated = kept.groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        once = kept.join(repeated, key, "left_semi").dropDuplicates([key, "text"])
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials."""
    return credentials.redact_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
