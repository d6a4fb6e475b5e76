"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it left and the folder of the corpus tables, and returns
documents again; the last one returns their tokens.  :func:`run` writes every
step's result to the shared work folder and continues from there, so a lost
executor never sends the work back to an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import bpe, language, mixing, repeats, simhash
from estatelens.llm.tables import read_corpus, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_known_languages(docs, declared="lang", host="source")


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=simhash.SHINGLE_WORDS, max_distance=simhash.MAX_DISTANCE)


def unrepeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out, take or repeat documents so that every source gets its share of words."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    path = bpe.vocabulary_path()
    return bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_per_group),
    ("repeated_passages", unrepeated_text),
    ("source_mix", weighted_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an export folder."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
