"""Token counts of a corpus, with a cache of texts that were counted before.

Counting tokens is far slower than reading text, and corpora repeat
themselves: between runs, and through copies within one.  Every text is
therefore known by a digest of its normalised content, and every tokenizer by
a digest of its model and library version.  Stored counts are joined on both;
only texts without one are encoded, each distinct text once, and their counts
are added to the cache for the next run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.tables import in_pieces, read_corpus
from estatelens.session import work_location
from estatelens.sources.storage import VersionedParts, unique_name

MODEL_FILE = "piece_bpe_32k.model"
#: Documents with more tokens than this do not fit one training sequence.
TOKEN_LIMIT = 4096

CACHE = T.StructType(
    [
        T.StructField("tokenizer", T.StringType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


def normalised(text: Column) -> Column:
    """``text`` in the form that its digest is taken of.

    Texts may become equal only if the tokenizer reads them alike.  Here a null
    is an empty text, and the mark that the tokenizer writes for a space is a
    space.  This holds for models that keep white space as it is; others need
    a function of their own.
    """
    return F.translate(F.coalesce(text, F.lit("")), "▁", " ")


def tokenizer_version(model: bytes) -> str:
    """Digest of all that decides a count besides the text: the model and the library that runs it."""
    return hashlib.sha256(sentencepiece.__version__.encode() + b"\n" + model).hexdigest()


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``(digest, n_tokens)`` that the cache folder holds for one tokenizer version; each digest once."""
    stored = VersionedParts(spark, cache, "run").read(CACHE).where(F.col("tokenizer") == tokenizer)
    # Runs at the same time may both have counted a text.
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in in_pieces(batches):
            counts = [len(encoder.encode(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def count_tokens(
    docs: DataFrame, model_path: str, cache: str, doc_id: str = "doc_id", text: str = "text", normalise=normalised
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs``, without begin, end or added tokens.

    ``cache`` is a folder on shared storage that runs may share; a missing one
    is an empty cache.  Each run adds its new counts as a part of its own, so a
    run that stops halfway leaves nothing that others would read.  Null and
    empty texts have no tokens, repeated rows and ids stay rows of their own,
    and other columns are ignored.  The model file is read here and travels
    with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    spark, tokenizer = docs.sparkSession, tokenizer_version(model)
    content = normalise(F.col(text))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    # Copies are dropped before the shuffle, so one text held by a third of all rows is no task's burden.
    distinct = docs.select(digest, content.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(cached_counts(spark, cache, tokenizer), "digest", "left_anti")
    counted = misses.mapInArrow(_count(model), "digest binary, n_tokens long")
    VersionedParts(spark, cache, "run").write(
        counted.select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens"), unique_name("counts")
    )
    keyed = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), digest
    )
    return keyed.join(cached_counts(spark, cache, tokenizer), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents of an export folder, and whether they exceed one training sequence."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_tokens(read_corpus(spark, folder, "documents"), model, work_location(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
