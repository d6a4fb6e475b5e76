"""Language of documents by Bayesian evidence fusion.

Four kinds of evidence are multiplied: how likely the text's byte trigrams are
in each language, the language its markup declares, the address suffix, and
what else its host publishes.  Host priors are smoothed towards those of the
host's suffix, and these towards the whole corpus, from counts over all
documents.  Beside the learned languages stands "none of them", in which every
trigram is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.tables import free_name, in_pieces, read_corpus, stored

#: Slots that byte trigrams are hashed into.
TRIGRAM_SLOTS = 1 << 14
#: How often a declared language is right.
DECLARED_RELIABILITY = 0.9
#: Two or three letters name the language; a script or region may follow.
LANGUAGE_CODE = r"^([a-z]{2,3})([-_][a-z0-9]+)*$"
#: Trigrams overlap, so each counts for a part of an independent observation.
TRIGRAM_WEIGHT = 0.3
#: Documents' worth of trust in the wider group's prior.
PRIOR_STRENGTH = 20.0
#: Prior of "none of the known languages".
OTHER_PRIOR = 0.01
MIN_PROBABILITY = 0.5

_CHUNK = 1 << 19
#: Languages that a task counts at a time; what it has is passed on when more turn up.
_COUNTED_LANGUAGES = 256
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram slots of a string column in chunks, with the rows they belong to and where each row begins.

    A text's trigrams never reach into the next text.  Null texts have none.
    """
    column = column.fill_null("").cast(pa.large_string())
    data = column.buffers()[2]
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return
    raw = np.frombuffer(data, np.uint8)
    for start in range(int(offsets[0]), int(offsets[-1]), _CHUNK):
        end = min(start + _CHUNK, int(offsets[-1]))
        text = _FOLD[raw[start : min(end + 2, int(offsets[-1]))]]
        text = np.pad(text, (0, end + 2 - start - len(text)))
        slots = (text[:-2] * 2654435 + text[1:-1] * 40503 + text[2:] * 193) & 0xFFFFFFF
        slots = (slots ^ (slots >> 11)) % TRIGRAM_SLOTS
        lasts = np.concatenate([offsets[1:] - 1, offsets[1:] - 2])
        slots[lasts[(lasts >= start) & (lasts < end)] - start] = TRIGRAM_SLOTS
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end, "left")
        rows = np.arange(first, last)
        rows = rows[offsets[rows] < offsets[rows + 1]]
        yield slots, rows, np.maximum(offsets[rows], start) - start


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            seen = np.nonzero(found[:TRIGRAM_SLOTS])[0]
            yield pa.RecordBatch.from_pydict(
                {"language": pa.array([language] * len(seen), pa.string()), "slot": pa.array(seen, pa.int64()), "n": pa.array(found[seen], pa.int64())}
            )
        counts.clear()

    for batch in in_pieces(batches):
        languages = batch.column("language").to_pylist()
        for slots, rows, starts in _trigrams(batch.column("text")):
            for row, low, high in zip(rows, starts, [*starts[1:], len(slots)], strict=True):
                found = np.bincount(slots[low:high], minlength=TRIGRAM_SLOTS + 1)
                counts[languages[row]] = counts.get(languages[row], 0) + found
        if len(counts) > _COUNTED_LANGUAGES:
            yield from counted()
    yield from counted()


def fit_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of every trigram slot in each, from ``labelled(language, text)``.

    All documents are counted, so that a rare language is learned too.  What
    reaches the driver is a table of slots by languages, however many documents
    there are.  The last slot stands for no trigram.
    """
    counted = labelled.mapInArrow(_count_trigrams, "language string, slot long, n long")
    table = counted.groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["language"].unique())
    counts = np.full((len(languages), TRIGRAM_SLOTS), 0.5)
    place = {name: i for i, name in enumerate(languages)}
    counts[table["language"].map(place).to_numpy(dtype=int), table["slot"].to_numpy(dtype=int)] += table["n"].to_numpy()
    scores = np.log(counts / counts.sum(axis=1, keepdims=True))
    return languages, np.hstack([scores, np.zeros((len(languages), 1))]).astype(np.float32)


def _text_scores(column: pa.Array, scores: np.ndarray) -> np.ndarray:
    """Log likelihood of every text in each language, against all trigrams being equally likely."""
    out = np.zeros((len(column), len(scores)))
    gain = scores + np.float32(np.log(TRIGRAM_SLOTS))
    gain[:, -1] = 0
    for slots, rows, starts in _trigrams(column):
        if len(rows):
            for k, table in enumerate(gain):
                out[rows, k] += np.add.reduceat(table[slots], starts, dtype=np.float64)
    return out * TRIGRAM_WEIGHT


def _host_priors(docs: DataFrame, languages: list[str]) -> DataFrame:
    """``(suffix, host, prior)`` with a probability for each language, from declared languages."""

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        """One row per group of ``keys`` with its number of documents in every language."""
        entry = F.when(F.col("declared").isNotNull(), F.struct("declared", F.col("n").cast("double")))
        found = rows.groupBy(*keys, "declared").agg(F.sum("n").alias("n")).groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
        return found.select(*keys, F.transform(F.lit(languages), lambda c: F.coalesce(F.try_element_at("found", c), F.lit(0.0))).alias(f"{keys[-1]}_n"))

    def smoothed(own: Column, wider: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, wider, lambda n, p: (n + p * PRIOR_STRENGTH) / (total + PRIOR_STRENGTH))

    long = stored(docs.groupBy("suffix", "host", "declared").agg(F.count("*").alias("n")), "hosts")
    everywhere = {r["declared"]: r["n"] for r in long.where("declared is not null").groupBy("declared").agg(F.sum("n").alias("n")).collect()}
    total = sum(everywhere.values()) + len(languages)
    corpus = F.lit([(everywhere.get(name, 0) + 1) / total for name in languages])
    suffixes = counted(long, "suffix").select(F.col("suffix").alias("own_suffix"), smoothed(F.col("suffix_n"), corpus).alias("wider"))
    return counted(long, "suffix", "host").join(suffixes, F.expr("suffix <=> own_suffix")).select(
        "suffix", "host", smoothed(F.col("host_n"), F.col("wider")).alias("prior")
    )


def identify_languages(
    docs: DataFrame,
    text: str = "text",
    declared: str | None = None,
    host: str | None = None,
    suffix: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``language`` and ``language_probability`` (names lengthened if taken).

    The language is null where none of those declared in the corpus fits.  A
    declaration counts by its language alone (``en-GB`` as ``en``), and one that
    is no language code as none.  Repeated rows count, and are answered, each.
    Missing evidence (a null, or no such column) leaves the answer to the
    rest, so a text without letters follows its declaration and its host.  An
    empty table, or one without any declared language, gives null languages.
    """
    name, probability = free_name(docs, "language"), free_name(docs, "language_probability")
    absent = F.lit(None).cast("string")
    code = F.regexp_extract(F.lower(F.trim(F.col(declared))), LANGUAGE_CODE, 1) if declared else absent
    evidence = {
        "declared": F.when(code != "", code),
        "host": F.col(host).cast("string") if host else absent,
        "suffix": F.col(suffix).cast("string") if suffix else absent,
    }
    facts = docs.select(F.col(text).alias("text"), *[c.alias(k) for k, c in evidence.items()])
    known = facts.where("declared is not null").select(F.col("declared").alias("language"), "text")
    languages, scores = fit_trigrams(known)
    if not languages:
        kept = docs if keep_text else docs.drop(text)
        return kept.withColumn(name, absent).withColumn(probability, F.lit(None).cast("double"))

    keep = [c for c in docs.columns if keep_text or c != text]
    own = {k: free_name(docs, f"evidence_{k}") for k in ("text", *evidence)}
    facts_kept = [*keep, *[own[k] for k in evidence]]
    schema = T.StructType(
        [docs.schema[c] for c in keep]
        + [T.StructField(own[k], T.StringType()) for k in evidence]
        + [T.StructField(own["text"], T.ArrayType(T.DoubleType()))]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = _text_scores(batch.column(text), scores)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(languages)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in facts_kept], lists], names=schema.names)

    scored = docs.select("*", *[c.alias(own[k]) for k, c in evidence.items()]).mapInArrow(score, schema)
    # One row per host: written, so that the planner knows whether it is small enough to send around.
    priors = stored(_host_priors(facts, languages), "priors").select(
        F.col("suffix").alias("prior_suffix"), F.col("host").alias("prior_host"), "prior"
    )
    joined = scored.join(
        priors.select(F.struct("*").alias(own["text"] + "_prior")),
        F.col(own["host"]).eqNullSafe(F.col(own["text"] + "_prior.prior_host"))
        & F.col(own["suffix"]).eqNullSafe(F.col(own["text"] + "_prior.prior_suffix")),
        "left",
    )
    prior = F.col(own["text"] + "_prior.prior")
    said = F.col(own["declared"])
    wrong = (1 - DECLARED_RELIABILITY) / max(1, len(languages))
    codes = F.lit(languages)

    def fused_score(likelihood: Column, i: Column) -> Column:
        expected = F.log(F.coalesce(F.get(prior, i), F.lit(1 / len(languages))) * (1 - OTHER_PRIOR))
        agrees = F.when(said == F.get(codes, i), F.log(F.lit(DECLARED_RELIABILITY))).when(said.isNotNull(), F.log(F.lit(wrong)))
        return F.struct((likelihood + expected + F.coalesce(agrees, F.lit(0.0))).alias("score"), F.get(codes, i).alias("code"))

    other = F.struct(
        (F.log(F.lit(OTHER_PRIOR)) + F.when(said.isNotNull(), F.log(F.lit(wrong))).otherwise(0.0)).alias("score"), absent.alias("code")
    )
    fused = own["text"] + "_all"
    best = F.array_max(F.col(fused))
    mass = F.aggregate(
        F.col(fused),
        F.struct(best["score"].alias("top"), F.lit(0.0).alias("sum")),
        lambda a, x: F.struct(a["top"].alias("top"), (a["sum"] + F.exp(x["score"] - a["top"])).alias("sum")),
        lambda a: a["sum"],
    )
    return (
        joined.withColumn(fused, F.concat(F.transform(own["text"], fused_score), F.array(other)))
        .withColumn(name, best["code"])
        .withColumn(probability, 1 / mass)
        .select(*keep, name, probability)
    )


def keep_known_languages(docs: DataFrame, declared: str | None = "lang", host: str | None = "source") -> DataFrame:
    """Documents whose language is known with at least even odds, with the columns of ``docs``."""
    found = identify_languages(docs, declared=declared, host=host)
    name, probability = found.columns[-2:]
    return found.where(F.col(name).isNotNull() & (F.col(probability) >= MIN_PROBABILITY)).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of an export folder, and whether it is sure enough to keep the document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = identify_languages(docs, declared="lang", host="source", keep_text=False)
    sure = F.col("language").isNotNull() & (F.col("language_probability") >= MIN_PROBABILITY)
    return found.select("doc_id", "language", F.col("language_probability").alias("probability"), sure.alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page, from its visible text, its markup, its address and its host."""
    pages = read_corpus(spark, folder, "pages")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    facts = pages.select(
        "page_id",
        "url",
        visible.alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )
    found = identify_languages(facts, declared="declared", host="host", suffix="suffix", keep_text=False)
    return found.select("page_id", "url", "language", F.col("language_probability").alias("probability"))
