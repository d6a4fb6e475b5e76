"""Quality scores from labelled examples: random-indexing word vectors and a small network.

Every word of the vocabulary has a sparse random index vector; a word's own
vector is the sum of the index vectors found next to it in the training texts.
A document is the mean of its word vectors, which a network with one hidden
layer turns into a probability.  A temperature fitted on texts that the
network has not seen makes the probabilities honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import bounded_sample, in_pieces, read_corpus, stored

#: Labelled documents that the model is fitted on, about.
TRAINING_ROWS = 20_000
VOCABULARY = 8192
DIMENSIONS = 64
NONZERO = 4
WINDOW = 2
HIDDEN = 32
EPOCHS = 60
SEED = 7
_TRAINING_TASKS = 16
_CHUNK = 100_000

_TOKENS = re.compile(r"\w+|[^\w\s]+")
#: Stand-ins for words outside the vocabulary, by shape, and for a word that follows itself.
AGAIN, CAPITALS, CAPITAL, NUMBER, LOWER, MARKS = range(6)
_SPECIAL = 6


def _shape(token: str) -> int:
    if token.isdigit():
        return NUMBER
    if not token[0].isalnum():
        return MARKS
    if token.isupper() and len(token) > 1:
        return CAPITALS
    return CAPITAL if token[0].isupper() else LOWER


def _token_ids(text: str | None, places: dict[str, int]) -> np.ndarray:
    ids, last = [], None
    for token in _TOKENS.findall(text or ""):
        ids.append(AGAIN if token == last else places[token] if token in places else _shape(token))
        last = token
    return np.array(ids, dtype=np.int64)


def _index_vectors(n: int) -> np.ndarray:
    """Sparse random vectors of +1 and -1."""
    draw = np.random.default_rng(SEED)
    out = np.zeros((n, DIMENSIONS), dtype=np.float32)
    for row in out:
        row[draw.choice(DIMENSIONS, NONZERO, replace=False)] = draw.choice([-1.0, 1.0], NONZERO)
    return out


def _add_contexts(ids: np.ndarray, index: np.ndarray, total: np.ndarray) -> None:
    """Add the index vectors around every token to its word's row of ``total``."""
    for start in range(0, len(ids), _CHUNK):
        low, high = max(0, start - WINDOW), min(len(ids), start + _CHUNK + WINDOW)
        vectors = np.pad(index[ids[low:high]], ((WINDOW, WINDOW), (0, 0)))
        own = ids[start : start + _CHUNK]
        at = start - low + WINDOW
        around = sum(vectors[at + k : at + k + len(own)] for k in range(-WINDOW, WINDOW + 1) if k)
        order = np.argsort(own, kind="stable")
        rows, begins = np.unique(own[order], return_index=True)
        total[rows] += np.add.reduceat(around[order], begins, axis=0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` needs nothing but a text."""

    places: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def pool(self, text: str | None) -> np.ndarray:
        return _pool(text, self.places, self.vectors)

    def score(self, pooled: np.ndarray) -> np.ndarray:
        logits = _forward((pooled - self.mean) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _pool(text: str | None, places: dict[str, int], vectors: np.ndarray) -> np.ndarray:
    ids = _token_ids(text, places)
    total = np.zeros(DIMENSIONS)
    for start in range(0, len(ids), _CHUNK):
        total += vectors[ids[start : start + _CHUNK]].sum(axis=0)
    return total / max(1, len(ids))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(0, x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def _train(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two layers by Adam on the logistic loss with a little weight decay."""
    draw = np.random.default_rng(SEED)
    layers = [
        draw.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        draw.normal(0, np.sqrt(1 / HIDDEN), HIDDEN),
        np.zeros(()),
    ]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // 128)):
            hidden, logits = _forward(x[rows], tuple(layers))
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least logistic loss."""
    options = np.geomspace(0.25, 8, 60)
    signed = np.where(y > 0, logits, -logits)
    return float(min(options, key=lambda t: np.logaddexp(0, -signed / t).mean()))


def fit_quality(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``labelled(text, quality)`` with quality 0 or 1.

    Vocabulary, word vectors and network come from a sample of about
    ``training_rows`` rows, so what reaches the driver has a fixed size.  With
    labels of one kind only the scores lean to that kind; without labels they
    are one half.
    """
    sample = bounded_sample(labelled.where("quality in (0, 1)"), ["text", "quality"], training_rows)
    # Written once: three passes over it follow.
    sample = stored(
        sample.select("text", F.col("quality").cast("int").alias("quality")).repartition(_TRAINING_TASKS), "examples"
    )
    found = (
        sample.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?U)\w+|[^\w\s]+"), F.lit(0)))).alias("w"))
        .groupBy("w")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "w")
        .limit(VOCABULARY)
    )
    places = {row["w"]: _SPECIAL + i for i, row in enumerate(found.select("w").collect())}
    index = _index_vectors(_SPECIAL + len(places))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(index)
        for batch in batches:
            for text in batch.column("text"):
                _add_contexts(_token_ids(text.as_py(), places), index, total)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    vectors = np.zeros_like(index)
    for row in sample.select("text").mapInArrow(contexts, "total binary").toLocalIterator():
        vectors += np.frombuffer(row["total"], np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_pool(text.as_py(), places, vectors) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict(
                {"x": pa.array(rows, pa.list_(pa.float64())), "quality": batch.column("quality")}
            )

    rows = sorted((tuple(r["x"]), r["quality"]) for r in sample.mapInArrow(pooled, "x array<double>, quality int").collect())
    x = np.array([r[0] for r in rows]).reshape(-1, DIMENSIONS)
    y = np.array([r[1] for r in rows], dtype=float)
    if not len(x):
        idle = (np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(()))
        return QualityModel(places, vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), idle, 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    aside = np.random.default_rng(SEED).random(len(x)) < 0.2
    if aside.all() or not aside.any():
        return QualityModel(places, vectors, mean, scale, _train(x, y), 1.0)
    layers = _train(x[~aside], y[~aside])
    return QualityModel(places, vectors, mean, scale, layers, _temperature(_forward(x[aside], layers)[1], y[aside]))


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts get the score of a text without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            x = np.array([model.pool(t.as_py()) for t in batch.column("text")]).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out from training."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    # At most as many ids as the model is fitted on are sent to the documents.
    labels = read_corpus(spark, folder, "labels").where(~held_out & F.col("quality").isNotNull())
    labels = bounded_sample(labels, ["doc_id"], TRAINING_ROWS).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = fit_quality(docs.where(~held_out).join(F.broadcast(labels), "doc_id").select("text", "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
