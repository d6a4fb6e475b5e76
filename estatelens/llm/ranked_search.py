"""Ranked lexical search: the documents that answer each query best, found exactly.

A document is a sparse vector of impacts, one per term, and its score for a
query is an inner product.  Vectors are put in order of length and searched in
buckets, longest first.  Once a query has enough results, the Cauchy-Schwarz
inequality ends its search at the first bucket too short to beat them.  Inside
a bucket, the query's heaviest coordinates bound every score, and only
documents that may still win are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.tables import in_pieces, read_corpus, stored

#: Documents of a bucket.
BUCKET_ROWS = 4096
#: Queries that are searched in one pass over the documents; their terms travel with the tasks.
QUERY_ROWS = 2000
#: Share of a query's squared length that its heaviest coordinates make up before the rest is only bounded.
_FOCUS = 0.8
#: Bounds are doubles; this much more than their rounding keeps ties in.
_SLACK = 1 + 1e-9
_NO_ID = (1 << 63) - 1

#: A term is a run of letters and digits; all that is not ASCII counts as a letter, only A-Z are lower-cased.
_LETTERS = bytes(
    b if b > 0x7F or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in their order, repeats included."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_LETTERS).split()


@dataclass
class Weights:
    """What scores depend on besides a document's own terms."""

    terms: np.ndarray
    n_docs: int
    n_terms: int

    def impacts(self, tf: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Impact of a term that occurs ``tf`` times among the ``length`` terms of a document."""
        scale = 25 + 75 * length * self.n_docs // self.n_terms
        return 1_000_000_000 * tf // (1000 * tf + 8 * scale)


def _term_counts(vocabulary: dict[bytes, int]):
    """Per document its number of terms, and how often it has each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in in_pieces(batches):
            lengths, terms, counts = [], [], []
            for data in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms_of(data)
                often = Counter(words)
                found = known & often.keys()
                lengths.append(len(words))
                terms.append([vocabulary[t] for t in found])
                counts.append([often[t] for t in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "length", "terms", "counts"],
            )

    return run


def _corpus_weights(counted: DataFrame, size: int) -> Weights | None:
    """Term weights and corpus totals; nothing for a corpus without terms."""
    total = counted.where("length > 0").agg(F.count("*").alias("n"), F.sum("length").alias("terms")).first()
    if not total["n"]:
        return None
    having = np.zeros(size, np.int64)
    # One row per term of the queries at most.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    rarity = [math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * df + 1))) for df in having.tolist()]
    return Weights(np.array(rarity, np.int64), total["n"], total["terms"])


def _ends(lists: pa.ListArray) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _impact_vectors(weights: Weights):
    """Impacts in place of term counts, and every vector's length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, BUCKET_ROWS):
            ends, terms = _ends(batch.column("terms")), batch.column("terms").flatten().to_numpy()
            tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
            impacts = weights.impacts(tf, np.repeat(batch.column("length").to_numpy(), np.diff(ends)))
            squares = np.concatenate([[0], np.cumsum(weights.terms[terms] * impacts.astype(float) ** 2)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.sqrt(squares[ends[1:]] - squares[ends[:-1]])),
                    batch.column("terms"),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(impacts.astype(np.int32))),
                ],
                names=["doc_id", "norm", "terms", "impacts"],
            )

    return run


class _Query:
    """One query's coordinates, heaviest first, and its best documents so far.

    A term's weight is shared out between both vectors by its square root,
    which leaves the inner product as it is and makes the bounds tighter.
    """

    def __init__(self, terms: Counter[int], weights: Weights, least: int, top: int):
        self.terms = np.array(sorted(terms, key=lambda t: (-terms[t] ** 2 * weights.terms[t], t)), np.int64)
        counts = np.array([terms[t] for t in self.terms.tolist()], np.int64)
        self.factors = counts * weights.terms[self.terms]
        self.coordinates = counts * np.sqrt(weights.terms[self.terms])
        squares = np.cumsum(self.coordinates**2)
        self.norm = math.sqrt(squares[-1]) if len(squares) else 0.0
        self.focus = int(np.searchsorted(squares, _FOCUS * self.norm**2)) + 1
        self.rest = math.sqrt(max(0.0, squares[-1] - squares[min(self.focus, len(squares)) - 1])) if len(squares) else 0.0
        self.top, self.least = top, least
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    def may_win(self, bounds):
        return bounds * _SLACK >= self.least

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[: self.top]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == self.top:
            self.least = max(self.least, int(self.scores[-1]))


class _Bucket:
    """Documents of similar length, by row and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: Weights):
        self.docs, self.norms = batch.column("doc_id").to_numpy(), batch.column("norm").to_numpy()
        self.ends = _ends(batch.column("terms"))
        self.terms = batch.column("terms").flatten().to_numpy()
        self.impacts = batch.column("impacts").flatten().to_numpy().astype(np.int64)
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.searchsorted(self.terms[order], np.arange(len(weights.terms) + 1))
        self.rows = np.repeat(np.arange(len(self.docs)), np.diff(self.ends))[order]
        self.coordinates = (np.sqrt(weights.terms[self.terms]) * self.impacts)[order]

    def bounds(self, query: _Query) -> np.ndarray:
        """The highest score that each document can have, from the query's heaviest coordinates."""
        known, squares = np.zeros(len(self.docs)), np.zeros(len(self.docs))
        for term, coordinate in zip(query.terms[: query.focus], query.coordinates, strict=False):
            span = slice(self.by_term[term], self.by_term[term + 1])
            # A document has a term once, so no row repeats within the span.
            known[self.rows[span]] += coordinate * self.coordinates[span]
            squares[self.rows[span]] += self.coordinates[span] ** 2
        # Rounding may leave a little of a document's length where nothing is left: count it in.
        return known + query.rest * np.sqrt(np.maximum(self.norms**2 * _SLACK - squares, 0))

    def scores(self, rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``factors`` has the query's weight of every term."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        at = np.arange(int(sizes.sum())) + np.repeat(self.ends[rows] - starts, sizes)
        return np.add.reduceat(factors[self.terms[at]] * self.impacts[at], starts)


def _search(queries: list[tuple[object, Counter[int]]], weights: Weights, least: list[int], top: int):
    """The best documents of a run of vectors, longest first, for every query; ``least`` are scores to reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = [_Query(terms, weights, at_least, top) for (_, terms), at_least in zip(queries, least, strict=True)]
        open_ = list(states)
        factors = np.zeros(len(weights.terms), np.int64)
        for batch in in_pieces(batches, BUCKET_ROWS):
            bucket = _Bucket(batch, weights)
            # Later buckets are shorter still, so a query that ends here has ended.
            open_ = [q for q in open_ if q.may_win(q.norm * bucket.norms[0])]
            for query in open_:
                rows = np.nonzero(query.may_win(bucket.bounds(query)))[0]
                if len(rows):
                    factors[query.terms] = query.factors
                    scores = bucket.scores(rows, factors)
                    factors[query.terms] = 0
                    good = scores >= query.least
                    query.add(scores[good], bucket.docs[rows[good]])
        for number, query in enumerate(states):
            if len(query.docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query.docs), number, np.int32)), pa.array(query.docs), pa.array(query.scores)],
                    names=["query", "doc_id", "score"],
                )

    return run


def _search_pass(docs: DataFrame, queries: list[tuple[object, list[bytes]]], top: int) -> DataFrame | None:
    """``(query, doc_id, score)`` of one pass over the documents; queries go by their number in the list."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in queries for t in terms}))}
    coded = [(item, Counter(vocabulary[t] for t in terms)) for item, terms in queries]
    counted = stored(docs.mapInArrow(_term_counts(vocabulary), "doc_id long, length long, terms array<int>, counts array<int>"), "term_counts")
    weights = _corpus_weights(counted, len(vocabulary))
    if weights is None:
        return None
    vectors = counted.mapInArrow(_impact_vectors(weights), "doc_id long, norm double, terms array<int>, impacts array<int>").where("norm > 0")
    order, found = [F.desc("norm"), F.asc("doc_id")], "query int, doc_id long, score long"
    # One bucket of the longest vectors gives every query a score to beat, wherever its other documents are searched.
    # Which of the long vectors these are decides nothing but how soon searches end.
    share = max(0.0, 1 - BUCKET_ROWS / weights.n_docs)
    long = vectors.agg(F.percentile_approx("norm", share, 100_000)).first()[0] if share else 0.0
    longest = vectors.where(F.col("norm") > (long or 0.0)).limit(BUCKET_ROWS).sortWithinPartitions(*order)
    longest = longest.mapInArrow(_search(coded, weights, [1] * len(coded), top), found)
    least = [1] * len(coded)
    for row in longest.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == top).collect():
        least[row["query"]] = row["least"]
    # Ordered by document too, so that many copies of one text do not meet in one task.
    ordered = vectors.repartitionByRange(*order).sortWithinPartitions(*order)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        ordered.mapInArrow(_search(coded, weights, least, top), found)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, query_rows: int = QUERY_ROWS, item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of highest score above 0 for each item.

    Equal scores go by ascending ``doc_id``, nulls last.  Items equal in id and
    text count once; items and documents without a term (null or empty texts)
    have no results; a repeated document is ranked as often as it is there.
    Items are read ``query_rows`` at a time, and every such block is one pass
    over all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = items.select(item_id, text).distinct().orderBy(item_id, text).toLocalIterator()
    kind, results = items.schema[item_id].dataType.simpleString(), []
    while block := [(row[0], terms_of(row[1])) for row in islice(rows, query_rows)]:
        found = _search_pass(texts, block, top)
        if found is not None:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {kind}")
            results.append(stored(found.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"), "ranked"))
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results) if results else empty


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an export folder that come closest to each benchmark item, to look for leaked passages."""
    return rank_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
