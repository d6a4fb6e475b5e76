"""How do the corpus filters interact: which one removes what the others would have caught?

Applying filters one after the other hides what each is worth, since an early
filter takes the documents that a later one would also have removed.  Here
each document is reduced to the set of filters it fails, and a coalition of
filters is worth the number of documents it removes.  The potentials of these
removal games are computed from the smallest coalition up; the grand
potential less the one without a filter is that filter's Shapley value, and
differences between coalitions give every step of every order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import in_pieces, read_corpus, stored

#: A: too few words.  B: too few distinct words.  C: too many capitals.  D: symbols of markup.  E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << FILTERS.index("E")
_ALL = (1 << len(FILTERS)) - 1


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the filters that look at one text only, and the text's digest."""
    for batch in in_pieces(batches):
        texts = batch.column("text")
        fails, digests = [], []
        for data, chars in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist(), strict=True):
            words = data.split()
            capitals = len(data) - len(data.translate(None, _CAPITALS))
            fails.append(
                (len(words) < MIN_WORDS)
                | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
                | (100 * capitals > MAX_CAPITAL_PERCENT * chars) << 2
                | (len(data.translate(None, SYMBOLS)) < len(data)) << 3
            )
            digests.append(hashlib.sha256(data).digest())
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents of each part by the set of filters they fail.

    ``fails`` has bit i for filter i.  A copy is any document but the first, by
    ``doc_id`` with nulls last, of those with its text; rows equal in both are
    copies of one another.  Null texts are empty, a null part is the empty
    one, and of repeated labels one that says yes decides.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    judged = texts.mapInArrow(_text_failures, "doc_id long, part string, fails int, digest binary").join(marks, "doc_id", "left")
    judged = stored(judged.fillna(0, ["good", "toxic"]), "filter_failures")
    kinds = ["part", "fails", "good", "toxic"]
    # Count every document as a copy, then take the first of each text back: no text's copies have to meet.
    first = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *kinds)).alias("first"))
    first = first.select(*[f"first.{k}" for k in kinds]).groupBy(*kinds).agg(F.count("*").alias("n"))
    every = judged.groupBy(*kinds).agg(F.count("*").alias("n"))
    copy = (F.col("fails") + _COPY).alias("fails")
    counts = (
        every.withColumn("fails", copy)
        .unionByName(first.withColumn("fails", copy).withColumn("n", -F.col("n")))
        .unionByName(first)
    )
    return counts.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def _removed(count: str) -> Column:
    """Documents that each coalition removes: those that fail any filter in it, by the coalition's bits."""

    def worth(coalition: Column) -> Column:
        return F.aggregate(
            "failures", F.lit(0).cast("long"), lambda sum_, x: sum_ + F.when(x["fails"].bitwiseAND(coalition) != 0, x[count]).otherwise(0)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(_ALL)), worth)


def _potentials(worth: Column) -> Column:
    """The potential of every coalition times the factorial of its size, which keeps all numbers whole.

    A potential is the coalition's worth plus the potentials of the coalitions
    with one filter less, divided by its size.
    """
    orders = F.array(*[F.lit(factorial(k)).cast("long") for k in range(len(FILTERS))])

    def grow(done: Column, coalition: Column) -> Column:
        own = F.get(orders, F.bit_count(coalition) - 1) * F.get(worth, coalition)
        for bit in (1 << i for i in range(len(FILTERS))):
            own = own + F.when(coalition.bitwiseAND(bit) != 0, F.get(done, coalition - bit)).otherwise(0)
        return F.concat(done, F.array(own))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ALL)), F.array(F.lit(0).cast("long")), grow)


def filter_interactions(counts: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per part of :func:`failure_counts`.

    ``kept``, ``removed``, ``good_lost`` and ``toxic_lost`` count documents at
    this step, ``redundant`` those that the filter would have removed had no
    earlier one done so, ``unique_fails`` those that no other filter catches.
    ``shapley`` is the filter's Shapley value times the number of orders: what it
    removes, summed over all of them.  Parts without a failure have rows too.
    """
    games = counts.groupBy("part").agg(F.sum("n").alias("total"), F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("failures"))
    games = games.select("part", "total", *[_removed(c).alias(c) for c in ("n", "good", "toxic")])
    games = games.withColumn("potential", _potentials(F.col("n")))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = games.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = [F.instr("filter_order", letter) for letter in FILTERS]
    before = sum((F.when(p < F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))
    own = sum((F.when(p == F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))
    steps = steps.withColumn("before", before).withColumn("own", own)

    def gain(count: str) -> Column:
        return F.get(count, F.col("before") + F.col("own")) - F.get(count, "before")

    others = F.lit(_ALL) - F.col("own")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("n", F.col("before") + F.col("own"))).alias("kept"),
        gain("n").alias("removed"),
        (F.get("n", "own") - gain("n")).alias("redundant"),
        (F.get("n", F.lit(_ALL)) - F.get("n", others)).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(_ALL)) - len(FILTERS) * F.get("potential", others)).alias("shapley"),
    )


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interactions over all documents of an export folder, by source."""
    return filter_interactions(failure_counts(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")))
