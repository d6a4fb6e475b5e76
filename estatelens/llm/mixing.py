"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size: the whole part is taken
for certain, the fractional part is an inclusion probability.  The flight
phase moves these probabilities through the null space of two constraints, the
expected number of documents and the expected number of words, so both totals
stay exactly where they are while one probability after another reaches 0 or
1.  Groups of documents fly on their own; the two undecided documents that
each group leaves fly together in the next pass.  A source whose documents fit
one group lands: its last two documents are decided at once, and what that
costs in words is won back by exchanging a few decided documents.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.tables import WORD_PATTERN, free_name, read_corpus, stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix over the size of all sources, and the most a source may be repeated.
MIX_RATIO = 1.5
MAX_REPEATS = 2.0
#: Documents of a source that fly together in one task, about.
FLIGHT_ROWS = 50_000
_EPSILON = 1e-9


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    mix_ratio: float = MIX_RATIO,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Targets are in proportion to the weights and stop at ``max_repeats`` times
    the source's size; the excess is shared by weight among the others.  The
    windows run over one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int") + 1)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        # The level that the rest would get if this source and all that fill up earlier stopped at their caps.
        .withColumn("rest", F.sum("source_size").over(everything) * mix_ratio - F.sum("cap").over(by_cap))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_cap))
        .withColumn("level", (F.col("rest") + F.col("cap")) / (F.col("open") + F.col("weight")))
    )
    # The first source that does not fill up sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)
    return sources.select(
        "source", "source_size", F.least("cap", F.coalesce(level["level"] * F.col("weight"), "cap")).alias("target")
    )


def _flight(share: list[float], size: list[int], draw: random.Random) -> list[float]:
    """Move probabilities along the constraints until at most two are undecided."""
    share = list(share)
    active: list[int] = []
    for unit in range(len(share)):
        active.append(unit)
        while len(active) == 3:
            i, j, k = active
            # Direction that changes neither the sum of probabilities nor the expected words.
            step = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
            if not any(step):
                step = (1, -1, 0)
            up = min((1 - share[u]) / s if s > 0 else share[u] / -s for u, s in zip(active, step, strict=True) if s)
            down = min(share[u] / s if s > 0 else (1 - share[u]) / -s for u, s in zip(active, step, strict=True) if s)
            move = up if draw.random() * (up + down) < down else -down
            for u, s in zip(active, step, strict=True):
                share[u] = min(1.0, max(0.0, share[u] + move * s))
                if share[u] < _EPSILON or share[u] > 1 - _EPSILON:
                    share[u] = round(share[u])
            active = [u for u in active if 0 < share[u] < 1]
    return share


def _landing(share: list[float], size: list[int]) -> list[float]:
    """Decide the last undecided documents (two at most) as near to the expected words as can be."""
    left = [u for u, p in enumerate(share) if 0 < p < 1]
    want = sum(share[u] * size[u] for u in left)
    count = sum(share[u] for u in left)
    best = min(
        product((0.0, 1.0), repeat=len(left)),
        key=lambda take: (
            abs(sum(t * size[u] for t, u in zip(take, left, strict=True)) - want),
            abs(sum(take) - count),
            take,
        ),
    )
    out = list(share)
    for t, u in zip(best, left, strict=True):
        out[u] = t
    return out


def _exchange(share: list[float], size: list[int], want: float) -> list[float]:
    """Exchange decided documents while that brings their words nearer to ``want``.

    Each exchange takes one document out, one in, or both.  A large document
    that was decided last would otherwise leave its source far off.
    """
    share = list(share)
    missing = want - sum(p * n for p, n in zip(share, size, strict=True))
    while True:
        # No document at all is one of no size.
        taken = [(0, -1)] + [(n, u) for u, (p, n) in enumerate(zip(share, size, strict=True)) if p]
        free = sorted([(0, -1)] + [(n, u) for u, (p, n) in enumerate(zip(share, size, strict=True)) if not p])
        best = (abs(missing), -1, -1)
        for n, out in taken:
            at = bisect_left(free, (n + missing, -1))
            for m, in_ in free[max(0, at - 1) : at + 1]:
                best = min(best, (abs(missing - m + n), out, in_))
        if best[0] >= abs(missing) - _EPSILON:
            return share
        for unit, decided in ((best[1], 0.0), (best[2], 1.0)):
            if unit >= 0:
                missing += (share[unit] - decided) * size[unit]
                share[unit] = decided


def _fly(seed: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        last = group["parts"].iloc[0] == 1
        # Large documents first, so that those left undecided are small.
        group = group.sort_values(["size", "order", "row"], ascending=[False, True, True], kind="stable")
        sizes = group["size"].tolist()
        draw = random.Random(f"{seed} {sizes[0]} {len(sizes)} {group['order'].iloc[0]}")
        share = _flight(group["share"].tolist(), sizes, draw)
        if last:
            share = _exchange(_landing(share, sizes), sizes, float((group["share"] * group["size"]).sum()))
        return group.assign(share=share).drop(columns="parts")

    return run


def draw_copies(rows: DataFrame, seed: int = 0, flight_rows: int = FLIGHT_ROWS) -> DataFrame:
    """Decide ``rows(row, order, source, size, share)``: the same columns with every share at 0 or 1.

    ``order`` spreads the rows over groups and fixes their order, so the
    result does not depend on how the table is partitioned.  Groups have about
    ``flight_rows`` rows, four at least: each leaves up to two undecided, so
    with smaller ones a source might never come to an end.
    """
    flight_rows = max(4, flight_rows)
    rows = rows.select("row", "order", "source", "size", "share")
    decided, undecided = None, stored(rows, "mix")
    while True:
        # Sources that need several groups: one for every ``flight_rows`` rows at most, however many sources there are.
        sizes = undecided.groupBy(F.col("source").alias("large_source")).agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.where(F.col("n") > flight_rows), "large_sources")
        grouped = undecided.join(F.broadcast(large), F.expr("source <=> large_source"), "left").select(
            *undecided.columns, F.coalesce(F.ceil(F.col("n") / flight_rows), F.lit(1)).alias("parts")
        )
        flown = stored(
            grouped.groupBy("source", F.pmod("order", "parts").alias("part")).applyInPandas(_fly(seed), undecided.schema), "mix"
        )
        done = flown.where("share in (0, 1)")
        decided = done if decided is None else decided.unionByName(done)
        if large.isEmpty():
            return decided
        undecided = flown.where("share not in (0, 1)")


def document_copies(sizes: DataFrame, **settings) -> DataFrame:
    """``sizes(row, order, source, size)`` with ``source_size``, ``target`` and whole ``copies``.

    A document without words is never taken.  Settings are those of
    :func:`source_targets`.
    """
    targets = stored(source_targets(sizes, **settings), "targets")
    # Null-safe on purpose: documents without a source are a source of their own.
    joined = sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = joined.withColumn("whole", F.floor(expected + _EPSILON)).withColumn(
        "share", F.greatest(expected - F.col("whole"), F.lit(0.0))
    )
    clear = F.col("share") < _EPSILON
    drawn = draw_copies(rows.where(~clear)).select("row", F.col("share").alias("drawn"))
    return (
        rows.join(drawn, "row", "left")
        .withColumn("copies", (F.col("whole") + F.coalesce("drawn", F.lit(0.0))).cast("int"))
        .drop("whole", "share", "drawn")
    )


def _sizes(rows: DataFrame, row: str, doc_id: str, text: str, source: str) -> DataFrame:
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return rows.select(
        F.col(row).alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(doc_id, words).alias("order"),
        F.col(source).alias("source"),
        words.alias("size"),
    )


def mix_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target`` (its source's) and ``taken`` words.

    Null texts have size 0, a null source comes last, repeated rows count one
    by one, other columns are ignored, an empty table gives an empty result.
    """
    row = free_name(docs, "row_number")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    sizes = stored(_sizes(numbered, row, doc_id, text, source), "sizes")
    return document_copies(sizes, **settings).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The mix itself: rows of ``docs`` left out, taken once or repeated, with the columns of ``docs``."""
    row, copy = free_name(docs, "row_number"), free_name(docs, "copy_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    copies = document_copies(stored(_sizes(rows, row, doc_id, text, source), "sizes"), **settings)
    taken = copies.where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copy))
    return rows.join(taken, row).withColumn(copy, F.explode(F.sequence(F.lit(1), copy))).select(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document of an export folder."""
    return mix_sizes(read_corpus(spark, folder, "documents"))
