"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

The two halves of a vector are quantised separately; a cell is a pair of
centroids.  A query visits cells in order of the summed distance of its halves
to the two centroids, walked with a heap, until it has seen enough entries, and
the entries of the visited cells are ranked by their exact inner product.  How
many entries are enough is measured: on a sample with known neighbours, the
smallest share that finds ``recall`` of them.

Centroids are fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import bounded_sample, in_pieces, read_corpus, stored

NEIGHBOURS = 20
#: Vectors that centroids and the share to visit are fitted on, about.
TRAINING_ROWS = 20_000
MAX_CENTROIDS = 64
RECALL = 0.96
#: Vectors of one shard, which a task holds while queries pass by.
SHARD_ROWS = 8192
_PROBES = 200
_SEED = 11


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be compared.

    Left out are null vectors, those holding null or non-finite components,
    zero vectors, rows without an id, and vectors of another length than most.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding")).where(
        F.col(vec_id).isNotNull() & F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))
    )
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(axis=1)


def _centroids(x: np.ndarray, n: int) -> np.ndarray:
    distinct = np.unique(x, axis=0)
    centroids = distinct[np.random.default_rng(_SEED).permutation(len(distinct))[:n]].copy()
    for _ in range(12):
        nearest = _distances(x, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = x[nearest == k].mean(axis=0)
    return centroids


def _cells(x: np.ndarray, halves: list[np.ndarray]) -> np.ndarray:
    cut = x.shape[1] // 2
    first, second = (_distances(part, c).argmin(axis=1) for part, c in zip((x[:, :cut], x[:, cut:]), halves, strict=True))
    return first * len(halves[1]) + second


def _visit(query: np.ndarray, halves: list[np.ndarray], entries: np.ndarray, enough: float) -> list[int]:
    """Cells in order of summed distance until they hold ``enough`` entries."""
    cut = len(query) // 2
    near = [_distances(part[None], c)[0] for part, c in zip((query[:cut], query[cut:]), halves, strict=True)]
    order = [d.argsort(kind="stable").tolist() for d in near]
    first, second = (d[o].tolist() for d, o in zip(near, order, strict=True))
    width, seen, cells = len(second), 0, []
    heap = [(first[0] + second[0], 0, 0)]
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cell = order[0][i] * width + order[1][j]
        if entries[cell]:
            cells.append(cell)
            seen += entries[cell]
        if j + 1 < width:
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return cells


def _share_to_visit(x: np.ndarray, halves: list[np.ndarray], k: int, recall: float) -> float:
    """Smallest share of the entries that finds ``recall`` of the sample's true neighbours."""
    cells = _cells(x, halves)
    entries = np.bincount(cells, minlength=len(halves[0]) * len(halves[1]))
    needed = []
    for probe in np.random.default_rng(_SEED).permutation(len(x))[:_PROBES]:
        scores = x @ x[probe]
        scores[probe] = -np.inf
        order = _visit(x[probe], halves, entries, np.inf)
        seen = np.zeros(len(entries))
        seen[order] = np.cumsum(entries[order])
        needed.extend(seen[cells[np.argsort(-scores, kind="stable")[: min(k, len(x) - 1)]]] / len(x))
    return float(np.quantile(needed, recall)) if needed else 1.0


def _deal(entries: list[int]) -> list[list[int]]:
    """The shards of every cell: neighbouring cells share one, a cell larger than a shard has several."""
    out, shard, held = [], 0, 0
    for n in entries:
        if held and held + n > SHARD_ROWS:
            shard, held = shard + 1, 0
        parts = max(1, -(-n // SHARD_ROWS))
        out.append(list(range(shard, shard + parts)))
        shard, held = shard + parts - 1, held + n if parts == 1 else SHARD_ROWS
    return out


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_list()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(k: int, x: np.ndarray, ids: np.ndarray, cells: np.ndarray, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a shard's entries for each of some queries, among the cells that the query visits."""
    vectors = _matrix(queries.column("embedding"))
    rough = vectors @ x.T
    for own, vector, visited, scores in zip(queries.column("vec_id").to_pylist(), vectors, queries.column("visited").to_pylist(), rough, strict=True):
        bits = np.unpackbits(np.frombuffer(visited, np.uint8))
        rows = np.nonzero((bits[cells] > 0) & (ids != own))[0]
        if len(rows) > k:
            # Exact sums decide among all that may belong to the best.
            least = np.partition(scores[rows], -k)[-k]
            rows = rows[scores[rows] >= least - 1e-9 * max(1.0, abs(least))]
        exact = (x[rows] * vector).sum(axis=1)
        best = np.lexsort((ids[rows], -exact))[:k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(best), own)), pa.array(ids[rows[best]]), pa.array(exact[best])], names=["query_id", "vec_id", "score"]
        )


def _rank_shards(k: int):
    """Search shards as they come: first a shard's entries, which are held, then its queries, which pass by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in in_pieces(batches, 256):
            key = batch.column("shard").to_numpy().astype(np.int64) * 2 + batch.column("visited").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.nonzero(np.diff(key))[0] + 1).tolist(), len(key)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(low, high - low)
                if key[low] // 2 != shard:
                    shard, parts, index = key[low] // 2, [], None
                if key[low] % 2 == 0:
                    parts.append(part)
                    continue
                if index is None and parts:
                    columns = pa.Table.from_batches(parts)
                    x = np.concatenate([_matrix(p.column("embedding")) for p in parts])
                    index, parts = (x, columns["vec_id"].to_numpy(), columns["cell"].to_numpy()), []
                if index is not None:
                    yield from _best(k, *index, part)

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every query, nearest first.

    ``is_query`` is a condition on ``vec_id`` that chooses the queries; they
    are searched for among all rows but those with their own id.  Ties go to
    the smaller id.  With fewer candidates than ``k`` all are returned.  See
    :func:`usable_vectors` for rows that take no part; rows that repeat an id
    are candidates one by one.
    """
    usable = stored(usable_vectors(vectors, vec_id, embedding), "vectors")
    total = usable.count()
    sample = bounded_sample(usable, ["vec_id"], TRAINING_ROWS).orderBy("vec_id").toPandas()
    if sample.empty:
        return usable.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "double(0) as score").where("false")
    x = _matrix(sample["embedding"])
    n = int(min(MAX_CENTROIDS, max(1, len(x) ** 0.5 / 2)))
    cut = x.shape[1] // 2
    halves = [_centroids(part, n) for part in (x[:, :cut], x[:, cut:])]
    share = _share_to_visit(x, halves, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(_cells(_matrix(batch.column("embedding")), halves).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["vec_id", "embedding", "cell"])

    indexed = stored(usable.mapInArrow(assign, usable.withColumn("cell", F.lit(0)).schema), "index")
    # One number per cell, a few thousand at most.
    entries = np.zeros(len(halves[0]) * len(halves[1]), dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():
        entries[row["cell"]] = row["count"]
    shards_of = _deal(entries.tolist())

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shards, visits = [], [], []
            for i, query in enumerate(_matrix(batch.column("embedding")) if batch.num_rows else []):
                cells = _visit(query, halves, entries, share * total)
                bits = np.zeros(len(entries), dtype=np.uint8)
                bits[cells] = 1
                own = sorted({s for c in cells for s in shards_of[c]})
                rows += [i] * len(own)
                shards += own
                visits += [np.packbits(bits).tobytes()] * len(own)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(shards, pa.int32()), pa.array(visits, pa.binary())],
                names=["vec_id", "embedding", "shard", "visited"],
            )

    planned = usable.where(is_query).mapInArrow(plan, usable.withColumn("shard", F.lit(0)).withColumn("visited", F.lit(b"")).schema)
    starts = F.array(*[F.lit(s[0]) for s in shards_of])
    widths = F.array(*[F.lit(len(s)) for s in shards_of])
    spread = F.pmod(F.xxhash64("vec_id"), F.get(widths, F.col("cell"))).cast("int")
    # Queries travel to the shards that they visit; the index itself is dealt out once.
    dealt = indexed.withColumn("shard", F.get(starts, F.col("cell")) + spread).withColumn("visited", F.lit(None).cast("binary"))
    meeting = dealt.unionByName(planned, allowMissingColumns=True).repartition("shard")
    found = meeting.sortWithinPartitions("shard", F.col("visited").isNotNull(), "vec_id").mapInArrow(
        _rank_shards(k), "query_id long, vec_id long, score double"
    )
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score")))
    return (
        found.groupBy("query_id")
        .agg(F.slice(best, 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth vector of an export folder among all vectors."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
