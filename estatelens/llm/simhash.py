"""Near-duplicate documents by SimHash, with candidates pruned by pigeonring chains.

A document's 64-bit fingerprint is the bitwise majority over the XXH64 hashes
of its word shingles.  Two documents are linked when their fingerprints differ
in at most ``max_distance`` bits; groups are the connected components.

Candidates come from a ring of ``max_distance + 1`` segments.  If two
fingerprints are within the distance, some segment starts a chain in which the
first ``l`` segments together differ in at most ``l * max_distance / segments``
bits, for every ``l``.  So the first segment is equal and the second differs in
one bit at most: both are folded into one join key (about 26 bits), which keeps
buckets small, and the longer chains are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.components import connected_components
from estatelens.llm.tables import free_name, in_pieces, read_corpus, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of one text; 0 when it has no word.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and ASCII white
    space only.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    runs = zip(*(words[i:] for i in range(width)), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start : start + 65536].view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text column, plus ``fingerprint`` as a signed long."""
    keep = [c for c in docs.columns if c != text]
    out = T.StructType([docs.schema[c] for c in keep] + [T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(text)], dtype=np.uint64)
            columns = [batch.column(c) for c in keep] + [pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "fingerprint"])

    return docs.mapInArrow(compute, out)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments, as even as possible."""
    n = max_distance + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]


def _part(value: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _chain_holds(a: Column, b: Column, start: int, segments: list[tuple[int, int]], max_distance: int) -> Column:
    """Whether every chain of segments from ``start`` stays within its share of the distance."""
    n = len(segments)
    total, holds = F.lit(0), F.lit(True)
    for length in range(1, n + 1):
        total = total + F.bit_count(_part(a.bitwiseXOR(b), segments[(start + length - 1) % n]))
        holds = holds & (total <= length * max_distance // n)
    return holds


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct values of ``prints(fingerprint)`` within the distance.

    Every pair within the distance is found.  The rows shuffled are a fixed
    number per distinct fingerprint (75 at a distance of 4).
    """
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be between 1 and 15")
    segments = _segments(max_distance)
    n = len(segments)
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    fp = F.col("fingerprint")

    def key(i: int, flip: int) -> Column:
        after = segments[(i + 1) % n]
        near = _part(fp, after).bitwiseXOR(F.lit(flip).cast("long"))
        width = segments[i][1] + after[1]
        head = F.shiftleft(_part(fp, segments[i]), after[1])
        return F.struct(F.lit(i).alias("start"), head.bitwiseOR(near).alias("chain")) if width < 63 else F.struct(
            F.lit(i).alias("start"), F.xxhash64(_part(fp, segments[i]), near).alias("chain"))

    exact = F.array(*[key(i, 0) for i in range(n)])
    near = F.array(*[key(i, f) for i in range(n) for f in [0, *(1 << b for b in range(segments[(i + 1) % n][1]))]])
    left = distinct.select(fp.alias("a"), F.inline(near))
    right = distinct.select(fp.alias("b"), F.inline(exact))
    a, b = F.col("a"), F.col("b")
    chains = F.lit(False)
    for i in range(n):
        chains = chains | ((F.col("start") == i) & _chain_holds(a, b, i, segments, max_distance))
    return (
        left.join(right, ["start", "chain"])
        .where((a < b) & chains & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select("a", "b")
        .distinct()
    )


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component)`` for fingerprints that have another one within the distance."""
    found = connected_components(close_pairs(prints, max_distance))
    return found.select(F.col("node").alias("fingerprint"), "component")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    The component id is the smallest document id reachable over links.  Null
    and empty texts share the fingerprint 0 and are linked to each other (and
    to whatever is near 0).  Rows that repeat an id are kept as they are;
    other columns are ignored.  An empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = stored(with_fingerprints(source, "text", shingle_words), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = fingerprint_groups(prints, max_distance)
    labelled = stored(
        least.join(groups, "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "groups",
    )
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The documents with one row of every near-duplicate group left: the one with the smallest id.

    Of rows that repeat that id one stays.  Columns are those of ``docs``.
    """
    row = free_name(docs, "row_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    source = rows.select(F.col(row).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = stored(with_fingerprints(source, "text", shingle_words), "fingerprints")
    # Nulls order last: a row without an id stays only where no row has one.
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    best = prints.groupBy("fingerprint").agg(F.min(order).alias("best"))
    groups = fingerprint_groups(prints, max_distance)
    kept = (
        best.join(groups, "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("component"))
        .agg(F.min("best").alias("best"))
        .select(F.col("best.row").alias(row))
    )
    return rows.join(stored(kept, "kept"), row, "left_semi").select(*docs.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of an export folder."""
    return near_duplicate_groups(read_corpus(spark, folder, "documents"))
