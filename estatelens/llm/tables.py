"""Reading the corpus tables, and tables that operators write between their steps."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import work_location

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the corpus tables (documents, pages, labels, embeddings) of an export folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and continue from the written table.

    Cuts the lineage, fixes row ids and random-looking order for later steps,
    and gives the planner the table's true size.
    """
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (case-insensitively)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded_sample(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has no more), the same on every run.

    Rows are chosen by a hash of ``keys``, so nothing is sorted or shuffled.
    """
    share = max(1, -(-df.count() // rows))
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(share)) == 0) if share > 1 else df


def give_back_memory() -> None:
    """Return freed memory to the system, as Python workers live on between tasks.

    Both Arrow's pool and the C library keep what was freed for later use.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in pieces of a few hundred rows, so that what is made from each stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    give_back_memory()
