"""Table storage: plain reads, versioned tables and dated snapshots.

File systems are reached through Hadoop's ``FileSystem`` API of the running
session, so the same code works on a local disk, HDFS or an object store.

A *versioned table* is a folder of ``version=<n>[-<tag>]`` sub-folders.  A
version counts once Spark's job commit has left its ``_SUCCESS`` marker, so a
reader that picks the newest complete version never sees a half-written one,
and a writer never overwrites the version it reads.  Tags let a restarted job
find the version it already completed for the same run.  *Versioned parts*
apply the same scheme per day, per backfill chunk or per stream batch, so a
part can be replaced as a whole while the others stay untouched.  Nothing
here ever deletes a file.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_RE = re.compile(r"^version=(\d+)(?:-(.*))?$")
_SUCCESS = "_SUCCESS"


class HistoryReadError(RuntimeError):
    """A stored table exists but cannot be read; callers must not treat it as empty."""


def _jvm_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _jvm_path(spark, location)
    return bool(fs.exists(path))


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, path = _jvm_path(spark, location)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def read_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a stored collection with a declared schema.

    ``fmt`` and ``options`` pass straight to ``spark.read``, so a document
    database connector can stand in for files.  Columns come back in the order
    of ``schema``; fields the source lacks read as null.
    """
    reader = spark.read.format(fmt).options(**options).schema(schema)
    return (reader.load(location) if location else reader.load()).select(*[f.name for f in schema.fields])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Version:
    number: int
    tag: str | None
    name: str


class VersionedTable:
    """A table whose every rewrite is a new complete version folder."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.fmt = fmt

    def versions(self) -> list[Version]:
        """Complete versions, oldest first."""
        out = []
        for name in list_children(self.spark, self.location):
            m = _VERSION_RE.match(name)
            if m and path_exists(self.spark, join_path(self.location, name, _SUCCESS)):
                out.append(Version(int(m.group(1)), m.group(2), name))
        return sorted(out, key=lambda v: v.number)

    def latest(self) -> Version | None:
        v = self.versions()
        return v[-1] if v else None

    def find(self, tag: str) -> Version | None:
        """Newest complete version carrying ``tag``."""
        hits = [v for v in self.versions() if v.tag == tag]
        return hits[-1] if hits else None

    def find_by_name(self, name: str) -> Version:
        for v in self.versions():
            if v.name == name:
                return v
        raise FileNotFoundError(f"version {name} of {self.location} is not complete")

    def is_versioned(self) -> bool:
        return any(_VERSION_RE.match(n) for n in list_children(self.spark, self.location))

    def read_version(self, version: Version, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(join_path(self.location, version.name))

    def read_latest(self, schema: T.StructType) -> DataFrame:
        """Newest complete version; a missing table reads as empty.

        A location that exists but holds no versions is read as one plain
        table, which lets an existing export seed the history.  Any read error
        on an existing location is raised, never swallowed: silently reading
        nothing would restart the history from scratch.
        """
        if not path_exists(self.spark, self.location):
            return empty_frame(self.spark, schema)
        try:
            latest = self.latest()
            if latest is None and self.is_versioned():
                return empty_frame(self.spark, schema)
            path = join_path(self.location, latest.name) if latest is not None else self.location
            # Reading the stored schema touches file footers only; a damaged
            # table fails here, before any job is planned on top of it.
            self.spark.read.format(self.fmt).load(path).schema
            df = self.spark.read.format(self.fmt).schema(schema).load(path)
            return df.select(*[f.name for f in schema.fields])
        except Exception as exc:
            raise HistoryReadError(f"cannot read stored table at {self.location}") from exc

    def write(self, df: DataFrame, tag: str | None = None, partition_by: list[str] | None = None) -> Version:
        """Write ``df`` as the next version and return it once committed."""
        latest = self.latest()
        existing = [
            int(m.group(1))
            for n in list_children(self.spark, self.location)
            if (m := _VERSION_RE.match(n))
        ]
        number = max(existing + ([latest.number] if latest else []) + [0]) + 1
        name = f"version={number:08d}" + (f"-{tag}" if tag else "")
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(join_path(self.location, name))
        return Version(number, tag, name)

    def path_of(self, version: Version) -> str:
        return join_path(self.location, version.name)


class VersionedParts:
    """A table made of named parts (one per day, per batch, ...), each versioned.

    ``location/<key>=<value>/version=<n>/`` holds the versions of one part.
    Rewriting a part adds a version; nothing is ever deleted, and readers
    take the newest complete version of every part, so a part is replaced as
    a whole (also by an empty result) without touching the others.
    """

    def __init__(self, spark: SparkSession, location: str, key: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = key
        self.fmt = fmt

    def part(self, value: str) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.location, f"{self.key}={value}"), self.fmt)

    def complete(self) -> dict[str, str]:
        """Part value -> path of its newest complete version."""
        out = {}
        prefix = f"{self.key}="
        for name in list_children(self.spark, self.location):
            if name.startswith(prefix):
                table = VersionedTable(self.spark, join_path(self.location, name), self.fmt)
                latest = table.latest()
                if latest is not None:
                    out[name[len(prefix):]] = table.path_of(latest)
        return out

    def write(self, df: DataFrame, value: str, tag: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write one part as its next version; returns the version's path."""
        table = self.part(value)
        return table.path_of(table.write(df, tag, partition_by))

    def write_once(self, df: DataFrame, value: str, partition_by: list[str] | None = None) -> None:
        """Write a part unless a complete version of it exists (idempotent replays)."""
        if self.part(value).latest() is None:
            self.write(df, value, partition_by=partition_by)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """All parts' newest complete versions, with the part value as column ``key``.

        The versions are read with the table folder as base path, so the part
        value and any partition folders inside a version (``partition_by``)
        are discovered as columns.  With no complete part the result is empty
        (``schema`` needed).
        """
        done = self.complete()
        if not done:
            if schema is None:
                raise FileNotFoundError(f"no complete part under {self.location}")
            return empty_frame(self.spark, schema).withColumn(self.key, F.lit(None).cast("string"))
        df = self.spark.read.format(self.fmt).option("basePath", self.location).load(list(done.values()))
        return df.drop("version").withColumn(self.key, F.col(self.key).cast("string"))


def write_snapshot(df: DataFrame, location: str, run_date: str, fmt: str = "parquet") -> str:
    """Replace the ``run_date`` snapshot of a dated table, leaving other days alone.

    The day gets a new complete version, so an empty result also replaces
    what an earlier run wrote for that day; nothing is deleted.  Returns the
    path of the written version.
    """
    return VersionedParts(df.sparkSession, location, "run_date", fmt).write(df, run_date)


def read_snapshots(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Every day's current snapshot, with ``run_date`` as a date column."""
    df = VersionedParts(spark, location, "run_date", fmt).read(schema)
    return df.withColumn("run_date", F.col("run_date").cast("date"))


def append_rows(df: DataFrame, location: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Insert rows into a collection without touching what it holds."""
    df.write.mode("append").format(fmt).partitionBy(*partition_by or []).save(location)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
