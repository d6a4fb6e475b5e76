"""Removal of long strings that a corpus has seen before, at any byte position.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

Like induced suffix sorting, this sorts a sample of the suffixes only and
derives the others from it.  A suffix is sampled when the hash of its first
bytes is the smallest among its neighbours', which depends on the content
alone, so equal strings have equal samples at equal places.  Every suffix
belongs to the next sampled one; together they form a unit of some forty
neighbouring start positions.  Spark's external sort brings units with the same
sampled suffix together, however large the corpus.  Units that are equal as a
whole are decided there; where units agree in part, the strings at their single
positions are sorted the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import in_pieces, read_corpus, stored

LENGTH = 100
#: Bytes of a suffix that decide whether it is sampled.
SAMPLED_BYTES = 36
_CHUNK = 1 << 18
#: Documents whose units are compared with each other before they meet the rest.
_UNIT_ROWS = 2000
_BASE = 0x9E3779B97F4A7C15
_LAST = (1 << 63) - 1

Batches = Iterator[pa.RecordBatch]


class _Hashes:
    """64-bit hashes of all strings inside one piece of text."""

    _powers: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, text: np.ndarray):
        if _Hashes._powers is None:
            size = _CHUNK + 4096
            inverse = pow(_BASE, -1, 1 << 64)
            _Hashes._powers = tuple(
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (_BASE, inverse)
            )
        up = _Hashes._powers[0][: len(text)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        x = (self._sums[ends] - self._sums[starts]) * _Hashes._powers[1][starts][: len(self._sums[starts])]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _units(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Sampled suffix, hash, first start position and number of positions of every unit."""
    sampled = min(SAMPLED_BYTES, length)
    for begin in range(0, len(text) - length + 1, _CHUNK):
        piece = text[begin : begin + _CHUNK + length - 1]
        n = len(piece) - length + 1
        hashes = _Hashes(piece)
        own = hashes.of(slice(0, len(piece) - sampled + 1), slice(sampled, None))
        least = _sliding_min(own, length - sampled + 1)
        # A unit ends with the position of its sampled suffix, or where a smaller hash comes into reach.
        last = (own[:n] == least) | np.append(least[1:] != least[:-1], True)
        ends = np.nonzero(last)[0] + 1
        starts = np.concatenate([[0], ends[:-1]])
        whole = hashes.of(starts, ends - 1 + length)
        yield least[starts].view(np.int64), whole.view(np.int64), starts + begin, ends - starts


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _emit_units(length: int):
    """Units of the documents of a batch, with those already known to have an earlier copy in it.

    Of equal units only the first of a batch is compared with the rest of
    the corpus.  The others are ``later`` ones, joined to runs, so a unit that
    fills whole documents or many of them is not a burden to any task.
    """

    def run(batches: Batches) -> Batches:
        for batch in in_pieces(batches, _UNIT_ROWS):
            columns = [[], [], [], [], [], []]
            for doc, key, text in zip(*(batch.column(c) for c in ("doc", "key", "text")), strict=True):
                for sample, unit, start, n in _units(_bytes(text.as_py()), length):
                    own = (sample, unit, np.full(len(n), doc.as_py()), np.full(len(n), key.as_py()), start, n)
                    for column, values in zip(columns, own, strict=True):
                        column.append(values)
            sample, unit, doc, key, start, n = (np.concatenate([np.empty(0, np.int64), *c]) for c in columns)
            order = np.lexsort((start, key, doc, unit, sample))
            table = np.stack([sample, unit, doc, key, start])[:, order]
            same = np.concatenate([np.zeros((5, min(1, len(n))), bool), table[:, 1:] == table[:, :-1]], axis=1)
            # The same place twice comes from a document stored twice.
            later, twice = np.zeros(len(n), bool), np.zeros(len(n), bool)
            later[order], twice[order] = same[:2].all(axis=0), same.all(axis=0)
            first = ~later
            yield _units_batch(sample[first], unit[first], doc[first], key[first], start[first], n[first], False)
            at = np.nonzero(later & ~twice)[0]
            if len(at):
                follows = (np.diff(at) == 1) & (key[at][1:] == key[at][:-1]) & (start[at][1:] == (start + n)[at][:-1])
                heads = np.concatenate([[0], np.nonzero(~follows)[0] + 1])
                total, at = np.add.reduceat(n[at], heads), at[heads]
                yield _units_batch(key[at], key[at], doc[at], key[at], start[at], total, True)

    return run


def _units_batch(*columns: np.ndarray | bool) -> pa.RecordBatch:
    *numbers, later = columns
    flags = pa.array(np.full(len(numbers[0]), later))
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in numbers], flags], names=_UNITS.names)


_UNITS = pa.schema([*[(c, pa.int64()) for c in ("sample", "unit", "doc", "key", "start", "n")], ("later", pa.bool_())])


def _settle_units(batches: Batches) -> Batches:
    """Walk units in sorted order: later copies of a unit are repeats, differing units of a sample stay open.

    Only the last unit and one unit waiting for a different neighbour are remembered.
    """
    names = ["sample", "doc", "key", "start", "n", "open"]
    before, waiting = None, None
    for batch in batches:
        known = batch.filter(batch.column("later"))
        if known.num_rows:
            settled = [known.column(c) for c in names[:-1]]
            yield pa.RecordBatch.from_arrays([*settled, pa.array(np.zeros(known.num_rows, bool))], names=names)
        batch = batch.filter(pc.invert(batch.column("later")))
        if not batch.num_rows:
            continue
        sample, unit, doc, key, start, n = (batch.column(i).to_numpy() for i in range(6))
        table = np.stack([sample, unit, doc, key, start])
        first = np.array(before if before is not None else [~sample[0], 0, 0, 0, 0], dtype=np.int64)
        same = table == np.column_stack([first, table[:, :-1]])
        new_sample, new_unit = ~same[0], ~(same[0] & same[1])
        later = ~new_unit & ~same.all(axis=0)
        second = new_unit & ~new_sample
        run = np.cumsum(new_sample)
        differs = np.bincount(run[second], minlength=run[-1] + 1) > 0
        opened = second | (new_sample & differs[run])
        if waiting is not None:
            if differs[0]:
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in waiting.items()}, schema=_SETTLED)
            if differs[0] or run[-1] > 0:
                waiting = None
        if run[-1] > 0 and not differs[-1]:
            at = int(np.nonzero(new_sample)[0][-1])
            row = (sample[at], doc[at], key[at], start[at], n[at], True)
            waiting = {k: (bool(v) if k == "open" else int(v)) for k, v in zip(names, row, strict=True)}
        before = table[:, -1]
        chosen = later | opened
        values = [sample, doc, key, start, n, opened]
        yield pa.RecordBatch.from_arrays([pa.array(v[chosen]) for v in values], names=names)


_SETTLED = pa.schema(
    [("sample", pa.int64()), ("doc", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("open", pa.bool_())]
)


def _emit_strings(length: int):
    """The hashes of the strings at every position of the open units of a document."""

    def run(batches: Batches) -> Batches:
        for batch in in_pieces(batches):
            rows = {"sample": [], "doc": [], "key": [], "start": [], "strings": []}
            for row in range(batch.num_rows):
                text = _bytes(batch.column("text")[row].as_py())
                for unit in batch.column("units")[row].as_py():
                    piece = text[unit["start"] : unit["start"] + unit["n"] - 1 + length]
                    strings = _Hashes(piece).of(slice(0, unit["n"]), slice(length, None))
                    for name in ("doc", "key"):
                        rows[name].append(batch.column(name)[row].as_py())
                    for name in ("sample", "start"):
                        rows[name].append(unit[name])
                    rows["strings"].append(strings.tobytes())
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], names=list(rows))

    return run


def _settle_strings(batches: Batches) -> Batches:
    """Runs of positions whose string an earlier unit of the same sample has; sorted by sample and place."""
    last, seen, before = None, np.empty(0, np.uint64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        # A row that repeats the one before it comes from a document stored twice.
        places = np.stack([batch.column(c).to_numpy() for c in ("sample", "doc", "key", "start")])
        first = before if before is not None else ~places[:, 0]
        fresh = (places != np.column_stack([first, places[:, :-1]])).any(axis=0)
        before = places[:, -1]
        batch = batch.filter(pa.array(fresh))
        if not batch.num_rows:
            continue
        sample = batch.column("sample").to_numpy()
        lists = batch.column("strings")
        sizes = np.array([len(x.as_buffer()) // 8 for x in lists])
        strings = np.frombuffer(b"".join(x.as_py() for x in lists), np.uint64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        group = np.concatenate([[0], np.cumsum(sample[1:] != sample[:-1])])[row]
        if sample[0] != last:
            seen = np.empty(0, np.uint64)
        # Stable order: the first of equal strings is the earliest in the corpus.
        order = np.lexsort((strings, group))
        equal = (strings[order][1:] == strings[order][:-1]) & (group[order][1:] == group[order][:-1])
        repeated = np.zeros(len(strings), bool)
        repeated[order[1:][equal]] = True
        repeated |= (group == 0) & np.isin(strings, seen)
        newest = strings[group == group[-1]]
        seen = np.union1d(seen, newest) if sample[-1] == last else np.unique(newest)
        last = sample[-1]
        place = np.arange(len(strings)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begins = repeated & ~np.concatenate([[False], repeated[:-1] & (row[1:] == row[:-1])])
        ends = repeated & ~np.concatenate([repeated[1:] & (row[1:] == row[:-1]), [False]])
        at = row[begins]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(batch.column("doc").to_numpy()[at]),
                pa.array(batch.column("key").to_numpy()[at]),
                pa.array(batch.column("start").to_numpy()[at] + place[begins]),
                pa.array(place[ends] - place[begins] + 1),
            ],
            names=["doc", "key", "start", "n"],
        )


def _cut(text: np.ndarray, spans: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The bytes that stay, how many go and in how many runs."""
    if not spans:
        return text.tobytes(), 0, 0
    change = np.zeros(len(text) + 1, np.int64)
    starts = np.array([s["start"] for s in spans])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + np.array([s["n"] for s in spans]) - 1 + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    return text[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    # The key tells apart documents that share an id, the same way on every read of the table.
    return docs.withColumns(
        {
            "doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)),
            "key": F.xxhash64(doc_id, text),
            "text": F.coalesce(F.col(text), F.lit("")),
        }
    )


def _repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``(doc, key, spans)``: start positions, in runs ``(start, n)``, of strings that start earlier elsewhere.

    ``rows`` are keyed documents; all their columns go into both joins, so that
    Spark shuffles the texts once for this join and the caller's.
    """
    units = (
        rows.select("doc", "key", "text")
        .mapInArrow(_emit_units(length), "sample long, unit long, doc long, key long, start long, n long, later boolean")
        .repartition("sample")
        .sortWithinPartitions("sample", "unit", "doc", "key", "start")
        .mapInArrow(_settle_units, "sample long, doc long, key long, start long, n long, open boolean")
    )
    settled = stored(units, "units")
    opened = settled.where("open").groupBy("doc", "key").agg(F.collect_list(F.struct("sample", "start", "n")).alias("units"))
    strings = (
        rows.join(opened, ["doc", "key"])
        .mapInArrow(_emit_strings(length), "sample long, doc long, key long, start long, strings binary")
        .repartition("sample")
        .sortWithinPartitions("sample", "doc", "key", "start")
        .mapInArrow(_settle_strings, "doc long, key long, start long, n long")
    )
    found = settled.where("not open").select("doc", "key", "start", "n").unionByName(strings)
    return found.groupBy("doc", "key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with what stays of every text as ``kept`` bytes, and ``n_bytes, n_removed, n_spans``.

    Null texts count as empty.  Documents without an id come after all others;
    rows that share an id are ordered by a hash of their text, and rows that
    repeat both id and text are one document, cut alike.  Other columns are
    carried along, but for those named like a column added here.
    """
    added = ("doc", "key", "units", "spans", "kept", "n_bytes", "n_removed", "n_spans")
    carried = [c for c in docs.columns if c.lower() not in added and c != text]
    rows = _keyed(docs.select(*carried, F.col(text).alias("text")), doc_id, "text")
    joined = rows.join(_repeated_spans(rows, length), ["doc", "key"], "left").select(*carried, "text", "spans")
    schema = joined.select(
        *carried, F.lit(b"").alias("kept"), *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")]
    ).schema

    def cut(batches: Batches) -> Batches:
        for batch in in_pieces(batches):
            out = []
            for body, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = _bytes(body.as_py())
                out.append((*_cut(data, spans.as_py(), length), len(data)))
            kept, removed, runs, sizes = zip(*out, strict=True) if out else ((), (), (), ())
            counts = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried], pa.array(kept, pa.binary()), *counts], names=schema.names)

    return joined.mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of their texts; characters that lost some bytes go as a whole."""

    others = [c for c in docs.columns if c != text]
    schema = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text")).schema

    def decode(batches: Batches) -> Batches:
        for batch in in_pieces(batches):
            texts = pa.array([k.as_py().decode("utf-8", "ignore") for k in batch.column("kept")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], names=["row", "text"])

    # The other columns travel as one, so that none can clash with a column added on the way.
    packed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct(*others).alias("row"))
    cut = without_repeats(packed, length=length).select("row", "kept").mapInArrow(decode, schema)
    return cut.select(*[F.col("text").alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document of an export folder once repeated strings are cut."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
