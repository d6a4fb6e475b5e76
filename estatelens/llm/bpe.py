"""Byte-level BPE encoding and decoding of a corpus with a public vocabulary.

Encoding never runs the merge loop per text.  Texts are split into pre-tokens,
each block of documents keeps a dictionary of its distinct pre-tokens and the
position of every pre-token as a dictionary slot, the dictionaries are shuffled
by word so that every distinct word of the corpus is encoded once, and the ids
travel back to their block, where the positions put them in order.  Decoding
looks the ids up in the token-byte table and joins the bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import give_back_memory, read_corpus

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Tokens that are put together at a time.
_SLICE = 200_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _pre_tokens(docs: DataFrame, doc_id: str, text: str, pattern: str) -> DataFrame:
    # (?U): white space as Unicode defines it.
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit("(?U)" + pattern), F.lit(0))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), words.alias("words"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, pa.DictionaryArray]]:
    """Number each Arrow batch of a task and encode its pre-tokens as dictionary slots."""
    task = TaskContext.get().partitionId()
    for k, batch in enumerate(batches):
        yield (task << 32) | k, batch, batch.column("words").flatten().dictionary_encode()
    give_back_memory()


def _dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, coded in _blocks(batches):
        n = len(coded.dictionary)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), coded.dictionary],
            names=["block", "slot", "word"],
        )


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, their lengths and the slot of every pre-token."""
    for block, batch, coded in _blocks(batches):
        slots = coded.indices.to_numpy(zero_copy_only=False).astype("<u4")
        # Byte planes: slots are numbered by first appearance, so the high bytes are mostly alike.
        planes = np.ascontiguousarray(slots.view(np.uint8).reshape(-1, 4).T).tobytes()
        lengths = pc.list_value_length(batch.column("words"))
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array([block], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths.to_pylist()], pa.list_(pa.int32())),
                "n_slots": pa.array([len(coded.dictionary)], pa.int32()),
                "planes": pa.array([pa.compress(planes, codec="zstd", asbytes=True)], pa.binary()),
            }
        )


def _id_type(ranks: dict[bytes, int]) -> np.dtype:
    return np.dtype("<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4")


def _encode_words(ranks: dict[bytes, int], pattern: str):
    """The packed ids of every row's word; rows come sorted, so equal words are encoded once."""
    kind = _id_type(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        last_word, last_ids = None, None
        for batch in batches:
            if encoder is None:
                encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            ids = []
            for word in batch.column("word").to_pylist():
                if word != last_word:
                    last_word, last_ids = word, np.array(encoder.encode_ordinary(word), kind).tobytes()
                ids.append(last_ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("slot"), pa.array(ids, pa.binary())], names=["block", "slot", "ids"]
            )
        give_back_memory()

    return encode


def _slices(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``most`` elements together."""
    part = np.cumsum(lengths, dtype=np.int64) // most
    cuts = [0, *(np.nonzero(part[1:] != part[:-1])[0] + 1).tolist(), len(lengths)]
    return zip(cuts, cuts[1:], strict=False)


def _assemble(kind: np.dtype):
    """Put the ids of one block's words back at their positions."""

    def run(positions: pa.Table, words: pa.Table) -> pa.Table:
        if positions.num_rows != 1 or positions.column("n_slots")[0].as_py() != words.num_rows:
            raise ValueError("the documents changed between two reads of their table; write them to a table first")
        row = {c: positions.column(c)[0] for c in positions.column_names}
        lengths = row["lengths"].values.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        n = int(ends[-1])
        planes = pa.decompress(row["planes"].as_buffer(), 4 * n, codec="zstd") if n else b""
        planes = np.frombuffer(planes, np.uint8).reshape(4, n)
        packed = words.column("ids").combine_chunks()
        if isinstance(packed, pa.ChunkedArray):
            packed = pa.concat_arrays(packed.chunks)
        by_slot = packed.take(pa.array(np.argsort(words.column("slot").to_numpy())))
        out = []
        for low, high in _slices(lengths, _SLICE):
            slots = np.ascontiguousarray(planes[:, ends[low] : ends[high]].T).view("<u4").ravel()
            found = by_slot.take(pa.array(slots))
            starts = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype=np.int64)])
            data = found.buffers()[2]
            ids = np.frombuffer(data, kind, int(starts[-1]) // kind.itemsize) if starts[-1] else np.empty(0, kind)
            offsets = starts[ends[low : high + 1] - ends[low]] // kind.itemsize
            out.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))))
        return pa.table({"doc_id": row["doc_ids"].values, "ids": pa.chunked_array(out, pa.list_(pa.int32()))})

    return run


def encode(
    docs: DataFrame,
    ranks_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text, without special tokens.

    Null and empty texts have no ids; rows that repeat an id are encoded one
    by one; other columns are ignored.  ``docs`` is read twice and must give
    the same rows in the same partitions, as a stored table does; a difference
    is raised as an error.  The rank
    file is read here and travels with the tasks.
    """
    ranks = load_ranks(ranks_path)
    split = _pre_tokens(docs, doc_id, text, pattern)
    words = split.mapInArrow(_dictionaries, "block long, slot int, word string")
    ids = (
        words.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_encode_words(ranks, pattern), "block long, slot int, ids binary")
    )
    positions = split.mapInArrow(
        _positions, "block long, doc_ids array<long>, lengths array<int>, n_slots int, planes binary"
    )
    return (
        positions.groupBy("block")
        .cogroup(ids.groupBy("block"))
        .applyInArrow(_assemble(_id_type(ranks)), "doc_id long, ids array<int>")
    )


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for as binary column ``decoded``; null ids decode to no bytes.

    The token-byte table is as small as the vocabulary and is looked up inside
    the tasks.  An id outside the vocabulary raises an error.
    """
    schema = encoded.withColumn(decoded, F.lit(b"")).schema
    ranks, names = load_ranks(ranks_path), schema.names

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        table = pa.array(by_id, pa.binary())
        for whole in batches:
            lengths = pc.fill_null(pc.list_value_length(whole.column(ids)), 0).to_numpy(zero_copy_only=False)
            for low, high in _slices(lengths, _SLICE):
                batch = whole.slice(low, high - low)
                ends = np.concatenate([[0], np.cumsum(lengths[low:high], dtype=np.int64)])
                tokens = table.take(batch.column(ids).flatten())
                sizes = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False), dtype=np.int64)])
                # The tokens' bytes already lie one after the other.
                offsets = pa.py_buffer(sizes[ends].astype(np.int32))
                joined = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, tokens.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*batch.columns, joined], names=names)
        give_back_memory()

    return encoded.mapInArrow(look_up, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the text decoded from them."""
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vocabulary_path() -> str:
    """The multilingual rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents of an export folder."""
    return token_digests(read_corpus(spark, folder, "documents"), vocabulary_path())
