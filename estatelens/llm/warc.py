"""Web archives (WARC 1.1): one gzip member per record, written and read with Spark.

Archives are written by Spark's own file writer, so they reach any store that
Spark reaches and a lost task leaves nothing behind.  Reading goes through each
archive once: members are decompressed piece by piece, records are framed by
their content length, and block and payload digests are verified.  A page
whose payload an earlier page already has becomes a revisit record.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import in_pieces, read_corpus, stored
from estatelens.session import work_location

#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Capture time of pages that come without one.
CAPTURED_AT = "1970-01-01T00:00:00Z"
#: Size at which a new archive file begins; a reader holds one archive at a time.
ARCHIVE_BYTES = 64 << 20
_ROWS_PER_ARCHIVE = 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:page:(-?\d+)>")
_PIECE = 1 << 16
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    payload = (html or "").encode("utf-8")
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode("ascii")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED_AT,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    fields |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A record as gzip member that ends with a zero byte.

    The last byte is the highest of the record's length; where it is not zero
    (16 MB and more), an empty member follows, which every reader skips.
    """
    packer = zlib.compressobj(6, wbits=31)
    member = packer.compress(record) + packer.flush()
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def _packed(batches: Iterator[pa.RecordBatch], row_bytes: int) -> Iterator[pa.RecordBatch]:
    """Records as gzip members, joined into rows of at most ``row_bytes`` unless a single one is longer.

    A row lacks its last byte, the zero that the file writer adds as separator.
    """

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"members": pa.array([b"".join(members)[:-1]], pa.binary())})

    members, size = [], 0
    for batch in in_pieces(batches):
        for page in batch.to_pylist():
            member = _member(_record(**page))
            if members and size + len(member) > row_bytes:
                yield row()
                members, size = [], 0
            members.append(member)
            size += len(member)
    if members:
        yield row()


def write_archives(
    pages: DataFrame, location: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` into new archive files at ``location``.

    A null html is an empty payload.  Of equal payloads of at least
    ``min_revisit_bytes`` the one with the smallest page id is stored and the
    others refer to it; rows that repeat this id are stored again.  An archive
    holds up to ``archive_bytes``, more only where single records exceed a
    sixteenth of that.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    firsts = stored(
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy(F.sha2(payload, 256).alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id"),
        "payloads",
    )
    decided = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )
    packed = decided.mapInArrow(lambda batches: _packed(batches, archive_bytes // _ROWS_PER_ARCHIVE), "members binary")
    writer = packed.select(F.col("members").cast("string").alias("value")).write
    writer.option("lineSep", "\0").option("maxRecordsPerFile", _ROWS_PER_ARCHIVE).text(location)


def _contents(archive: bytes | pa.Buffer) -> Iterator[bytes]:
    """Decompressed gzip members of an archive, fed to the decompressor in pieces."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + _PIECE]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _checked(name: str, data: bytes, digest: str | None) -> None:
    if digest is not None and digest != f"sha256:{hashlib.sha256(data).hexdigest()}":
        raise ValueError(f"{name} digest does not match")


def read_records(archive: bytes | pa.Buffer) -> Iterator[dict]:
    """The records of one archive in order, each with its headers checked against its content."""
    for record in _contents(archive):
        if not record:
            continue
        head, mark, rest = record.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/1.") or not mark:
            raise ValueError("not a WARC record")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError("the record's length does not match its content")
        _checked("block", block, fields.get("warc-block-digest"))
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(payload)))
        if fields["warc-type"] == "response":
            _checked("payload", payload, fields.get("warc-payload-digest"))
            if size != len(payload):
                raise ValueError("the payload's length does not match its content")
        own, other = (_ID.match(fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
        yield {
            "page_id": int(own[1]) if own else None,
            "url": fields.get("warc-target-uri"),
            "payload_bytes": size,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
            "record_type": fields["warc-type"],
            "refers_to": int(other[1]) if other else None,
            "payload": payload if fields["warc-type"] == "response" else None,
        }


def read_archives(spark: SparkSession, location: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives at ``location``; revisit records have no payload of their own.

    A damaged record raises an error.  Spark hands over one archive at a time,
    so archives from elsewhere must stay below its limit of 2 GB for a value.
    """
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", payload binary" * with_payload
    )
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    out = pa.schema([(part.split()[0], types[part.split()[1]]) for part in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in read_records(content.as_buffer()):
                    rows.append({k: record[k] for k in names})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=out)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=out)

    return spark.read.format("binaryFile").load(location).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of an export folder and read the archives back."""
    location = work_location(spark, "archives")
    write_archives(read_corpus(spark, folder, "pages").select("page_id", "url", "html"), location)
    return read_archives(spark, location, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
