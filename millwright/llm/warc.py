"""Web archives in WARC form, compressed with Zstandard record by record.

An archive starts with a skippable frame that holds a compression dictionary;
then each record is a frame of its own. Pages with equal payloads are stored
once: one page keeps the payload, and the others are ``revisit`` records that
refer to it. Spark's own writer and reader carry the archives, so they can lie
in any file system that Spark reaches, and a lost task leaves no partial file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.session import run_dir

VERSION = b"WARC/1.1"
#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
#: An empty skippable frame. Spark's text writer ends a row, here a whole archive, with it.
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: Compressed bytes after which an archive is closed, dictionary bytes, and payloads to train it on.
ARCHIVE_BYTES, DICTIONARY_BYTES, TRAINING_PAYLOADS = 8 << 20, 16 << 10, 200
_PIECE = 1 << 16
#: Stands for a missing record id; ids of 64 bits are all smaller.
NO_ID = 1 << 64

RECORD = (
    "record_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _urn(number: int | None) -> str:
    return f"<{UUID(int=NO_ID if number is None else number % (1 << 64)).urn}>"


def _number(urn: str) -> int | None:
    number = UUID(urn.strip("<>")).int
    if number == NO_ID:
        return None
    return number - (1 << 64) if number >> 63 else number


def _record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit that has only the headers of one."""
    payload = page["payload"] or b""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode()
    block = http + payload
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    number = page["record_id"]
    head = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _urn(number),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or f"urn:record:{number}", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page["refers_to"] is not None:
        head["WARC-Refers-To"] = _urn(page["refers_to"])
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstd.ZstdCompressionDict | None:
    """Trained on the records; too few or too uniform ones give none."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records)
    except zstd.ZstdError:
        return None


def _archives(records: Iterator[bytes]) -> Iterator[bytes]:
    """Whole archives of about ``ARCHIVE_BYTES`` each."""
    while first := [r for _, r in zip(range(TRAINING_PAYLOADS), records, strict=False)]:
        trained = _dictionary(first)
        packer = zstd.ZstdCompressor(level=3, dict_data=trained)
        parts = []
        if trained:
            content = trained.as_bytes()
            parts = [DICTIONARY_MAGIC, len(content).to_bytes(4, "little"), content]
        parts += map(packer.compress, first)
        size = sum(map(len, parts))
        while size < ARCHIVE_BYTES and (record := next(records, None)) is not None:
            parts.append(packer.compress(record))
            size += len(parts[-1])
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write ``pages`` as WARC archives into the new folder ``folder``.

    ``pages`` has ``record_id`` (long), ``url`` and ``payload`` (binary; null
    counts as empty). Of records with equal payloads of ``revisit_bytes`` or
    more, the one with the largest ``record_id`` is the response, the others
    revisit it. Rows that repeat both id and payload are stored alike, and rows
    without an id are always responses that none revisits.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        "record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    responses = pages.groupBy("sha1").agg(F.max("record_id").alias("response"))
    differs = F.coalesce(F.col("record_id") != F.col("response"), F.lit(False))
    repeats = (F.octet_length("payload") >= revisit_bytes) & differs
    rows = pages.join(responses, "sha1").select(
        "record_id",
        "url",
        "sha1",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(repeats, F.col("response")).alias("refers_to"),
        F.when(~repeats, F.col("payload")).alias("payload"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for batch in batches for page in batch.to_pylist())
        for archive in _archives(records):
            yield pa.RecordBatch.from_pydict({"archive": pa.array([archive], pa.binary())})

    (
        rows.mapInArrow(pack, "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("lineSep", EMPTY_FRAME)
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(folder)
    )


def _frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed frames; skippable ones only give their dictionary, if they lead."""
    view, at, unpacker = memoryview(archive), 0, zstd.ZstdDecompressor()
    while at < len(view):
        if int.from_bytes(view[at : at + 4], "little") in SKIPPABLE:
            size = int.from_bytes(view[at + 4 : at + 8], "little")
            if at == 0 and view[:4] == DICTIONARY_MAGIC:
                trained = zstd.ZstdCompressionDict(bytes(view[8 : 8 + size]))
                unpacker = zstd.ZstdDecompressor(dict_data=trained)
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + _PIECE]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(block: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, end, body = block.partition(b"\r\n\r\n")
    start, *lines = head.split(b"\r\n")
    if not end or not start.startswith(first):
        raise ValueError(f"no {first.decode()} header")
    return dict(line.decode().split(": ", 1) for line in lines), body


def parse_record(frame: bytes) -> dict:
    """The fields of one record; a wrong header, length or digest is an error."""
    head, rest = _headers(frame, VERSION)
    size = int(head["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{head['WARC-Record-ID']}: Content-Length is not the block's length")
    http, payload = _headers(rest[:size], b"HTTP/")
    kind, length = head["WARC-Type"], int(http["Content-Length"])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        if len(payload) != length:
            raise ValueError(f"{head['WARC-Record-ID']}: the payload has another length")
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{head['WARC-Record-ID']}: the payload has another digest")
    elif kind != "revisit" or payload or "WARC-Refers-To" not in head:
        raise ValueError(f"{head['WARC-Record-ID']}: not a response or a valid revisit")
    return {
        "record_id": _number(head["WARC-Record-ID"]),
        "url": head["WARC-Target-URI"],
        "record_type": kind,
        "refers_to": _number(head["WARC-Refers-To"]) if kind == "revisit" else None,
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": payload if kind == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, checked; see ``RECORD`` for the columns.

    ``payload`` is null for revisits, and for all records if ``payloads`` is false.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows: list[dict] = []
                size = 0
                for frame in _frames(archive.as_py()):
                    rows.append(parse_record(frame) | ({} if payloads else {"payload": None}))
                    size += len(frame) if payloads else 100
                    if size > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(unpack, RECORD)


_SCHEMA = pa.schema(
    [
        (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in RECORD.split(", "))
    ]
)


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of the ``pages`` table, then read the archives back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = run_dir(spark, "warc")
    write_archives(
        pages.select(
            F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")
        ),
        folder,
    )
    return read_archives(spark, folder, payloads=False).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
