"""Web archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary. Every WARC record follows as a
frame of its own, so a reader can decode any record alone. Records whose payload is stored in
another record are revisits: they keep the headers and the payload's digest and length, not the
payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.storage import read_files, table, write_files
from barsift.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
#: A skippable frame without content: readers pass over it, and all its bytes are ASCII.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED_HEADERS = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
PAGE_ID = re.compile(r"<urn:uuid:([0-9a-f]{8})-7061-8000-8000-0000([0-9a-f]{8})>")

RECORD_SCHEMA = (
    "path string, frame long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """A record's URN; it spells out the page_id. Pages without one get a name from url and digest."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}')}>"
    bits = f"{page_id & (1 << 64) - 1:016x}"
    return f"<urn:uuid:{bits[:8]}-7061-8000-8000-0000{bits[8:]}>"


def page_of(urn):
    """Column: the page_id that a record's URN spells out, else null."""
    digits = F.concat(F.regexp_extract(urn, PAGE_ID.pattern, 1), F.regexp_extract(urn, PAGE_ID.pattern, 2))
    return F.conv(F.nullif(digits, F.lit("")), 16, -10).cast("long")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
               f"WARC-Record-ID: {record_id(page_id, url, digest)}", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if original is not None:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(original, None, digest)}"]
    headers += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
                "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes], dictionary_bytes: int = 64_000, sample_bytes: int = 4_000_000) -> bytes:
    """The records as one archive. The dictionary is trained on the first ``sample_bytes`` of them; an
    archive with too little to train on has none."""
    sample, held = [], 0
    for r in records:
        sample.append(r[:100_000])
        held += len(sample[-1])
        if held >= sample_bytes:
            break
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, sample, k=200, d=8)
    except (zstandard.ZstdError, ValueError):
        dictionary = zstandard.ZstdCompressionDict(b"")
    raw = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary if raw else None, write_checksum=True)
    frames = [struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw] if raw else []
    return b"".join(frames + [compressor.compress(r) for r in records])


def frames(content: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Each record frame's offset, decoded bytes and, where it can't be decoded, the reason.

    The dictionary is the content of a leading dictionary frame, which may itself be compressed.
    After a damaged frame the rest of the archive can't be located and isn't read.
    """
    at, dictionary = 0, None
    while at < len(content):
        magic = int.from_bytes(content[at : at + 4], "little")
        if magic in SKIPPABLE_MAGICS:
            end = at + 8 + int.from_bytes(content[at + 4 : at + 8], "little")
            if at + 8 > len(content) or end > len(content):
                yield at, None, "truncated skippable frame"
                return
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(content[8:end])
                if raw[:4] == zstandard.FRAME_HEADER:
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            at = end
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        try:
            # a frame is rarely longer than a first slice; more is fed only as long as it asks for it
            parts, fed = [], at
            while not decoder.eof and fed < len(content):
                step = content[fed : fed + (1 << 16)]
                parts.append(decoder.decompress(step))
                fed += len(step)
        except zstandard.ZstdError as error:
            yield at, None, f"damaged frame: {error}"
            return
        if not decoder.eof:
            yield at, None, "truncated frame"
            return
        yield at, b"".join(parts), None
        at = fed - len(decoder.unused_data)


def parse(raw: bytes) -> dict:
    """A record's fields; ``error`` names the first rule that its headers, lengths or digest break."""
    out = dict.fromkeys(("record_type", "record_id", "target_uri", "refers_to", "payload", "payload_bytes",
                         "payload_digest", "error"))
    head, gap, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
    out |= {"record_type": headers.get("WARC-Type"), "record_id": headers.get("WARC-Record-ID"),
            "target_uri": headers.get("WARC-Target-URI"), "refers_to": headers.get("WARC-Refers-To")}
    if not gap or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        return out | {"error": "not a WARC record"}
    if absent := [h for h in REQUIRED_HEADERS if h not in headers]:
        return out | {"error": f"missing header {absent[0]}"}
    length = headers["Content-Length"]
    if not re.fullmatch(r"[0-9]+", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": "wrong content length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    try:
        digest = base64.b32decode(digest).hex() if digest else None
    except ValueError:
        return out | {"error": "wrong payload digest"}
    if out["record_type"] == "revisit":
        return out | {"payload_digest": digest, "payload_bytes": int(stated[1]) if stated else None}
    actual = hashlib.sha1(payload).hexdigest()
    if stated and int(stated[1]) != len(payload):
        return out | {"error": "wrong payload length"}
    if digest and digest != actual:
        return out | {"error": "wrong payload digest"}
    return out | {"payload": payload, "payload_digest": actual, "payload_bytes": len(payload)}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, one row each, with their frame's offset.

    Revisits have no payload but its digest and length. ``error`` is null for sound records; a record
    with an error keeps the headers that could be read. ``payloads=False`` leaves payloads out of the
    result, though they are still decoded and checked.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                            for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for at, raw, error in frames(memoryview(content.as_buffer())):
                    row = parse(raw) if error is None else {"error": error}
                    if not payloads:
                        row["payload"] = None
                    rows.append(row | {"path": path, "frame": at})
                    held += len(row.get("payload") or b"") + 500
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, path).mapInArrow(scan, RECORD_SCHEMA)


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add the payload's digest and ``original``: the greatest page_id with the same payload, where that
    is another page and the payload has ``least_bytes`` or more.

    Only digests are grouped; those that occur once never reach the join.
    """
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = (
        pages.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return pages.join(repeated, "digest", "left").withColumn("original", F.expr("if(page_id < last, last, null)"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, archive_bytes: int = 48_000_000,
                   date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives under ``path``.

    Of equal payloads of at least ``least_bytes``, the page with the greatest page_id is stored and the
    others revisit it. A null html is an empty payload; a null url leaves the target out; pages without
    page_id, and repeated rows of the stored page, are stored whole. An archive takes about
    ``archive_bytes`` of uncompressed records.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "payload", "digest", "original"))
            for row in zip(*columns):
                held.append(record(*(x.as_py() for x in row), date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.record_batch({"content": pa.array([archive(held)], pa.binary())})
                    held, size = [], 0
        if held:
            yield pa.record_batch({"content": pa.array([archive(held)], pa.binary())})

    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    rows = with_originals(pages, least_bytes).select("page_id", "url", "payload", "digest", "original")
    write_files(rows.mapInArrow(write, "content binary"), path, EMPTY_FRAME)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a data folder and list the records read back from the archives."""
    path = scratch_path(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"), "target_uri", "error",
    )
