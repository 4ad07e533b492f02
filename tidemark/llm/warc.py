"""WARC archives compressed record by record with one Zstandard dictionary.

The dictionary is built from a bounded sample of the records. Each archive
starts with it in a skippable frame, so a reader needs no other file, and
every record is a frame of its own that can be read alone. A payload that
occurs again is written as a revisit that refers to its first record.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored
from tidemark.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS, SAMPLE_BYTES = 500, 16_384
# Shorter payloads are always stored in full.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Parts into which the copies of one payload are spread.
SPREAD = 64


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, first: bool,
            captured: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = [f"WARC-Type: {'response' if first else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            f"WARC-Date: {captured}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if not first:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    body = http + payload if first else http
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(["WARC/1.1", *head]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per row (page_id, url, html) and returns (path, records) of the finished archives.

    The payload is the page in UTF-8, empty for NULL. Of equal payloads of at
    least 100 bytes the one with the smallest page_id is stored, the others
    refer to it; rows that repeat that page_id are stored as well. Tasks write
    to names of their own, so an archive left by a lost task is not in the result.
    ``folder`` is any address that Arrow's file systems open on all executors.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.select("*", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    copies = (pages.where(f"size >= {REVISIT_BYTES}").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    records = (pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
               .join(copies, ["digest", "part"], "left").drop("part"))
    # Payloads are cut before they are ordered, so only their beginnings reach the driver.
    sample = pages.where("size > 0").select(F.substring("payload", 1, SAMPLE_BYTES).alias("start"), F.xxhash64("page_id").alias("draw"))
    samples = [bytes(r["start"]) for r in sample.orderBy("draw", "start").limit(SAMPLE_RECORDS).collect()]
    dictionary = pages.sparkSession.sparkContext.broadcast(build_dictionary(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None)
        where, path = fs.FileSystem.from_uri(folder)
        name, count, file = f"{uuid.uuid4().hex}.warc.zst", 0, None
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "payload", "size", "digest", "first"))
            for row in zip(*columns, strict=True):
                page, url, body, size, digest, first = (v.as_py() for v in row)
                if file is None:
                    where.create_dir(path, recursive=True)
                    file = where.open_output_stream(f"{path}/{name}")
                    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.value)) + dictionary.value)
                stored_here = first is None or first == page
                file.write(compressor.compress(_record(page, url, body, size, digest, first, stored_here, captured)))
                count += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(records.mapInArrow(run, "path string, records long"), "archives")


def _frames(file: pa.NativeFile) -> Iterator[bytes]:
    """The content of every frame of an archive, read in order with its own dictionary."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    dictionary = file.read(size)
    if dictionary[:4] == b"\x28\xb5\x2f\xfd":
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = b""
    while rest or (rest := file.read(1 << 20)):
        frame, content = decompressor.decompressobj(), io.BytesIO()
        while not frame.eof:
            content.write(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else file.read(1 << 20)
            if not rest and not frame.eof:
                raise ValueError("the archive ends inside a record")
        yield content.getvalue()


def _header(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record.

    A revisit has no payload; its size and digest are those of the payload it refers to.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (p for batch in batches for p in batch.column("path").to_pylist()):
            where, path = fs.FileSystem.from_uri(address)
            rows, held = [], 0
            with where.open_input_stream(path) as file:
                for record in _frames(file):
                    head, _, rest = record.partition(b"\r\n\r\n")
                    warc = _header(head)
                    http, _, body = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
                    first = warc["WARC-Type"] == "response"
                    page, other = (warc.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((int(page) if page else None, warc["WARC-Target-URI"], warc["WARC-Type"], int(other) if other else None,
                                 len(body) if first else int(_header(http)["Content-Length"]),
                                 warc["WARC-Payload-Digest"].removeprefix("sha256:"), body if first else None))
                    held += len(body)
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    files = archives.select("path").repartition(max(1, archives.count()), "path")
    return files.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                 "payload_digest string, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """What the archives of ``pages`` hold when read back; digests of stored payloads are computed from what was read."""
    records = read_archives(write_archives(pages, run_folder(pages.sparkSession, "warc")))
    digest: Column = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
