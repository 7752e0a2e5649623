"""Web archives (WARC 1.1) compressed with a Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from its own
first records; every record is a frame of its own, compressed with that dictionary.
Tasks write archives straight to shared storage and report them in a manifest.  A retried
task writes new files, and only those in the manifest count.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import materialize, read_table, run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20  # of the first records, for the dictionary
ARCHIVE_BYTES = 256 << 20  # compressed; then the next archive begins
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, records long, bytes long"
RECORDS = """page_id long, payload_bytes long, payload_digest string, record_type string,
             refers_to long, url string"""


def plan_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, digest and the page that a revisit refers to.

    Only digests decide about revisits, so bodies are moved once, by page.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("page_id", "digest").distinct()
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(first, "digest").where("page_id > refers_to")
    return rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    last = (name or "").rpartition(":")[2].rstrip(">")
    return int(last) if last.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", _name(refers_to)), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' own bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], path: str, archive_bytes: int, sample_bytes: int) -> tuple[str, int, int] | None:
    """Write records to ``path`` until it is full; (path, records, bytes), or None without records."""
    samples: list[bytes] = []
    held = 0
    while held < sample_bytes and (one := next(records, None)) is not None:
        samples.append(one)
        held += len(one)
    if not samples:
        return None
    dictionary = build_dictionary(samples)
    packer, raw = zstandard.ZstdCompressor(level=3, dict_data=dictionary), dictionary.as_bytes()
    store, place = FileSystem.from_uri(path)
    many = size = 0
    with store.open_output_stream(place) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        for one in chain(samples, records):
            frame = packer.compress(one)
            out.write(frame)
            many, size = many + 1, size + len(frame)
            if size >= archive_bytes and many >= len(samples):
                break
    return path, many, size


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, one at a time."""
    store, place = FileSystem.from_uri(path)
    with store.open_input_stream(place) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        lines = io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True), 1 << 17)
        while lines.readline():
            fields = {}
            while (line := lines.readline()) != b"\r\n":
                key, _, value = line.decode().partition(": ")
                fields[key] = value.rstrip("\r\n")
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block


def write_archives(
    pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the manifest.

    Null html is an empty payload.  Of pages with equal payloads of 100 bytes or more,
    the smallest page_id is stored and the others refer to it; pages without an id are
    always stored.  Other columns are ignored; an empty table gives an empty manifest.
    """
    store, place = FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*row, date) for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        while written := write_archive(records, f"{folder}/{uuid.uuid4().hex}.warc.zst", archive_bytes, sample_bytes):
            yield pa.record_batch([[x] for x in written], names=["path", "records", "bytes"])

    return materialize(plan_records(pages).mapInArrow(write, MANIFEST))


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the manifest's archives; payloads are checked and digested anew."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows = []
            for fields, block in read_archive(path):
                head, _, payload = block.partition(b"\r\n\r\n")
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if fields["WARC-Type"] == "revisit":
                    size, digest = int(head.rpartition(b"Content-Length: ")[2]), stated
                elif digest != stated:
                    raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                rows.append((_number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _number(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"]))
                if len(rows) == 5000:
                    yield _rows(rows)
                    rows = []
            yield _rows(rows)

    files = max(1, manifest.count())
    return manifest.select("path").repartition(files).mapInArrow(read, RECORDS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page archived, and the records as read back from the archives."""
    return read_archives(write_archives(read_table(spark, root, "pages"), run_folder(spark, "archives")))
