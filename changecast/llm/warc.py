"""WARC archives with one Zstandard frame a record and a shared dictionary.

Each file opens with a skippable frame that holds a dictionary built from the file's own first records; every
record then is a frame of its own, so readers can start at any record.  Of pages with equal payloads the one with
the smallest id is stored as a response and the others as revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import new_folder, open_file, stored, write_file

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the leading frame in dictionary-compressed WARC files
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
FILE_BYTES = 32 << 20
LEAST_REVISIT_BYTES = 100
WARC_DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time
READ_BACK = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
READ_BACK_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                             ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    digits = (name or "")[10:-1]
    return int(digits) if digits else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit keeps the response's HTTP headers, and so the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": WARC_DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha256:{digest}"}
    if revisit:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary; too few or too short records to train on serve as plain dictionary content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_parts(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group records into files: each a dictionary frame and then the compressed records."""
    source = iter(records)
    ahead: list[bytes] = []
    while True:
        sampled = sum(map(len, ahead))
        for record in source:
            ahead.append(record)
            sampled += len(record)
            if sampled >= SAMPLE_BYTES:
                break
        if not ahead:
            return
        dictionary = build_dictionary(ahead)
        content = dictionary.as_bytes()
        parts, size = [struct.pack("<II", DICTIONARY_FRAME, len(content)), content], len(content)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for record in ahead:
            parts.append(compressor.compress(record))
            size += len(parts[-1])
        ahead = []
        while size < FILE_BYTES and (record := next(source, None)) is not None:
            parts.append(compressor.compress(record))
            size += len(parts[-1])
        yield parts


def read_records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a file."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    with io.BufferedReader(reader.stream_reader(file, read_across_frames=True), 1 << 20) as text:
        while text.readline():
            fields = {}
            while (line := text.readline()) not in (b"\r\n", b""):
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[key] = value
            block = text.read(int(fields["Content-Length"]))
            text.read(4)
            yield fields, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to the folder's archives; returns the finished files.

    A null page has an empty payload.  Payloads under ``LEAST_REVISIT_BYTES`` are always stored.  Rows that repeat
    the smallest id of a payload are stored too; a null id never serves as the page referred to.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = (rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null").drop("n"))
    rows = rows.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "first_id")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    for page_id, url, html, digest, first_id in zip(*(c.to_pylist() for c in batch.slice(first, 256).columns), strict=True):
                        yield warc_record(page_id, url, html.encode(), digest, first_id, first_id is not None and page_id != first_id)

        for parts in archive_parts(records()):
            yield pa.RecordBatch.from_pydict({"path": [write_file(folder, ".warc.zst", parts)], "n_records": [len(parts) - 2]})

    return stored(rows.mapInArrow(write, "path string, n_records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record.  Length and digest of a response come from its payload, those of a revisit from its headers."""
    length = re.compile(rb"Content-Length: (\d+)")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows = []
            with open_file(path) as file:
                for fields, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stored_here = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": _page(fields["WARC-Record-ID"]),
                        "payload_bytes": len(payload) if stored_here else int(length.search(http)[1]),
                        "payload_digest": hashlib.sha256(payload).hexdigest() if stored_here else fields["WARC-Payload-Digest"][7:],
                        "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")), "url": fields["WARC-Target-URI"]})
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema=READ_BACK_ARROW)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=READ_BACK_ARROW)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, READ_BACK)


def page_archive_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    return read_archives(write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_folder(spark, "warc")))
