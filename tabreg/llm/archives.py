"""Writing web pages as WARC archives, compressed record by record with a dictionary of their own, and reading them back.

Pages of one site repeat their markup, but records compressed one by one
cannot refer to each other. Each archive therefore starts with a Zstandard
dictionary built from its own first records, held in a skippable frame that
other readers pass over. Every record stays a frame of its own, so one record
can be read without the rest.

Pages with equal payloads are stored once; the others revisit that record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import stored
from tabreg.session import work_path

LEAST_REVISIT = 1000
"""Payloads of fewer bytes are always stored."""

ARCHIVE_BYTES = 256 << 20
"""Compressed size at which a task starts its next archive."""

SAMPLE_BYTES = 4 << 20
"""Uncompressed size of the first records that an archive's dictionary is built from."""

DICTIONARY_BYTES = 64 << 10
DICTIONARY_FRAME = 0x184D2A5D
"""Magic number of the skippable frame that holds the dictionary."""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """The pages' ``page_id``, ``url`` and ``payload``, and in ``refers_to`` the page that holds an equal payload.

    Of equal payloads of at least ``least`` bytes, the largest page_id is
    stored. Rows that repeat that id are stored too; rows without an id
    revisit it, unless no equal row has one. Only payloads that occur twice
    or more are joined, and the pages' content moves only if these are many.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= least, F.sha1("payload"))
    )
    shared = (
        rows.where("digest is not null")
        .groupBy(F.col("digest").alias("of"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("of", "original")
    )
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return rows.join(stored(shared, "shared-payloads"), F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "payload", revisits.alias("refers_to")
    )


def record_id(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the whole payload, or a revisit with its HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=";/?:@&=+$,#!~*'()%[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return record(headers, http + payload)
    return record(headers | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}, http)


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what the samples share, or nothing if they are too few or too small to have one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write one record per row of ``with_originals`` and return the finished archives: ``archive`` and ``records``.

    ``folder`` is a URI that every executor can write to. A task that runs
    again writes files of new names, and only those of the attempt that
    succeeded are listed.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(records: Iterator[bytes]) -> Iterator[tuple[str, int]]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get().partitionId()
        first: bytes | None = next(records, None)
        while first is not None:
            sample, size = [first], len(first)
            while size < SAMPLE_BYTES and (following := next(records, None)) is not None:
                sample.append(following)
                size += len(following)
            words = dictionary(sample)
            settings = {"dict_data": zstandard.ZstdCompressionDict(words)} if words else {}
            compressor = zstandard.ZstdCompressor(level=3, **settings)
            name = f"{root}/{task:06d}-{uuid.uuid4().hex}.warc.zst"
            count = 0
            with store.open_output_stream(name) as out:
                if words:
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
                about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp,
                         "Content-Type": "application/warc-fields"}
                out.write(compressor.compress(record(about, b"format: WARC File Format 1.1\r\n")))
                for one in sample:
                    out.write(compressor.compress(one))
                    count += 1
                sample.clear()
                first = None
                while (one := next(records, None)) is not None:
                    if out.tell() >= ARCHIVE_BYTES:
                        first = one
                        break
                    out.write(compressor.compress(one))
                    count += 1
            yield name, count

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        records = (page_record(page, url, (text or "").encode(), original, stamp) for page, url, text, original in rows)
        for name, count in archive(records):
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

    columns = pages.select("page_id", "url", "payload", "refers_to")
    return stored(columns.mapInArrow(write, "archive string, records long"), "archive-list")


def frames(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    with store.open_input_stream(path) as file:
        head = file.read(8)
        settings = {}
        if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
            settings = {"dict_data": zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))}
            head = b""
        decompressor = zstandard.ZstdDecompressor(**settings)
        data = head
        while data or (data := file.read(1 << 18)):
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(1 << 18)
                if not data and not frame.eof:
                    raise ValueError(f"{path} ends within a record")
            yield b"".join(parts)


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1, hex) and, if asked for, ``payload``.

    A response's size and digest are taken from the payload itself and must
    agree with its header; a revisit's are those its header gives.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    names = [field.split()[0] for field in schema.split(", ")] + ["payload"] * payloads

    def rows(name: str) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(folder)
        for data in frames(store, name):
            headers, block = parsed(data)
            kind = headers["WARC-Type"]
            if kind == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
            row = (page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind,
                   page_of(headers.get("WARC-Refers-To")), size, digest)
            yield (*row, payload if kind == "response" else None) if payloads else row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        size = 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                for row in rows(name):
                    found.append(row)
                    size += 200 + row[4] * payloads
                    if size > 8 << 20:
                        yield table(found)
                        found, size = [], 0
        if found:
            yield table(found)

    def table(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to archives and read back from them."""
    target = work_path(spark, "archives")
    archives = write_archives(with_originals(spark.read.parquet(f"{folder}/pages.parquet")), target)
    return read_archives(archives, target, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
