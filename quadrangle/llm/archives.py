"""Conversion of legacy ARC web archives into WARC archives.

An ARC file opens with a version block that names the fields of its header lines; every
record is a header line, then as many bytes as the line declares. The converter follows
that block, and gives each record what WARC asks for: a record id, a timestamp, a type
and a payload digest. A payload seen before becomes a ``revisit`` of its first record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.files import read_files, write_records
from quadrangle.session import work_dir

# The header fields of both versions of the format, in the order of the line.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum",
        "Location", "Offset", "Filename", "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FETCHED = "20200101000000"


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 that WARC headers carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_header(version: int, url: str | None, name: str, length: int, date: str = FETCHED,
               mime: str = "text/html") -> bytes:
    """One header line; characters that would break the line are percent-encoded."""
    values = {"URL": quote(url or "unknown:", safe="%/:=&?~#+!$,;'@()*[]"), "IP-address": "0.0.0.0",
              "Archive-date": date, "Content-type": mime, "Result-code": "200",
              "Filename": quote(name, safe=""), "Archive-length": str(length)}
    return (" ".join(values.get(f) or "-" for f in ARC_FIELDS[version]) + "\n").encode()


def arc_version_block(version: int) -> bytes:
    """The record that opens an ARC file."""
    text = f"{version} 0 quadrangle\n{' '.join(ARC_FIELDS[version])}\n".encode()
    return arc_header(version, "filedesc://pages.arc", "pages.arc", len(text), mime="text/plain") + text


def parse_arc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records after the version block: header fields by name, and the declared bytes."""
    first = stream.readline()
    if not first:
        return
    block = stream.read(int(first.rsplit(b" ", 1)[1]))
    fields = block.split(b"\n")[1].decode().split()
    while line := stream.readline():
        if not line.strip():  # the line feed that ends each record
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        header = dict(zip(fields, values, strict=True))
        body = stream.read(int(header["Archive-length"]))
        if len(body) != int(header["Archive-length"]):
            raise ValueError(f"record of {header['URL']} ends early")
        yield header, body


def warc_timestamp(date: str) -> str:
    """ARC's 8 to 14 digits as a WARC timestamp; parts that are missing count as lowest."""
    d = re.sub(r"\D", "", date)[:14]
    d += "00000101000000"[len(d):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its blank line) and payload; a body without a header is all payload."""
    if body.startswith(b"HTTP/") and (end := body.find(b"\r\n\r\n")) >= 0:
        return body[:end + 4], body[end + 4:]
    return b"", body


def _stream(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``most`` bytes, so that memory doesn't grow with a file."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                             schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                         schema=schema)


def write_arc(pages: DataFrame, path: str, version: int = 2) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed ARC files, one per partition.

    The row's id becomes the record's file name, which only version 2 has a field for.
    """
    def records(batches):
        schema, opened = pa.schema([("record", pa.binary())]), False

        def rows(batch):
            nonlocal opened
            for page, url, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                payload = (html or "").encode()
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
                head = b"" if opened else arc_version_block(version)
                opened = True
                yield (head + arc_header(version, url, "" if page is None else str(page),
                                         len(http) + len(payload)) + http + payload,)
        for batch in batches:
            yield from _batches(rows(batch), schema)

    write_records(pages.select("page_id", "url", "html").mapInArrow(records, "record binary"),
                  path, "\n", "gzip")


def read_arc(spark: SparkSession, path: str, with_body: bool = True) -> DataFrame:
    """The records of ARC files: ``name``, ``place``, ``url``, ``date``, ``payload_digest`` and ``body``.

    ``place`` is the file and the record's number in it. Records without a name have that as theirs.
    """
    schema = pa.schema([("name", pa.string()), ("place", pa.string()), ("url", pa.string()), ("date", pa.string()),
                        ("payload_digest", pa.string()), ("body", pa.binary())])

    def rows(path, content):
        for k, (header, body) in enumerate(parse_arc(_stream(content))):
            place = f"{path.rsplit('/', 1)[-1]}:{k}"
            yield (header.get("Filename", place), place, header["URL"], header["Archive-date"],
                   payload_digest(split_http(body)[1]), body if with_body else None)

    def parse(batches):
        for batch in batches:
            for file, content in zip(*batch.columns):
                yield from _batches(rows(file.as_py(), content.as_py()), schema)

    return read_files(spark, path).mapInArrow(
        parse, "name string, place string, url string, date string, payload_digest string, body binary")


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, min_bytes: int = 0) -> None:
    """Write the WARC files that correspond to the ARC files under ``arc_path``.

    Of records with equal payloads of at least ``min_bytes``, the one with the lowest number
    as its name is the response, and the others revisit it. Names that aren't numbers come
    last, in order of their names. Records that share a name are told apart by their place.
    """
    number = F.expr("coalesce(try_cast(name AS BIGINT), 9223372036854775807)")
    first = (read_arc(spark, arc_path, with_body=False).groupBy("payload_digest")
             .agg(F.min(F.struct(number.alias("n"), "name", "place", "url", "date")).alias("first")))
    rows = read_arc(spark, arc_path).join(first, "payload_digest").select(
        "name", "place", "url", "date", "payload_digest", "body", F.col("first.name").alias("first_name"),
        F.col("first.place").alias("first_place"),
        F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date"))

    def records(batches):
        schema = pa.schema([("record", pa.binary())])

        def record(name, place, url, date, digest, body, name1, place1, url1, date1):
            http, payload = split_http(body)
            ident = lambda *key: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(key))}>"
            again = place != place1 and len(payload) >= min_bytes
            head = {"WARC-Type": "revisit" if again else "response" if http else "resource",
                    "WARC-Record-ID": ident(url, date, place, digest), "WARC-Target-URI": url,
                    "WARC-Date": warc_timestamp(date), "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response" if http else "text/html",
                    "X-Source-Name": name, "X-Payload-Length": str(len(payload))}
            if again:
                head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To-Target-URI": url1,
                         "WARC-Refers-To": ident(url1, date1, place1, digest),
                         "WARC-Refers-To-Date": warc_timestamp(date1), "X-Refers-To-Name": name1}
            block = http if again else body
            lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
            return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block

        for batch in batches:
            yield from _batches(((record(*r),) for r in zip(*(c.to_pylist() for c in batch.columns))), schema)

    write_records(rows.mapInArrow(records, "record binary"), warc_path, "\r\n\r\n", "gzip")


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file: header fields by name, and the declared bytes."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record at {line[:40]!r}")
            continue
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(":")
            header[key] = value.strip()
        yield header, stream.read(int(header["Content-Length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``name``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` (the response's name), ``record_id``, ``url``, ``date`` and ``payload``.

    Lengths and digests of responses are those of the bytes read; a revisit has no payload
    and carries those of its response.
    """
    schema = pa.schema([(n, pa.string()) for n in ("name", "record_type", "payload_digest", "refers_to",
                                                   "record_id", "url", "date")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def rows(content):
        for head, block in parse_warc(_stream(content)):
            kind, payload = head["WARC-Type"], split_http(block)[1]
            again = kind == "revisit"
            yield (head["X-Source-Name"], kind,
                   head["WARC-Payload-Digest"].removeprefix("sha1:") if again else payload_digest(payload),
                   head.get("X-Refers-To-Name"), head["WARC-Record-ID"], head["WARC-Target-URI"],
                   head["WARC-Date"], int(head["X-Payload-Length"]) if again else len(payload),
                   None if again else payload)

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                yield from _batches(rows(content.as_py()), schema)

    return read_files(spark, path).select("content").mapInArrow(
        parse, "name string, record_type string, payload_digest string, refers_to string, record_id string, "
               "url string, date string, payload_bytes bigint, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as ARC files, convert them, and list the records of the WARC files.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` for each row. A NULL ``html`` is an empty payload, a NULL ``url`` becomes
    ``unknown:``, and a NULL ``page_id`` stays NULL. Other columns are ignored.
    """
    spark = pages.sparkSession
    arc, warc = work_dir(spark, "arc"), work_dir(spark, "warc")
    write_arc(pages, arc)
    convert_arc(spark, arc, warc)
    return read_warc(spark, warc).select(
        F.expr("try_cast(name AS BIGINT)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to AS BIGINT)").alias("refers_to"))


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and return what the archives hold."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
