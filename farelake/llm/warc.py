"""Write and read web pages as WARC 1.1 archives, with payload deduplication.

Tasks write standard `.warc.gz` files, one gzip member per record, to any filesystem that Arrow
supports. Each file has a unique name and is only read once it is listed in the folder's manifest,
a table that Spark commits. Failed or retried tasks therefore cannot duplicate or drop records.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    sha1,
    struct,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.arrays import Batches
from farelake.llm.tables import map_text_batches, or_empty
from farelake.operators.joins import LookupTable
from farelake.storage.folders import Folder
from farelake.storage.scratch import scratch_space

# Roll over to a new archive once the uncompressed size reaches this threshold.
ARCHIVE_BYTES = 32 << 20

RECORDS_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, "
    "archive string, offset long, length long"
)

_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_UNKNOWN_URL = "about:blank"
_UNKNOWN_TIME = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 8192


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest
    ID (nulls last) becomes a response record and the rest become revisit records. Rows that tie
    with it on ID, URL and timestamp are also responses. Null `html` defaults to an empty payload,
    a null `url` to `about:blank`, and a missing `captured_at` to the Unix epoch.
    """
    spark = pages.sparkSession
    folder = Folder(spark, folder).make().absolute_uri()
    ts = lit(None).cast("timestamp") if captured_at is None else captured_at
    utc_ts = timestamp_add(
        "SECOND", unix_seconds(ts), expr("timestamp_ntz'1970-01-01'")
    )
    warc_date = concat(translate(utc_ts.cast("string"), " ", "T"), lit("Z"))
    capture = struct(
        col("page_id").isNull().alias("anonymous"),
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit(_UNKNOWN_URL)).alias("url"),
        coalesce(warc_date, lit(_UNKNOWN_TIME)).alias("date"),
    )
    payloads = pages.select(
        capture.alias("capture"), or_empty("html").cast("binary").alias("text")
    )
    payloads = payloads.withColumn("digest", unhex(sha1("text")))
    with scratch_space(spark) as materialize:
        originals = materialize(
            payloads.where(F.length("text") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("capture").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        lookup = LookupTable(originals, ["digest"], weight="copies")
        write = partial(_write_files, folder=folder, archive_bytes=archive_bytes)
        manifest = map_text_batches(
            lookup.join(payloads, spread_by="capture"), write, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's archives into a DataFrame with `RECORDS_SCHEMA`.

    `offset` and `length` locate each record's gzip member. Revisit records have the size and digest
    of the full payload, but a null `payload`. Every response is validated against its digest, and
    a corrupt archive raises an error.
    """
    folder = Folder(spark, folder).absolute_uri()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = StructType.fromDDL(
        RECORDS_SCHEMA if payloads else RECORDS_SCHEMA.replace("payload binary, ", "")
    )
    read = partial(_read_files, folder=folder, schema=to_arrow_schema(schema))
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read, schema)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _record_id(capture: dict, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*capture.values(), digest))).urn}>"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _serialize_record(
    capture: dict, original: dict | None, payload: bytes, digest: bytes
) -> bytes:
    is_response = original in (None, capture)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        payload if is_response else b""
    )
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Target-URI": quote(capture["url"], safe=string.punctuation),
        "WARC-Date": capture["date"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Page-ID": capture["page_id"],
    }
    if not is_response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _DOUBLE_CRLF


def _write_files(chunks: Batches, folder: str, archive_bytes: int) -> Batches:
    members, uncompressed_bytes = [], 0
    for chunk in chunks:
        for row in chunk.to_pylist():
            record = _serialize_record(
                row["capture"], row["original"], row["text"], row["digest"]
            )
            members.append(zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS))
            uncompressed_bytes += len(record)
            if uncompressed_bytes >= archive_bytes:
                yield _publish(members, folder)
                members, uncompressed_bytes = [], 0
    if members:
        yield _publish(members, folder)


def _publish(members: list[bytes], folder: str) -> pa.RecordBatch:
    content = b"".join(members)
    name = f"{uuid.uuid4().hex}.warc.gz"
    fs, path = _resolve_filesystem(folder)
    with fs.open_output_stream(posixpath.join(path, name), compression=None) as out:
        out.write(content)
    return pa.record_batch(
        {"archive": [name], "records": [len(members)], "bytes": [len(content)]}
    )


def _read_files(batches: Batches, folder: str, schema: pa.Schema) -> Batches:
    fs, path = _resolve_filesystem(folder)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with fs.open_input_file(posixpath.join(path, name)) as archive:
            content = archive.read()
        records = [
            _parse_record(record)
            | {"archive": name, "offset": offset, "length": length}
            for offset, length, record in _iter_gzip_members(content)
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _iter_gzip_members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    end = 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := content[end : end + _READ_BYTES]):
                raise ValueError(f"the record at {start} is cut off")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    fields, block = _split_header(record)
    http_headers, payload = _split_header(block[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    record_type = fields["WARC-Type"]
    if (
        record_type == "response"
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    ids = {
        "page_id": fields.get("Page-ID"),
        "refers_to": fields.get("Refers-To-Page-ID"),
    }
    return {name: value and int(value) for name, value in ids.items()} | {
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "record_type": record_type,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if record_type == "response" else None,
    }
