"""WARC archives of web pages: a writer, and a sequential reader.

Each record is one gzip member. The reader walks an archive as a stream: it
inflates member after member in small steps, frames each record by its content
length and verifies the digests. A page whose payload another page already holds
is written as a revisit, without the payload.

Archives lie in a folder that all executors share. A task that is run again writes
new files; only files that a finished task lists are read.

Defined cases: a null payload counts as empty; a null address leaves the header
out; pages with equal payloads all revisit the one with the smallest id; rows that
repeat that id are responses too; an empty table gives no archives; a damaged
record raises an error that names the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm.exact_dedup import mark_exact_duplicates
from cohortrec.plans.workspace import run_path, write_run_table

ARCHIVE_BYTES = 64 << 20
CHUNK_BYTES = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(arrow_address(folder))


def arrow_address(folder: str) -> str:
    """Arrow's name for a folder that Spark addresses by a Hadoop scheme of its own:
    ``s3a`` and ``s3n`` are ``s3``, and ``dbfs`` is mounted at /dbfs."""
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    return re.sub(r"^dbfs:/+", "/dbfs/", folder)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def record_member(
    record_id: str, payload: bytes, uri: str | None = None, refers_to: str | None = None,
    date: str = NO_DATE,
) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if refers_to else payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def inflate_members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, read in small steps."""
    rest = b""
    while rest or (rest := stream.read(CHUNK_BYTES)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest and not (rest := stream.read(CHUNK_BYTES)):
                raise ValueError("the last record is cut off")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive, with verified digests."""
    for member in inflate_members(stream):
        head, gap, rest = member.partition(b"\r\n\r\n")
        if not gap or not head.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        fields = _headers(head)
        length = int(fields["content-length"])
        block, end = rest[:length], rest[length:]
        if len(block) != length or end != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']}: wrong content length")
        http, _, payload = block.partition(b"\r\n\r\n")
        held = fields["warc-type"] != "revisit"
        for name, data in (("block", block), ("payload", payload if held else None)):
            if data is not None and fields[f"warc-{name}-digest"] != f"sha1:{digest(data)}":
                raise ValueError(f"record {fields['warc-record-id']}: wrong {name} digest")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload if held else None,
        }


RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (record_id, uri, payload text, refers_to) rows to archives in ``folder``;
    returns the list of archives, a stored table of (path, records)."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        store.create_dir(root)
        out, size, count, path = None, 0, 0, ""
        for batch in batches:
            for row in batch.itertuples():
                if out is None:
                    path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                size += out.write(record_member(
                    row.record_id, (row.payload or "").encode("utf-8"), row.uri, row.refers_to))
                count += 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    listed = records.select("record_id", "uri", "payload", "refers_to").mapInPandas(
        write, "path string, records long")
    return write_run_table(listed, "warc-list")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all listed archives; without ``payloads`` only their digests."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_folder(folder)
        for path in (path for batch in batches for path in batch["path"]):
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                try:
                    for record in read_records(stream):
                        size += record["payload_bytes"]
                        rows.append(record if payloads else record | {"payload": None})
                        if size > 1 << 24 or len(rows) >= 10_000:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                except (ValueError, KeyError, zlib.error) as error:
                    raise ValueError(f"{path}: {error}") from error
            if rows:
                yield pd.DataFrame(rows)

    # A row stands for a whole archive, so each gets a task of its own.
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORD_SCHEMA)


def _page_urn(page_id: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def _page_id(urn: str) -> Column:
    return F.substring_index(urn, ":", -1).try_cast("long")


def archive_pages(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive (page_id, url, html) rows; payloads of at least ``least_revisit_bytes``
    are stored once. Returns the list of archives."""
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    again = ~F.col("kept") & (size >= least_revisit_bytes)
    marked = mark_exact_duplicates(pages.select("page_id", "url", "html"), "page_id", "html")
    return write_archives(marked.select(
        _page_urn("page_id").alias("record_id"), F.col("url").alias("uri"),
        F.col("html").alias("payload"), F.when(again, _page_urn("keep_id")).alias("refers_to"),
    ), folder)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record says."""
    folder = run_path(spark, "warc")
    archives = archive_pages(spark.read.parquet(f"{base}/pages.parquet"), folder)
    return read_archives(archives, folder, payloads=False).select(
        _page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_id("refers_to").alias("refers_to"))
