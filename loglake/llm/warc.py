"""Web archives: one gzip member per record, written by Spark and read back sequentially."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import map_batches
from loglake.session import checkpointed

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, intact boolean"
)
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_SIZE = 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(name: str, value: str) -> str:
    return f"{name}: {' '.join(value.split())}\r\n"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: an HTTP response, or a revisit that keeps only its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = "WARC/1.1\r\n" + _line("WARC-Type", "response" if refers_to is None else "revisit")
    head += _line("WARC-Record-ID", f"<{_RECORD_ID}{'' if page_id is None else page_id}>") + _line("WARC-Date", date)
    if url is not None:
        head += _line("WARC-Target-URI", url)
    head += _line("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")
    if refers_to is not None:
        head += _line("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>") + _line("WARC-Profile", _PROFILE)
    block = http + payload if refers_to is None else http
    head += _line("Content-Type", "application/http; msgtype=response") + _line("Content-Length", str(len(block)))
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compress_member(record: bytes) -> bytes:
    """The record as a gzip member whose last byte is 0.

    A member ends with its size, lowest byte first, so only records of 16 MiB or
    more end otherwise; an empty member after them restores the rule.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return member if member[-1] == 0 else member + compress_member(b"")


def find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """(page_id, digest, first_id) of the pages whose payload one with a smaller id has.

    Only ids and digests move, and each page is found again by both, so that the
    copies of a frequent page spread over all tasks.
    """
    ids = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("page_id", "digest").agg(F.count("*").alias("copies"))
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    firsts = firsts.where("first_id < last_id").drop("last_id")
    return ids.join(firsts, "digest").where("page_id > first_id").select("page_id", "digest", "first_id")


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z", file_bytes: int = 1 << 26
) -> None:
    """Write a record per row of (page_id, url, html) under ``path``.

    Among rows with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest page_id is a response and the others revisit it; rows that
    repeat this page_id, or have none, are responses too.  A null html is an
    empty payload; a null url is left out.  The files are valid ``.warc.gz``
    archives in any store that Spark can write.  Each ends with the record that
    takes it to ``file_bytes`` bytes; a task's next file goes to the next volume.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    rows = rows.join(find_revisits(rows, min_revisit_bytes), ["page_id", "digest"], "left").select("page_id", "url", "html", "first_id")

    def convert():
        written = 0

        def function(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal written
            records, volumes = [], []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                member = compress_member(build_record(page_id, url, html.encode(), refers_to, date))
                records.append(member[:-1])  # the writer's line separator is the missing 0
                volumes.append(written // file_bytes)
                written += len(member)
            return pa.RecordBatch.from_arrays([pa.array(records, pa.binary()), pa.array(volumes, pa.int64())], ["record", "volume"])

        return function

    members = map_batches(rows, convert, "record binary, volume long").select(F.col("record").cast("string"), "volume")
    members.write.partitionBy("volume").option("lineSep", "\0").option("compression", "none").text(path)


def read_members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of one gzip member after another."""
    unpacker, parts, rest = zlib.decompressobj(31), [], b""
    for chunk in chunks:
        rest += chunk
        while rest:
            parts.append(unpacker.decompress(rest))
            rest = b""
            if unpacker.eof:
                rest = unpacker.unused_data
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def _headers(block: bytes) -> tuple[dict[str, str], int]:
    """Header fields (names in lower case) and where the content after them starts."""
    end = block.index(b"\r\n\r\n")
    lines = block[:end].decode("utf-8").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}, end + 4


def _page_id(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix(_RECORD_ID)
    return int(digits) if digits else None


def parse_record(record: bytes) -> dict:
    """Frame a record by its Content-Length and check the payload against its digest."""
    fields, start = _headers(record)
    block = record[start : start + int(fields["content-length"])]
    framed = record[start + len(block) :] == b"\r\n\r\n"
    http, body = _headers(block)
    revisit = fields["warc-type"] == "revisit"
    payload = None if revisit else block[body:]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    sound = revisit or (payload_digest(payload) == digest and len(payload) == int(http["content-length"]))
    return {
        "page_id": _page_id(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "payload_bytes": int(http["content-length"]),
        "payload_digest": digest,
        "payload": payload,
        "intact": framed and sound,
    }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    Revisits have no payload of their own; their size and digest are those of
    the page they saw.  ``intact`` is false where framing or digest disagree.
    A folder without records gives no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    schema = RECORD_SCHEMA if with_payload else RECORD_SCHEMA.replace("payload binary, ", "")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                view = memoryview(content.as_buffer())
                chunks = (bytes(view[at : at + _READ_SIZE]) for at in range(0, len(view), _READ_SIZE))
                rows, size = [], 0
                for member in read_members(chunks):
                    if not member:
                        continue
                    rows.append(parse_record(member))
                    size += len(member)
                    if size > 1 << 24:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    return files.mapInArrow(run, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    types |= {"intact": pa.bool_()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[name] for row in rows], types.get(name, pa.string())) for name in names], names
    )


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages as archives, read them back and return the record table without payloads."""
    write_archives(pages, path)
    return checkpointed(read_archives(pages.sparkSession, path, with_payload=False))
