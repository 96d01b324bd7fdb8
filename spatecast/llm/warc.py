"""Write pages to WARC 1.1 web archives, read their records, and assemble the records into captures.

A capture is one fetch of a page. Crawlers store it as several records linked by ``WARC-Concurrent-To`` headers.
These records are not necessarily adjacent, or even in the same file.
"""

import base64
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.lists import explode_rows
from spatecast.llm.columns import content_digest, nulls_last, null_to_empty
from spatecast.llm.tasks import Record, map_records
from spatecast.runtime import materialize, short_lived_copies, spread
from spatecast.sinks.storage import SharedFolder, shared_folder

# The profile that the standard defines for a revisit of an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
# Estimated size of a record, excluding its content block.
_HEADER_BYTES = 512
_MANIFEST_SCHEMA = "file string, pages bigint"
_RECORD_SCHEMA = """record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string,
    date string, http_head string, fields string, payload_digest string, payload_bytes bigint, payload binary"""


class CorruptArchiveError(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(capture_digest: bytes, record_index: int) -> str:
    """Build a version 8 UUID from a capture's 16-byte digest and the record's index within the capture."""
    digits = capture_digest.hex()
    return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-8{digits[13:16]}-{8 + record_index:x}{digits[17:20]}-{digits[20:]}>"


def _gzip_record(headers: dict[str, str], block: bytes) -> bytes:
    """Compress a record as a separate gzip member, so that readers can start at any record."""
    header_lines = "".join([f"{name}: {value}\r\n" for name, value in headers.items()])
    warc_header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([warc_header.encode(), block, b"\r\n\r\n"]), level=3, wbits=31
    )


def _serialize_capture(page: Record, date: str) -> bytes:
    """Serialize a page as a request, a response or revisit, and a metadata record containing the page id."""
    uri = quote(page["url"] or "about:blank", safe=string.punctuation)
    payload = page["payload"]
    host = uri.partition("//")[2].partition("/")[0]

    def build_record(
        index: int,
        record_type: str,
        content_type: str,
        extra_headers: dict[str, str],
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page["capture"], index),
            "WARC-Date": date,
        }
        return _gzip_record(
            headers
            | {"WARC-Target-URI": uri}
            | extra_headers
            | {"Content-Type": content_type},
            block,
        )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, payload_headers = "response", {"WARC-Payload-Digest": _sha1(payload)}
    if page["original"] not in (None, page["capture"]):
        record_type, payload = "revisit", b""
        payload_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], 0),
        }
    link_header = {"WARC-Concurrent-To": _record_id(page["capture"], 0)}
    request = f"GET {uri.partition('#')[0]} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    return (
        build_record(
            1,
            "request",
            "application/http; msgtype=request",
            link_header,
            request.encode(),
        )
        + build_record(
            0,
            record_type,
            "application/http; msgtype=response",
            payload_headers,
            http_head.encode() + payload,
        )
        + build_record(
            2, "metadata", "application/warc-fields", link_header, fields.encode()
        )
    )


def _write_files(
    folder: SharedFolder, date: str, file_bytes: int, pages: Iterator[Record]
) -> Iterator[Record]:
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        page_count = 0
        with folder.create(file_name) as file:
            for page in chain([first_page], pages):
                bytes_written, page_count = (
                    bytes_written + file.write(_serialize_capture(page, date)),
                    page_count + 1,
                )
                if bytes_written >= file_bytes:
                    break
        yield {"file": file_name, "pages": page_count}


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Archive each row's ``page_id``, ``url`` and full ``html`` in a new folder, and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response and the others as revisits. Null ids sort last, and ties are broken by a hash of the URL.
    Null html is written as empty, a null url as ``about:blank``, and other columns are not stored. Record ids are
    deterministic, so duplicate rows produce duplicate records. Empty input produces no archives. The manifest is
    stored in the folder as the Parquet table ``manifest``, and excludes orphaned files from failed task attempts.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
        content_digest("html").alias("digest"),
    )
    rows = rows.withColumn(
        "capture",
        content_digest(F.to_json(F.struct("page_id", "url", "digest", F.lit(date)))),
    )
    original = F.min(nulls_last("page_id", "capture"))["capture"].alias("original")
    digest_counts = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("n"))
    )
    write_partition = partial(
        _write_files, shared_folder(spark, path), date, file_bytes
    )
    with short_lived_copies():
        # Materialize first, so that Spark knows the size and can split skewed digests if the join needs a shuffle.
        originals = materialize(digest_counts.filter("n > 1").drop("n"))
        map_records(
            rows.join(originals, "digest", "left"), write_partition, _MANIFEST_SCHEMA
        ).write.parquet(f"{path}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest for a folder of externally produced ``.warc`` and ``.warc.gz`` files."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select(F.substring_index("path", "/", -1).alias("file"))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the next empty line, keyed by lowercase name. Repeated headers and folded lines are joined."""
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] not in " \t":
            name, _, line = line.partition(":")
            name = name.lower()
        headers[name] = (
            f"{headers[name]} {line.strip()}".lstrip()
            if name in headers
            else line.strip()
        )
    return headers


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record has no length or is cut short")
        yield headers, block


def _parse_record(headers: dict[str, str], block: bytes, keep_payload: bool) -> Record:
    record_type = headers.get("warc-type")
    content_type = headers.get("content-type", "")
    http_head = fields = None
    if content_type.startswith("application/http"):
        head_bytes, _, block = block.partition(b"\r\n\r\n")
        http_head = head_bytes.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        fields = block.decode(errors="replace")
        block = b""
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "concurrent_to": headers.get("warc-concurrent-to", "").split(),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "http_head": http_head,
        "fields": fields,
        "payload_digest": (
            _sha1(block)
            if record_type in ("response", "resource")
            else headers.get("warc-payload-digest")
        ),
        "payload_bytes": len(block),
        "payload": block if keep_payload else None,
    }


def _read_files(
    folder: SharedFolder, keep_payloads: bool, entries: Iterator[Record]
) -> Iterator[Record]:
    for file_name in (entry["file"] for entry in entries):
        with folder.open(file_name) as file:
            stream = io.BufferedReader(
                (
                    pa.CompressedInputStream(file, "gzip")
                    if file_name.endswith(".gz")
                    else file
                ),
                2**16,
            )
            try:
                for headers, block in _split_records(stream):
                    yield _parse_record(headers, block, keep_payloads)
            except (ValueError, OSError) as error:
                raise CorruptArchiveError(
                    f"{file_name} cannot be read: {error}"
                ) from error


def read_archives(
    manifest: DataFrame, path: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the files in ``manifest`` into one row per record. Files are streamed, and a corrupt file fails the job.

    Each block is split into ``http_head`` and ``payload``, or read as the named ``fields`` of a metadata record.
    ``payload_digest`` is computed for response and resource records, and taken from the header otherwise.
    """
    read_partition = partial(
        _read_files, shared_folder(manifest.sparkSession, path), keep_payloads
    )
    return map_records(
        spread(manifest.select("file"), "file"), read_partition, _RECORD_SCHEMA
    )


def _match_records_to_captures(
    content_records: DataFrame, records: DataFrame
) -> DataFrame:
    """Map each record id to the nearest content record within two hops, treating links as undirected edges."""
    references = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    ).filter("record_id IS NOT NULL")
    endpoints = F.col("record_id"), F.col("other")
    edges = references.select(
        explode_rows(
            *(
                {"record_id": src, "other": dst}
                for src, dst in (endpoints, endpoints[::-1])
            )
        )
    )

    def expand_one_hop(matches: DataFrame) -> DataFrame:
        neighbors = edges.join(matches.withColumnRenamed("record_id", "other"), "other")
        return neighbors.select(
            "record_id", "capture_id", (F.col("links") + 1).alias("links")
        )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        nearest = candidates.groupBy("record_id").agg(
            F.min(F.struct("links", "capture_id")).alias("best")
        )
        return nearest.select("record_id", "best.capture_id", "best.links")

    ids = content_records.select("record_id").distinct()
    one_hop = select_nearest(
        expand_one_hop(
            ids.select(
                "record_id",
                F.col("record_id").alias("capture_id"),
                F.lit(0).alias("links"),
            )
        )
    )
    return select_nearest(one_hop.unionByName(expand_one_hop(one_hop))).drop("links")


def _assign_capture_parts(records: DataFrame, row_bytes: int) -> DataFrame:
    """Hash each capture's records into parts of about ``row_bytes``. Duplicates count once and share a part."""
    block_sizes = (
        F.zeroifnull(F.octet_length(f"record.{name}"))
        for name in ("http_head", "fields", "payload")
    )
    size = sum(block_sizes, F.lit(_HEADER_BYTES).cast("bigint"))
    record_hash = F.xxhash64("record")
    record_sizes = (
        records.filter("capture_id IS NOT NULL")
        .select("capture_id", record_hash, size.alias("size"))
        .distinct()
    )
    oversized = (
        record_sizes.groupBy("capture_id")
        .agg(F.ceil(F.sum("size") / row_bytes).alias("parts"))
        .filter("parts > 1")
    )
    # Materialize first, so that Spark can broadcast this side if it is small enough and avoid shuffling the records.
    with_part_counts = records.join(materialize(oversized), "capture_id", "left")
    return with_part_counts.withColumn(
        "part", F.zeroifnull(F.pmod(record_hash, "parts"))
    )


def assemble_captures(records: DataFrame, row_bytes: int = 16 * 2**20) -> DataFrame:
    """Group records into captures, with one row per response, revisit or resource record.

    Each row has ``capture_id``, ``response``, ``requests`` and ``metadata``. The last two are arrays of the records
    linked to the response within two hops in either direction. A record linked to several captures is assigned to
    the nearest, with ties broken by smallest id. An unmatched record gets its own row with a null ``response``.
    Other record types describe files and are dropped. Duplicate responses produce duplicate rows, while request
    and metadata records are deduplicated.

    The response row has ``part`` 0. If the arrays would exceed ``row_bytes``, they are split by hash across it and
    overflow parts of about that size, which have the same ``capture_id`` and a null ``response``. No record is lost.
    """
    capture_records = materialize(
        records.filter(
            F.col("record_type").isin(*_CONTENT_RECORD_TYPES, "request", "metadata")
        )
    )
    is_content = F.col("record_type").isin(*_CONTENT_RECORD_TYPES)
    record_struct = F.struct("*")
    content_records = capture_records.filter(is_content)
    aux_records = capture_records.filter(~is_content).select(
        "record_id", record_struct.alias("record")
    )
    aux_records = materialize(
        aux_records.join(
            _match_records_to_captures(content_records, capture_records),
            "record_id",
            "left",
        )
    )

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_set(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            )
        )

    unmatched_key = F.when(
        F.isnull("capture_id"), content_digest(F.to_json("record"))
    ).alias("alone")
    aggregations = {
        "requests": collect_records("request"),
        "metadata": collect_records("metadata"),
    }
    grouped = _assign_capture_parts(aux_records, row_bytes).groupBy(
        "capture_id", "part", unmatched_key
    )
    aggregated = grouped.agg(
        *(column.alias(name) for name, column in aggregations.items())
    )
    responses = content_records.select(
        F.col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    captures = responses.withColumn("part", F.lit(0).cast("bigint")).join(
        aggregated, ["capture_id", "part"], "full"
    )
    array_columns = (F.coalesce(name, F.array()).alias(name) for name in aggregations)
    return captures.select("capture_id", "response", *array_columns, "part")


def extract_pages(captures: DataFrame) -> DataFrame:
    """Return one row per capture with a response, resolving each revisit to the payload of its original record.

    The columns are ``page_id``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the id of the revisited page). A revisit whose original is missing keeps only its digest.
    """
    page_id = F.regexp_extract(
        F.array_join("metadata.fields", "\n"), r"(?m)^page-id: (-?\d+)", 1
    ).try_cast("bigint")
    response_fields = [
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    id_columns = (
        F.col("capture_id").alias("record_id"),
        page_id.alias("page_id"),
        F.col("response.target_uri").alias("url"),
    )
    parts = captures.filter("response IS NOT NULL OR part > 0")
    parts = materialize(
        parts.select(
            *id_columns, *(f"response.{name}" for name in response_fields), "part"
        )
    )
    overflow_ids = materialize(
        parts.filter("part > 0")
        .groupBy("record_id")
        .agg(F.min("page_id").alias("further_id"))
    )
    pages = parts.filter("part = 0").join(overflow_ids, "record_id", "left")
    pages = pages.withColumn("page_id", F.coalesce("page_id", "further_id")).drop(
        "part", "further_id"
    )
    originals = pages.filter("record_type != 'revisit'")
    revisits = pages.filter("record_type = 'revisit'")

    inherited_fields = {
        "payload": "payload",
        "payload_bytes": "payload_bytes",
        "refers_to": "page_id",
    }
    lookup = originals.select(
        F.col("record_id").alias("refers_to"),
        F.struct(*inherited_fields.values()).alias("original"),
    )
    referenced_originals = lookup.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = revisits.join(
        materialize(referenced_originals.dropDuplicates(["refers_to"])),
        "refers_to",
        "left",
    )
    resolved = resolved.withColumns(
        {name: F.col("original")[field] for name, field in inherited_fields.items()}
    )
    all_pages = originals.withColumn(
        "refers_to", F.lit(None).cast("bigint")
    ).unionByName(resolved.drop("original"))
    return all_pages.drop("record_id")
