"""Tests for WARC round trips and assembling records in other crawlers' layouts. All pages are synthetic."""

import gzip
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spatecast.llm import queries, warc
from tests.compare import assert_same_rows
from tests.llm.corpora import make_random_text, run_reference_sql_on_table

NOON = datetime(2026, 1, 2, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(
    record_type: str, record_id: str | None, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID: <{record_id}>"] if record_id else []),
    ]
    lines += [
        *(f"WARC-Concurrent-To:\r\n\t<{other_id}>" for other_id in concurrent_ids),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(pages, archive_dir, **options):
    manifest = warc.write_archives(pages, str(archive_dir), NOON, **options)
    return warc.assemble_captures(warc.read_archives(manifest, str(archive_dir)))


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    forged_record = record("response", "forged", block=b"x").decode()
    long_text = make_random_text(1, 200_000)
    rows = [
        (7, "http://a.example/", "é🙂"),
        (3, "http://b.example/a b\r\nX: y", "é🙂"),
        (None, None, "é🙂"),
    ]
    rows += [
        (4, None, None),
        (5, "", ""),
        (-6, "x", forged_record),
        (8, "y", long_text),
        (9, "z", long_text),
        (9, "z", long_text),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "capture", "payload"], F.lit("own"))
    )
    captures = round_trip(pages, tmp_path, file_bytes=1)
    assert captures.selectExpr(
        "count(*)", "every(size(requests) = 1 AND size(metadata) = 1)"
    ).first() == (9, True)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 9

    actual = warc.extract_pages(captures).collect()
    original_ids = {7: 3, None: 3, 5: 4, 9: 8}
    expected = [
        (page_id, (html or "").encode(), original_ids.get(page_id))
        for page_id, _, html in rows
    ]
    assert Counter(
        (row.page_id, row.payload, row.refers_to) for row in actual
    ) == Counter(expected)
    for row in actual:
        assert (row.record_type == "revisit", row.payload_bytes) == (
            row.page_id in original_ids,
            len(row.payload),
        )
    by_id = {row.page_id: row for row in actual}
    assert (by_id[3].url, by_id[4].url) == (
        "http://b.example/a%20b%0D%0AX:%20y",
        "about:blank",
    )
    assert by_id[5].payload_digest == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_deduplicates_payloads_unless_below_min_revisit_bytes(spark, tmp_path):
    pages = spark.range(600).selectExpr(
        "id AS page_id", "'u' AS url", "IF(id % 3 = 0, 'frequent page', 'tiny') AS html"
    )
    type_counts = (
        round_trip(pages, tmp_path, min_revisit_bytes=5)
        .groupBy("response.record_type")
        .count()
    )
    assert dict(type_counts.collect()) == {"response": 401, "revisit": 199}
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(b"frequent page"),
        archive_bytes.count(b"WARC-Date: 2026-01-02T12:00:00Z\r\n"),
    ) == (1, 1800)


def test_joins_records_across_files_on_references_in_either_direction(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "r1"),
        record("response", "r2"),
    ]
    plain_records += [
        record("metadata", "m2", "q2"),
        record("metadata", "m3", "r3", "r2"),
        record("request", "lost", "gone"),
    ]
    gzip_records = [
        record("response", "r1", "q1"),
        record("request", "q2", "r2"),
        record("request", "q2", "r2"),
    ]
    gzip_records += [
        record("resource", "r3"),
        record("request", None, block=b"a"),
        record("request", None, block=b"b"),
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = warc.assemble_captures(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)), str(tmp_path))
    )
    actual = captures.select(
        "response.record_id", "requests.record_id", "metadata.record_id"
    ).collect()
    expected = [
        ("<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", ["<q2>"], ["<m2>", "<m3>"]),
        ("<r3>", [], []),
    ]
    expected += [(None, ["<lost>"], []), (None, [None], []), (None, [None], [])]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_splits_oversized_capture_across_rows_without_losing_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(page_id, "u", f"page {page_id}") for page_id in range(4)], PAGES_SCHEMA
    )
    records = warc.read_archives(
        warc.write_archives(pages, str(tmp_path), NOON), str(tmp_path)
    )
    requests = records.filter("record_type = 'request'").withColumn(
        "copy", F.expr("explode(sequence(1, 500))")
    )
    # Add 500 duplicate requests to one capture and 500 distinct requests to each of the others.
    is_duplicate = F.col("record_id") == requests.first().record_id
    new_record_id = F.when(is_duplicate, F.col("record_id")).otherwise(
        F.concat("record_id", "copy")
    )
    expanded_records = records.unionByName(
        requests.withColumn("record_id", new_record_id).drop("copy")
    )
    captures = warc.assemble_captures(expanded_records, row_bytes=20_000)

    rows = captures.collect()
    request_ids = [request.record_id for row in rows for request in row.requests]
    assert (
        len(request_ids) == len(set(request_ids)) == 4 + 3 * 500
        and max(len(row.requests) for row in rows) < 70
    )
    assert (
        sum(count == 1 for count in Counter(row.capture_id for row in rows).values())
        == 1
    )
    assert [row.part for row in rows if row.response] == [0] * 4 and any(
        row.part for row in rows if row.metadata
    )
    actual = warc.extract_pages(captures).select("page_id", "payload").collect()
    assert sorted(actual) == [
        (page_id, f"page {page_id}".encode()) for page_id in range(4)
    ]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: b"junk\r\n" + data]
)
def test_reading_corrupt_archive_raises(spark, tmp_path, damage):
    (tmp_path / "bad.warc").write_bytes(
        damage(record("response", "r", block=b"0123456789"))
    )
    with pytest.raises(PythonException, match="bad.warc cannot be read"):
        warc.read_archives(
            warc.list_archives(spark, str(tmp_path)), str(tmp_path)
        ).collect()


def test_empty_table_produces_no_captures(spark, tmp_path):
    assert (
        warc.extract_pages(
            round_trip(spark.createDataFrame([], PAGES_SCHEMA), tmp_path)
        ).collect()
        == []
    )


def test_page_captures_matches_reference_sql(spark, sample_dir, tmp_path):
    pages = queries.corpus_table(spark, sample_dir, "pages")
    duplicates = pages.filter("page_id % 4 = 0").withColumn(
        "page_id", F.expr("IF(page_id % 8 = 0, -1, 1) * (page_id + 9000)")
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.page_captures(spark, tmp_path),
        run_reference_sql_on_table("page_captures", tmp_path, "pages"),
    )


def test_page_captures_links_duplicate_payloads_to_lowest_page_id(spark, tmp_path):
    htmls = [None, "", "<p>é</p>", "\r\n\r\nWARC/1.1\r\n", make_random_text(0, 9000)]
    pages = [
        (page_id, f"https://pages.invalid/{page_id}", htmls[page_id % 5])
        for page_id in range(-3, 12)
    ]
    spark.createDataFrame(pages[::-1], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in pages:
        first_id = first_id_by_payload.setdefault(
            payload := (html or "").encode(), page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert sorted(queries.page_captures(spark, tmp_path).collect()) == expected
