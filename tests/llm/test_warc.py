import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from haysift.errors import DataError
from haysift.llm import warc
from haysift.llm.queries import archived_pages
from haysift.llm.warc import (
    ContentArchive,
    header_field,
    build_page_records,
    serialize_record,
    resolve_revisits,
)
from haysift.llm.warc_files import read_warc_files, write_warc_files
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents

SCHEMA = "page_id bigint, url string, html string, payload int, sha256 int, head int"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, including WARC header and record injection attempts.
PAGES = [
    (1, "http://example.com/1", LARGE),
    (9, "http://example.com/9", LARGE),
    (9, "http://example.com/9", LARGE),
    (None, None, LARGE),
    (2, "http://example.com/a b\r\nWARC-Type: revisit", SMALL),
    (3, "", SMALL),
    (4, "http://example.com/4", None),
    (-5, "http://example.com/5", ""),
    (6, "http://example.com/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (7, "http://example.com/7", "long " * 1_000_000),
]


def pages(spark, rows=PAGES):
    return documents(spark, [(*row, 0, 0, 0) for row in rows], schema=SCHEMA)


def collect_record_bytes(records_df):
    return sorted(
        bytes(record) for (record,) in records_df.select(serialize_record()).collect()
    )


def test_archived_pages_reports_metadata_after_round_trip(spark, tmp_path):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        warc_fields = (
            ("revisit", 9) if html == LARGE and page_id != 9 else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *warc_fields

    pages(spark).write.parquet(str(tmp_path / "pages.parquet"))

    assert_same_rows(
        archived_pages(spark, str(tmp_path)).collect(),
        [build_expected_row(page_id, html) for page_id, _, html in PAGES],
    )


def test_archives_skewed_payloads_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_BYTES", 0)
    rows = [(i, None, LARGE if i % 2 else f"page {i}") for i in range(6000)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    actual = (
        archived_pages(spark, str(tmp_path))
        .select("page_id", "payload_bytes", "refers_to")
        .collect()
    )

    assert sorted(actual) == [
        (i, len(html.encode()), 5999 if i % 2 and i < 5999 else None)
        for i, _, html in rows
    ]


def test_archive_deduplicates_payloads_and_round_trips_records(spark, tmp_path):
    records_df = build_page_records(pages(spark))
    ContentArchive.write(records_df, str(tmp_path / "archive"))

    archive = ContentArchive.open(spark, str(tmp_path / "archive"))
    write_warc_files(archive.records(), str(tmp_path / "files"))

    assert archive.payloads.count() == 5 and archive.heads.count() == len(PAGES)
    assert (
        collect_record_bytes(archive.records())
        == collect_record_bytes(records_df)
        == collect_record_bytes(read_warc_files(spark, str(tmp_path / "files")))
    )
    assert (
        sum(LARGE.encode() in record for record in collect_record_bytes(records_df))
        == 2
    )
    uris = {
        uri for (uri,) in records_df.select(header_field("warc-target-uri")).collect()
    }
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"} < uris


def test_resolve_revisits_restores_original_payloads(spark, tmp_path):
    records_df = build_page_records(
        pages(spark, [*PAGES[:-1], *((-i, None, LARGE) for i in range(10, 3000))])
    )
    write_warc_files(records_df, str(tmp_path / "files"))

    resolved_df = resolve_revisits(read_warc_files(spark, str(tmp_path / "files")))

    assert_same_rows(resolved_df.collect(), records_df.collect())


def test_revisits_with_missing_or_ambiguous_original_are_unchanged(table):
    def make_record(warc_type, field, record_id, payload=b""):
        return (
            f"WARC/1.1\r\nWARC-Type: {warc_type}\r\n{field}: {record_id}\r\n\r\n".encode(),
            payload,
            False,
        )

    rows = [
        make_record("response", "WARC-Record-ID", "<twice>", payload)
        for payload in (b"one", b"other")
    ]
    rows += [
        make_record("revisit", "WARC-Refers-To", record_id)
        for record_id in ("<twice>", "<absent>", "")
    ]
    rows += [
        make_record("revisit", "WARC-Refers-To", "<twice>", b"own"),
        (None, None, None),
    ]
    records_df = table(rows, "head binary, payload binary, elided boolean")

    assert_same_rows(resolve_revisits(records_df).collect(), rows)
    assert resolve_revisits(records_df.limit(0)).collect() == []


def test_third_party_warc_files_round_trip(spark, tmp_path):
    def make_record(warc_type, content_type, block):
        header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\ncontent-type: {content_type}\r\ncontent-length: {len(block)}"
        return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    image = bytes(range(256))
    originals = [make_record("warcinfo", "application/warc-fields", b"a: b\r\n\r\nc")]
    originals.append(make_record("resource", "image/png", image))
    for i in (1, 2):
        originals.append(
            make_record(
                "response",
                "application/http",
                b"HTTP/1.0 200 OK\r\nX: \xff%d\r\n\r\n" % i + image,
            )
        )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))

    archive = ContentArchive.write(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")),
        str(tmp_path / "archive"),
    )
    write_warc_files(archive.records(), str(tmp_path / "files"), records_per_file=1)

    assert archive.payloads.count() == 2
    file_contents = (file.read_bytes() for file in (tmp_path / "files").glob("part-*"))
    assert sorted(filter(None, file_contents)) == sorted(originals)


def test_corrupt_or_incomplete_data_raises(spark, tmp_path):
    archive = ContentArchive.write(
        build_page_records(pages(spark, PAGES[:2])), str(tmp_path / "archive")
    )
    (tmp_path / "cut.warc").write_bytes(collect_record_bytes(archive.records())[0][:-9])

    for payloads_df in (
        archive.payloads.withColumn("payload", lit(b"other")),
        archive.payloads.limit(0),
    ):
        with pytest.raises(PySparkException, match="missing or damaged payload"):
            ContentArchive(archive.heads, payloads_df).records().collect()
    with pytest.raises(PySparkException, match="wrong length"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    with pytest.raises(DataError, match="no complete archive"):
        ContentArchive.open(spark, str(tmp_path))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))

    assert archived_pages(spark, str(tmp_path)).collect() == []
