"""Tests for CSV and archive ingestion. The corrupt files and lines are synthetic test data."""

import csv
import io
import random
import zipfile

import pyarrow.parquet as pq
import pytest
from haysift.plans.inputs import read_payment_lines, parse_payment_files
from haysift.sources.record_table import RecordTable
from haysift.statements import get_statement
from tests.helpers import (
    CARD_HEADER,
    PAYMENT_HEADER,
    assert_same_rows,
    rows_of,
)

FILES_SCHEMA = "file_id bigint, file_role string, csv_text string"
ARCHIVES_SCHEMA = "archive_id bigint, zip_bytes binary"


def read_archives(data_dir):
    """Yield (archive_id, line_no, record) for each valid line, parsed with the standard library."""
    for archive in (
        pq.read_table(f"{data_dir}/card_archives.parquet")
        .sort_by("archive_id")
        .to_pylist()
    ):
        try:
            with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])) as zip_file:
                [text] = (
                    zip_file.read(name).decode("utf-8-sig")
                    for name in zip_file.namelist()
                )
        except (zipfile.BadZipFile, ValueError):
            continue
        header, *lines = csv.reader(text.splitlines())
        for line_no, fields in enumerate(
            lines if ",".join(header) == CARD_HEADER else [], start=2
        ):
            try:
                typed_fields = zip([float] * 30 + [int], fields, strict=True)
                record = tuple(
                    None if field in ("", "NA", "NaN") else cast(field)
                    for cast, field in typed_fields
                )
            except ValueError:
                continue
            if not {"inf", "-inf"} & set(fields):
                yield archive["archive_id"], line_no, record


@pytest.mark.parametrize("split_bytes", [29, 1 << 20])
def test_files_split_across_partitions_match_whole_file_parsing(
    spark, table, tmp_path, split_bytes
):
    body = [f"{i}.5,2,3,{'é' * (i % 3 * 20)},0" if i % 4 else "" for i in range(12)] + [
        "a\rb",
        "1,2,3,a,0\r\r",
    ]
    texts = {
        "train": "\ufeff" + "\r\n".join([PAYMENT_HEADER, *body, "1,2,3,a,1"]),
        "test": "\n".join(["a;b", *body]),
    }
    for role, text in texts.items():
        (tmp_path / f"{role} 1.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)

    actual_df = read_payment_lines(session, "", str(tmp_path))

    expected_df = parse_payment_files(
        table([(0, *file) for file in texts.items()], FILES_SCHEMA)
    )
    assert_same_rows(
        rows_of(actual_df.drop("file_id")), rows_of(expected_df.drop("file_id"))
    )
    assert (actual_df.rdd.getNumPartitions() > len(texts)) == (split_bytes == 29)


def test_interrupted_write_resumes_without_duplicates(spark, table, tmp_path):
    target = RecordTable(spark, str(tmp_path / "records"), "x double, y int")
    initial_df = table(
        [(1.0, 1), (None, 2), (float("nan"), 2), (-0.0, None), (0.0, None)],
        "x double, y int",
    )
    table([(None, 2)], "x double, y int").write.parquet(target.path)

    target.create_if_absent(initial_df)
    target.create_if_absent(table([(9.0, 9)], "x double, y int"))

    assert_same_rows(target.read().collect(), [(1.0, 1), (None, 2), (0.0, None)])
