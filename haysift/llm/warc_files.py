"""Read and write standard WARC files to ingest crawls into a content archive and export records to other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haysift.errors import DataError
from haysift.llm.warc import RECORD_END, serialize_record

_END = RECORD_END.encode()
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.I)
_HTTP_CONTENT_TYPE = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.I)
_RECORDS_SCHEMA = pa.schema(
    {"head": pa.binary(), "payload": pa.binary(), "elided": pa.bool_()}
)
_BATCH_BYTES = 8 << 20


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = 10_000
) -> None:
    """Write records to a new folder. Each part file is an uncompressed WARC file."""
    serialized = records.select(serialize_record(end="").cast("string"))
    serialized.write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", records_per_file
    ).text(folder)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files of up to 2 GiB. Each file is read by a single task.

    Payloads are returned as stored, so revisit payloads are empty until ``warc.resolve_revisits`` fills them in.
    Malformed files raise an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for file_path, content in (
            file
            for batch in batches
            for file in zip(batch["path"], batch["content"], strict=True)
        ):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data.startswith(_GZIP_MAGIC)
                else io.BytesIO(data)
            )
            for head, payload in _split_records(stream, file_path.as_py()):
                buffer.append({"head": head, "payload": payload, "elided": False})
                n_bytes += len(head) + len(payload)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "head binary, payload binary, elided boolean")


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            raise DataError(
                f"{file_path} has a record without a WARC header before byte {stream.tell():,}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(_END)) != _END:
            raise DataError(
                f"{file_path} has a record of the wrong length before byte {stream.tell():,}"
            )
        http_header_size = (
            block.index(_END) + len(_END)
            if _HTTP_CONTENT_TYPE.search(header) and _END in block
            else 0
        )
        yield header + block[:http_header_size], block[http_header_size:]
