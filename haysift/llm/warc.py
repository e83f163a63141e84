"""Build WARC records from crawled pages and store them in a content-addressed archive with deduplicated payloads.

A records DataFrame has three columns. ``head`` holds all bytes before the payload: the WARC header and any HTTP header.
``payload`` holds the full content, and ``elided`` is true if the serialized record omits it, as a revisit record does.
The archive stores heads unchanged and keys payloads by SHA-256, so a join reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    when,
)

from haysift.cluster import BROADCAST_BYTES, broadcast_if_small, materialize
from haysift.errors import DataError
from haysift.llm.joins import salted_join
from haysift.llm.storage import store
from haysift.outputs import is_complete, mark_complete

RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ORIGINAL_BYTES = 256


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record, dated ``captured_at``, per row of ``page_id``, ``url`` and ``html``.

    Duplicate payloads of at least ``min_revisit_bytes`` bytes produce a response record for the largest page id and
    revisit records for the rest. All rows with that id are responses, and null ids sort first. Null HTML is treated as
    empty, a null URL becomes ``about:blank``, and line breaks and spaces in URLs are percent-encoded. Pages are never
    truncated, other columns are ignored, and empty input produces no records.
    """
    uri = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in "\r\n ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("bigint"), uri.alias("uri"), payload.alias("payload")
    )
    pages = pages.withColumn("sha256", sha2("payload", 256))
    capture_hash = md5(concat_ws(" ", "uri", "sha256", lit(captured_at)))
    pages = pages.withColumn(
        "record_id", format_string("<urn:page:%d:%s>", "page_id", capture_hash)
    )

    payload_groups = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    originals = payload_groups.agg(
        F.max(struct("page_id", "record_id")).alias("original"),
        count("*").alias("n_copies"),
    )
    originals = materialize(originals.where("n_copies > 1"))
    if originals.count() * _ORIGINAL_BYTES <= BROADCAST_BYTES:
        pages = pages.join(broadcast(originals), "sha256", "left")
    else:
        pages = salted_join(pages, originals, "sha256", "record_id", "left")

    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(length("payload")),
    }
    head = concat(_build_header("WARC/1.1", fields), http_header).cast("binary")
    return pages.select(head.alias("head"), "payload", is_revisit.alias("elided"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each empty revisit payload from the referenced record and mark the revisit as ``elided``.

    Serialized records are unaffected. A revisit stays unresolved if its original is missing or empty, or if records
    with that id have conflicting payloads. ``records`` is scanned several times, so it should be materialized.
    """
    is_empty_revisit = (lower(header_field("WARC-Type")) == "revisit") & (
        length("payload") == 0
    )
    refers_to_hash = when(is_empty_revisit, sha2(header_field("WARC-Refers-To"), 256))
    records = records.select(
        "head", "payload", "elided", refers_to_hash.alias("original")
    )
    revisits = records.where("original IS NOT NULL")
    other_records = records.where("original IS NULL").drop("original")

    referenced_ids = materialize(revisits.select("original").distinct())
    record_id_hash = sha2(header_field("WARC-Record-ID"), 256).alias("original")
    originals = other_records.where("length(payload) > 0").select(
        record_id_hash, "payload"
    )
    originals = originals.join(
        broadcast_if_small(referenced_ids, referenced_ids.count(), _ORIGINAL_BYTES),
        "original",
        "left_semi",
    )
    unique_payload = when(F.min("payload") == F.max("payload"), F.min("payload")).alias(
        "full"
    )
    joined = salted_join(
        revisits,
        originals.groupBy("original").agg(unique_payload),
        "original",
        "head",
        "left",
    )
    return other_records.union(
        joined.select(
            "head", coalesce("full", "payload"), col("elided") | isnotnull("full")
        )
    )


def serialize_record(end: str = RECORD_END) -> Column:
    """Serialize each record to its bytes in a WARC file."""
    return concat(
        "head",
        when(col("elided"), lit(b"")).otherwise(col("payload")),
        lit(end.encode()),
    )


def header_field(name: str) -> Column:
    """Extract a field from a record's WARC header, or null if it is missing."""
    header = substring_index(col("head").cast("string"), RECORD_END, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


@dataclass(frozen=True)
class ContentArchive:
    """A content-addressed archive of record ``heads`` and deduplicated ``payloads``, linked by payload ``sha256``."""

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def write(cls, records: DataFrame, folder: str) -> "ContentArchive":
        """Write records to a new folder, preserving duplicate records and treating null payloads as empty.

        Payloads are deduplicated by content, starting within each task, so that SHA-256 collisions can be detected.
        """
        records = records.select(
            "head", "elided", coalesce("payload", lit(b"")).alias("payload")
        )
        digest = sha2("payload", 256).alias("sha256")
        heads = store(records.select("head", "elided", digest), f"{folder}/heads")
        payloads = store(
            records.select("payload").distinct().select(digest, "payload"),
            f"{folder}/payloads",
        )
        if not payloads.groupBy("sha256").count().where("count > 1").isEmpty():
            raise DataError("two different payloads have the same SHA-256")
        mark_complete(records.sparkSession, folder)
        return cls(heads, payloads)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ContentArchive":
        """Open an archive created by ``write``. Raise ``DataError`` if it is missing or incomplete."""
        if not is_complete(spark, folder):
            raise DataError(f"there is no complete archive in {folder}")
        return cls(
            spark.read.parquet(f"{folder}/heads"),
            spark.read.parquet(f"{folder}/payloads"),
        )

    def records(self) -> DataFrame:
        """Reconstruct the original records. Reading a payload that is missing or fails its checksum raises an error.

        Each distinct payload is verified once, and the join is salted to spread skewed keys across tasks.
        """
        valid_payloads = self.payloads.where(sha2("payload", 256) == col("sha256"))
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), "sha256")
        )
        joined = salted_join(self.heads, valid_payloads, "sha256", "head", "left")
        return joined.select(
            "head", coalesce("payload", payload_error).alias("payload"), "elided"
        )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))
