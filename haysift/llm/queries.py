"""Predefined jobs over the ``documents``, ``benchmark`` and ``pages`` tables in a data directory.

The jobs report digests of texts, ids and spans so that runs are easy to compare. Use the underlying operators to get
the full values.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from haysift.llm.bpe import BytePairCodec
from haysift.llm.decontamination import Decontaminator
from haysift.llm.documents import read_corpus_table
from haysift.llm.fingerprints import distinct_shingles, fingerprint
from haysift.llm.jaccard import JaccardJoin
from haysift.llm.katz import fit_and_score
from haysift.llm.language import LanguageIdentifier
from haysift.llm.secret_scan import PATTERN_KINDS, secret_spans
from haysift.llm.substrings import remove_repeated_passages
from haysift.llm.token_counts import length_profile
from haysift.llm.warc import (
    ContentArchive,
    header_field,
    extract_page_id,
    build_page_records,
)
from haysift.outputs import publishing


def get_reference_sql(job: str) -> str:
    """Return the DuckDB reference query that defines a job's expected output. Intended for small tables."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and estimate its distinct shingle count."""
    fingerprints = read_corpus_table(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )
    return fingerprints.withColumn(
        "distinct_shingles", distinct_shingles(col("fingerprint"))
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz backoff language model trained on six of seven folds."""
    scores = fit_and_score(
        read_corpus_table(spark, data_dir), trains=~_in_fold(2, n_folds=7)
    )
    held_out = (~col("trains")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each document into BPE token ids and decode them back to text."""
    round_trip = (
        BytePairCodec.from_file(tokenizer_file).round_trip("text").alias("coded")
    )
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, n_folds=5)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr("doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence in the corpus."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document and count the matches per pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    findings = read_corpus_table(spark, data_dir).select(
        "doc_id", secret_spans("text").alias("spans")
    )
    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which benchmark items it overlaps."""
    return Decontaminator().report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_length_profile(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute the token length histogram and the number of tokens retained at each context limit."""
    return length_profile(
        read_corpus_table(spark, data_dir), BytePairCodec.from_file(tokenizer_file)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return the record metadata."""
    with publishing(spark, "archived_pages", output_dir) as archive_dir:
        ContentArchive.write(
            build_page_records(read_corpus_table(spark, data_dir, "pages")), archive_dir
        )
    records = ContentArchive.open(spark, archive_dir).records()
    return records.select(
        extract_page_id(header_field("WARC-Record-ID")).alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        extract_page_id(header_field("WARC-Refers-To")).alias("refers_to"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
