"""Parquet input tables for the built-in jobs. Each is a file or directory ``NAME.parquet`` in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

LABEL = "is_fraud"
ID_COLUMNS = ("txn_id", "merchant_id")

PAYMENT_TABLES = ("payments_train", "payments_test")
PAYMENT_NUMERIC_COLUMNS = ("amount", "hour_of_day", "day_of_week")
PAYMENT_CATEGORY = "merchant_category"
PAYMENT_COLUMNS = (*PAYMENT_NUMERIC_COLUMNS, PAYMENT_CATEGORY, LABEL)

CARD_COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
CARD_FEATURES = ("time_s", *CARD_COMPONENTS, "amount")
CARD_COLUMNS = (*CARD_FEATURES, LABEL)

UNLABELLED_PAYMENT_SCHEMA = (
    "amount double, hour_of_day int, day_of_week int, merchant_category string"
)
PAYMENT_RECORD_SCHEMA = f"{UNLABELLED_PAYMENT_SCHEMA}, is_fraud int"
CARD_RECORD_SCHEMA = (
    ", ".join(f"{name} double" for name in CARD_FEATURES) + ", is_fraud int"
)

SCHEMAS = {
    "payments_train": f"txn_id bigint, merchant_id bigint, {PAYMENT_RECORD_SCHEMA}",
    "payments_test": f"txn_id bigint, merchant_id bigint, {PAYMENT_RECORD_SCHEMA}",
    "payments_later": f"txn_id bigint, merchant_id bigint, {UNLABELLED_PAYMENT_SCHEMA}",
    "card_txns": f"txn_id bigint, merchant_id bigint, {CARD_RECORD_SCHEMA}",
    "payment_files": "file_id bigint, file_name string, file_role string, received_at timestamp_ntz, csv_text string",
    "card_archives": "archive_id bigint, file_name string, received_at timestamp_ntz, zip_bytes binary",
    "score_log": "txn_id bigint, run_id bigint, fold int, merchant_id bigint, is_fraud int, score double,"
    " scored_at timestamp_ntz",
    "model_runs": "run_id bigint, dataset string, model_family string, candidate_no int, is_margin boolean,"
    " run_settings string",
    "stored_models": "model_id bigint, model_name string, is_margin boolean, intercept double, cutoff double,"
    " terms array<struct<feature: string, center: double, spread: double, weight: double>>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # A plain streaming source path must be a directory, whereas a glob can also match a single file.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


def read_all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test payments, recording each row's source in ``table_name``."""
    tables = (
        read_table(spark, data_dir, name).withColumn("table_name", lit(name))
        for name in PAYMENT_TABLES
    )
    return reduce(DataFrame.unionByName, tables)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
