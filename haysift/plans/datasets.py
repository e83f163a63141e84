"""Jobs that generate, combine, sample and split datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from haysift.cluster import materialize, run_concurrently
from haysift.functions.draws import DEFAULT_SEED
from haysift.functions.values import class_name, finite_or_null, is_labelled
from haysift.operators import sampling
from haysift.operators.duplicates import first_of_each_record
from haysift.operators.ordering import union_with_row_numbers
from haysift.operators.profile import compute_distribution_by_class
from haysift.outputs import publishing
from haysift.plans.exploration import summarise_subsets
from haysift.sources.csv_folders import read_csv, write_csv
from haysift.sources.generated import generate_payments
from haysift.sources.layouts import PAYMENT_CSV
from haysift.sources.tables import (
    CARD_COLUMNS,
    LABEL,
    PAYMENT_CATEGORY,
    PAYMENT_COLUMNS,
    PAYMENT_TABLES,
    read_all_payments,
    read_table,
    write_table,
)

TRAIN_FRACTION = 0.8


def create_dataset(
    spark: SparkSession,
    n_rows: int = 10_000,
    fraud_ratio: float = 0.02,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate labelled payments, split them 80/20, and write the ``train`` and ``test`` CSV directories.

    Also writes ``summary`` (row counts, fraud rate, mean amounts) and ``fraud_categories``. Returns the payments.
    """
    generated = generate_payments(spark, n_rows, fraud_ratio, seed)
    split_df = sampling.random_split(generated, ["row_no"], TRAIN_FRACTION, seed)
    payments = materialize(split_df.select("row_no", "subset", *PAYMENT_COLUMNS))
    fraud_categories = compute_distribution_by_class(
        payments.where(f"{LABEL} = 1"), LABEL, PAYMENT_CATEGORY
    )
    with publishing(spark, "create_dataset", output_dir) as version_dir:
        run_concurrently(
            spark,
            lambda: _write_subsets(payments, version_dir),
            lambda: write_table(summarise_subsets(payments), f"{version_dir}/summary"),
            lambda: write_table(fraud_categories, f"{version_dir}/fraud_categories"),
        )
    return payments


def create_labelled_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a synthetic dataset with the same total row count as the payment tables."""
    return create_dataset(
        spark, read_all_payments(spark, data_dir).count(), output_dir=output_dir
    )


def export_train_test_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all payments and export exactly 80% to a ``train`` CSV directory and the rest to ``test``.

    Reads both back and returns a per-class summary for verifying the export. A rerun replaces both atomically.
    """
    split_df = sampling.random_split(
        read_all_payments(spark, data_dir), ["table_name", "txn_id"], TRAIN_FRACTION
    )
    with publishing(spark, "export_train_test_csv", output_dir) as version_dir:
        _write_subsets(split_df, version_dir)

    train, test = (
        read_csv(spark, f"{version_dir}/{subset}", PAYMENT_CSV)
        for subset in ("train", "test")
    )
    exported = train.withColumn("in_train", lit(True)).unionByName(
        test.withColumn("in_train", lit(False))
    )
    class_stats = materialize(
        exported.groupBy(expr(f"{class_name(LABEL)} AS class_name")).agg(
            expr("count(*) AS n_rows"),
            expr("count_if(in_train) AS n_train"),
            expr(f"avg({finite_or_null('amount')}) AS mean_amount"),
            expr(f"count(DISTINCT nullif({PAYMENT_CATEGORY}, '')) AS n_categories"),
        )
    )
    n_rows, n_train = class_stats.selectExpr(
        "coalesce(sum(n_rows), 0)", "coalesce(sum(n_train), 0)"
    ).first()
    return class_stats.selectExpr(
        "class_name",
        "n_rows",
        f"n_rows / {n_rows} AS class_share",
        "mean_amount",
        "n_categories",
        f"{n_train}L AS train_rows",
        f"{n_rows - n_train}L AS test_rows",
    )


def concat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the training and then the test payments, each in ``txn_id`` order, with a sequential ``row_no``."""
    tables = [
        read_table(spark, data_dir, name).withColumn("table_name", lit(name))
        for name in PAYMENT_TABLES
    ]
    return union_with_row_numbers(tables, "txn_id").select(
        "row_no", "table_name", "txn_id", *PAYMENT_COLUMNS
    )


def fraud_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fraudulent training payments with their amounts and categories."""
    frauds = read_table(spark, data_dir, "payments_train").where(f"{LABEL} = 1")
    return frauds.select("txn_id", "amount", PAYMENT_CATEGORY)


def drop_duplicate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the card transactions, keeping the first occurrence of each along with its number of copies."""
    return first_of_each_record(
        read_table(spark, data_dir, "card_txns"), CARD_COLUMNS, ["txn_id"]
    )


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign row numbers to the training payments in a reproducible random order."""
    payments = read_table(spark, data_dir, "payments_train")
    return sampling.with_random_row_numbers(payments, ["txn_id"], seed).select(
        "txn_id", "row_no", *PAYMENT_COLUMNS
    )


def sample_fraction(
    spark: SparkSession,
    data_dir: str,
    fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a reproducible, exact-size sample of the card transactions."""
    cards = read_table(spark, data_dir, "card_txns").select("txn_id", LABEL)
    return sampling.with_sample_flag(cards, ["txn_id"], fraction, seed)


def sample_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the training payments that no logged model run has used."""
    payments, score_log = (
        read_table(spark, data_dir, name) for name in ("payments_train", "score_log")
    )
    return sampling.exclude_sample(payments, score_log, ["txn_id"]).select(
        "txn_id", *PAYMENT_COLUMNS
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float | int = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled card transactions into exact-size train and test sets, preserving class proportions."""
    return sampling.stratified_split(
        _read_labels(spark, data_dir, "card_txns"), ["txn_id"], LABEL, test_size, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the labelled training payments to folds, preserving class proportions."""
    payments = _read_labels(spark, data_dir, "payments_train")
    return payments.withColumn(
        "fold",
        sampling.assign_stratified_folds(payments, ["txn_id"], LABEL, n_folds, seed),
    )


def _read_labels(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        read_table(spark, data_dir, table)
        .where(is_labelled(LABEL))
        .select("txn_id", LABEL)
    )


def _write_subsets(payments: DataFrame, version_dir: str) -> None:
    run_concurrently(
        payments.sparkSession,
        lambda: write_csv(
            payments.where("subset = 'train'"), f"{version_dir}/train", PAYMENT_CSV
        ),
        lambda: write_csv(
            payments.where("subset = 'test'"), f"{version_dir}/test", PAYMENT_CSV
        ),
    )
