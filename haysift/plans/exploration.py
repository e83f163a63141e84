"""Data profiling jobs to run before model training."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from haysift.cluster import materialize, run_concurrently, create_literal_df
from haysift.functions.rates import class_counts
from haysift.functions.values import class_name, finite_or_null
from haysift.operators import profile
from haysift.operators.drift import magnitude_bin_sql, compute_population_stability
from haysift.operators.duplicates import duplicate_summary, record_counts
from haysift.operators.statistics import STATISTICS, describe, estimate_quartiles
from haysift.outputs import publishing
from haysift.plans.inputs import (
    parse_card_archives,
    read_card_archives,
    read_payment_lines,
)
from haysift.sources.deliveries import accepted_records
from haysift.sources.layouts import CARD_CSV, PAYMENT_CSV, CsvLayout
from haysift.sources.tables import (
    CARD_COLUMNS,
    CARD_FEATURES,
    ID_COLUMNS,
    LABEL,
    PAYMENT_CATEGORY,
    PAYMENT_COLUMNS,
    PAYMENT_TABLES,
    read_all_payments,
    read_table,
    table_path,
    write_table,
)

DATASETS = (*PAYMENT_TABLES, "card_txns")
DISCRETE_PAYMENT_COLUMNS = (
    "merchant_id",
    "hour_of_day",
    "day_of_week",
    PAYMENT_CATEGORY,
    LABEL,
)

_REPORT_COLUMNS = (
    "column_name",
    "n_rows",
    "n_duplicates",
    "n_legit",
    "n_fraud",
    "n_missing",
    *STATISTICS,
)


def explore_payment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_folder: str | None = None,
) -> DataFrame:
    """Profile the train and test CSV files: size, duplicates, class counts, missing values and summary statistics.

    Also writes ``first_rows`` and ``column_types`` to the output directory.
    """
    records = _parse_with_source_columns(
        read_payment_lines(spark, data_dir, from_folder), PAYMENT_CSV
    )
    counts = (
        record_counts(records, ["file_role", *PAYMENT_CSV.header])
        .groupBy("file_role")
        .agg(
            expr("sum(n_copies) AS n_rows"),
            expr("sum(n_copies - 1) AS n_duplicates"),
            expr(f"sum(if({LABEL} = 0, n_copies, 0)) AS n_legit"),
            expr(f"sum(if({LABEL} = 1, n_copies, 0)) AS n_fraud"),
        )
    )
    with publishing(spark, "explore_payment_files", output_dir) as version_dir:
        statistics, _ = run_concurrently(
            spark,
            lambda: describe(records, PAYMENT_CSV.header, ["file_role"]),
            lambda: _write_preview(records, "file_id", PAYMENT_CSV, version_dir),
        )
    return statistics.join(counts, "file_role").select("file_role", *_REPORT_COLUMNS)


def explore_card_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_folder: str | None = None,
) -> DataFrame:
    """Profile the zipped card files: size, missing values, statistics, duplicates and deduplicated class counts.

    Also writes ``first_rows`` and ``column_types`` to the output directory.
    """
    records = _parse_with_source_columns(
        parse_card_archives(read_card_archives(spark, data_dir, from_folder)), CARD_CSV
    )
    counts = record_counts(records, CARD_CSV.header).selectExpr(
        "coalesce(sum(n_copies), 0) AS n_rows",
        "coalesce(sum(n_copies - 1), 0) AS n_duplicates",
        "count_if(Class = 0) AS n_legit",
        "count_if(Class = 1) AS n_fraud",
    )
    with publishing(spark, "explore_card_archives", output_dir) as version_dir:
        statistics, counts_row, _ = run_concurrently(
            spark,
            lambda: describe(records, CARD_CSV.header),
            counts.first,
            lambda: _write_preview(records, "archive_id", CARD_CSV, version_dir),
        )
    count_columns = {
        name: lit(value).cast("bigint") for name, value in counts_row.asDict().items()
    }
    return statistics.withColumns(count_columns).select(*_REPORT_COLUMNS)


def first_rows(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Preview the first rows of the training and test payment tables."""
    previews = _union_table_reports(
        PAYMENT_TABLES,
        lambda name: profile.head(
            read_table(spark, data_dir, name), ["txn_id"], n_rows
        ),
    )
    return previews.select("table_name", "row_no", "txn_id", *PAYMENT_COLUMNS)


def table_shapes_and_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's row count and stored schema, excluding ID columns."""
    return _union_table_reports(
        DATASETS,
        lambda name: profile.describe_schema(
            spark.read.parquet(table_path(data_dir, name)).drop(*ID_COLUMNS)
        ),
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every data column of the three datasets."""
    return _union_table_reports(
        DATASETS,
        lambda name: profile.count_missing_values(
            _read_data_columns(spark, data_dir, name)
        ),
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each dataset, ignoring ID columns."""
    return _union_table_reports(
        DATASETS,
        lambda name: duplicate_summary(_read_data_columns(spark, data_dir, name)),
    )


def describe_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every data column of the card transactions."""
    return describe(read_table(spark, data_dir, "card_txns"), CARD_COLUMNS).drop(
        "n_missing"
    )


def approx_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of every card feature in a single scan."""
    return estimate_quartiles(
        read_table(spark, data_dir, "card_txns"), CARD_FEATURES, rank_error
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, ranks and proportions for each discrete column of the training payments."""
    return profile.compute_value_frequencies(
        read_table(spark, data_dir, "payments_train"), DISCRETE_PAYMENT_COLUMNS
    )


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and test payments by class counts, fraud rate and mean amount per class."""
    subset = expr("if(table_name = 'payments_train', 'train', 'test')")
    return summarise_subsets(
        read_all_payments(spark, data_dir).withColumn("subset", subset)
    )


def summarise_subsets(payments: DataFrame) -> DataFrame:
    """Compute class counts, fraud rate and mean amounts per ``subset`` ("train", "test") and overall ("all")."""
    mean_amount_aggs = [
        expr(
            f"avg(if({LABEL} = {label}, {finite_or_null('amount')}, NULL)) AS mean_{name}_amount"
        )
        for label, name in enumerate(("legit", "fraud"))
    ]
    summary = (
        payments.rollup("subset")
        .agg(*class_counts(LABEL), *mean_amount_aggs)
        .fillna({"subset": "all"})
    )
    subsets = create_literal_df(
        payments.sparkSession, [("train",), ("test",), ("all",)], "subset string"
    )
    return subsets.join(summary, "subset", "left").fillna(
        0, ["n_rows", "n_legit", "n_fraud"]
    )


def category_shares_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant category distribution for fraudulent and for legitimate payments."""
    return profile.compute_distribution_by_class(
        read_all_payments(spark, data_dir), LABEL, PAYMENT_CATEGORY, "category_share"
    )


def card_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance of the card transactions and the number of duplicate rows per class."""
    labelled = read_table(spark, data_dir, "card_txns").where(f"{LABEL} IS NOT NULL")
    count_aggs = (expr("sum(n_copies) AS n_rows"), expr("count(*) AS n_distinct"))
    counts_by_class = materialize(
        record_counts(labelled, CARD_COLUMNS).groupBy(LABEL).agg(*count_aggs)
    )
    [total_distinct] = counts_by_class.selectExpr(
        "coalesce(sum(n_distinct), 0)"
    ).first()
    return counts_by_class.selectExpr(
        LABEL,
        f"{class_name(LABEL)} AS class_name",
        "n_rows",
        "n_distinct",
        "n_rows - n_distinct AS n_dropped",
        f"n_distinct / {total_distinct} AS distinct_share",
    )


def payment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift (population stability) from training to later payments, as a check before scoring."""
    discrete_bins = {
        name: name for name in ("hour_of_day", "day_of_week", PAYMENT_CATEGORY)
    }
    baseline, current = (
        read_table(spark, data_dir, name)
        for name in ("payments_train", "payments_later")
    )
    return compute_population_stability(
        baseline, current, {"amount": magnitude_bin_sql("amount"), **discrete_bins}
    )


def amount_profile_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every merchant's payments: fraud rate and exact summary statistics of the amounts."""
    payments = read_all_payments(spark, data_dir).where("merchant_id IS NOT NULL")
    amount_stats = describe(payments, ["amount"], ["merchant_id"])
    profiles = (
        payments.groupBy("merchant_id")
        .agg(*class_counts(LABEL))
        .join(amount_stats, "merchant_id")
    )
    return profiles.select(
        "merchant_id", "n_rows", "fraud_rate", "n_values", *STATISTICS
    )


def _read_data_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).drop(*ID_COLUMNS)


def _union_table_reports(
    names: Sequence[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (
            build_report(name).select(lit(name).alias("table_name"), "*")
            for name in names
        ),
    )


def _parse_with_source_columns(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the accepted records with their source column names, materialized to avoid parsing them again."""
    return materialize(
        accepted_records(lines).withColumnsRenamed(
            dict(zip(layout.schema.names, layout.header))
        )
    )


def _write_preview(
    records: DataFrame, file_id_column: str, layout: CsvLayout, version_dir: str
) -> None:
    write_table(
        profile.head(records, [file_id_column, "line_no"]), f"{version_dir}/first_rows"
    )
    write_table(
        profile.describe_schema(records.select(*layout.header)),
        f"{version_dir}/column_types",
    )
