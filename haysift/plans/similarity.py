"""Nearest-neighbour search jobs for finding similar transactions."""

from pyspark.sql import DataFrame, SparkSession

from haysift.learning.features import fit_preprocessors
from haysift.learning.vote import vote_share
from haysift.operators.approximate import find_approximate_neighbours
from haysift.operators.neighbours import find_nearest_neighbours, nearest_others
from haysift.plans.inputs import (
    PAYMENT_FEATURE_SPEC,
    read_deduplicated_cards,
    read_training_payments,
)
from haysift.plans.preparation import standardise_cards
from haysift.sources.tables import LABEL, read_table


def fraud_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each card fraud's exact ``k`` nearest neighbours among the other frauds, using standardised features."""
    frauds = standardise_cards(read_deduplicated_cards(spark, data_dir)).where(
        "label = 1"
    )
    return _explode_neighbours(nearest_others(_as_points(frauds), k))


def approx_card_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for every card transaction at the target ``recall``."""
    return _explode_neighbours(
        find_approximate_neighbours(
            _as_points(standardise_cards(read_deduplicated_cards(spark, data_dir))),
            k,
            recall,
        )
    )


def nearest_training_payments(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Join every test payment to its exact ``k`` nearest neighbours in the training payments."""
    return _explode_neighbours(
        _find_payment_neighbours(spark, data_dir, k),
        "neighbour.label AS neighbour_is_fraud",
    )


def neighbour_vote_classifier(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Classify every test payment by majority vote of its ``k`` nearest training payments."""
    neighbours = _find_payment_neighbours(spark, data_dir, k)
    scores = neighbours.selectExpr(
        "id AS txn_id", f"label AS {LABEL}", f"{vote_share(k)} AS score"
    )
    return scores.selectExpr("*", "int(score > 0.5) AS prediction")


def _find_payment_neighbours(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    train = read_training_payments(spark, data_dir)
    test = PAYMENT_FEATURE_SPEC.scorable(read_table(spark, data_dir, "payments_test"))
    encoder, scaler = fit_preprocessors(train, PAYMENT_FEATURE_SPEC)
    queries, points = (
        _as_points(encoder.examples(df, scaler), "label") for df in (test, train)
    )
    return find_nearest_neighbours(queries, points, k)


def _as_points(examples: DataFrame, *extra_columns: str) -> DataFrame:
    return examples.selectExpr("0 AS space", "row_id AS id", "features", *extra_columns)


def _explode_neighbours(found: DataFrame, *extra_columns: str) -> DataFrame:
    return found.selectExpr(
        "id", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "id AS txn_id",
        "place + 1 AS neighbour_no",
        "neighbour.id AS neighbour_id",
        *extra_columns,
        "neighbour.distance",
    )
