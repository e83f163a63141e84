"""Rebalance binary classes using SMOTE (Chawla et al. 2002) or class weights.

SMOTE generates synthetic rows by interpolating between minority rows and their nearest minority neighbours. Only the
minority class is searched and shuffled. Synthetic rows are generated from a range of ids, so they are evenly
partitioned even when there are few parent rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from haysift.cluster import broadcast_if_small, materialize, task_count
from haysift.errors import DataError, TooFewRowsError
from haysift.functions.draws import DEFAULT_SEED, RandomColumns
from haysift.functions.values import array_of, class_name, double, quoted
from haysift.operators.approximate import find_approximate_neighbours
from haysift.operators.neighbours import nearest_others
from haysift.operators.ordering import (
    BUCKET_COLUMN,
    choose_bucket_count,
    with_row_numbers,
)
from haysift.operators.sampling import exact_fraction_of

_NEW_ROWS_PER_TASK = 1_000_000

ClassCounts = tuple[int, int]


@dataclass(frozen=True)
class Smote:
    """SMOTE settings: oversample the minority class to ``ratio`` times the majority, using ``k`` neighbours.

    With ``recall`` below 1, only that fraction of the neighbours must be true nearest neighbours, which avoids an
    all-pairs comparison of minority rows in high dimensions.
    """

    k: int = 5
    ratio: float = 1.0
    recall: float = 1.0

    def __post_init__(self):
        if self.k < 1 or not 0 < self.ratio <= 1 or not 0 < self.recall <= 1:
            raise ValueError(
                f"k must be at least 1, and ratio and recall must lie in (0, 1], unlike {self}"
            )

    def n_new_rows(self, class_counts: ClassCounts) -> int:
        """Return the number of synthetic rows to add, or 0 if the ratio is already met."""
        n_synthetic = max(
            math.floor(exact_fraction_of(self.ratio, max(class_counts)))
            - min(class_counts),
            0,
        )
        if n_synthetic:
            self.require_neighbours(class_counts)
        return n_synthetic

    def require_neighbours(self, class_counts: ClassCounts) -> None:
        """Raise ``TooFewRowsError`` unless every minority row has at least ``k`` neighbours."""
        if min(class_counts) <= self.k:
            raise TooFewRowsError(
                f"class {get_minority_label(class_counts)} has too few rows: {min(class_counts)}, where oversampling with"
                f" {self.k} neighbours needs {self.k + 1}"
            )


def get_minority_label(class_counts: ClassCounts) -> int:
    """Return the label of the minority class, or 1 if the classes are the same size."""
    return int(class_counts[1] <= class_counts[0])


def count_classes(df: DataFrame, label: str = "label") -> ClassCounts:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.selectExpr(
            *(f"count_if({quoted(label)} = {value})" for value in (0, 1))
        ).first()
    )


def find_minority_neighbours(
    minority_df: DataFrame,
    sizes: Mapping[int, int],
    k: int,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours, excluding itself, for several minority sets in a single search.

    ``minority_df`` has ``space``, ``id`` and ``features``, with ``sizes[space]`` rows in each space. The result has
    ``space``, ``id``, ``parent_no`` (a randomly ordered, zero-based index within the space), the features as ``point``,
    and ``neighbours``, each with its ``id`` and ``point``.
    """
    n_buckets = choose_bucket_count(minority_df)
    random_key = RandomColumns(["id"], seed).uniform("parent")
    bucket = col("space") * n_buckets + floor(random_key * n_buckets)
    space_offsets = lit(
        list(
            accumulate((sizes.get(space, 0) for space in range(max(sizes))), initial=0)
        )
    )
    numbered_df = with_row_numbers(
        minority_df.withColumn(BUCKET_COLUMN, bucket), [random_key, "id"], "parent_no"
    )
    numbered_df = materialize(
        numbered_df.withColumn(
            "parent_no", col("parent_no") - space_offsets[col("space")]
        )
    )
    points = numbered_df.withColumn("point", col("features"))
    return (
        nearest_others(points, k, sizes)
        if recall >= 1
        else find_approximate_neighbours(points, k, recall, seed)
    )


def generate_synthetic_rows(
    examples: DataFrame,
    label: int,
    n_synthetic: int,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
) -> DataFrame:
    """Generate ``n_synthetic`` rows for one class of ``examples`` (``row_id``, ``label``, ``features``).

    The output ``row_id`` starts at 1. Each row records its ``base_id``, ``neighbour_id`` and ``gap``, which depend only
    on its ``row_id``, so a smaller result is a prefix of a larger one. A ``recall`` below 1 allows approximate
    neighbours.
    """
    spark = examples.sparkSession
    minority_df = materialize(
        examples.where(f"label = {label}").selectExpr(
            "0 AS space", "row_id AS id", "features"
        )
    )
    n_parents, n_features = minority_df.selectExpr(
        "count(*)", "max(size(features))"
    ).first()
    if n_parents <= k:
        raise TooFewRowsError(
            f"class {label} has too few rows: {n_parents}, where {k} neighbours need {k + 1}"
        )
    if n_synthetic < 1:
        raise DataError(
            f"the ratio asks for no new rows: class {label} has {n_parents} already"
        )
    parents = materialize(
        find_minority_neighbours(minority_df, {0: n_parents}, k, seed, recall)
    )

    rng = RandomColumns(["row_id"], seed)
    row_ids = spark.range(
        1, n_synthetic + 1, 1, task_count(spark, n_synthetic, _NEW_ROWS_PER_TASK)
    ).toDF("row_id")
    pairs = (
        row_ids.withColumn("parent_no", rng.integer("base", 0, n_parents))
        .join(
            broadcast_if_small(parents, n_parents, 8 * (n_features + 8) * (k + 1)),
            "parent_no",
        )
        .withColumns(
            {
                "other": col("neighbours")[rng.integer("neighbour", 0, k)],
                "gap": rng.uniform("gap"),
            }
        )
        .selectExpr(
            "row_id",
            "id AS base_id",
            "other.id AS neighbour_id",
            "gap",
            "point",
            "other.point AS target",
        )
    )
    interpolation_sql = (
        "zip_with(point, target, (start, end) -> start + gap * (end - start))"
    )
    return pairs.selectExpr(
        "row_id",
        f"{label} AS label",
        f"{interpolation_sql} AS features",
        "base_id",
        "neighbour_id",
        "gap",
    )


def oversample(
    examples: DataFrame, smote: Smote = Smote(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``examples`` plus the synthetic rows needed to reach the target ratio, flagged by ``is_synthetic``."""
    class_counts = count_classes(examples)
    smote.require_neighbours(class_counts)
    null_parent_cols = (
        "bigint(NULL) AS base_id",
        "bigint(NULL) AS neighbour_id",
        "double(NULL) AS gap",
    )
    result_df = examples.selectExpr(
        "false AS is_synthetic", "row_id", "label", "features", *null_parent_cols
    )
    if n_synthetic := smote.n_new_rows(class_counts):
        synthetic_df = generate_synthetic_rows(
            examples,
            get_minority_label(class_counts),
            n_synthetic,
            smote.k,
            seed,
            smote.recall,
        )
        result_df = result_df.unionByName(
            synthetic_df.withColumn("is_synthetic", lit(True))
        )
    return result_df


def compute_resampled_counts(
    df: DataFrame, label: str, ratios: Sequence[float], k: int = 5
) -> DataFrame:
    """Compute class counts and proportions before and after oversampling at each ratio, without generating rows.

    A minority class with ``k`` rows or fewer cannot be oversampled and is left unchanged.
    """
    counts = df.selectExpr(
        *(f"count_if({quoted(label)} = {value}) AS n{value}" for value in (0, 1))
    )
    targets = array_of(
        f"struct({double(ratio)} AS smote_ratio, bigint(floor({ratio!r}BD * greatest(n0, n1))) AS target)"
        for ratio in ratios
    )
    return (
        counts.selectExpr("*", f"inline({targets})")
        .selectExpr(
            "*",
            f"if(least(n0, n1) > {k}, greatest(target - least(n0, n1), 0), 0) AS added",
        )
        .selectExpr("*", "stack(2, 0, n0, 1, n1) AS (label, n_before)")
        .selectExpr("*", "if(n_before < greatest(n0, n1), added, 0) AS n_synthetic")
        .selectExpr(
            "smote_ratio",
            f"{class_name('label')} AS class_name",
            "n_before",
            "try_divide(n_before, n0 + n1) AS share_before",
            "n_synthetic",
            "n_before + n_synthetic AS n_after",
            "try_divide(n_before + n_synthetic, n0 + n1 + added) AS share_after",
        )
    )


def compute_balanced_weights(class_counts: Sequence[float]) -> tuple[float, ...]:
    """Compute class weights that give each non-empty class the same total weight and preserve the overall total."""
    n_classes = sum(n > 0 for n in class_counts)
    return tuple(
        sum(class_counts) / (n_classes * n) if n else 0.0 for n in class_counts
    )


def with_balanced_weights(
    df: DataFrame, label: str, output_col: str = "row_weight"
) -> DataFrame:
    """Keep rows with label 0 or 1 and add their class weight from ``compute_balanced_weights``."""
    weights = lit(list(compute_balanced_weights(count_classes(df, label))))
    return df.where(col(label).isin(0, 1)).withColumn(output_col, weights[col(label)])
