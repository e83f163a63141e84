from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from haysift.errors import DataError, TooFewRowsError
from haysift.operators import sampling
from haysift.plans import datasets
from tests.helpers import assert_same_rows, rows_of

class_sizes = st.lists(st.integers(2, 10**13), min_size=1, max_size=4).map(
    lambda sizes: dict(enumerate(sizes))
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(5003).withColumn("y", expr("int(id % 31 = 0)"))


def test_quotas_use_largest_remainder_and_break_ties_by_lower_label():
    assert sampling.allocate_test_rows({0: 283_253, 1: 473}, 0.2) == {0: 56_651, 1: 95}
    assert sampling.allocate_test_rows({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert sampling.allocate_test_rows({0: 10, 1: 5}, 0.2) == {0: 2, 1: 1}


@given(class_sizes)
def test_quotas_sum_to_test_size_and_preserve_class_proportions(sizes):
    quotas = sampling.allocate_test_rows(sizes, 0.2)
    n_rows = sum(sizes.values())

    assert sum(quotas.values()) == -(-n_rows // 5)
    assert all(
        abs(quotas[label] * n_rows - sum(quotas.values()) * sizes[label]) < n_rows
        for label in sizes
    )


@given(class_sizes, st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one(sizes, n_folds):
    fold_sizes = np.array(list(sampling.compute_fold_sizes(sizes, n_folds).values()))

    assert fold_sizes.sum(axis=1).tolist() == list(sizes.values())
    assert np.ptp(fold_sizes, axis=1).max() <= 1 and np.ptp(fold_sizes.sum(axis=0)) <= 1


@pytest.mark.parametrize(
    "fraction, n_sampled", [(0, 0), (0.5, 2502), (0.8, 4002), (1, 5003)]
)
def test_sample_size_is_exact(rows, fraction, n_sampled):
    assert (
        sampling.with_sample_flag(rows, ["id"], fraction).where("in_sample").count()
        == n_sampled
    )


def test_multi_scan_fold_assignment_matches_single_scan(rows, monkeypatch):
    single_scan_result = rows_of(
        rows.select("id", sampling.assign_stratified_folds(rows, ["id"], "y", 7))
    )
    monkeypatch.setattr(sampling, "_FINAL_BUCKET_ROWS", 1)

    assert (
        rows_of(
            rows.select("id", sampling.assign_stratified_folds(rows, ["id"], "y", 7))
        )
        == single_scan_result
    )


def test_split_depends_on_seed_but_not_on_partitioning(rows):
    def collect_split(df, seed):
        return sorted(rows_of(sampling.stratified_split(df, ["id"], "y", 1000, seed)))

    baseline = collect_split(rows, 42)

    assert Counter(row[1:] for row in baseline if row[2] == "test") == {
        (0, "test", 968): 968,
        (1, "test", 32): 32,
    }
    assert (
        baseline
        == collect_split(rows.repartition(3).sortWithinPartitions(desc("id")), 42)
        != collect_split(rows, 43)
    )


def test_invalid_input_raises(table, rows):
    with pytest.raises(TooFewRowsError, match="class 1"):
        sampling.stratified_split(
            table([(1, 0), (2, 0), (3, 1)], "id int, y int"), ["id"], "y"
        )
    with pytest.raises(DataError, match="does not identify"):
        sampling.with_sample_flag(rows, ["y"], 0.5)
    with pytest.raises(ValueError, match="test_size"):
        sampling.stratified_split(rows, ["id"], "y", 5003)


def test_empty_input_returns_empty_results(rows):
    empty_df = rows.where("id < 0")

    assert sampling.stratified_split(empty_df, ["id"], "y").isEmpty()
    assert sampling.with_sample_flag(empty_df, ["id"], 0.8).isEmpty()
    assert sampling.with_random_row_numbers(empty_df, ["id"]).isEmpty()


def test_shuffling_is_a_deterministic_permutation(spark, awkward_dir, rows):
    payments = datasets.shuffle_rows(spark, awkward_dir).toPandas()

    assert sorted(payments.row_no) == list(range(len(payments)))
    assert abs(payments.row_no.corr(payments.txn_id.rank())) < 5 / len(payments) ** 0.5
    assert_same_rows(
        *(
            sampling.with_random_row_numbers(df, ["id"]).collect()
            for df in (rows, rows.coalesce(1))
        )
    )


def test_sampling_jobs_return_expected_sizes(spark, awkward_dir):
    sample = datasets.sample_fraction(spark, awkward_dir).toPandas()
    split = datasets.stratified_split(spark, awkward_dir).toPandas()
    fold_sizes = (
        datasets.stratified_folds(spark, awkward_dir)
        .toPandas()
        .value_counts(["is_fraud", "fold"])
        .unstack()
    )

    assert sample.in_sample.sum() == round(0.8 * len(sample))
    assert (split.subset == "test").sum() == -(-len(split) // 5)
    assert (split.subset == "test").sum() == split.groupby(
        "is_fraud"
    ).class_test_rows.max().sum()
    assert (
        fold_sizes.shape == (2, 5)
        and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
        and np.ptp(fold_sizes.sum()) <= 1
    )
