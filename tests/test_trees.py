"""Check that fitted trees do not depend on how rows are deduplicated, split into blocks or distributed across tasks."""

import pickle
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql.functions import lit
from haysift.learning import blocks
from haysift.learning.pipeline import Recipe
from haysift.learning.training import PART, Split, TrainingData
from haysift.learning.trees import binning, boosting, edges, histograms
from haysift.learning.trees.boosting import GradientBoosting, HistogramBoosting
from haysift.operators.oversampling import Smote
from tests.helpers import make_labelled_df, predict_scores

RNG = np.random.default_rng(0)
FEATURES = np.column_stack(
    [RNG.lognormal(size=3000), RNG.integers(0, 5, 3000), np.arange(3000) == 1500]
)
LABELS = (RNG.logistic(size=3000) < FEATURES[:, 0] - FEATURES[:, 1]).astype(int)
FEATURES[:1000], LABELS[:1000] = FEATURES[0], LABELS[0]


@pytest.fixture(scope="module")
def frame(spark):
    return make_labelled_df(spark, FEATURES, LABELS)


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 5000), st.integers(1, 8))
def test_histogram_aggregates_by_node_feature_and_bin(seed, n_rows, n_nodes):
    rng = np.random.default_rng(seed)
    skewed_bins = np.where(rng.random(n_rows) < 0.8, 9, rng.integers(0, 30, n_rows))
    bins = np.array(
        [rng.integers(0, 255, n_rows), skewed_bins, np.zeros(n_rows)], np.uint8
    )
    labels = rng.integers(0, 2, n_rows)
    weights = rng.integers(0, 4, n_rows)
    stats = (
        np.array([1 - labels, labels, rng.normal(size=n_rows), rng.random(n_rows)])
        * weights
    )
    nodes = rng.integers(-1, n_nodes, n_rows)
    feature_ids = np.where(rng.random((n_nodes, 3)) < 0.7, np.arange(3), -1)

    chunks = histograms.build_node_histograms(
        bins, histograms.describe_bins(bins), nodes, feature_ids, stats
    )
    cells, actual = histograms.concat_histograms(chunks)

    expected = np.zeros((3, n_nodes, 256, 4))
    for feature, values in enumerate(bins):
        mask = (nodes >= 0) & (feature_ids[nodes, feature] >= 0)
        np.add.at(expected[feature], (nodes[mask], values[mask]), stats.T[mask])
    expected = expected.reshape(-1, 4)
    assert cells.tolist() == np.flatnonzero(expected[:, 0] + expected[:, 1]).tolist()
    assert np.allclose(actual.T, expected[cells])


def test_bin_edges_are_global_class_balanced_quantiles_for_any_block_size(spark):
    rng = np.random.default_rng(1)
    labels = (np.arange(30_000) % 30 == 0).astype(int)
    features = np.column_stack(
        [rng.lognormal(3 * labels), 1.7e9 + rng.normal(size=30_000), rng.normal(labels)]
    )
    features[0] = 1e12
    df, spec = make_labelled_df(spark, features, labels)
    fitted_edges = []

    for block_values in (900, 10**6):
        with TrainingData(
            df.withColumn(PART, lit(0)), spec, [Split((0,))], [], 0, block_values, False
        ) as data:
            fitted_edges.append(edges.fit_bin_edges(data, [0], 20)[0])

    assert (fitted_edges[0] == fitted_edges[1]).all()
    for values, bin_edges in zip(features.T, fitted_edges[0]):
        cdf = np.mean(
            [
                (values[labels == label, None] < bin_edges[:19]).mean(axis=0)
                for label in (0, 1)
            ],
            axis=0,
        )
        assert (
            cdf == pytest.approx(np.arange(1, 20) / 20, abs=0.005)
            and np.isinf(bin_edges[19:]).all()
        )


def test_original_rows_are_deduplicated_and_shared_across_smote_configs(frame):
    (df, spec), smote_configs = frame, [None, Smote(3), Smote(5), Smote(5, 0.9)]

    with TrainingData(
        df.withColumn(PART, lit(0)), spec, [Split((0,))], smote_configs
    ) as data:
        samples = [data.sample(0, smote) for smote in smote_configs]
        with binning.bin_samples(data, samples, 100) as binned:
            class_counts = binned.blocks.total(
                {i: SimpleNamespace(sample=sample) for i, sample in enumerate(samples)},
                lambda block, request: np.bincount(block["labels"], block["copies"], 2),
                sum,
                max_bytes=lambda request: 16,
            )
            n_stored = sum(
                pickle.loads(block)["copies"].sum()
                for (block,) in binned.blocks.table.collect()
            )

    assert [tuple(class_counts[i]) for i in range(4)] == [
        sample.class_rows for sample in samples
    ]
    assert (
        n_stored == len(LABELS) + sum(sample.n_synthetic for sample in samples)
        and len(set(samples)) == 4
    )
    assert binned.sizes[samples[0]] < 1000 and np.isfinite(binned.edges[0]).sum(axis=1)[
        1:
    ].tolist() == [4, 1]


def test_boosting_is_independent_of_block_size(frame, monkeypatch):
    recipe = Recipe(HistogramBoosting(4, max_leaves=6), smote=None)
    single_block_scores = predict_scores(recipe.fit(*frame), frame[0])
    monkeypatch.setattr(boosting, "ONE_TASK_VALUES", 0)
    monkeypatch.setattr(binning, "BLOCK_VALUES", 150)
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)

    assert (
        predict_scores(recipe.fit(*frame), frame[0]).tolist()
        == single_block_scores.tolist()
    )


def test_boosting_is_unaffected_by_cache_eviction_between_scans(
    spark, frame, monkeypatch
):
    recipe = Recipe(GradientBoosting(5))
    original_scan = blocks.Blocks.total
    baseline_scores = predict_scores(recipe.fit(*frame), frame[0])

    def evict_cache_and_scan(*args, **kwargs):
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return original_scan(*args, **kwargs)

    monkeypatch.setattr(blocks.Blocks, "total", evict_cache_and_scan)
    monkeypatch.setattr(boosting, "ONE_TASK_VALUES", 0)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)

    assert (
        predict_scores(recipe.fit(*frame), frame[0]).tolist()
        == baseline_scores.tolist()
    )


def test_scan_computes_gradients_only_for_rows_in_open_leaves(monkeypatch):
    bins = np.arange(200, dtype=np.uint8)[None]
    labels = np.arange(200) % 2
    ones = np.ones(200, np.int64)
    block = {
        "bins": bins,
        "shapes": histograms.describe_bins(bins),
        "labels": labels,
        "keys": ones,
        "copies": ones,
    }
    request = SimpleNamespace(
        key=0,
        prior=0.0,
        new_trees=boosting.TreeSum.of([]),
        cuts=[(0, 0, 149)],
        open_leaves=[1],
    )
    request.rules = HistogramBoosting()._rules(200, 1)
    request.tried, request.siblings = np.zeros((1, 1), np.int16), np.zeros(
        (3, 0), np.intp
    )
    row_counts = []
    original_row_sums = boosting._row_sums

    def counting_row_sums(rows, margins, rules):
        row_counts.append(len(margins))
        return original_row_sums(rows, margins, rules)

    monkeypatch.setattr(boosting, "_row_sums", counting_row_sums)
    boosting._compute_block_stats(block, request)

    assert row_counts == [50]


def test_dense_block_histograms_sum_to_global_histogram():
    rng = np.random.default_rng(2)
    bins = np.array(
        [rng.integers(0, 255, 900), rng.integers(0, 9, 900), rng.random(900) < 0.1],
        np.uint8,
    )
    labels = rng.integers(0, 2, 900)
    nodes = rng.integers(-1, 2, 900)
    feature_ids = np.array([[0, -1, 2], [-1, -1, 2]])
    stats = np.array([1 - labels, labels, *histograms.quantize(rng.random((2, 900)))])

    dense_histogram = sum(
        histograms.build_dense_histogram(
            bins[:, idx],
            histograms.describe_bins(bins[:, idx]),
            nodes[idx],
            feature_ids,
            stats[:, idx],
        )
        for idx in np.split(np.arange(900), [1, 400])
    )

    expected = histograms.concat_histograms(
        histograms.build_node_histograms(
            bins, histograms.describe_bins(bins), nodes, feature_ids, stats
        )
    )
    assert all(
        map(
            np.array_equal,
            histograms.dense_to_sparse(dense_histogram, feature_ids),
            expected,
        )
    )


def test_deep_tree_histograms_are_merged_only_on_executors(frame, monkeypatch):
    recipe = Recipe(HistogramBoosting(2, max_leaves=8), smote=None)
    original_add = histograms.add
    single_task_scores = predict_scores(recipe.fit(*frame), frame[0])

    def add_on_executor(parts):
        assert SparkContext._active_spark_context is None
        return original_add(parts)

    monkeypatch.setattr(histograms, "add", add_on_executor)
    monkeypatch.setattr(boosting, "ONE_TASK_VALUES", 0)
    monkeypatch.setattr(boosting, "SUBTRACTED_ROWS", 0)
    monkeypatch.setattr(binning, "BLOCK_VALUES", 1500)

    assert (
        predict_scores(recipe.fit(*frame), frame[0]).tolist()
        == single_task_scores.tolist()
    )


def test_growing_final_tree_levels_in_one_scan_preserves_scores(frame, monkeypatch):
    recipe = Recipe(HistogramBoosting(3, min_leaf_rows=5))
    original_scan = blocks.Blocks.total
    n_scans = []
    scores = []

    def counting_scan(*args, **kwargs):
        n_scans[-1] += 1
        return original_scan(*args, **kwargs)

    monkeypatch.setattr(blocks.Blocks, "total", counting_scan)
    monkeypatch.setattr(binning, "BLOCK_VALUES", 600)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    for one_task_values in (0, 2400):
        monkeypatch.setattr(boosting, "ONE_TASK_VALUES", one_task_values)
        n_scans.append(0)
        scores.append(predict_scores(recipe.fit(*frame), frame[0]).tolist())

    assert scores[0] == scores[1] and 6 < n_scans[1] < n_scans[0]


def test_assign_leaves_does_not_retain_an_array_per_split():
    bins = np.random.default_rng(3).integers(0, 255, (1, 100_000), np.uint8)
    splits = [(leaf, 0, 8 * leaf + 7) for leaf in range(31)]

    tracemalloc.start()
    leaves = boosting.assign_leaves(bins, splits)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (leaves == bins[0] // 8).all() and peak_bytes < 6 * bins.size
