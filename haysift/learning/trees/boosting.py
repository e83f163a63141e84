"""Gradient-boosted trees (Friedman 2001). Each tree is fitted to the pseudo-residuals of the preceding trees.

Each scan grows every model's current tree by one level, using histograms that Spark aggregates across blocks. Row
margins are checkpointed in the cached blocks every few trees; newer trees are sent to the executors with each scan.

The fixed overhead of a scan dominates on samples of a few megabytes, so models for those samples are distributed across
the cores and each is trained in a single task. For larger samples, once the rows in a tree's open leaves shrink to that
size, they are sent to one task that grows the remaining levels. Gradients are summed without rounding error, so all
execution paths produce the same trees.
"""

import copy
import math
import random
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

from haysift.cluster import BROADCAST_BYTES
from haysift.learning.base import Classifier, sigmoid, softplus
from haysift.learning.blocks import Block, Blocks, Sample
from haysift.learning.training import TrainingData
from haysift.learning.trees import histograms
from haysift.learning.trees.binning import ROW_ARRAYS, BinnedSamples, bin_samples
from haysift.learning.trees.boosted_trees import (
    BoostedTrees,
    BoostingParams,
    TreeSplit,
    TreeGrower,
    Tree,
    TreeSum,
    assign_leaves,
)
from haysift.learning.trees.edges import MAX_BINS

TREES_PER_CHECKPOINT = 16

# Maximum size (distinct rows x features) of a sample, or of a tree's open leaves, to train in a single task.
ONE_TASK_VALUES = 8_000_000

# Minimum leaf size at which histogram subtraction (parent minus sibling) is cheaper than building from the rows.
SUBTRACTED_ROWS = 8192

# Parent histograms are collected and redistributed between scans, so the leaf must also hold this fraction of all rows.
# This limits a tree to about ten such parents, regardless of the row count.
SUBTRACTED_SHARE = 1 / 8

# Early stopping: above this row count, hold out 10% for validation and stop once _PATIENCE consecutive trees fail to
# improve the validation loss.
_EARLY_STOPPING_ROWS = 10_000
_VALIDATION_ONE_IN = 10
_PATIENCE = 10
_MIN_IMPROVEMENT = 1e-7

# The histograms retained from the previous level, and that level's number of open leaves.
_ParentHistograms = tuple[histograms.Histogram, int] | None


class BoostingClassifier(Classifier):
    """Base class for boosted classifiers. Each feature is discretised into at most ``max_bins`` quantile bins."""

    n_trees: int
    max_bins: int

    @abstractmethod
    def _rules(self, n_rows: int, n_features: int) -> BoostingParams: ...

    @property
    def family(self) -> tuple:
        return self.fit_all, self.max_bins

    @staticmethod
    def fit_all(
        data: TrainingData, jobs: Sequence[tuple[Sample, "BoostingClassifier"]]
    ) -> list[BoostedTrees]:
        requested = [
            ((sample, clf._rules(sum(sample.class_rows), data.n_features)), clf.n_trees)
            for sample, clf in jobs
        ]
        max_trees = dict(sorted(requested, key=lambda job: job[1]))
        boosters = {
            run: _Booster(*run, n_trees, data.n_features, data.seed)
            for run, n_trees in max_trees.items()
        }
        with bin_samples(
            data, [sample for sample, _ in boosters], jobs[0][1].max_bins
        ) as binned:
            _boost(binned, dict(enumerate(boosters.values())))
        return [
            boosters[run].model(n_trees, binned.edges[run[0].split_no])
            for run, n_trees in requested
        ]


@dataclass(frozen=True)
class GradientBoosting(BoostingClassifier):
    """Boosting with depth-limited trees fitted to the gradients by least squares, with a Newton step in each leaf.

    Both criteria rank a node's splits identically, so they produce the same trees.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    loss: str = "log_loss"
    criterion: str = "friedman_mse"
    split_features: str = "all"
    max_bins: int = MAX_BINS

    def __post_init__(self):
        self._require(
            loss=("log_loss", "exponential"),
            criterion=("friedman_mse", "squared_error"),
            split_features=("all", "sqrt", "log2"),
        )
        self._require_positive("n_trees", "learning_rate", "max_depth")

    def _rules(self, n_rows: int, n_features: int) -> BoostingParams:
        return BoostingParams(
            loss=self.loss,
            learning_rate=self.learning_rate,
            criterion="squared_error",
            n_tried=histograms.features_per_split(self.split_features, n_features),
            max_depth=self.max_depth,
            max_leaves=math.inf,
            min_leaf_rows=1,
            stops_early=False,
        )


@dataclass(frozen=True)
class HistogramBoosting(BoostingClassifier):
    """Log-loss boosting with trees grown best-first by second-order gain, up to ``max_leaves``.

    Unless ``early_stopping`` is set, early stopping is enabled above 10,000 rows. It holds out 10% for validation.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    max_depth: int | None = None
    min_leaf_rows: int = 20
    early_stopping: bool | None = None
    max_bins: int = MAX_BINS

    def __post_init__(self):
        self._require_positive(
            "n_trees", "learning_rate", "max_leaves", "max_depth", "min_leaf_rows"
        )

    def _rules(self, n_rows: int, n_features: int) -> BoostingParams:
        return BoostingParams(
            loss="log_loss",
            learning_rate=self.learning_rate,
            criterion="newton",
            n_tried=n_features,
            max_depth=self.max_depth or math.inf,
            max_leaves=self.max_leaves,
            min_leaf_rows=self.min_leaf_rows,
            stops_early=(
                n_rows > _EARLY_STOPPING_ROWS
                if self.early_stopping is None
                else self.early_stopping
            ),
        )


class _HistogramRequest(NamedTuple):
    """A request for the histograms of the ``open_leaves`` of the partial tree defined by ``cuts``.

    For each pair of ``siblings``, the larger leaf's histogram is derived from its parent's by subtraction. To support
    this, a leaf's histogram is retained if one of its children has at least ``subtracted_rows`` rows.
    """

    sample: Sample
    rules: BoostingParams
    key: int
    prior: float
    new_trees: TreeSum
    cuts: list[TreeSplit]
    open_leaves: list[int]
    tried: np.ndarray
    siblings: np.ndarray
    subtracted_rows: float


class _FinishTreeRequest(NamedTuple):
    """A request for the splits of ``level`` and all deeper levels, computed with a copy of the ``booster``."""

    sample: Sample
    level: _HistogramRequest
    booster: "_Booster"


class _Booster:
    """The training state of one model between levels. The cached margins include the first ``n_applied`` trees."""

    def __init__(
        self,
        sample: Sample,
        rules: BoostingParams,
        n_trees: int,
        n_features: int,
        seed: int,
    ):
        self.sample = sample
        self.rules = rules
        self.n_trees = n_trees
        self.n_features = n_features
        self.scale = 2.0 if rules.loss == "exponential" else 1.0
        self.prior = math.log(sample.class_rows[1] / sample.class_rows[0]) / self.scale
        self.draws = random.Random(seed)
        self.trees: list[Tree] = []
        self.growing: TreeGrower | None = TreeGrower(rules)
        self.n_applied = 0
        self.subtracted_rows = math.inf
        self.losses: list[float] = []

    def request(self, key: int, min_subtraction_rows: float) -> _HistogramRequest:
        """Build the next level's histogram request.

        In the level after it, leaves with at least ``min_subtraction_rows`` rows can use histogram subtraction.
        """
        tree = self.growing
        candidate_features = np.full((len(tree.open), self.n_features), -1, np.int16)
        for leaf_features in candidate_features:
            sampled = self.draws.sample(range(self.n_features), self.rules.n_tried)
            leaf_features[sampled] = sampled
        level = (
            tree.cuts,
            tree.open,
            candidate_features,
            tree.open_siblings(self.subtracted_rows),
        )
        is_last_level = all(
            tree.leaves[leaf_no].depth + 1 >= self.rules.max_depth
            for leaf_no in tree.open
        )
        self.subtracted_rows = (
            math.inf
            if is_last_level or self.rules.n_tried < self.n_features
            else min_subtraction_rows
        )
        return _HistogramRequest(
            self.sample,
            self.rules,
            key,
            self.prior,
            self.new_trees(),
            *level,
            self.subtracted_rows,
        )

    def tail_request(self, key: int) -> _FinishTreeRequest | None:
        """Build a request to finish the tree in one task, if that saves scans and the rows in its open leaves fit."""
        tree, rules = self.growing, self.rules
        leaves = [tree.leaves[leaf_no] for leaf_no in tree.open]
        fits_in_task = (
            tree.cuts
            and sum(leaf.n_rows for leaf in leaves) * self.n_features <= ONE_TASK_VALUES
        )
        if (
            not fits_in_task
            or leaves[0].depth + 1 >= rules.max_depth
            or rules.n_tried < self.n_features
        ):
            return None
        self.subtracted_rows = math.inf
        booster_copy = copy.copy(self)
        booster_copy.trees = []
        return _FinishTreeRequest(
            self.sample, self.request(key, math.inf), booster_copy
        )

    def new_trees(self) -> TreeSum:
        """Return the trees not yet applied to the cached margins."""
        return TreeSum.of(self.trees[self.n_applied :])

    def update(self, splits: list[tuple], totals: np.ndarray) -> None:
        """Grow the tree by one level. If no open leaves remain, finalise it and start the next tree.

        ``totals`` is used only at the root, the only level where it covers all rows.
        """
        if not self.growing.cuts:
            gradient, hessian, validation_loss, n_validation = totals.tolist()
            if self.rules.stops_early and self._has_stalled(
                validation_loss / max(n_validation, 1)
            ):
                self.growing = None
                return
            self.growing.root.gradient, self.growing.root.curvature = gradient, hessian
        self.growing.split_open_leaves(splits)
        if not self.growing.open:
            self.trees.append(self.growing.finished())
            self.growing = (
                TreeGrower(self.rules) if len(self.trees) < self.n_trees else None
            )

    def model(self, n_trees: int, edges: np.ndarray) -> BoostedTrees:
        """Build a model from the first ``n_trees`` trees."""
        return BoostedTrees(
            edges, TreeSum.of(self.trees[:n_trees]), self.prior, self.scale
        )

    def _has_stalled(self, loss: float) -> bool:
        self.losses[len(self.trees) :] = [loss]
        recent_losses = self.losses[-_PATIENCE:]
        return (
            len(self.losses) > _PATIENCE
            and min(recent_losses) > self.losses[-_PATIENCE - 1] - _MIN_IMPROVEMENT
        )


def _boost(binned: BinnedSamples, boosters: Mapping[int, _Booster]) -> None:
    """Train all boosters to completion."""
    n_values = {
        key: binned.sizes[booster.sample] * booster.n_features
        for key, booster in boosters.items()
    }
    single_task_boosters = {
        key: booster
        for key, booster in boosters.items()
        if n_values[key] <= ONE_TASK_VALUES
    }
    costs = {
        key: booster.n_trees * n_values[key]
        for key, booster in single_task_boosters.items()
    }
    for key, trees in binned.blocks.deal_out(
        single_task_boosters, _boost_in_task, costs
    ).items():
        boosters[key].trees, boosters[key].growing = trees, None
    node_bytes = (
        binned.most_cells(max(booster.rules.n_tried for booster in boosters.values()))
        * histograms.PACKED_CELL_BYTES
    )
    _boost_by_scans(binned.blocks, boosters, node_bytes)


def _boost_by_scans(
    binned: Blocks, boosters: Mapping[int, _Booster], node_bytes: int
) -> None:
    """Run distributed scans until every booster has finished training."""

    def estimate_fit_bytes(request: _HistogramRequest | _FinishTreeRequest) -> float:
        """Return an upper bound on a fit's total histogram size, as small collects add up over thousands of scans."""
        if isinstance(request, _FinishTreeRequest):
            return math.inf
        return (
            node_bytes
            * boosters[request.key].n_trees
            * 2 ** min(request.rules.max_depth, 32)
        )

    blocks, parents = binned, {}
    try:
        while active := {
            key: booster for key, booster in boosters.items() if booster.growing
        }:
            if (
                max(
                    len(booster.trees) - booster.n_applied
                    for booster in active.values()
                )
                >= TREES_PER_CHECKPOINT
            ):
                previous_blocks, blocks = blocks, _update_margins(blocks, active)
                previous_blocks.release()
            # The root is the most expensive level, so start trees together to avoid one model's tasks straggling.
            active = {
                key: booster for key, booster in active.items() if booster.growing.cuts
            } or active
            n_retained = sum(
                min(len(booster.growing.open), 1 / SUBTRACTED_SHARE)
                for booster in active.values()
            )
            min_fraction = (
                SUBTRACTED_SHARE
                if n_retained * node_bytes <= BROADCAST_BYTES
                else math.inf
            )
            finish_requests = {
                key: request
                for key, booster in active.items()
                if (request := booster.tail_request(key))
            }
            level_requests = {
                key: booster.request(
                    key,
                    max(SUBTRACTED_ROWS, min_fraction * sum(booster.sample.class_rows)),
                )
                for key, booster in active.items()
                if key not in finish_requests
            }
            find_splits = partial(
                _find_splits,
                {
                    key: parents[key]
                    for key, req in level_requests.items()
                    if req.siblings.size
                },
            )
            results = blocks.total(
                level_requests | finish_requests,
                _compute_block_stats,
                _merge_partials,
                find_splits,
                max_bytes=estimate_fit_bytes,
                in_task=(_accumulate_in_place, _pack),
            )
            for key, (splits_by_level, next_parents, totals) in results.items():
                parents[key] = next_parents
                for splits in splits_by_level:
                    active[key].update(splits, totals)
    finally:
        if blocks is not binned:
            blocks.release()


def _boost_in_task(blocks: Sequence[Block], booster: _Booster) -> list[Tree]:
    block = _concat_blocks(blocks, ROW_ARRAYS)
    margins = np.full(len(block["labels"]), booster.prior)
    while booster.growing:
        booster.new_trees().add_to(margins, block["bins"])
        booster.n_applied = len(booster.trees)
        _finish_tree(block, margins, booster)
    return booster.trees


def _concat_blocks(blocks: Sequence[Block], names: Sequence[str]) -> Block:
    combined = {name: np.hstack([block[name] for block in blocks]) for name in names}
    return combined | {"shapes": histograms.describe_bins(combined["bins"])}


def _finish_tree(
    block: Block, margins: np.ndarray, booster: _Booster
) -> list[list[tuple]]:
    """Finish the current tree and return the splits per level. ``block`` must contain all rows of the open leaves."""
    sums, totals = _row_sums(block, margins, booster.rules)
    tree = booster.growing
    parents = None
    splits_by_level = []
    while booster.growing is tree:
        request = booster.request(0, SUBTRACTED_ROWS)
        splits, parents = _best_splits(
            _build_open_leaves_histogram(block, sums, request), parents, request
        )
        booster.update(splits, totals)
        splits_by_level.append(splits)
    return splits_by_level


def _update_margins(blocks: Blocks, boosters: Mapping[int, _Booster]) -> Blocks:
    """Return the boosters' training blocks, with each booster's new trees applied to its margins."""
    unfold, updates = blocks.unfold, {}
    for key, booster in boosters.items():
        updates.setdefault(booster.sample, []).append(
            (key, booster.prior, booster.new_trees())
        )
        booster.n_applied = len(booster.trees)
    # Broadcast the trees: this step is in the lineage of later scans, which would otherwise serialise them again.
    updates_bc = blocks.cached.context.broadcast(updates)

    def apply_updates(block: Block) -> Iterator[Block]:
        if block_updates := [
            update
            for sample, _ in unfold(block, updates_bc.value)
            for update in updates_bc.value[sample]
        ]:
            yield block | {
                "margins": {
                    key: _compute_margins(block, key, prior, trees)
                    for key, prior, trees in block_updates
                }
            }

    return blocks.derive(apply_updates)


def _compute_margins(
    block: Block, key: int, prior: float, new_trees: TreeSum
) -> np.ndarray:
    margins = (
        block["margins"][key].copy()
        if "margins" in block
        else np.full(len(block["labels"]), prior)
    )
    return new_trees.add_to(margins, block["bins"])


def _take_rows(block: Block, indices: np.ndarray, key: int) -> Block:
    subset = {name: block[name].take(indices, axis=-1) for name in ROW_ARRAYS} | {
        "shapes": block["shapes"]
    }
    return (
        subset | {"margins": {key: block["margins"][key].take(indices)}}
        if "margins" in block
        else subset
    )


def _row_sums(
    block: Block, margins: np.ndarray, rules: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's weighted (negatives, positives, gradient, Hessian) and the block totals.

    The totals are (gradient, Hessian, validation loss, validation row count).
    """
    labels = block["labels"]
    counts = block["copies"].astype(np.int64)
    signs = 2.0 * labels - 1
    validation_totals = (0.0, 0.0)
    if rules.stops_early:
        n_validation = (
            counts + block["keys"] % _VALIDATION_ONE_IN
        ) // _VALIDATION_ONE_IN
        indices = np.flatnonzero(n_validation)
        validation_totals = (
            softplus(-signs[indices] * margins[indices]) @ n_validation[indices],
            n_validation.sum(),
        )
        counts -= n_validation
    if rules.loss == "exponential":
        hessian = np.exp(-signs * margins)
        gradient = signs * hessian
    else:
        probability = sigmoid(margins)
        gradient = labels - probability
        hessian = probability * (1 - probability)
    sums = np.empty((4, len(labels)), order="F")
    counts = counts.astype(np.float64)
    for weighted, values in zip(
        sums,
        (
            1 - labels,
            labels,
            histograms.quantize(gradient),
            histograms.quantize(hessian),
        ),
    ):
        np.multiply(values, counts, out=weighted)
    return sums, np.array([sums[2].sum(), sums[3].sum(), *validation_totals])


def _get_open_leaf_indices(block: Block, request: _HistogramRequest) -> np.ndarray:
    """Return each row's index into the open leaves, or -1 if its leaf is closed or uses histogram subtraction."""
    leaf_to_node = np.full(len(request.cuts) + 1, -1)
    leaf_to_node[request.open_leaves] = range(len(request.open_leaves))
    leaf_to_node[np.take(request.open_leaves, request.siblings[2])] = -1
    return leaf_to_node.take(assign_leaves(block["bins"], request.cuts))


def _build_open_leaves_histogram(
    block: Block, sums: np.ndarray, request: _HistogramRequest
) -> histograms.Histogram:
    nodes = _get_open_leaf_indices(block, request)
    return histograms.concat_histograms(
        histograms.build_node_histograms(
            block["bins"], block["shapes"], nodes, request.tried, sums
        )
    )


def _compute_block_stats(
    block: Block, request: _HistogramRequest | _FinishTreeRequest
) -> tuple[np.ndarray | list[Block], np.ndarray]:
    """Return the dense histogram and totals of the scanned leaves, or their rows for a ``_FinishTreeRequest``.

    Rows in other leaves are filtered out first, as they need no margins or gradients.
    """
    level = request.level if isinstance(request, _FinishTreeRequest) else request
    nodes = _get_open_leaf_indices(block, level)
    if nodes.min() < 0:
        indices = np.flatnonzero(nodes >= 0)
        block, nodes = _take_rows(block, indices, level.key), nodes.take(indices)
    margins = _compute_margins(block, level.key, level.prior, level.new_trees)
    if level is not request:
        return [
            {name: block[name] for name in ROW_ARRAYS} | {"margins": margins}
        ], np.zeros(4)
    sums, totals = _row_sums(block, margins, level.rules)
    return (
        histograms.build_dense_histogram(
            block["bins"], block["shapes"], nodes, level.tried, sums
        ),
        totals,
    )


def _accumulate_in_place(parts: list[tuple]) -> tuple:
    return tuple(reduce(iadd, terms) for terms in zip(*parts))


def _pack(measured: tuple, request: _HistogramRequest | _FinishTreeRequest) -> tuple:
    if isinstance(request, _FinishTreeRequest):
        return measured
    dense_histogram, totals = measured
    return (
        histograms.pack_histogram(
            histograms.dense_to_sparse(dense_histogram, request.tried), request.tried
        ),
        totals,
    )


def _merge_partials(parts: list[tuple]) -> tuple:
    payloads, totals = zip(*parts)
    return (
        _accumulate_in_place(parts)
        if isinstance(payloads[0], list)
        else (histograms.add(payloads), sum(totals))
    )


def _find_splits(
    parents: Mapping[int, tuple[histograms.Compressed, int]],
    measured: tuple,
    request: _HistogramRequest | _FinishTreeRequest,
) -> tuple:
    """Return the splits for each requested level, the parent histograms for the next level, and the totals."""
    payload, totals = measured
    if isinstance(request, _FinishTreeRequest):
        block = _concat_blocks(payload, [*ROW_ARRAYS, "margins"])
        return _finish_tree(block, block["margins"], request.booster), None, totals
    compressed = parents.get(request.key)
    splits, next_parents = _best_splits(
        histograms.unpack_histogram(payload),
        compressed and (histograms.decompress_histogram(compressed[0]), compressed[1]),
        request,
    )
    return (
        [splits],
        next_parents
        and (histograms.compress_histogram(next_parents[0]), next_parents[1]),
        totals,
    )


def _best_splits(
    histogram: histograms.Histogram,
    parents: _ParentHistograms,
    request: _HistogramRequest,
) -> tuple[list[tuple], _ParentHistograms]:
    """Return the best split for each open leaf and the parent histograms for the next level."""
    n_nodes = len(request.tried)
    if request.siblings.size:
        histogram = histograms.derive_sibling_histograms(
            histogram, n_nodes, *parents, request.siblings
        )
    splits = histograms.best_splits(
        histogram, request.tried, request.rules.criterion, request.rules.min_leaf_rows
    )
    class_counts = np.stack([splits.left[:2], splits.right[:2]])
    retain_mask = (class_counts.sum(axis=1).max(axis=0) >= request.subtracted_rows) & (
        class_counts > 0
    ).all(axis=(0, 1))
    next_parents = (
        (histograms.filter_nodes(histogram, retain_mask), n_nodes)
        if retain_mask.any()
        else None
    )
    columns = splits.feature, splits.cut, splits.gain, splits.left.T, splits.right.T
    return list(zip(*(column.tolist() for column in columns))), next_parents
