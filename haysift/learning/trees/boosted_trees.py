"""Array representation of boosted trees, and level-wise growth of a single tree."""

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from haysift.learning.base import CompactModel, sigmoid
from haysift.learning.trees.edges import to_bins

# A tree is a list of splits (leaf, feature, threshold bin) and a list of leaf values. All rows start in leaf 0, and
# the n-th split moves the rows of its leaf that exceed the threshold to a new leaf n.
TreeSplit = tuple[int, int, int]
Tree = tuple[list[TreeSplit], list[float]]


@dataclass(frozen=True, eq=False)
class TreeSum:
    """An additive ensemble stored as concatenated splits (``cuts``) and leaf ``values``, with a split count per tree."""

    n_cuts: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> "TreeSum":
        """Flatten the given trees into arrays."""
        return cls(
            np.array([len(splits) for splits, _ in trees], np.int32),
            np.array(
                [split for splits, _ in trees for split in splits], np.int32
            ).reshape(-1, 3),
            np.array([value for _, values in trees for value in values]),
        )

    def add_to(self, margins: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Add each tree's predictions to ``margins`` in place and return the array."""
        offset = 0
        for tree_no, n_splits in enumerate(self.n_cuts.tolist()):
            leaves = assign_leaves(bins, self.cuts[offset : offset + n_splits])
            margins += self.values[offset + tree_no :].take(leaves)
            offset += n_splits
        return margins


@dataclass(frozen=True, eq=False)
class BoostedTrees(CompactModel):
    """A fitted model that predicts ``sigmoid(scale * margin)``, where the margin is ``prior`` plus the tree outputs."""

    edges: np.ndarray
    trees: TreeSum
    prior: float
    scale: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        margins = self.trees.add_to(
            np.full(len(features), self.prior), to_bins(features.T, self.edges)
        )
        return sigmoid(self.scale * margins)

    @property
    def n_bytes(self) -> int:
        return self.edges.nbytes + self.trees.cuts.nbytes + self.trees.values.nbytes


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. The tree count is excluded so that models differing only in it are trained once."""

    loss: str
    learning_rate: float
    criterion: str
    n_tried: int
    max_depth: float
    max_leaves: float
    min_leaf_rows: int
    stops_early: bool


@dataclass(slots=True)
class _Node:
    """A node's aggregate statistics and, once it has been evaluated and is no longer open, its best split.

    ``parent_no`` is the parent's index among the open leaves of the previous level.
    """

    depth: int
    is_open: bool
    parent_no: int = 0
    n_rows: float = 0.0
    gradient: float = 0.0
    curvature: float = 0.0
    gain: float = 0.0
    feature: int = 0
    cut: int = 0
    children: list["_Node"] = field(default_factory=list)


class TreeGrower:
    """Grows a tree level by level, producing the same splits as best-first growth.

    After each level, the leaf budget is reallocated among the candidate splits found so far. New candidates can only
    displace existing ones, so a split that is not selected now never will be, and only the children of selected splits
    are evaluated.
    """

    def __init__(self, params: BoostingParams):
        self.rules, self.root = params, _Node(0, True)
        self._lay_out()

    def split_open_leaves(self, splits: Iterable[tuple]) -> None:
        """Apply one (feature, threshold, gain, left sums, right sums) tuple from ``splits`` to each open leaf."""
        for open_idx, (leaf_no, (feature, threshold, gain, *child_sums)) in enumerate(
            zip(self.open, splits)
        ):
            node = self.leaves[leaf_no]
            node.is_open, node.feature, node.cut, node.gain = (
                False,
                feature,
                threshold,
                gain,
            )
            if gain > 0:
                node.children = [
                    self._child(node.depth + 1, open_idx, sums) for sums in child_sums
                ]
        self._lay_out()

    def open_siblings(self, min_rows: int) -> np.ndarray:
        """Return (parent, smaller, larger) indices of open sibling pairs whose larger leaf has at least ``min_rows``."""
        nodes = sorted(
            (self.leaves[i].parent_no, self.leaves[i].n_rows, open_idx)
            for open_idx, i in enumerate(self.open)
        )
        pairs = [
            (parent, smaller, larger)
            for (parent, _, smaller), (other_parent, n_rows, larger) in pairwise(nodes)
            if parent == other_parent and n_rows >= min_rows
        ]
        return np.array(pairs, np.intp).reshape(-1, 3).T

    def finished(self) -> Tree:
        """Return the final tree. Each leaf value is a Newton step scaled by the learning rate."""
        return self.cuts, [
            self.rules.learning_rate * leaf.gradient / max(leaf.curvature, 1e-9)
            for leaf in self.leaves
        ]

    def _child(self, depth: int, parent_no: int, sums: Sequence[float]) -> _Node:
        n_negative, n_positive, gradient, hessian = sums
        is_impure = min(n_negative, n_positive) > 0
        n_rows = n_negative + n_positive
        is_open = (
            is_impure
            and n_rows >= 2 * self.rules.min_leaf_rows
            and depth < self.rules.max_depth
        )
        return _Node(depth, is_open, parent_no, n_rows, gradient, hessian)

    def _lay_out(self) -> None:
        """Rebuild the tree from the candidate splits, highest gain first, up to ``max_leaves``."""
        self.leaves, self.cuts = [self.root], []
        heap = [(0.0, 0)] if self.root.children else []
        while heap and len(self.leaves) < self.rules.max_leaves:
            _, leaf_no = heapq.heappop(heap)
            node = self.leaves[leaf_no]
            self.cuts.append((leaf_no, node.feature, node.cut))
            self.leaves[leaf_no] = node.children[0]
            self.leaves.append(node.children[1])
            for child_no in (leaf_no, len(self.cuts)):
                if self.leaves[child_no].children:
                    heapq.heappush(heap, (-self.leaves[child_no].gain, child_no))
        self.open = [
            leaf_no for leaf_no, leaf in enumerate(self.leaves) if leaf.is_open
        ]


def assign_leaves(
    bins: np.ndarray, splits: Sequence[TreeSplit] | np.ndarray
) -> np.ndarray:
    """Return each row's leaf index. Indices only increase, so each split is applied as a branchless maximum."""
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(splits) + 1))
    for new_leaf, (leaf, feature, threshold) in enumerate(
        np.asarray(splits).tolist(), start=1
    ):
        right_mask = bins[feature] > threshold
        right_mask &= leaves == leaf
        np.maximum(
            leaves, right_mask.view(np.uint8) * leaves.dtype.type(new_leaf), out=leaves
        )
    return leaves
