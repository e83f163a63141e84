"""Linear classifiers with L2 regularisation: logistic regression and support vector machines.

All are fitted with Newton's method. Each scan aggregates every model's loss, gradient and Hessian over the blocks, and
only those aggregates are collected to the driver. Smooth losses converge in about ten scans. The hinge loss is not
differentiable, so it is smoothed, and the smoothing is reduced until it changes the mean loss by less than 0.001.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from haysift.errors import NotConvergedError
from haysift.learning.base import Classifier, CompactModel, sigmoid, softplus
from haysift.learning.blocks import Block, Sample
from haysift.learning.training import TrainingData
from haysift.operators.oversampling import compute_balanced_weights

MAX_SCANS = 200

_HINGE_SMOOTHING_SCHEDULE = (1.0, 0.2, 0.04, 0.008, 0.0016)
_TOLERANCE = 1e-8
_HINGE_TOLERANCE = 0.05
_HESSIAN_BYTES_PER_SCAN = 256 << 20


@dataclass(frozen=True, eq=False)
class LinearModel(CompactModel):
    """A linear model fitted on scaled features, with its final ``objective`` value on ``n_rows`` training rows."""

    weights: np.ndarray
    intercept: float
    objective: float
    n_rows: int
    is_margin: bool

    def predict(self, features: np.ndarray) -> np.ndarray:
        # Accumulate one feature at a time: unlike a matrix product, this gives identical rows bit-identical scores.
        margins = np.full(len(features), self.intercept)
        for weight, values in zip(self.weights, features.T):
            margins += weight * values
        return margins if self.is_margin else sigmoid(margins)

    @property
    def n_bytes(self) -> int:
        return self.weights.nbytes


class _Objective(NamedTuple):
    """The training objective: ``sum(row_weights[label] * loss) + sum(ridge * coefficient ** 2 / 2)``."""

    loss: str
    row_weights: np.ndarray
    ridge: float
    intercept_ridge: float
    fit_intercept: bool

    @property
    def step_lengths(self) -> np.ndarray:
        """Line search step lengths: 0, 1, then successive halvings. Log loss rarely overshoots, so it needs fewer."""
        n_halvings = 1 if self.loss == "log_loss" else 7
        return np.append(0.0, 0.5 ** np.arange(n_halvings + 1))[:, None]


class LinearClassifier(Classifier):
    """Base class for linear classifiers. ``class_weight`` is "none" or "balanced".

    Fitting raises ``NotConvergedError`` if it does not converge within ``max_scans`` scans.
    """

    class_weight: str
    max_scans: int
    scores_by_margin = True

    @abstractmethod
    def _objective(self, class_weights: np.ndarray, n_rows: int) -> _Objective: ...

    @staticmethod
    def fit_all(
        data: TrainingData, jobs: Sequence[tuple[Sample, "LinearClassifier"]]
    ) -> list[LinearModel]:
        solvers = [
            _NewtonSolver(sample, classifier, data.n_features)
            for sample, classifier in jobs
        ]
        bytes_per_model = 8 * (data.n_features + 4) ** 2
        while pending := [
            i for i, solver in enumerate(solvers) if solver.model is None
        ]:
            requests = {
                i: solvers[i].probe()
                for i in pending[: max(_HESSIAN_BYTES_PER_SCAN // bytes_per_model, 1)]
            }
            totals = data.blocks.total(
                requests,
                _compute_loss_and_derivatives,
                _sum_partials,
                max_bytes=lambda probe: bytes_per_model,
            )
            for i, total in totals.items():
                solvers[i].update(*total)
        return [solver.model for solver in solvers]


@dataclass(frozen=True)
class Logistic(LinearClassifier):
    """Logistic regression: minimises ``|w|^2 / 2 + c * (summed log loss)``. Scores are probabilities."""

    c: float = 1.0
    fit_intercept: bool = True
    class_weight: str = "none"
    max_scans: int = MAX_SCANS
    scores_by_margin = False

    def __post_init__(self):
        self._require(class_weight=("none", "balanced"))
        self._require_positive("c")

    def _objective(self, class_weights: np.ndarray, n_rows: int) -> _Objective:
        return _Objective(
            "log_loss", self.c * class_weights, 1.0, 0.0, self.fit_intercept
        )


@dataclass(frozen=True)
class LinearSvm(LinearClassifier):
    """A support vector machine: minimises ``(|w|^2 + b^2) / 2 + c * (summed loss)``. Scores are margins."""

    c: float = 1.0
    loss: str = "squared_hinge"
    fit_intercept: bool = True
    class_weight: str = "none"
    max_scans: int = MAX_SCANS

    def __post_init__(self):
        self._require(
            loss=("hinge", "squared_hinge"), class_weight=("none", "balanced")
        )
        self._require_positive("c")

    def _objective(self, class_weights: np.ndarray, n_rows: int) -> _Objective:
        return _Objective(
            self.loss, self.c * class_weights, 1.0, 1.0, self.fit_intercept
        )


@dataclass(frozen=True)
class PenalisedLinear(LinearClassifier):
    """Minimises ``alpha * |w|^2 / 2 + (mean loss)``, the same objective as an SGD classifier. Scores are margins."""

    alpha: float = 0.0001
    loss: str = "hinge"
    class_weight: str = "none"
    max_scans: int = MAX_SCANS

    def __post_init__(self):
        self._require(
            loss=("hinge", "squared_hinge", "log_loss"),
            class_weight=("none", "balanced"),
        )
        self._require_positive("alpha")

    def _objective(self, class_weights: np.ndarray, n_rows: int) -> _Objective:
        return _Objective(self.loss, class_weights / n_rows, self.alpha, 0.0, True)


class _LineSearchRequest(NamedTuple):
    """A request for the derivatives at ``start + step``, plus the losses at shorter steps for backtracking."""

    sample: Sample
    objective: _Objective
    start: np.ndarray
    step: np.ndarray
    rounding: float
    next_rounding: float


class _NewtonSolver:
    """Holds the optimiser state of one model between scans. The last coefficient is the intercept."""

    def __init__(self, sample: Sample, classifier: LinearClassifier, n_features: int):
        class_weights = (
            compute_balanced_weights(sample.class_rows)
            if classifier.class_weight == "balanced"
            else (1.0, 1.0)
        )
        self.sample, self.classifier = sample, classifier
        self.objective = classifier._objective(
            np.array(class_weights), sum(sample.class_rows)
        )
        self.total_weight = self.objective.row_weights @ sample.class_rows
        self.ridge = np.append(
            np.full(n_features, self.objective.ridge), self.objective.intercept_ridge
        )
        self.roundings = (
            list(_HINGE_SMOOTHING_SCHEDULE) if self.objective.loss == "hinge" else [0.0]
        )
        self.start = np.zeros(n_features + 1)
        self.step = np.zeros(n_features + 1)
        self.n_scans = 0
        self.model: LinearModel | None = None

    def probe(self) -> _LineSearchRequest:
        if self.n_scans >= self.classifier.max_scans:
            raise NotConvergedError(f"{self.classifier} did not converge")
        return _LineSearchRequest(
            self.sample,
            self.objective,
            self.start,
            self.step,
            self.roundings[0],
            self.roundings[:2][-1],
        )

    def update(
        self,
        losses: np.ndarray,
        exact_loss: float,
        gradients: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        """Backtrack if the objective increased; otherwise accept the step and compute the next one or finish."""
        self.n_scans += 1
        step_lengths = self.objective.step_lengths
        candidates = self.start + step_lengths * self.step
        start_objective, end_objective, *backtrack_objectives = (
            losses + candidates**2 @ self.ridge / 2
        )
        if end_objective > start_objective * (1 + 1e-12):
            self.step = self.step * step_lengths[2 + np.argmin(backtrack_objectives)]
            return
        self.start = self.start + self.step
        gradient, next_gradient = gradients + self.ridge * self.start
        self.step = self._newton_step(hessian, gradient)

        is_final_smoothing = len(self.roundings) == 1
        tol = max(
            _TOLERANCE * end_objective,
            _HINGE_TOLERANCE
            * min(self.roundings[0] * self.total_weight, end_objective),
        )
        has_converged = -gradient @ self.step <= (
            tol / 5 if is_final_smoothing else tol
        )
        if has_converged and not is_final_smoothing:
            # Use the previous Hessian with the new gradient so the step tracks the optimum as smoothing decreases.
            del self.roundings[0]
            self.step = self._newton_step(hessian, next_gradient)
        elif has_converged:
            final_objective = float(exact_loss + self.start**2 @ self.ridge / 2)
            n_rows = sum(self.sample.class_rows)
            is_margin = self.classifier.scores_by_margin
            self.model = LinearModel(
                self.start[:-1],
                float(self.start[-1]),
                final_objective,
                n_rows,
                is_margin,
            )

    def _newton_step(self, hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        trainable = slice(None if self.objective.fit_intercept else -1)
        # One-hot columns are collinear and the penalty may be too small for a stable solve, so add diagonal jitter.
        damped_hessian = hessian + np.diag(
            self.ridge + 1e-13 * (hessian.trace() + self.objective.ridge)
        )
        step = np.zeros_like(gradient)
        step[trainable] = -np.linalg.solve(
            damped_hessian[trainable, trainable], gradient[trainable]
        )
        return step


def _loss(loss_type: str, signed_margins: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the per-row loss from ``signed_margins`` (the margins, negated for class 0)."""
    if loss_type == "log_loss":
        return softplus(-signed_margins)
    slack = 1 - signed_margins
    if loss_type == "squared_hinge":
        return np.maximum(slack, 0) ** 2
    return (slack + np.sqrt(slack**2 + smoothing**2)) / 2


def _loss_derivatives(
    loss_type: str, signed_margins: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    if loss_type == "log_loss":
        error_prob = sigmoid(-signed_margins)
        return -error_prob, error_prob * (1 - error_prob)
    slack = 1 - signed_margins
    if loss_type == "squared_hinge":
        return -2 * np.maximum(slack, 0), 2.0 * (slack > 0)
    norm = np.sqrt(slack**2 + smoothing**2)
    return -(1 + slack / norm) / 2, smoothing**2 / (2 * norm * norm * norm)


def _compute_loss_and_derivatives(rows: Block, probe: _LineSearchRequest) -> tuple:
    """Return the loss at each step length, plus the unsmoothed loss, gradients and Hessian at the full step."""
    labels = rows["labels"]
    loss_type = probe.objective.loss
    weights = probe.objective.row_weights[labels]
    signs = 2.0 * labels - 1
    design = np.vstack([rows["features"], np.ones(len(labels))])
    start_margins, margin_deltas = np.stack([probe.start, probe.step]) @ design * signs
    end_margins = start_margins + margin_deltas
    losses = (
        _loss(
            loss_type,
            start_margins + probe.objective.step_lengths * margin_deltas,
            probe.rounding,
        )
        @ weights
    )
    slope, curvature = _loss_derivatives(loss_type, end_margins, probe.rounding)
    next_slope = (
        _loss_derivatives(loss_type, end_margins, probe.next_rounding)[0]
        if loss_type == "hinge"
        else slope
    )
    exact_loss = (
        _loss(loss_type, end_margins, 0.0) @ weights
        if loss_type == "hinge"
        else losses[1]
    )
    gradients = np.stack([slope, next_slope]) * (weights * signs) @ design.T
    design *= np.sqrt(weights * curvature)
    return losses, exact_loss, gradients, design @ design.T


def _sum_partials(parts: list[tuple]) -> tuple:
    return tuple(sum(terms) for terms in zip(*parts))
