"""One-vs-rest support vector classifiers with a linear, RBF or polynomial kernel.

An exact kernel SVM is quadratic in the number of rows. This module uses a Nystroem approximation over a
few hundred sampled landmarks (Williams and Seeger, 2001) and solves the primal problem (Chapelle, 2007)
over all rows with L-BFGS. The first pass computes the features' Gram matrix as a preconditioner, after
which about ten more passes are enough to converge.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lumenfold.learning.blocks import Block
from lumenfold.learning.models import (
    ROWS_PER_CHUNK,
    ArrayModel,
    Estimator,
    TrainingContext,
    encode_one_vs_rest,
    with_intercept,
)

KERNELS = ("linear", "rbf", "poly")
LBFGS_HISTORY_SIZE = 10

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are treated as rounding noise.
RANK_CUTOFF = 1e-10


def _kernel(features: np.ndarray, parameters) -> np.ndarray:
    landmarks = parameters["landmarks"]
    gamma = parameters["gamma"]
    products = features @ landmarks.T
    match KERNELS[int(parameters["kernel"])]:
        case "rbf":
            products -= (features * features).sum(axis=1, keepdims=True) / 2
            products -= (landmarks * landmarks).sum(axis=1) / 2
            return np.exp(2 * gamma * products, out=products)
        case "poly":
            return (gamma * products) ** int(parameters["degree"])
    return products


def _decision_scores(similarities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return similarities @ weights[:-1] + weights[-1]


class SupportVectorModel(ArrayModel):
    def scores(self, features: np.ndarray) -> np.ndarray:
        return _decision_scores(
            _kernel(features, self.parameters), self.parameters["weights"]
        )


class _LbfgsOptimizer:
    """Preconditioned L-BFGS, vectorized over the columns of a matrix. Each column is an independent problem.

    There is no line search: a rejected step still updates the curvature history, and the step size is halved.
    """

    def __init__(
        self,
        inverse_hessian: np.ndarray,
        point: np.ndarray,
        values: np.ndarray,
        gradient: np.ndarray,
    ):
        self.inverse_curvature = inverse_hessian
        self.point = point
        self.values = values
        self.gradient = gradient
        self.history = []
        self.reach = np.ones_like(values)

    def record(
        self, point: np.ndarray, values: np.ndarray, gradient: np.ndarray
    ) -> None:
        step = point - self.point
        grad_delta = gradient - self.gradient
        curvature = (step * grad_delta).sum(axis=0)
        rho = np.divide(
            1,
            curvature,
            out=np.zeros_like(curvature),
            where=curvature > 1e-12 * self.values,
        )
        self.history = [*self.history, (step, grad_delta, rho)][-LBFGS_HISTORY_SIZE:]
        accepted = values <= self.values
        self.point, self.gradient = np.where(accepted, point, self.point), np.where(
            accepted, gradient, self.gradient
        )
        self.values, self.reach = np.minimum(values, self.values), np.where(
            accepted, 1, self.reach / 2
        )

    def direction(self) -> np.ndarray:
        residual, alphas = self.gradient, []
        for step, grad_delta, rho in reversed(self.history):
            alphas.append(rho * (step * residual).sum(axis=0))
            residual = residual - alphas[-1] * grad_delta
        result = self.inverse_curvature @ residual
        for _, grad_delta, rho in self.history[-1:]:
            scale = rho * (grad_delta * (self.inverse_curvature @ grad_delta)).sum(
                axis=0
            )
            result = result / np.where(scale > 0, scale, 1)
        for (step, grad_delta, rho), alpha in zip(
            self.history, reversed(alphas), strict=True
        ):
            result = result + (alpha - rho * (grad_delta * result).sum(axis=0)) * step
        return -result


class _SupportVectorLearner:
    """Minimizes half the squared L2 norm of the weights plus `cost` times the smoothed hinge loss."""

    def __init__(self, settings: "SupportVectors", context: TrainingContext):
        landmarks = context.sample(settings.landmarks)
        self.kernel = {
            "kernel": np.array(KERNELS.index(settings.kernel)),
            "gamma": np.array(settings.gamma),
            "degree": np.array(settings.degree),
            "landmarks": (
                np.eye(landmarks.shape[1]) if settings.kernel == "linear" else landmarks
            ),
        }
        eigenvalues, eigenvectors = np.linalg.eigh(
            _kernel(self.kernel["landmarks"], self.kernel)
        )
        above_cutoff = eigenvalues > RANK_CUTOFF * eigenvalues[-1]
        # In this basis the kernel norm is the Euclidean norm. The last row and column pass the intercept through.
        self.basis = np.pad(
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]), (0, 1)
        )
        self.basis[-1, -1] = 1
        self.trial = np.zeros((self.basis.shape[1], context.classes))
        self.settings = settings
        self.passes_left = settings.max_passes
        self.search = None
        self.done = False

    @property
    def summarize(self) -> Callable[[Block], np.ndarray]:
        """The per-block aggregation function. Its closure captures only what tasks need, not the optimizer state."""
        kernel = self.kernel
        weights = self.basis @ self.trial
        basis = self.basis if self.search is None else None

        def summarize_chunk(chunk: Block) -> np.ndarray:
            similarities = _kernel(chunk.features, kernel)
            targets = encode_one_vs_rest(chunk.labels, weights.shape[1])
            slack = 1 - targets * _decision_scores(similarities, weights)
            slope = slack.clip(0, 1)
            score_grad = -chunk.weights[:, None] * targets * slope
            parts = [
                chunk.weights @ (slope * (slack - slope / 2)),
                similarities.T @ score_grad,
                score_grad.sum(axis=0),
            ]
            if basis is not None:
                projected = (
                    with_intercept(similarities)
                    @ basis
                    * np.sqrt(chunk.weights)[:, None]
                )
                parts.append(projected.T @ projected)
            return np.concatenate([part.ravel() for part in parts])

        return lambda block: sum(map(summarize_chunk, block.pieces(ROWS_PER_CHUNK)))

    def absorb(self, summary: np.ndarray) -> None:
        num_params, num_classes = self.trial.shape
        loss, loss_grad, gram = np.split(
            self.settings.cost * summary,
            [num_classes, num_classes * (len(self.basis) + 1)],
        )
        penalty_mask = np.append(np.ones(num_params - 1), 0)[:, None]
        objectives = loss + (penalty_mask * self.trial**2).sum(axis=0) / 2
        gradient = (
            self.basis.T @ loss_grad.reshape(-1, num_classes)
            + penalty_mask * self.trial
        )
        if self.search is None:
            hessian = gram.reshape(num_params, num_params) + np.diagflat(penalty_mask)
            self.search = _LbfgsOptimizer(
                np.linalg.inv(hessian), self.trial, objectives, gradient
            )
        else:
            self.search.record(self.trial, objectives, gradient)
        direction = self.search.direction()
        predicted_decrease = -(direction * self.search.gradient).sum() / 2
        self.trial, self.passes_left = (
            self.search.point + self.search.reach * direction,
            self.passes_left - 1,
        )
        self.done = (
            predicted_decrease <= self.settings.tolerance * self.search.values.sum()
            or not self.passes_left
        )

    def parameters(self) -> dict[str, np.ndarray]:
        return {**self.kernel, "weights": self.basis @ self.search.point}


@dataclass(frozen=True)
class SupportVectors(Estimator):
    """SVM estimator with kernel `dot(x, z)`, `exp(-gamma * |x - z|^2)` or `(gamma * dot(x, z))^degree`.

    `cost` is the regularization parameter C. Training stops when the next step's predicted relative
    decrease in the objective is at most `tolerance`.
    """

    kernel: str = "rbf"
    gamma: float = 1.0
    cost: float = 1.0
    degree: int = 3
    landmarks: int = 400
    max_passes: int = 100
    tolerance: float = 0.01

    model_type = SupportVectorModel

    def learner(self, context: TrainingContext) -> _SupportVectorLearner:
        return _SupportVectorLearner(self, context)
