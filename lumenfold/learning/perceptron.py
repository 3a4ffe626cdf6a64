"""One-vs-rest perceptron: a linear model with an intercept per class, updated on misclassified examples."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lumenfold.functions.draws import SEED
from lumenfold.learning.blocks import Block
from lumenfold.learning.mixing import ParameterMixingLearner
from lumenfold.learning.models import (
    ArrayModel,
    Estimator,
    TrainingContext,
    encode_one_vs_rest,
    with_intercept,
)


class PerceptronModel(ArrayModel):
    def scores(self, features: np.ndarray) -> np.ndarray:
        return with_intercept(features) @ self.parameters["weights"]


class _PerceptronLearner(ParameterMixingLearner):
    """Averaged perceptron: each block averages its weights over its updates to reduce sensitivity to label noise."""

    batch_rows = 16

    def __init__(self, settings: "Perceptron", context: TrainingContext):
        super().__init__(
            settings.max_epochs,
            settings.epochs_per_pass,
            settings.tolerance,
            settings.seed,
        )
        self.rate = settings.rate
        self.classes = context.classes
        self.start = context.start

    def initial_state(self, num_features: int) -> np.ndarray:
        return (
            self.start["weights"].flatten()
            if self.start
            else np.zeros((num_features + 1) * self.classes)
        )

    def descend(
        self, state: np.ndarray, num_features: int, batches: Iterator[Block]
    ) -> float:
        weights = state.reshape(num_features + 1, self.classes)
        weight_sum = np.zeros_like(weights)
        error_rates = []
        for batch in batches:
            inputs = with_intercept(batch.features)
            targets = encode_one_vs_rest(batch.labels, self.classes)
            misclassified = targets * (inputs @ weights) <= 0
            weights += (
                self.rate * (inputs.T * batch.weights) @ (targets * misclassified)
            )
            weight_sum += weights
            error_rates.append(misclassified.mean())
        if any(error_rates):
            weights[:] = weight_sum / len(error_rates)
        return float(np.mean(error_rates))

    def parameters(self) -> dict[str, np.ndarray]:
        return {"weights": self.state.reshape(-1, self.classes)}


@dataclass(frozen=True)
class Perceptron(Estimator):
    """Perceptron estimator. `tolerance` applies to the error rate: the fraction of scores with the wrong sign."""

    rate: float = 1.0
    max_epochs: int = 1000
    epochs_per_pass: int = 15
    tolerance: float = 0.001
    seed: int = SEED

    model_type = PerceptronModel

    def learner(self, context: TrainingContext) -> _PerceptronLearner:
        return _PerceptronLearner(self, context)
