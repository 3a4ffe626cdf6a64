"""A multilayer perceptron with ReLU activations, a softmax output and L2 regularization, trained with Adam.

MLlib's implementation uses sigmoid activations, has no regularization, and needs a full scan for every update.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lumenfold.functions.draws import SEED
from lumenfold.learning.blocks import Block
from lumenfold.learning.mixing import ParameterMixingLearner
from lumenfold.learning.models import ArrayModel, Estimator, TrainingContext

# Adam's moment decay rates and numerical stability constant (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


def _forward(layers: Sequence[np.ndarray], features: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, followed by the logits. A layer's last row is its bias."""
    activations = [features]
    for layer in layers:
        output = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            output if layer is layers[-1] else np.maximum(output, 0, out=output)
        )
    return activations


def loss_and_gradient(
    layers: Sequence[np.ndarray], batch: Block, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the loss (mean cross-entropy plus `penalty / 2` times the squared weights) and its flattened gradient."""
    *inputs, logits = _forward(layers, batch.features)
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    label_idx = (np.arange(len(logits)), batch.labels)
    row_weights = batch.weights / batch.weights.sum()
    loss = -log_probs[label_idx] @ row_weights + penalty / 2 * sum(
        np.vdot(layer[:-1], layer[:-1]) for layer in layers
    )

    delta = np.exp(log_probs)
    delta[label_idx] -= 1
    delta *= row_weights[:, None]
    gradients = []
    for layer, activation in zip(reversed(layers), reversed(inputs), strict=True):
        gradients += [
            delta.sum(axis=0),
            (activation.T @ delta + penalty * layer[:-1]).ravel(),
        ]
        if layer is not layers[0]:
            delta = delta @ layer[:-1].T * (activation > 0)
    return loss, np.concatenate(gradients[::-1])


def _get_layers(parameters) -> list[np.ndarray]:
    return [parameters[f"layer_{i}"] for i in range(len(parameters))]


class NeuralModel(ArrayModel):
    def scores(self, features: np.ndarray) -> np.ndarray:
        return _forward(_get_layers(self.parameters), features)[-1]


class _NeuralLearner(ParameterMixingLearner):
    batch_rows = 200

    def __init__(self, settings: "NeuralNetwork", context: TrainingContext):
        super().__init__(
            settings.max_epochs,
            settings.epochs_per_pass,
            settings.tolerance,
            settings.seed,
        )
        self.settings = settings
        self.classes = context.classes
        self.start = context.start

    def _shapes(self, n_features: int) -> list[tuple[int, int]]:
        return [
            (n_in + 1, n_out)
            for n_in, n_out in pairwise(
                (n_features, *self.settings.hidden, self.classes)
            )
        ]

    def _layers(self, state: np.ndarray, n_features: int) -> list[np.ndarray]:
        shapes = self._shapes(n_features)
        flat_layers = np.split(state, np.prod(shapes, axis=1).cumsum()[:-1])
        return [
            layer.reshape(shape)
            for layer, shape in zip(flat_layers, shapes, strict=True)
        ]

    def initial_state(self, n_features: int) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        # Glorot uniform initialization (Glorot and Bengio, 2010).
        random_layers = (
            rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
            for shape in self._shapes(n_features)
        )
        return np.concatenate(
            [
                layer.ravel()
                for layer in (_get_layers(self.start) if self.start else random_layers)
            ]
        )

    def descend(
        self, state: np.ndarray, n_features: int, batches: Iterator[Block]
    ) -> float:
        layers = self._layers(state, n_features)
        first_moment = np.zeros_like(state)
        second_moment = np.zeros_like(state)
        losses = []
        for step, batch in enumerate(batches, 1):
            loss, gradient = loss_and_gradient(
                layers, batch, self.settings.penalty / self.batch_rows
            )
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
            learning_rate = (
                self.settings.rate
                * (1 - SQUARE_DECAY**step) ** 0.5
                / (1 - MEAN_DECAY**step)
            )
            state -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
            losses.append(loss)
        return float(np.mean(losses))

    def parameters(self) -> dict[str, np.ndarray]:
        return {
            f"layer_{i}": layer
            for i, layer in enumerate(self._layers(self.state, self.width))
        }


@dataclass(frozen=True)
class NeuralNetwork(Estimator):
    """MLP estimator. `hidden` lists the hidden layer sizes; `penalty` is relative to the summed loss of 200 rows."""

    hidden: tuple[int, ...] = (100,)
    penalty: float = 1e-4
    rate: float = 0.002
    max_epochs: int = 1000
    epochs_per_pass: int = 30
    tolerance: float = 0.01
    seed: int = SEED

    model_type = NeuralModel

    def learner(self, context: TrainingContext) -> _NeuralLearner:
        return _NeuralLearner(self, context)
