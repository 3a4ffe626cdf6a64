"""Iterative parameter mixing (McDonald, Hall and Mann, 2010).

In each pass, every block runs many mini-batch updates starting from the shared parameters, and the
results are averaged. A single scan therefore performs hundreds of updates, so only a few scans are needed.
"""

import math
from collections.abc import Iterator

import numpy as np

from lumenfold.learning.blocks import Block


class ParameterMixingLearner:
    """Base learner that runs `epochs_per_pass` local epochs in each pass, regardless of table size.

    Training stops after `max_epochs` epochs, or when a pass lowers the loss by no more than `tolerance`.
    """

    batch_rows: int

    def __init__(
        self, max_epochs: int, epochs_per_pass: int, tolerance: float, seed: int
    ):
        self.epochs_left = max_epochs
        self.epochs_per_pass = epochs_per_pass
        self.tolerance = tolerance
        self.seed = seed
        self.state: np.ndarray | None = None
        self.width = 0
        self.passes = 0
        self.loss = math.inf
        self.done = False

    def initial_state(self, n_features: int) -> np.ndarray:
        """Return the initial parameters as a flat vector."""
        raise NotImplementedError

    def descend(
        self, state: np.ndarray, n_features: int, batches: Iterator[Block]
    ) -> float:
        """Update `state` in place for each mini-batch and return the mean loss."""
        raise NotImplementedError

    def summarize(self, block: Block) -> np.ndarray:
        n_rows, n_features = block.features.shape
        state = (
            self.initial_state(n_features) if self.state is None else self.state.copy()
        )
        if not n_rows:
            return np.zeros(len(state) + 3)
        epochs = min(self.epochs_per_pass, self.epochs_left)
        rng = np.random.default_rng([self.seed, block.no, self.passes])
        batches = (
            batch
            for _ in range(epochs)
            for batch in block.where(rng.permutation(n_rows)).pieces(self.batch_rows)
        )
        loss = self.descend(state, n_features, batches)
        return block.weights.sum() * np.concatenate([[1, loss, n_features], state])

    def absorb(self, total: np.ndarray) -> None:
        (_, loss, n_features), self.state = np.split(total / total[0], [3])
        self.epochs_left -= self.epochs_per_pass
        self.done = (
            self.epochs_left <= 0 or loss == 0 or self.loss - loss <= self.tolerance
        )
        self.width, self.passes, self.loss = round(n_features), self.passes + 1, loss
