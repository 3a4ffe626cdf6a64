"""Nearest centroid classifier: a single-pass baseline with no hyperparameters."""

import numpy as np

from lumenfold.learning.lloyd import rowwise_squared_distances
from lumenfold.learning.models import FEATURES, ArrayModel, Examples
from lumenfold.operators.matrices import position_stats


class CentroidModel(ArrayModel):
    def scores(self, features: np.ndarray) -> np.ndarray:
        return -np.column_stack(
            [
                rowwise_squared_distances(features, mean)
                for mean in self.parameters["means"]
            ]
        )


class NearestCentroid:
    """Predicts the class with the nearest mean feature vector."""

    def fit(self, examples: Examples) -> CentroidModel:
        if not examples.size:
            return CentroidModel(examples.classes, {})
        means_df = position_stats(examples.rows, FEATURES, [examples.label]).select(
            examples.label, "position", "mean"
        )
        means = np.array([mean for *_, mean in sorted(means_df.collect())])
        return CentroidModel(
            examples.classes, {"means": means.reshape(len(examples.classes), -1)}
        )
