"""Classifiers that share a scaler, are saved together, and score new rows without retraining."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from lumenfold.functions.columns import all_of
from lumenfold.functions.numbers import is_finite
from lumenfold.learning.models import (
    FEATURES,
    MAX_CLASSES,
    ArrayModel,
    ClassLabels,
    Estimator,
    Examples,
    fit_together,
)
from lumenfold.learning.scaling import Scaler
from lumenfold.learning.table_trees import DeepTree, TableTree
from lumenfold.learning.trees import TreeModel, TreeEstimator
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.sources.store import Store

AnyEstimator = Estimator | TreeEstimator | DeepTree
AnyModel = ArrayModel | TreeModel | TableTree
Estimators = Mapping[str, AnyEstimator]


@dataclass(frozen=True)
class Panel:
    scaler: Scaler
    classes: ClassLabels
    models: Mapping[str, AnyModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        label_col: str,
        estimators: Estimators,
        max_classes: int = MAX_CLASSES,
    ) -> "Panel":
        """Standardize the features and fit all models. Non-tree models share their passes over the data."""
        scaler = Scaler.fit(df, feature_cols)
        scaled_df = df.select(key_col, label_col, scaler.standardized().alias(FEATURES))
        examples = Examples.of(scaled_df, [key_col], label_col, max_classes=max_classes)
        trees = {
            name: estimator
            for name, estimator in estimators.items()
            if not isinstance(estimator, Estimator)
        }
        non_trees = {
            name: estimator
            for name, estimator in estimators.items()
            if name not in trees
        }
        array_models, *tree_models = run_concurrently(
            df.sparkSession,
            partial(fit_together, examples, non_trees),
            *(partial(tree.fit, examples) for tree in trees.values()),
        )
        models = dict(zip(trees, tree_models, strict=True)) | {
            name: array_models[name, 0] for name in non_trees
        }
        return cls(scaler, examples.classes, models)

    @property
    def _measures(self) -> list[str]:
        return [stats.feature for stats in self.scaler.spreads]

    def save(self, store: Store, name: str) -> None:
        """Publish all artifacts as one version, so readers never mix artifacts from different training runs."""
        spark = store.spark

        def write_artifacts(staging_path: str) -> None:
            artifact_store = Store(spark, staging_path)
            tables = {
                "scaling": self.scaler.table(spark),
                "classes": self.classes.table(spark),
            }
            for model_name, model in self.models.items():
                if isinstance(model, ArrayModel):
                    tables[f"{model_name}_model"] = model.table(spark)
                elif isinstance(model, TableTree):
                    model.save(artifact_store, f"{model_name}_model", self._measures)
                elif model.fitted is not None:
                    artifact_store.publish_with(
                        f"{model_name}_model", model.fitted.save
                    )
            artifact_store.publish_all(tables)

        store.publish_with(name, write_artifacts)

    @classmethod
    def load(cls, store: Store, name: str, estimators: Estimators) -> "Panel":
        artifact_store = Store(store.spark, store.current_path(name))
        classes = ClassLabels.from_table(artifact_store.current("classes"))

        def load_model(artifact_name: str, estimator: AnyEstimator) -> AnyModel:
            if isinstance(estimator, DeepTree):
                return TableTree.load(artifact_store, artifact_name)
            if isinstance(estimator, TreeEstimator):
                return estimator.load(artifact_store, artifact_name, classes)
            return estimator.model_type.from_table(
                artifact_store.current(artifact_name)
            )

        models = {
            key: load_model(f"{key}_model", estimator)
            for key, estimator in estimators.items()
        }
        return cls(
            Scaler.from_table(artifact_store.current("scaling")), classes, models
        )

    def predict(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the `standardized` features and `predicted` class per row and `model_name`, in a single scan.

        Both are null if any of the row's features is not finite, or if the training set was empty.
        """
        is_scorable = all_of(map(is_finite, self._measures)) & lit(
            len(self.classes) > 0
        )
        scored_df = df.select(
            key_col, when(is_scorable, self.scaler.standardized()).alias("standardized")
        )
        scored_df = scored_df.withColumn(
            FEATURES, coalesce("standardized", lit([0.0] * len(self._measures)))
        )
        for name, model in self.models.items():
            scored_df = model.predict(scored_df, name)
        unpivoted_df = scored_df.unpivot(
            [key_col, "standardized"], list(self.models), "model_name", "predicted"
        )
        predicted = when(isnotnull("standardized"), col("predicted")).alias("predicted")
        return unpivoted_df.select(key_col, "model_name", "standardized", predicted)
