"""Shared classifier components: class labels, prediction, and persistence of model parameters as a table."""

from collections.abc import Callable, Hashable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col, get, lit, when

from lumenfold.functions.columns import ColumnOrName, as_column, nested_literal
from lumenfold.learning.blocks import Block, Blocks, Learner, cached_blocks, to_matrix
from lumenfold.sources.local import collect_bounded, from_rows

FEATURES = "features"
MAX_CLASSES = 1000

# Rows to score at a time, so that wide intermediate matrices fit in the CPU cache.
ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class ClassLabels:
    """Maps a classifier's labels to and from zero-based class indices."""

    values: Sequence
    data_type: str

    def __len__(self) -> int:
        return len(self.values)

    def _listed(self) -> Column:
        return nested_literal(list(self.values), f"array<{self.data_type}>")

    def number(self, label: ColumnOrName) -> Column:
        return array_position(self._listed(), as_column(label)) - 1

    def label(self, index: ColumnOrName) -> Column:
        return get(self._listed(), as_column(index).cast("int"))

    def table(self, spark: SparkSession) -> DataFrame:
        return from_rows(
            spark, enumerate(self.values), f"class_no int, label {self.data_type}"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(
            [label for _, label in sorted(table.collect())], dict(table.dtypes)["label"]
        )


@dataclass(frozen=True)
class Examples:
    """A training set of `size` rows with unique `keys`, a `label` column and a numeric array column `FEATURES`."""

    rows: DataFrame
    keys: Sequence[str]
    label: str
    classes: ClassLabels
    size: int
    weight: str | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        label: str,
        weight: str | None = None,
        max_classes: int = MAX_CLASSES,
    ) -> "Examples":
        """Drop unlabeled rows, then collect the classes (at most `max_classes`) and row count in one pass."""
        df = df.where(col(label).isNotNull())
        counts = dict(
            collect_bounded(df.groupBy(label).count(), max_classes, "classes")
        )
        return cls(
            df,
            keys,
            label,
            ClassLabels(sorted(counts), dict(df.dtypes)[label]),
            sum(counts.values()),
            weight,
        )

    def with_features(self, features: Column) -> "Examples":
        return replace(self, rows=self.rows.withColumn(FEATURES, features))

    def blocks(self, tier: Column | None = None) -> AbstractContextManager[Blocks]:
        label = self.classes.number(self.label)
        return cached_blocks(
            self.rows,
            self.keys,
            FEATURES,
            label=label,
            weight=self.weight,
            tier=tier,
            size=self.size,
        )


def parameters_schema(classes: ClassLabels) -> str:
    return f"name string, shape array<int>, numbers array<double>, classes array<{classes.data_type}>"


@dataclass(frozen=True)
class ArrayModel:
    """A classifier parameterized by named arrays. Empty `parameters` means it had no training examples."""

    classes: ClassLabels
    parameters: Mapping[str, np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return `[row, class]` scores. The top-scoring class is predicted, with ties broken by lowest index."""
        raise NotImplementedError

    def prediction(self) -> Column:
        if not self.parameters:
            return lit(None).cast(self.classes.data_type)

        def predict_batch(features: pa.Array) -> pa.Array:
            chunks = np.split(
                to_matrix(features),
                range(ROWS_PER_CHUNK, len(features), ROWS_PER_CHUNK),
            )
            return pa.array(
                np.concatenate([self.scores(chunk).argmax(axis=1) for chunk in chunks])
            )

        return self.classes.label(arrow_udf(predict_batch, "bigint")(FEATURES))

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        return df.withColumn(output_col, self.prediction())

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per parameter array. Restore it with `from_table`."""
        rows = [
            (
                name,
                np.shape(array),
                np.ravel(array).astype(float),
                list(self.classes.values),
            )
            for name, array in self.parameters.items()
        ]
        return from_rows(spark, rows, parameters_schema(self.classes)).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        rows = table.toArrow().to_pylist()
        label_type = table.schema["classes"].dataType.elementType
        classes = ClassLabels(
            rows[0]["classes"] if rows else [], label_type.simpleString()
        )
        return cls(
            classes,
            {row["name"]: np.reshape(row["numbers"], row["shape"]) for row in rows},
        )


@dataclass(frozen=True)
class TrainingContext:
    """Inputs for initializing a learner. `sample(n)` returns approximately `n` of its training feature vectors."""

    classes: int
    sample: Callable[[int], np.ndarray]
    start: Mapping[str, np.ndarray] | None = None


class ParameterLearner(Learner, Protocol):
    def parameters(self) -> Mapping[str, np.ndarray]: ...


class Estimator:
    """Hyperparameters for a classifier that is trained in passes over blocks."""

    model_type: type[ArrayModel]

    def learner(self, context: TrainingContext) -> ParameterLearner:
        raise NotImplementedError

    def fit(self, examples: Examples, start: ArrayModel | None = None) -> ArrayModel:
        """Train on all examples, warm-starting from `start` if the learner supports it."""
        return fit_together(examples, {0: self}, start=start)[0, 0]


class _TierFilteredLearner:
    """Wraps a learner so it trains only on rows at or below the given tier."""

    def __init__(self, learner: ParameterLearner, tier: int):
        self.learner, self.tier = learner, tier

    @property
    def done(self) -> bool:
        return self.learner.done

    @property
    def summarize(self) -> Callable[[Block], np.ndarray]:
        summarize = self.learner.summarize
        tier = self.tier
        return lambda block: summarize(block.where(block.tiers <= tier))

    def absorb(self, total: np.ndarray) -> None:
        self.learner.absorb(total)


def _make_sampler(
    blocks: Blocks, tier: int, n_rows: int
) -> Callable[[int], np.ndarray]:
    def sample(sample_size: int) -> np.ndarray:
        def sample_block(block: Block) -> np.ndarray:
            is_sampled = (
                np.random.default_rng(block.no).random(len(block.tiers)) * n_rows
                < sample_size
            )
            return block.features[is_sampled & (block.tiers <= tier)]

        return blocks.gather(sample_block)

    return sample


def fit_together(
    examples: Examples,
    estimators: Mapping[Hashable, Estimator],
    subsets: Sequence[tuple[Column, int]] = (),
    start: ArrayModel | None = None,
) -> dict[tuple[Hashable, int], ArrayModel]:
    """Fit all estimators in shared passes over the data and return the models keyed by `(name, tier)`.

    `subsets` lists nested training subsets in increasing size, each as a filter condition and row count.
    They form tiers 0, 1, ..., followed by a final tier containing all examples.
    """
    sizes = [*(size for _, size in subsets), examples.size]
    tier_expr = sum(
        (when(condition, 0).otherwise(1) for condition, _ in subsets), lit(0)
    )
    with examples.blocks(tier_expr) as blocks:
        learners = {
            (name, tier): estimator.learner(
                TrainingContext(
                    len(examples.classes),
                    _make_sampler(blocks, tier, size),
                    start and start.parameters,
                )
            )
            for name, estimator in estimators.items()
            for tier, size in enumerate(sizes)
            if size
        }
        blocks.train(
            [
                _TierFilteredLearner(learner, tier)
                for (_, tier), learner in learners.items()
            ]
        )
    return {
        (name, tier): estimator.model_type(
            examples.classes, learners[name, tier].parameters() if size else {}
        )
        for name, estimator in estimators.items()
        for tier, size in enumerate(sizes)
    }


def encode_one_vs_rest(labels: np.ndarray, n_classes: int) -> np.ndarray:
    """Return a `[row, class]` target matrix with 1 for the true class and -1 elsewhere."""
    return np.where(labels[:, None] == np.arange(n_classes), 1.0, -1.0)


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
