"""Jobs on wine laboratory measurements: statistics, feature engineering, regression and classification.

The classifiers hold the cultivar labels on the driver, so more than `max_classes` distinct cultivars is an error.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, isnotnull, isnull, lit

from lumenfold.functions.columns import all_of
from lumenfold.functions.draws import SEED
from lumenfold.functions.numbers import is_finite
from lumenfold.learning.experiments import compare_models, publish_scores
from lumenfold.learning.models import (
    FEATURES,
    MAX_CLASSES,
    ArrayModel,
    Examples,
    fit_together,
)
from lumenfold.learning.neural import NeuralNetwork
from lumenfold.learning.panel import Panel
from lumenfold.learning.perceptron import Perceptron
from lumenfold.learning.regression import linear_regression
from lumenfold.learning.scaling import Scaler, polynomial_terms
from lumenfold.learning.splits import (
    ceil_percent,
    floor_percent,
    ordered_split,
    random_split,
)
from lumenfold.learning.svm import KERNELS, SupportVectors
from lumenfold.learning.table_trees import DeepTree
from lumenfold.learning.trees import TreeEstimator
from lumenfold.operators.charts import scatter_grid
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.describe import describe_numeric
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.validation import (
    filter_valid_rows,
    apply_validation_rules,
    rejected,
)
from lumenfold.plans.registry import job, run_stages
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import MEASURES, load_table

KEY, LABEL = "sample_id", "cultivar"
CLASSIFIERS = {
    "decision_tree": DeepTree(max_depth=30),
    "random_forest": TreeEstimator(trees=10, max_depth=2),
    "perceptron": Perceptron(rate=0.1, max_epochs=100),
    "mlp": NeuralNetwork(),
    "kernel_svm": SupportVectors("rbf", gamma=1 / len(MEASURES)),
}
SCORED_SAMPLES_SCHEMA = (
    f"{KEY} bigint, model_name string, standardized array<double>, predicted string"
)


def _has_finite_measures() -> Column:
    return all_of(map(is_finite, MEASURES))


def _load_validated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = load_table(spark, data_dir, "wine_samples")
    return apply_validation_rules(
        samples,
        no_cultivar=isnotnull(LABEL),
        incomplete_measures=_has_finite_measures(),
    )


def _load_examples(spark: SparkSession, data_dir: str, max_classes: int) -> Examples:
    valid_samples = filter_valid_rows(_load_validated_samples(spark, data_dir))
    return Examples.of(
        valid_samples.withColumn(FEATURES, array(*MEASURES)),
        [KEY],
        LABEL,
        max_classes=max_classes,
    )


def _classify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_prefix: str,
    classifier: str,
    max_classes: int,
) -> DataFrame:
    """Fit a classifier on a standardized, stratified 70/30 split, score all valid samples and publish test metrics."""
    store = Store(spark, output_dir)
    samples = _load_validated_samples(spark, data_dir)
    split = random_split(
        filter_valid_rows(samples),
        KEY,
        ceil_percent(70),
        strata=LABEL,
        max_strata=max_classes,
    )
    scaler = Scaler.fit(split.train, MEASURES)
    features = scaler.standardized()
    examples = Examples.of(
        split.train.withColumn(FEATURES, features),
        [KEY],
        LABEL,
        max_classes=max_classes,
    )
    model = CLASSIFIERS[classifier].fit(examples)

    scored_samples = model.predict(
        split.labelled.select(KEY, LABEL, "split_name", features.alias(FEATURES))
    )
    predictions = store.publish(
        f"{table_prefix}_predictions", scored_samples.drop(FEATURES)
    )
    if isinstance(model, ArrayModel):
        model_tables = {"model": model.table(spark)}
    else:
        model_tables = {"nodes": model.save(store, f"{table_prefix}_model", MEASURES)}
    test_df = predictions.where("split_name = 'test'")
    publish_scores(
        store,
        table_prefix,
        test_df,
        LABEL,
        scaling=scaler.table(spark),
        rejected=rejected(samples),
        **model_tables,
    )
    return predictions


@job
def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure with its count, mean, standard deviation, min, max and exact quartiles."""
    return describe_numeric(load_table(spark, data_dir, "wine_samples"), MEASURES)


@job
def wine_scatter_grid(
    spark: SparkSession, data_dir: str, *, cells: int = 10
) -> DataFrame:
    """Count each cultivar's samples in a grid over acidity, sugar and minerals."""
    axes = ["acidity", "sugar", "minerals"]
    samples = load_table(spark, data_dir, "wine_samples").where(
        isnotnull(LABEL) & all_of(map(is_finite, axes))
    )
    return scatter_grid(samples, axes, LABEL, cells, "samples")


@job
def scale_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit standard and min-max scaling on the first 70% of the samples, and apply both to all samples."""
    split = ordered_split(
        load_table(spark, data_dir, "wine_samples").where(_has_finite_measures()),
        KEY,
        ceil_percent(70),
    )
    scaler = Scaler.fit(split.train, MEASURES)
    Store(spark, output_dir).publish("scaling", scaler.table(spark))
    return split.labelled.select(
        KEY,
        "split_name",
        scaler.standardized().alias("standardized"),
        scaler.ranged(50, 2000).alias("ranged"),
    )


@job
def polynomial_features(
    spark: SparkSession, data_dir: str, *, degree: int = 2
) -> DataFrame:
    """Expand each sample's measures into all monomials up to `degree`."""
    samples = load_table(spark, data_dir, "wine_samples").where(_has_finite_measures())
    return samples.select(KEY, polynomial_terms(MEASURES, degree).alias("terms"))


@job
def random_split_exact(
    spark: SparkSession, data_dir: str, *, train_percent: int = 80, seed: int = SEED
) -> DataFrame:
    """Create a reproducible random train/test split with exact set sizes."""
    samples = load_table(spark, data_dir, "wine_samples").select(KEY, LABEL)
    split = random_split(samples, KEY, floor_percent(train_percent), seed=seed)
    return split.labelled.withColumn("test_rows", lit(split.test_rows).cast("bigint"))


@job
def wine_multiple_regression(
    spark: SparkSession, data_dir: str, *, target: str = "alcohol"
) -> DataFrame:
    """Fit a least-squares linear regression of `target` on the other measures."""
    samples = load_table(spark, data_dir, "wine_samples").where(_has_finite_measures())
    return linear_regression(
        samples, [name for name in MEASURES if name != target], target
    )


@job
def wine_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify samples by cultivar with a fully grown decision tree.

    As in all wine models, a valid sample has a cultivar and eight finite measures, a random 70% of each
    cultivar is used for training, and the result has the `predicted` cultivar of every valid sample. The tree is
    stored as a table, so its size is not limited by driver memory.
    """
    return _classify(
        spark, data_dir, output_dir, "wine_tree", "decision_tree", max_classes
    )


@job
def wine_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify samples by cultivar with a random forest of ten shallow trees."""
    return _classify(
        spark, data_dir, output_dir, "wine_forest", "random_forest", max_classes
    )


@job
def wine_perceptron(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify samples by cultivar with a perceptron."""
    return _classify(
        spark, data_dir, output_dir, "wine_perceptron", "perceptron", max_classes
    )


@job
def wine_mlp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify samples by cultivar with a multilayer perceptron."""
    return _classify(spark, data_dir, output_dir, "wine_mlp", "mlp", max_classes)


@job
def wine_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify samples by cultivar with an RBF-kernel SVM."""
    return _classify(spark, data_dir, output_dir, "wine_svm", "kernel_svm", max_classes)


@job
def score_unlabelled_wines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train five classifiers on the labelled samples, and score the unlabelled samples with the saved models.

    The `train` stage saves the scaler, the class labels and the models. The `score` stage only runs inference, and
    can run alone in a later session on another input directory. A sample whose measures are not all finite
    gets null for `standardized` and `predicted`.
    """
    store = Store(spark, output_dir)

    def train() -> None:
        labelled = filter_valid_rows(_load_validated_samples(spark, data_dir))
        Panel.fit(labelled, KEY, MEASURES, LABEL, CLASSIFIERS, max_classes).save(
            store, "wine_models"
        )

    def score() -> None:
        unlabelled = load_table(spark, data_dir, "wine_samples").where(isnull(LABEL))
        store.publish(
            "scored_wines",
            Panel.load(store, "wine_models", CLASSIFIERS).predict(unlabelled, KEY),
        )

    run_stages(store, "wine_scoring", {"train": train, "score": score}, stages)
    return store.current_or_empty("scored_wines", SCORED_SAMPLES_SCHEMA)


@job
def compare_svm_kernels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Compare linear, RBF and polynomial SVMs on the same split. The models share training passes over the data."""
    split = random_split(
        filter_valid_rows(_load_validated_samples(spark, data_dir)),
        KEY,
        floor_percent(67),
    )
    features = Scaler.fit(split.train, MEASURES).unit_ranged()
    train_df, test_df = (
        df.select(KEY, LABEL, features.alias(FEATURES))
        for df in (split.train, split.test)
    )
    estimators = {kernel: SupportVectors(kernel, gamma=10) for kernel in KERNELS}
    fitted_models = fit_together(
        Examples.of(train_df, [KEY], LABEL, max_classes=max_classes), estimators
    )

    models = {(kernel,): model for (kernel, _), model in fitted_models.items()}
    scores = compare_models(
        Store(spark, output_dir), "kernels", models, ["kernel"], test_df, LABEL
    )
    split_sizes = [(kernel, split.train_rows, split.test_rows) for kernel in KERNELS]
    split_sizes_df = from_rows(
        spark, split_sizes, "kernel string, train_rows bigint, test_rows bigint"
    )
    return split_sizes_df.join(scores, "kernel", "left").fillna(0, ["correct"])


@job
def decision_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_depth: int = 3,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Fit a shallow decision tree on all valid samples and return its nodes as a table instead of a plot."""
    tree = TreeEstimator(max_depth=max_depth).fit(
        _load_examples(spark, data_dir, max_classes)
    )
    return tree.save(Store(spark, output_dir), "small_tree_model", MEASURES).drop(
        "tree_no"
    )


@job
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Rank the measures by normalized impurity decrease, for a decision tree and a random forest."""
    store = Store(spark, output_dir)
    examples = _load_examples(spark, data_dir, max_classes)

    def compute_importances(
        name: str, estimator: DeepTree | TreeEstimator
    ) -> DataFrame:
        model = estimator.fit(examples)
        store.publish(f"{name}_nodes", model.save(store, f"{name}_model", MEASURES))
        return model.importances(spark, MEASURES).select(
            lit(name).alias("model_name"),
            "feature",
            lit(examples.size).cast("bigint").alias("rows_used"),
            "importance",
        )

    estimators = {
        "tree": CLASSIFIERS["decision_tree"],
        "forest": TreeEstimator(trees=10, max_depth=3),
    }
    return union_by_name(
        *run_concurrently(
            spark, *(partial(compute_importances, *item) for item in estimators.items())
        )
    )
