"""MLlib decision trees and random forests (Gini impurity), with nodes and feature importances as DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    get,
    lit,
    when,
)

from lumenfold.functions.draws import SEED, uniform
from lumenfold.learning.blocks import choose_partition_count
from lumenfold.learning.models import FEATURES, ClassLabels, Examples
from lumenfold.operators.joins import join_lookup
from lumenfold.sources.folders import materialize
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store

MAX_DEPTH = 30
MAX_THRESHOLDS = 128
MIN_TASK_ROWS, MAX_TASK_ROWS = 4096, 1_000_000

NODES_SCHEMA = (
    "tree_no int, node_path string, feature string, threshold double, impurity double, "
    "class_counts array<bigint>, class_name string"
)


def _node_paths(nodes: DataFrame, depth: int) -> DataFrame:
    """Return `tree_no, id, steps` for every non-root node. Each join doubles the path length (pointer jumping)."""
    paths = nodes.where("leftChild >= 0").selectExpr(
        "tree_no",
        "id AS ancestor",
        "stack(2, leftChild, 'L', rightChild, 'R') AS (id, steps)",
    )
    for _ in range(max(depth - 1, 0).bit_length()):
        ancestor_paths = paths.toDF("tree_no", "further", "ancestor", "earlier")
        joined = join_lookup(
            paths, ancestor_paths, ["tree_no", "ancestor"], "left"
        ).fillna("", ["earlier"])
        paths = materialize(
            joined.selectExpr(
                "tree_no",
                "nvl(further, ancestor) AS ancestor",
                "id",
                "earlier || steps AS steps",
            )
        )
    return paths.drop("ancestor")


@dataclass(frozen=True)
class TreeModel:
    """A fitted decision tree or random forest. `fitted` is `None` if the training set was empty."""

    classes: ClassLabels
    fitted: DecisionTreeClassificationModel | RandomForestClassificationModel | None

    def probabilities(self, df: DataFrame, name: str = "probabilities") -> DataFrame:
        """Add an array column of class probabilities."""
        if self.fitted is None:
            return df.withColumn(name, lit(None).cast("array<double>"))
        scored = self.fitted.transform(
            df.withColumn("_vector", array_to_vector(FEATURES))
        )
        return scored.select(*df.columns, vector_to_array("_probabilities").alias(name))

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        predicted_index = array_position(name, array_max(name)) - 1
        return self.probabilities(df, name).withColumn(
            name, self.classes.label(predicted_index)
        )

    def importances(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return each feature's normalized impurity decrease, averaged in a forest over the trees that have a split."""
        scores = (
            self.fitted.featureImportances.toArray().tolist()
            if self.fitted
            else [0.0] * len(features)
        )
        return from_rows(
            spark,
            zip(features, scores, strict=True),
            "feature string, importance double",
        )

    def save(self, store: Store, name: str, features: Sequence[str]) -> DataFrame:
        """Publish the model in MLlib's format, and return its nodes as `NODES_SCHEMA`.

        `node_path` is `root` followed by an `L` or `R` per level; values at or below the threshold go left.
        """
        if self.fitted is None:
            return from_rows(store.spark, [], NODES_SCHEMA)
        data_path = f"{store.publish_with(name, self.fitted.save)}/data"
        if isinstance(self.fitted, RandomForestClassificationModel):
            nodes = store.spark.read.parquet(data_path).selectExpr(
                "treeID AS tree_no", "nodeData.*"
            )
            depth = max(tree.depth for tree in self.fitted.trees)
        else:
            nodes = store.spark.read.parquet(data_path).selectExpr("0 AS tree_no", "*")
            depth = self.fitted.depth
        is_internal = col("leftChild") >= 0
        counts = F.slice("impurityStats", 1, len(self.classes))
        nodes = nodes.select(
            "tree_no",
            "id",
            "leftChild",
            "rightChild",
            when(
                is_internal, ClassLabels(features, "string").label("split.featureIndex")
            ).alias("feature"),
            when(is_internal, get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            "impurity",
            counts.cast("array<bigint>").alias("class_counts"),
            self.classes.label(array_position(counts, array_max(counts)) - 1)
            .cast("string")
            .alias("class_name"),
        )
        nodes = nodes.join(_node_paths(nodes, depth), ["tree_no", "id"], "left")
        path = concat_ws("", lit("root"), "steps").alias("node_path")
        return nodes.select(
            "tree_no",
            path,
            "feature",
            "threshold",
            "impurity",
            "class_counts",
            "class_name",
        )


@dataclass(frozen=True)
class TreeEstimator:
    """Trains a single decision tree on all features, or a random forest on bootstrap samples and feature subsets.

    MLlib holds the tree on the driver during training, and with noisy labels a deep tree has about one node per
    ten rows. Keep these trees shallow, and use `table_trees.DeepTree` for a deep one. For a deep forest, set
    `max_rows` to train on a random sample of about that many rows; by default all rows are used.
    """

    trees: int = 1
    max_depth: int = MAX_DEPTH
    seed: int = SEED
    max_rows: int | None = None

    def load(self, store: Store, name: str, classes: ClassLabels) -> TreeModel:
        """Load the model published by `TreeModel.save`. Empty `classes` means no training data, and so no model."""
        model_class = (
            DecisionTreeClassificationModel
            if self.trees == 1
            else RandomForestClassificationModel
        )
        return TreeModel(
            classes,
            model_class.load(store.current_path(name)) if len(classes) else None,
        )

    def fit(self, examples: Examples) -> TreeModel:
        if not examples.size:
            return TreeModel(examples.classes, None)
        size = min(examples.size, self.max_rows or examples.size)
        sampled = examples.rows.where(
            uniform(*examples.keys, lit("tree"), seed=self.seed) < size / examples.size
        )
        # MLlib's sampling depends on partitioning and row order. Pin both so the input layout cannot affect the model.
        num_partitions = choose_partition_count(size, MIN_TASK_ROWS, MAX_TASK_ROWS)
        train_df = sampled.repartition(
            num_partitions, *examples.keys
        ).sortWithinPartitions(*examples.keys)
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(examples.classes), 2)}
        }
        train_df = train_df.select(
            array_to_vector(FEATURES).alias("_vector"),
            examples.classes.number(examples.label)
            .cast("double")
            .alias("label", metadata=label_metadata),
            (col(examples.weight) if examples.weight else lit(1)).alias("weight"),
        )
        params = {
            "featuresCol": "_vector",
            "weightCol": "weight",
            "probabilityCol": "_probabilities",
            "rawPredictionCol": "_votes",
            "predictionCol": "_class_no",
            "maxDepth": self.max_depth,
            "maxBins": MAX_THRESHOLDS,
            "cacheNodeIds": True,
            "seed": self.seed,
        }
        if self.trees == 1:
            return TreeModel(
                examples.classes, DecisionTreeClassifier(**params).fit(train_df)
            )
        return TreeModel(
            examples.classes,
            RandomForestClassifier(numTrees=self.trees, **params).fit(train_df),
        )
