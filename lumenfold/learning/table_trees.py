"""A decision tree of any size, stored as a DataFrame throughout training, saving and prediction.

With noisy labels, a deep tree has a node for every few examples, making it too large to collect or broadcast.
Examples are aggregated into cells, one per distinct feature vector. The top of the tree, whose nodes hold many
cells, is split level by level with one pass per level; see `tree_tops`. All smaller nodes are then grown into
subtrees in parallel, each within a single task. For prediction, rows are routed through the top without a shuffle
and then cogrouped with their subtree. The driver holds only the top, which has at most one node per
`CELLS_PER_TASK` cells on each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lumenfold.functions.numbers import share
from lumenfold.learning.blocks import to_matrix
from lumenfold.learning.growing import TreeLevel, grow_levels
from lumenfold.learning.models import FEATURES, ClassLabels, Examples
from lumenfold.learning.tree_tops import (
    NodeSplit,
    find_best_splits,
    route_cells_to_nodes,
    descend,
    pack_blocks,
)
from lumenfold.operators.batches import arrow_schema
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.sizes import task_count
from lumenfold.sources.folders import cached, materialize, temporary_folder
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store

CELLS_PER_TASK = 250_000
ROWS_PER_TASK = 1_000_000
VALUES_PER_BLOCK = 2_000_000
SAMPLES_PER_BIN = 32

# `_path` has one L or R per step from the root. `subtree` is null for internal nodes in the top of the tree.
# Otherwise it is the root path of the node's subtree, within which the node has index `no` and its children
# have indices `left` and `left + 1`. `feature` is null for leaves.
_NODES_SCHEMA = "_path string, subtree string, no int, left int, feature int, threshold double, gain double, counts array<double>"


def _sum_counts(counts_col: str) -> Column:
    return aggregate(counts_col, lit(0.0), lambda acc, value: acc + value)


def _grow_subtree(cells: pa.Table, max_depth: float) -> pa.Table:
    """Grow the subtree rooted at the node containing `cells` and return all its nodes as `_NODES_SCHEMA` rows."""
    root = cells["_path"][0].as_py()
    counts = to_matrix(cells["counts"])
    levels = list(
        grow_levels(
            np.zeros(len(cells), int),
            to_matrix(cells[FEATURES]),
            counts,
            max_depth - len(root),
        )
    )
    paths = [pa.array([root])]
    for level in levels[:-1]:
        paths.append(
            pc.binary_join_element_wise(
                paths[-1].take(level.parent), pa.array(["L", "R"]).take(level.side), ""
            )
        )
    nodes = TreeLevel(*map(np.concatenate, zip(*levels, strict=True)))
    # Nodes are numbered breadth-first, so the children of the n-th internal node are 2n - 1 and 2n.
    splits = (2 * nodes.inner.cumsum() - 1, nodes.feature, nodes.threshold, nodes.gain)
    columns = [
        pa.concat_arrays(paths),
        pa.repeat(root, len(nodes.inner)),
        np.arange(len(nodes.inner)),
    ]
    columns += [pa.array(values, mask=~nodes.inner) for values in splits]
    columns.append(
        pa.FixedSizeListArray.from_arrays(nodes.totals.ravel(), counts.shape[1])
    )
    return pa.table(
        columns,
        names=[
            "_path",
            "subtree",
            "no",
            "left",
            "feature",
            "threshold",
            "gain",
            "counts",
        ],
    )


def _with_leaf_counts(rows: pa.Table, subtree: pa.Table) -> pa.Table:
    subtree, node_ids = subtree.sort_by("no"), np.zeros(len(rows), int)
    left, feature, threshold = (
        subtree[name].fill_null(0).to_numpy()
        for name in ("left", "feature", "threshold")
    )
    features = to_matrix(rows[FEATURES]) if len(rows) else None
    while len(active_rows := np.flatnonzero(left[node_ids])):
        parent_ids = node_ids[active_rows]
        node_ids[active_rows] = left[parent_ids] + (
            features[active_rows, feature[parent_ids]] > threshold[parent_ids]
        )
    return rows.append_column("_counts", subtree["counts"].take(node_ids))


@dataclass(frozen=True)
class TableTree:
    """A fitted decision tree. `classes` and `nodes` are empty if the training set was empty."""

    classes: ClassLabels
    nodes: DataFrame

    def _routed(self, df: DataFrame) -> DataFrame:
        """Add the `_path` of the subtree that each row belongs to."""
        top_nodes = (
            self.nodes.where("subtree IS NULL")
            .select("_path", *NodeSplit._fields)
            .collect()
        )
        splits = {path: NodeSplit(*split) for path, *split in top_nodes}

        def route(features: pa.Array) -> pa.Array:
            paths = np.empty(len(features), object)
            for path, row_indices in descend(to_matrix(features), splits):
                paths[row_indices] = path
            return pa.array(paths, pa.string())

        return df.withColumn(
            "_path", arrow_udf(route, "string")(FEATURES) if splits else lit("")
        )

    def leaf_counts(
        self, df: DataFrame, name: str = "leaf_counts", task_rows: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Add the class counts of each row's leaf.

        To limit skew, rows are salted and each subtree is replicated once per `task_rows` rows routed to it.
        """
        if not len(self.classes):
            return df.withColumn(name, lit(None).cast("array<double>"))
        routed_df = materialize(self._routed(df))
        replication_df = materialize(
            routed_df.groupBy("_path").agg(
                F.ceil(count("*") / task_rows).alias("_copies")
            )
        )
        salted_df = join_lookup(routed_df, replication_df, "_path").withColumn(
            "_copy", pmod(xxhash64(*df.columns), col("_copies"))
        )
        replicas_df = self.nodes.join(
            replication_df.toDF("subtree", "copies"), "subtree"
        ).selectExpr(
            "subtree",
            "explode(sequence(0, copies - 1)) AS copy",
            "no",
            "left",
            "feature",
            "threshold",
            "counts",
        )
        cogrouped = salted_df.groupBy("_path", "_copy").cogroup(
            replicas_df.groupBy("subtree", "copy")
        )
        scored_df = cogrouped.applyInArrow(
            _with_leaf_counts,
            salted_df.withColumn("_counts", lit(None).cast("array<double>")).schema,
        )
        return scored_df.select(*df.columns, col("_counts").alias(name))

    def _majority(self, counts_col: str) -> Column:
        return self.classes.label(array_position(counts_col, array_max(counts_col)) - 1)

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the majority class of each row's leaf, breaking ties in favor of the first class."""
        return self.leaf_counts(df, name).withColumn(name, self._majority(name))

    def importances(
        self, spark: SparkSession, feature_cols: Sequence[str]
    ) -> DataFrame:
        """Return each feature's importance as its fraction of the total impurity decrease."""
        gains = dict(
            self.nodes.where("feature IS NOT NULL")
            .groupBy("feature")
            .sum("gain")
            .collect()
        )
        importances = [
            (name, gains.get(i, 0.0) / (sum(gains.values()) or 1))
            for i, name in enumerate(feature_cols)
        ]
        return from_rows(spark, importances, "feature string, importance double")

    def save(self, store: Store, name: str, feature_cols: Sequence[str]) -> DataFrame:
        """Publish the model and return its nodes, with feature and class names, as `trees.NODES_SCHEMA` rows."""

        def write_artifacts(staging_path: str) -> None:
            self.classes.table(store.spark).write.parquet(f"{staging_path}/classes")
            self.nodes.write.parquet(f"{staging_path}/nodes")

        store.publish_with(name, write_artifacts)
        sum_of_squares = aggregate(
            "counts", lit(0.0), lambda acc, value: acc + value * value
        )
        return self.nodes.select(
            lit(0).alias("tree_no"),
            concat(lit("root"), "_path").alias("node_path"),
            ClassLabels(feature_cols, "string").label("feature").alias("feature"),
            "threshold",
            (1 - share(sum_of_squares, _sum_counts("counts") ** 2)).alias("impurity"),
            col("counts").cast("array<bigint>").alias("class_counts"),
            self._majority("counts").cast("string").alias("class_name"),
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "TableTree":
        classes_df, nodes_df = (
            store.spark.read.parquet(f"{store.current_path(name)}/{artifact}")
            for artifact in ("classes", "nodes")
        )
        return cls(ClassLabels.from_table(classes_df), nodes_df)


@dataclass(frozen=True)
class DeepTree:
    """Decision tree estimator that evaluates every candidate threshold by Gini impurity.

    The tree grows until each leaf is pure, has a single distinct feature vector, or reaches `max_depth`. Unlike
    MLlib, it also makes zero-gain splits, so a leaf predicts the majority class of its feature vector. Nodes with
    at most `task_cells` distinct feature vectors are grown as subtrees; this setting does not affect the splits.
    """

    max_depth: float = inf
    task_cells: int = CELLS_PER_TASK

    def fit(self, examples: Examples) -> TableTree:
        spark = examples.rows.sparkSession
        num_classes = len(examples.classes)
        if not examples.size:
            return TableTree(
                ClassLabels([], examples.classes.data_type),
                from_rows(spark, [], _NODES_SCHEMA),
            )
        weight = (col(examples.weight) if examples.weight else lit(1)).cast("double")
        one_hot = transform(
            sequence(lit(0), lit(num_classes - 1)),
            lambda class_idx: when(
                class_idx == examples.classes.number(examples.label), weight
            ).otherwise(0.0),
        )
        counts_agg = expr(
            f"array({', '.join(f'sum(counts[{i}])' for i in range(num_classes))}) AS counts"
        )
        encoded_df = examples.rows.select(
            col(FEATURES).cast("array<double>"), one_hot.alias("counts")
        )
        with temporary_folder(spark) as temp_dir:
            cells_df = materialize(
                encoded_df.groupBy(FEATURES).agg(counts_agg), temp_dir / "cells"
            )
            totals, num_cells, num_features = cells_df.agg(
                counts_agg, count("*"), F.max(size(FEATURES))
            ).first()
            if num_cells <= self.task_cells:
                root_group = cells_df.withColumn("_path", lit("")).groupBy("_path")
                return TableTree(examples.classes, self._subtrees(root_group))

            # The sample is only used to choose bins of similar size. Every value is still evaluated as a split.
            sampled_rows = (
                cells_df.where(xxhash64(FEATURES) % self._cells_per_sample == 0)
                .select(FEATURES)
                .collect()
            )
            sample = np.array(
                [features for (features,) in sampled_rows], float
            ).reshape(-1, num_features)
            num_tasks = task_count(
                cells_df, num_cells * (num_features + num_classes), VALUES_PER_BLOCK
            )
            with cached(
                pack_blocks(cells_df.repartition(num_tasks, FEATURES))
            ) as blocks_df:
                return TableTree(
                    examples.classes,
                    self._with_top(blocks_df, sample, np.array([*totals, num_cells])),
                )

    @property
    def _cells_per_sample(self) -> int:
        return max(self.task_cells // SAMPLES_PER_BIN, 1)

    def _with_top(
        self, blocks_df: DataFrame, sample: np.ndarray, root_stats: np.ndarray
    ) -> DataFrame:
        """Grow the top of the tree, then its subtrees, and return all nodes as `_NODES_SCHEMA` rows.

        Node statistics such as `root_stats` hold the class counts followed by the cell count.
        """
        splits, top_nodes, subtree_sizes, frontier = {}, [], {}, {"": root_stats}
        while frontier:
            sample_indices = dict(descend(sample, splits))
            bin_edges = {
                path: np.sort(sample[sample_indices.get(path, [])], axis=0)[
                    SAMPLES_PER_BIN::SAMPLES_PER_BIN
                ]
                for path, stats in frontier.items()
                if np.count_nonzero(stats[:-1]) > 1 and len(path) < self.max_depth
            }
            best_splits, children = (
                find_best_splits(blocks_df, splits, bin_edges) if bin_edges else {}
            ), {}
            for path, stats in frontier.items():
                if path in best_splits:
                    splits[path], gain, children[path + "L"], children[path + "R"] = (
                        best_splits[path]
                    )
                    top_nodes.append(
                        (
                            path,
                            None,
                            None,
                            None,
                            *splits[path],
                            gain,
                            stats[:-1].tolist(),
                        )
                    )
                else:
                    top_nodes.append(
                        (path, path, 0, None, None, None, None, stats[:-1].tolist())
                    )
            frontier = {
                path: stats
                for path, stats in children.items()
                if stats[-1] > self.task_cells
            }
            subtree_sizes |= {
                path: stats[-1]
                for path, stats in children.items()
                if path not in frontier
            }

        top_df = from_rows(blocks_df.sparkSession, top_nodes, _NODES_SCHEMA)
        if not subtree_sizes:
            return top_df
        # Assign subtrees round-robin by descending size, so the largest start first and run in separate tasks.
        num_tasks = min(
            len(subtree_sizes),
            task_count(blocks_df, 2 * sum(subtree_sizes.values()), CELLS_PER_TASK),
        )
        task_ids = {
            path: i % num_tasks
            for i, path in enumerate(
                sorted(subtree_sizes, key=subtree_sizes.get, reverse=True)
            )
        }
        cells_df = route_cells_to_nodes(blocks_df, splits, task_ids).repartitionById(
            num_tasks, "task"
        )
        return union_by_name(self._subtrees(cells_df.groupBy("task", "_path")), top_df)

    def _subtrees(self, grouped_cells: GroupedData) -> DataFrame:
        output_schema = arrow_schema(_NODES_SCHEMA)

        def grow(cells: pa.Table) -> pa.Table:
            return _grow_subtree(cells, self.max_depth).cast(output_schema)

        return materialize(grouped_cells.applyInArrow(grow, _NODES_SCHEMA))
