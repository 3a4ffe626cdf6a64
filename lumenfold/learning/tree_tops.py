"""Split finding for the top of a deep tree: nodes with too many cells (distinct feature vectors) for one task.

Cells stay in cached blocks. At each level, every block aggregates class counts by node, feature and value, and
only these counts are shuffled. A large node's values are range-partitioned into bins, so no task receives them all.
"""

from collections.abc import Iterator, Mapping
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumenfold.learning.blocks import to_matrix
from lumenfold.learning.growing import gini_gains, threshold_between
from lumenfold.learning.models import FEATURES
from lumenfold.operators.batches import arrow_schema

# Each row of `tallies` holds the class counts followed by the cell count. There is one row per value, then one
# for all preceding bins and one for the whole node.
_BINS_SCHEMA = "_path string, feature int, span int, values binary, tallies binary, following double"
_SPLITS_SCHEMA = "_path string, loss double, feature int, threshold double, left array<double>, right array<double>"


class NodeSplit(NamedTuple):
    """A split rule. Values less than or equal to the threshold go to the left child."""

    feature: int
    threshold: float


def descend(
    features: np.ndarray, splits: Mapping[str, NodeSplit]
) -> Iterator[tuple[str, np.ndarray]]:
    """Route rows through `splits`, yielding the path and row indices of each non-empty frontier node."""
    stack = [("", np.arange(len(features)))]
    while stack:
        path, row_indices = stack.pop()
        if len(row_indices) and path in splits:
            goes_right = (
                features[row_indices, splits[path].feature] > splits[path].threshold
            )
            stack += [
                (path + "L", row_indices[~goes_right]),
                (path + "R", row_indices[goes_right]),
            ]
        elif len(row_indices):
            yield path, row_indices


def pack_blocks(cells_df: DataFrame) -> DataFrame:
    """Pack each partition's `FEATURES` and class `counts` into a single block."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(non_empty_batches)
            columns = {
                name: [to_matrix(table[name]).T.tobytes()]
                for name in (FEATURES, "counts")
            }
            yield pa.record_batch({"size": [len(table)], **columns})

    return cells_df.mapInArrow(
        pack_partition, f"size bigint, {FEATURES} binary, counts binary"
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for size, *buffers in zip(*batch.columns, strict=True):
            yield [
                np.frombuffer(buffer.as_py()).reshape(-1, size.as_py()).T
                for buffer in buffers
            ]


def _bin_values(
    values: np.ndarray, counts: np.ndarray, bin_edges: np.ndarray
) -> Iterator[tuple]:
    """Yield one block's partial aggregates for every bin, including empty bins. `counts` has one row per class."""
    distinct, inverse, cell_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    histogram = np.column_stack(
        [*(np.bincount(inverse, class_counts) for class_counts in counts), cell_counts]
    )
    prefix_sums = np.pad(histogram.cumsum(axis=0), ((1, 0), (0, 0)))
    ends = [*np.searchsorted(distinct, bin_edges), len(distinct)]
    for bin_idx, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        bin_counts = np.vstack(
            [histogram[start:end], prefix_sums[start], prefix_sums[-1]]
        )
        yield bin_idx, distinct[start:end].tobytes(), bin_counts.tobytes(), (
            distinct[end] if end < len(distinct) else inf
        )


def _best_split_in_bin(partials: pa.Table, schema: pa.Schema) -> pa.Table:
    values = [np.frombuffer(buffer) for buffer in partials["values"].to_pylist()]
    histograms = [
        np.frombuffer(buffer).reshape(len(block_values) + 2, -1)
        for buffer, block_values in zip(
            partials["tallies"].to_pylist(), values, strict=True
        )
    ]
    distinct, inverse = np.unique(np.concatenate(values), return_inverse=True)
    preceding_counts, node_counts = sum(hist[-2:] for hist in histograms)
    merged_counts = [
        np.bincount(inverse, column)
        for column in np.vstack([hist[:-2] for hist in histograms]).T
    ]
    left = preceding_counts + np.column_stack(merged_counts).cumsum(axis=0)
    right = node_counts - left
    gains = gini_gains(
        left[:, :-1], right[:, :-1], left[:, :-1].any(axis=1) & (right[:, -1] > 0)
    )
    if gains.max(initial=-1) < 0:
        return schema.empty_table()
    best = gains.argmax()
    next_values = np.append(distinct[1:], min(partials["following"].to_pylist()))
    threshold = float(threshold_between(distinct[best], next_values[best]))
    columns = [
        partials["_path"][:1],
        [-gains[best]],
        partials["feature"][:1],
        [threshold],
        [left[best]],
        [right[best]],
    ]
    return pa.table(columns, schema=schema)


def find_best_splits(
    blocks_df: DataFrame,
    splits: Mapping[str, NodeSplit],
    bin_edges: Mapping[str, np.ndarray],
) -> dict[str, tuple[NodeSplit, float, np.ndarray, np.ndarray]]:
    """Return each node's best split, its gain, and the class and cell counts of both children.

    `bin_edges` maps each node to evaluate, which must be directly below `splits`, to its bin boundaries, with
    one ascending column per feature. The selected splits match those `grow_levels` would choose.
    """
    bins_schema = arrow_schema(_BINS_SCHEMA)
    splits_schema = arrow_schema(_SPLITS_SCHEMA)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, counts in _unpack_blocks(batches):
            for path, row_indices in descend(features, splits):
                if path in bin_edges:
                    class_counts = counts.T.take(row_indices, axis=1)
                    partials = [
                        (path, feature_idx, *bin_stats)
                        for feature_idx, values in enumerate(features.T)
                        for bin_stats in _bin_values(
                            values[row_indices],
                            class_counts,
                            bin_edges[path][:, feature_idx],
                        )
                    ]
                    yield pa.record_batch(
                        list(map(list, zip(*partials, strict=True))), schema=bins_schema
                    )

    def select_split(partials: pa.Table) -> pa.Table:
        return _best_split_in_bin(partials, splits_schema)

    grouped_bins = blocks_df.mapInArrow(build_histograms, _BINS_SCHEMA).groupBy(
        "_path", "feature", "span"
    )
    worst_first = sorted(
        grouped_bins.applyInArrow(select_split, _SPLITS_SCHEMA).collect(), reverse=True
    )
    return {
        path: (NodeSplit(*split), -loss, *np.array([left, right]))
        for path, loss, *split, left, right in worst_first
    }


def route_cells_to_nodes(
    blocks_df: DataFrame, splits: Mapping[str, NodeSplit], task_ids: Mapping[str, int]
) -> DataFrame:
    """Route cells through `splits` and return those reaching a node in `task_ids`, with its `_path` and `task`."""
    schema = f"task int, _path string, {FEATURES} array<double>, counts array<double>"
    batch_schema = arrow_schema(schema)

    def route_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrices in _unpack_blocks(batches):
            for path, row_indices in descend(matrices[0], splits):
                if path in task_ids:
                    keys = (
                        pa.repeat(value, len(row_indices))
                        for value in (task_ids[path], path)
                    )
                    arrays = (
                        pa.FixedSizeListArray.from_arrays(
                            m[row_indices].ravel(), m.shape[1]
                        )
                        for m in matrices
                    )
                    yield pa.record_batch(
                        [*keys, *arrays], names=batch_schema.names
                    ).cast(batch_schema)

    return blocks_df.mapInArrow(route_cells, schema)
