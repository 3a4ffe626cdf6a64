"""Connected components using union-find: in memory within a task, and iteratively over a distributed edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, pmod

from lumenfold.llm.corpus import Columns, map_columns
from lumenfold.llm.exchange import settle
from lumenfold.operators.joins import join_lookup

EDGES_SCHEMA = "id bigint, component bigint"
EDGES_PER_TASK = 2**20


class UnionFind:
    """Union-find over the indices in `range(size)`. `roots` always maps each index to the smallest one in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, ids: np.ndarray) -> Columns:
        """Return member-to-root edges as `EDGES_SCHEMA` columns. `ids` maps indices to ids and must be ascending."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(ids)))
        return ids[non_roots], ids[self.roots[non_roots]]


def _contract_edges(edges: DataFrame, task_links: int) -> DataFrame:
    """Contract edges into star graphs with the same connectivity. A task buffers up to about `2 * task_links` edges."""

    def contract_batches(batches: list[pa.RecordBatch]) -> Columns:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ids, vertex_indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(ids))
        union_find.unite(*np.split(vertex_indices, 2))
        return union_find.links(ids)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * task_links:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    return map_columns(edges, process_partition, EDGES_SCHEMA)


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `id` in a two-column edge list with its `component`, the smallest id reachable from it.

    The smallest id of each component is omitted. In each iteration, tasks run union-find on about `task_links`
    edges each, and a join then redirects every edge to its target's smallest parent (pointer jumping). This
    halves path lengths, and the join is salted for large components. Edges are never collected to the driver.
    """
    endpoint_cols = edges.columns
    edges = settle(
        edges.select(
            greatest(*endpoint_cols).alias("id"),
            least(*endpoint_cols).alias("component"),
        )
    )
    while num_tasks := ceil(edges.count() / task_links):
        stars = settle(
            _contract_edges(
                edges.repartitionById(num_tasks, pmod(F.hash("id"), num_tasks)),
                task_links,
            )
        )
        if num_tasks == 1:
            return stars
        parents = stars.groupBy("id").agg(
            F.min("component").alias("parent"), F.max("component").alias("rival")
        )
        parents = settle(parents)
        parent_lookup = parents.select(col("id").alias("component"), "parent")
        joined = settle(
            join_lookup(stars, parent_lookup, "component", "left").distinct()
        )
        if (
            parents.where("parent != rival").isEmpty()
            and joined.where("parent IS NOT NULL").isEmpty()
        ):
            return joined.select("id", "component")
        edges = joined.select("id", coalesce("parent", "component").alias("component"))
    return edges


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `id`, defaulting to the id itself if it is missing from `components`."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
