"""Connected components of a similarity graph, where items that share a key are candidate pairs.

Candidate pairs are never materialized as rows. Each group is shuffled to a task that compares only items
not yet connected, so a group of near-duplicates needs about one comparison per member. Large groups of items
that overlap but do not match are regrouped by an exact prefix filter to avoid an all-pairs comparison.
Every similar candidate pair still ends up in the same component, and only similar pairs are linked.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lumenfold.llm.arrays import (
    run_start_mask,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from lumenfold.llm.components import (
    EDGES_SCHEMA,
    UnionFind,
    connected_components,
    with_components,
)
from lumenfold.llm.corpus import Columns, map_columns
from lumenfold.llm.exchange import (
    by_bucket,
    partition_by_key,
    from_blocks,
    find_duplicate_keys,
    settle,
    task_count,
    rebatch_by_key,
)
from lumenfold.llm.prefix_filter import PrefixFilter, build_prefix_groups
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.sizes import measured
from lumenfold.sources.folders import Folder, temporary_folder

BLOCK_BYTES = 2 * 2**20
_ROW_BYTES = 256
_TASK_BYTES = 64 * 2**20
_KEYED = np.dtype([("key", "<u8"), ("id", "<i8"), ("weight", "<u4")])

# Takes item payloads and returns a similarity predicate over two arrays of indices into those payloads.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Within a tile, probes are compared with all rows, and targets only with probes.
_PROBE, _TARGET = 0, 1


def build_key_blocks(ids: np.ndarray, keys: np.ndarray, num_buckets: int) -> Columns:
    """Build the input blocks for `find_shared_keys` from one row of keys per id."""
    records = np.ones(keys.size, _KEYED)
    records["key"], records["id"] = keys.ravel(), np.repeat(ids, keys.shape[1])
    return partition_by_key(records, num_buckets)


def find_shared_keys(blocks_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return (group, id) rows for keys shared by multiple ids. Most keys are unique and never become rows."""

    def filter_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records, _, _ = find_duplicate_keys(from_blocks(batches, _KEYED))
        yield records["key"].astype(np.int64), records["id"].copy()

    return settle(
        map_columns(
            by_bucket(blocks_df, num_buckets),
            filter_shared_keys,
            "group bigint, id bigint",
        )
    )


def _link_tiles(rows: pa.Table, matcher: Matcher) -> Columns:
    """Link similar items within each tile. Step `n` compares every probe with the row `n` positions after it."""
    ids, first_rows, item_indices = np.unique(
        rows["id"].to_numpy(), return_index=True, return_inverse=True
    )
    is_similar = matcher(rows["payload"].take(first_rows).combine_chunks())
    union_find = UnionFind(len(ids))
    _, representatives, labels = np.unique(
        rows["component"].to_numpy()[first_rows], return_index=True, return_inverse=True
    )
    union_find.unite(np.arange(len(ids)), representatives[labels])

    offsets = run_offsets(rows["tile"].to_numpy())
    tile_indices = offsets_to_row_indices(offsets)
    probes = np.flatnonzero(rows["role"].to_numpy() == _PROBE)
    step = 1
    while len(probes := probes[probes + step < offsets[tile_indices[probes] + 1]]):
        left = item_indices[probes]
        right = item_indices[probes + step]
        is_disconnected = union_find.roots[left] != union_find.roots[right]
        if is_disconnected.any():
            left, right = np.divmod(
                np.unique(left[is_disconnected] * len(ids) + right[is_disconnected]),
                len(ids),
            )
            is_match = is_similar(left, right)
            union_find.unite(left[is_match], right[is_match])
        if step.bit_count() == 1:
            is_unfinished = (
                row_sums(
                    run_start_mask(tile_indices, union_find.roots[item_indices]).astype(
                        np.int64
                    ),
                    offsets,
                )
                > 1
            )
            probes = probes[is_unfinished[tile_indices[probes]]]
        step += 1
    return union_find.links(ids)


def _block_index(count: str) -> Column:
    """Hash each id to a block index. `count` names the column that holds the number of blocks."""
    return pmod(xxhash64("id", lit(count)), col(count))


def _probing_seats(unfinished: DataFrame) -> DataFrame:
    """Assign members to tiles, with one tile per (probe block, target block) pair in each group."""

    def assign_tiles(
        count: str, tile_coords: Callable[[Column], tuple[Column, Column]], role: int
    ) -> Column:
        return transform(
            sequence(lit(0), col(count) - 1),
            lambda idx: struct(
                xxhash64("group", *tile_coords(idx)).alias("tile"),
                lit(role).alias("role"),
            ),
        )

    target_tiles = assign_tiles(
        "probe_blocks", lambda idx: (idx, _block_index("blocks")), _TARGET
    )
    probe_tiles = assign_tiles(
        "blocks", lambda idx: (_block_index("probe_blocks"), idx), _PROBE
    )
    all_tiles = when(col("blocks") == 1, probe_tiles).otherwise(
        concat(target_tiles, probe_tiles)
    )
    return unfinished.select(
        "id",
        "component",
        inline(when(col("probes"), all_tiles).otherwise(target_tiles)),
    )


def _probe_payload_bytes(unfinished: DataFrame) -> int:
    """Return the total payload bytes of the tile assignments produced by `_probing_seats`."""
    return (
        unfinished.selectExpr(
            "sum(bytes * (probe_blocks + if(probes AND blocks > 1, blocks, 0)))"
        ).first()[0]
        or 0
    )


@dataclass(frozen=True)
class SimilarityLinker:
    """Finds connected components of `items` (id, payload) given `sizes` (id, bytes). May scan `items` three times."""

    items: DataFrame
    sizes: DataFrame
    matcher: Matcher
    block_bytes: int = BLOCK_BYTES
    prefix_filter: PrefixFilter | None = None

    def components(self, members_df: DataFrame) -> DataFrame:
        """Return the `connected_components` of the similar pairs within each group of `members_df` (group, id).

        Groups larger than `block_bytes` are split into blocks, with the group's smallest id replicated to each
        block; this connects most near-duplicates. Members left outside a split group's largest component are
        then compared with the whole group, block by block. If they span more than one block, `prefix_filter`
        first prunes the pairs that cannot be similar.
        """
        sizes_df = self.sizes.withColumn("bytes", col("bytes") + _ROW_BYTES)
        groups_df = settle(self._distinct_groups(members_df.join(sizes_df, "id")))
        total_bytes, max_blocks = groups_df.agg(
            F.sum("group_bytes"), F.max("blocks")
        ).first()
        grouped_df = join_lookup(members_df, groups_df, "group")
        all_blocks = sequence(lit(0), col("blocks") - 1)
        assigned_blocks = when(col("id") == col("hub"), all_blocks).otherwise(
            array(_block_index("blocks"))
        )
        assignments_df = grouped_df.withColumn(
            "block", explode(assigned_blocks)
        ).select(
            "id",
            col("id").alias("component"),
            xxhash64("group", "block").alias("tile"),
            lit(_PROBE).alias("role"),
        )
        components_df = connected_components(
            self._links(assignments_df, total_bytes or 0)
        )
        if (max_blocks or 0) <= 1:
            return components_df
        split_members_df = join_lookup(
            members_df, measured(groups_df.where("blocks > 1")), "group"
        )
        split_components_df = with_components(
            split_members_df.join(sizes_df, "id"), components_df
        )
        with temporary_folder(members_df.sparkSession) as scratch:
            unfinished = self._unfinished(
                split_components_df.withColumn("leads", lit(True)), scratch / "split"
            )
            if self.prefix_filter:
                unfinished = self._without_crowds(unfinished, scratch / "regrouped")
            assignments_df = settle(_probing_seats(unfinished), scratch / "seats")
            total_bytes = _probe_payload_bytes(unfinished)
            return (
                connected_components(
                    components_df.union(self._links(assignments_df, total_bytes))
                )
                if total_bytes
                else components_df
            )

    def _distinct_groups(self, member_sizes_df: DataFrame) -> DataFrame:
        """Deduplicate groups with identical members, which are common because near-duplicates share many keys."""
        return (
            member_sizes_df.groupBy("group")
            .agg(
                F.min("id").alias("hub"),
                F.sum("bytes").alias("group_bytes"),
                bit_xor(xxhash64("id")).alias("membership"),
            )
            .groupBy("hub", "group_bytes", "membership")
            .agg(F.min("group").alias("group"))
            .select(
                "group",
                "hub",
                "group_bytes",
                ceil(col("group_bytes") / self.block_bytes).alias("blocks"),
            )
        )

    def _unfinished(self, members_df: DataFrame, folder: Folder) -> DataFrame:
        """Return the members of distinct groups that still have pairs to compare, each with a `probes` flag.

        Each pair has a member outside the largest component and one with `leads` set. The smaller side is the probe side.
        """
        members_df = settle(
            members_df.select("group", "id", "component", "bytes", "leads"),
            folder / "members",
        )
        component_stats_df = members_df.groupBy("group", "component").agg(
            F.sum("bytes").alias("bytes"),
            expr("sum(if(leads, bytes, 0)) AS lead_bytes"),
            bit_xor(xxhash64("id", "leads")).alias("membership"),
        )
        groups_df = component_stats_df.groupBy("group").agg(
            F.max(struct("bytes", "component"))["component"].alias("largest"),
            F.sum("bytes").alias("group_bytes"),
            (F.sum("bytes") - F.max("bytes")).alias("stray_bytes"),
            F.sum("lead_bytes").alias("lead_bytes"),
            bit_xor("membership").alias("membership"),
        )
        probe_bytes = least("stray_bytes", "lead_bytes")
        distinct_df = (
            groups_df.where(probe_bytes > 0)
            .groupBy(groups_df.columns[1:])
            .agg(F.min("group").alias("group"))
        )
        unfinished = join_lookup(
            members_df, settle(distinct_df, folder / "groups"), "group"
        ).select(
            *members_df.drop("leads").columns,
            expr("if(lead_bytes < stray_bytes, leads, component != largest) AS probes"),
            ceil(col("group_bytes") / self.block_bytes).alias("blocks"),
            ceil(probe_bytes / self.block_bytes).alias("probe_blocks"),
        )
        return settle(unfinished, folder / "unfinished")

    def _without_crowds(self, unfinished: DataFrame, folder: Folder) -> DataFrame:
        """Replace groups that have multiple probe blocks with prefix filter groups, if that shuffles fewer bytes.

        The filter processes the items of all such groups together, so it also finds similar items with no shared key.
        """
        large_groups_df = unfinished.where("probe_blocks > 1")
        if not (large_group_bytes := _probe_payload_bytes(large_groups_df)):
            return unfinished
        candidates_df = settle(
            large_groups_df.select("id", "component", "bytes").distinct(),
            folder / "crowded",
        )
        members_df = build_prefix_groups(
            self.items.join(candidates_df, "id", "left_semi"), self.prefix_filter
        )
        regrouped_df = self._unfinished(members_df.join(candidates_df, "id"), folder)
        if _probe_payload_bytes(regrouped_df) >= large_group_bytes:
            return unfinished
        return unfinished.where("probe_blocks = 1").unionByName(regrouped_df)

    def _links(self, assignments_df: DataFrame, total_bytes: int) -> DataFrame:
        """Join payloads to tile assignments, partition by tile, and link items in bounded batches of whole tiles."""
        matcher, limit = self.matcher, self.block_bytes

        def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for rows in rebatch_by_key(batches, "tile", limit):
                yield _link_tiles(rows, matcher)

        num_tasks = task_count(assignments_df.sparkSession, total_bytes, _TASK_BYTES)
        payloads_df = assignments_df.select("id", "component", "tile", "role").join(
            self.items, "id"
        )
        partitioned_df = payloads_df.repartitionById(
            num_tasks, pmod("tile", num_tasks).cast("int")
        )
        tiles_df = partitioned_df.sortWithinPartitions("tile", "role", "id")
        return map_columns(tiles_df, link_partition, EDGES_SCHEMA)
