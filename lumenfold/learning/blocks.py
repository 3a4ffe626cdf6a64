"""Cache training rows as blocks of NumPy matrices and aggregate statistics over them.

Each pass is one Spark job that does not shuffle rows. Any number of models can train in the same pass, so
restarts, sweeps and comparisons share their scans. Rows are hash-partitioned into blocks by key
and partial sums are added in a fixed order, so a fit does not depend on input partitioning or task timing.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from lumenfold.functions.columns import ColumnOrName, as_column
from lumenfold.functions.draws import random_sort_key
from lumenfold.functions.numbers import floor_div
from lumenfold.sources.folders import cached

MAX_BLOCK_ROWS = 16_384
MIN_BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 16
WANTED_PARTS = 8
FAN_IN = 32
BATCHES_PER_DRAW = 32

# Use a separate seed so block assignment does not correlate with dataset splits hashed from the same keys.
_DEALING_SEED = -1


class Block(NamedTuple):
    """A block of training rows in random order. `tiers` lets several models train on nested subsets of the rows."""

    no: int
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    tiers: np.ndarray

    def where(self, indexer: np.ndarray | slice) -> "Block":
        return Block(
            self.no,
            self.features[indexer],
            self.labels[indexer],
            self.weights[indexer],
            self.tiers[indexer],
        )

    def pieces(self, rows: int) -> Iterator["Block"]:
        """Split into contiguous, evenly sized chunks of at most `rows` rows. An empty block yields one empty chunk."""
        size = len(self.labels)
        num_chunks = max(math.ceil(size / rows), 1)
        return (
            self.where(slice(size * i // num_chunks, size * (i + 1) // num_chunks))
            for i in range(num_chunks)
        )


class Learner(Protocol):
    """A model being trained. `summarize` runs on the executors, and `absorb` receives the sum over all blocks."""

    done: bool

    def summarize(self, block: Block) -> np.ndarray: ...

    def absorb(self, total: np.ndarray) -> None: ...


def choose_partition_count(rows: int, smallest: int, largest: int) -> int:
    """Choose a partition count for `rows` rows. Cluster size is ignored so that every cluster fits the same model."""
    return max(math.ceil(rows / largest), min(WANTED_PARTS, rows // smallest), 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(vectors), -1)
    )


def _serialize_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("draw")
    values = np.column_stack(
        [to_matrix(rows["features"]), rows["label"], rows["weight"], rows["tier"]]
    )
    return pa.table(
        {"no": rows["no"][:1], "size": [len(rows)], "payload": [values.tobytes()]}
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for block_id, size, payload in zip(*batch.columns, strict=True):
            values = np.frombuffer(payload.as_py()).reshape(size.as_py(), -1)
            labels, weights, tiers = values[:, -3:].T
            yield Block(
                block_id.as_py(),
                np.ascontiguousarray(values[:, :-3]),
                labels.astype(int),
                weights.copy(),
                tiers,
            )


def _serialize_sums(slot: int, sums: Sequence[np.ndarray]) -> pa.Table:
    return pa.table({"slot": [slot], "sums": [[partial.tobytes() for partial in sums]]})


def _merge_partial_sums(rows: pa.Table) -> list[np.ndarray]:
    sorted_sums = rows.sort_by("slot")["sums"].to_pylist()
    return [
        sum(np.frombuffer(partial) for partial in partials)
        for partials in zip(*sorted_sums, strict=True)
    ]


_BLOCKS = "no bigint, size bigint, payload binary"
_SUMS = "slot bigint, sums array<binary>"


@dataclass(frozen=True)
class Blocks:
    """A training set of `size` rows, cached in `tasks` partitions."""

    table: DataFrame
    size: int
    tasks: int

    def sum(
        self, stat_fns: Sequence[Callable[[Block], np.ndarray]]
    ) -> list[np.ndarray]:
        """Sum each statistic over all blocks into a flat vector, using tree aggregation."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id, sums = None, [0.0] * len(stat_fns)
            for block in _deserialize_blocks(batches):
                partition_id = block.no % num_partitions
                sums = [
                    acc + np.ravel(stat_fn(block))
                    for acc, stat_fn in zip(sums, stat_fns, strict=True)
                ]
            if partition_id is not None:
                yield from _serialize_sums(partition_id, sums).to_batches()

        def merge_group(rows: pa.Table) -> pa.Table:
            return _serialize_sums(
                rows["slot"][0].as_py() // fan_in, _merge_partial_sums(rows)
            )

        num_partitions, fan_in = self.tasks, FAN_IN
        partials_df = self.table.mapInArrow(sum_partition, _SUMS)
        num_partials = num_partitions
        while num_partials > fan_in:
            partials_df = partials_df.groupBy(floor_div("slot", fan_in)).applyInArrow(
                merge_group, _SUMS
            )
            num_partials = math.ceil(num_partials / fan_in)
        return _merge_partial_sums(partials_df.toArrow())

    def gather(self, sample_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Collect and stack the rows `sample_fn` selects from each block. The caller must bound the total row count."""

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                if len(rows := sample_fn(block).astype(float)):
                    yield pa.record_batch(
                        {
                            "no": [block.no],
                            "size": [len(rows)],
                            "payload": [rows.tobytes()],
                        }
                    )

        samples = (
            self.table.mapInArrow(sample_partition, self.table.schema)
            .toArrow()
            .sort_by("no")
            .to_pylist()
        )
        return np.concatenate(
            [np.frombuffer(row["payload"]).reshape(row["size"], -1) for row in samples]
        )

    def smallest(
        self, priority: Callable[[Block], np.ndarray], count: int
    ) -> np.ndarray:
        """Return the features of the `count` rows with the smallest finite priority, using a top-k per block."""

        def select_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                priorities = priority(block)
                top_k = np.argsort(priorities)[
                    : min(count, np.isfinite(priorities).sum())
                ]
                if len(top_k):
                    yield pa.record_batch(
                        {
                            "priority": priorities[top_k],
                            "features": list(block.features[top_k]),
                        }
                    )

        candidates_df = self.table.mapInArrow(
            select_candidates, "priority double, features array<double>"
        )
        return np.array(
            [
                features
                for _, features in candidates_df.orderBy("priority", "features")
                .limit(count)
                .collect()
            ]
        )

    def advance(self, learners: Sequence[Learner]) -> None:
        """Update all learners in one shared pass. Skip the update if there are no rows."""
        if learners and (
            totals := self.sum([learner.summarize for learner in learners])
        ):
            for learner, total in zip(learners, totals, strict=True):
                learner.absorb(total)

    def train(self, learners: Sequence[Learner]) -> None:
        """Train all learners in shared passes until each is done."""
        while self.size and (
            active := [learner for learner in learners if not learner.done]
        ):
            self.advance(active)

    def _random_batches(self, rate: float, seed: Sequence[int]) -> DataFrame:
        """Poisson-sample `BATCHES_PER_DRAW` mini-batches and return their blocks.

        A row's expected count in each mini-batch is `rate` times its weight.
        """

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                rng = np.random.default_rng([*seed, block.no])
                cum_weights = block.weights.cumsum()
                for batch_id, num_samples in enumerate(
                    rng.poisson(rate * cum_weights[-1], BATCHES_PER_DRAW)
                ):
                    idx, counts = np.unique(
                        cum_weights.searchsorted(
                            rng.uniform(0, cum_weights[-1], num_samples)
                        ),
                        return_counts=True,
                    )
                    payload = np.column_stack(
                        [
                            block.features[idx],
                            block.labels[idx],
                            counts,
                            block.tiers[idx],
                        ]
                    )
                    if num_samples:
                        yield pa.record_batch(
                            {
                                "no": [block.no],
                                "size": [len(idx)],
                                "payload": [payload.tobytes()],
                                "batch": [batch_id],
                            }
                        )

        sampled_df = self.table.mapInArrow(sample_partition, f"{_BLOCKS}, batch bigint")
        return sampled_df.repartition(self.tasks, "batch").sortWithinPartitions(
            "batch", "no"
        )

    def train_on_batches(
        self, learners: Sequence[Learner], rate: float, seed: int
    ) -> None:
        """Like `train`, but each step uses a random mini-batch with a fraction `rate` of the total weight.

        A mini-batch should fit in one task. One pass samples the batches for many steps, avoiding a scan per step.
        """
        sampling_round = 0
        while not all(learner.done for learner in learners):
            with cached(
                self._random_batches(rate, [seed, sampling_round := sampling_round + 1])
            ) as sampled_df:
                for batch_id in range(BATCHES_PER_DRAW):
                    if active := [learner for learner in learners if not learner.done]:
                        replace(
                            self,
                            table=sampled_df.where(f"batch = {batch_id}")
                            .drop("batch")
                            .coalesce(1),
                            tasks=1,
                        ).advance(active)


@contextmanager
def cached_blocks(
    df: DataFrame,
    keys: Sequence[str],
    features: ColumnOrName,
    *,
    label: ColumnOrName | None = None,
    weight: ColumnOrName | None = None,
    tier: ColumnOrName | None = None,
    size: int | None = None,
) -> Iterator[Blocks]:
    """Hash-partition rows into blocks by their unique `keys` and cache them for the duration of the context.

    Each block has at most roughly `MAX_BLOCK_ROWS` rows. The cache keeps its lineage, so Spark rebuilds
    the same blocks if an executor is lost. Pass the row count as `size` if it is known.
    """
    size = df.count() if size is None else size
    num_blocks = choose_partition_count(size, MIN_BLOCK_ROWS, MAX_BLOCK_ROWS)
    num_partitions = max(
        math.ceil(num_blocks / BLOCKS_PER_TASK), min(FAN_IN, num_blocks)
    )
    sort_key = random_sort_key(*keys, seed=_DEALING_SEED)
    optional_cols = {"label": (label, 0), "weight": (weight, 1), "tier": (tier, 0)}
    assigned_df = df.select(
        sort_key.alias("draw"),
        pmod(sort_key, lit(num_blocks)).alias("no"),
        as_column(features).alias("features"),
        *(
            (lit(default) if column is None else as_column(column))
            .cast("double")
            .alias(name)
            for name, (column, default) in optional_cols.items()
        ),
    ).withColumn("task", (col("no") % num_partitions).cast("int"))
    grouped = assigned_df.repartitionById(num_partitions, "task").groupBy("task", "no")
    with cached(grouped.applyInArrow(_serialize_block, _BLOCKS)) as blocks_df:
        yield Blocks(blocks_df, size, num_partitions)
