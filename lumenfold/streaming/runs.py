"""Tiered compaction of an append-only table, with partition pruning for key lookups.

Every `fanout` batches are compacted into a run, every `fanout` runs into a larger run, and so on. Each row is
rewritten once per tier, and readers scan only a few runs. Each run is hash-partitioned by key into buckets of about
`BUCKET_ROWS` rows, so a lookup reads at most one bucket per key and run, regardless of table size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from lumenfold.sources.folders import Folder
from lumenfold.sources.store import Store

BUCKET_ROWS = 250_000


class _Run(NamedTuple):
    folder: Folder
    first_batch: int
    buckets: int


@dataclass(frozen=True)
class IndexedRuns:
    """An index on `keys` over the `schema` columns of an append-only `table` in the store."""

    store: Store
    table: str
    schema: str
    keys: Sequence[str]
    fanout: int

    @property
    def _name(self) -> str:
        return f"{self.table}_runs"

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), num_buckets
        )

    def _cover(self, since: int, before: float) -> tuple[list[_Run], list[int]]:
        """Return the runs (newest first) and uncompacted batch ids that cover batches `[since, before)`."""
        run_ids = set(self.store.batches(self._name))
        runs = []
        uncompacted_ids = []
        for batch_id in reversed(self.store.batches(self.table)):
            if since <= batch_id < before and batch_id in run_ids:
                parent = self.store.batch_folder(self._name, batch_id)
                (run_name,) = parent.names()
                runs.append(_Run(parent / run_name, *map(int, run_name.split("-"))))
                before = runs[-1].first_batch
            elif since <= batch_id < before:
                uncompacted_ids.append(batch_id)
        return runs, uncompacted_ids

    def _rows(
        self, runs: list[_Run], uncompacted_ids: list[int], wanted: DataFrame | None
    ) -> DataFrame:
        df = self.store.appended(self.table, self.schema, uncompacted_ids)
        paths = []
        for run in runs:
            partitions = {
                name for name in run.folder.names() if name.startswith("bucket=")
            }
            if wanted is not None and len(partitions) > 1:
                partitions &= {
                    f"bucket={bucket_id}"
                    for (bucket_id,) in wanted.select(self._bucket(run.buckets))
                    .distinct()
                    .collect()
                }
            paths += [(run.folder / name).path for name in partitions]
        return (
            df.union(self.store.spark.read.schema(self.schema).parquet(*paths))
            if paths
            else df
        )

    def read(self, before: float = inf, wanted: DataFrame | None = None) -> DataFrame:
        """Read batches with ids below `before` (all by default), optionally filtered to the keys in `wanted`."""
        df = self._rows(*self._cover(0, before), wanted)
        return (
            df
            if wanted is None
            else df.join(wanted.select(*self.keys), list(self.keys), "left_semi")
        )

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Write the run ending at the latest `fanout` boundary if it is missing. `merge` may drop superseded rows."""
        batch_ids = self.store.batches(self.table)
        end_batch = (max(batch_ids, default=-1) + 1) // self.fanout * self.fanout
        run_size = self.fanout
        if end_batch - 1 not in batch_ids or end_batch - 1 in self.store.batches(
            self._name
        ):
            return
        while end_batch % (run_size * self.fanout) == 0:
            run_size *= self.fanout
        runs, uncompacted_ids = self._cover(end_batch - run_size, end_batch)
        df = self._rows(runs, uncompacted_ids, None)
        first_batch = min([end_batch - run_size, *(run.first_batch for run in runs)])
        num_buckets = df.count() // BUCKET_ROWS + 1
        writer = (
            merge(df)
            .withColumn("bucket", self._bucket(num_buckets))
            .hint("rebalance", "bucket")
            .write
        )
        self.store.append_with(
            self._name,
            lambda staging_dir: writer.parquet(
                f"{staging_dir}/{first_batch}-{num_buckets}", partitionBy="bucket"
            ),
            end_batch - 1,
        )
