"""Stored tables for key lookups and upserts from a stream. Both table types are read through `IndexedRuns`."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lumenfold.operators.ranking import latest_per_key
from lumenfold.sources.store import Store
from lumenfold.streaming.runner import append_stateful
from lumenfold.streaming.runs import IndexedRuns

COMPACTION_INTERVAL = 16


@dataclass(frozen=True)
class KeyIndex:
    """An index over the `schema` columns of an append-only table, compacted every `compact_every` batches."""

    store: Store
    table: str
    schema: str
    key: str
    compact_every: int = COMPACTION_INTERVAL

    def near(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `lookup_keys`."""
        runs = IndexedRuns(
            self.store, self.table, self.schema, [self.key], self.compact_every
        )
        runs.compact()
        return runs.read(wanted=lookup_keys)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch appends only changed rows, and reads return the latest row per key.

    A key is deleted if its latest row fails the `alive` predicate. Lookups use the `located_by` columns, a subset
    of `keys` that defaults to all of them.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str]
    alive: str = "true"
    compact_every: int = COMPACTION_INTERVAL
    located_by: Sequence[str] = ()

    @property
    def _runs(self) -> IndexedRuns:
        storage_schema = f"{self.schema}, batch_no bigint"
        return IndexedRuns(
            self.store,
            self.name,
            storage_schema,
            self.located_by or self.keys,
            self.compact_every,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, ["batch_no"])

    def read(self, before: float = inf, only: DataFrame | None = None) -> DataFrame:
        """Read the snapshot preceding batch `before` (default: latest), filtered to the keys in `only` if given."""
        latest = self._newest(self._runs.read(before, only))
        return latest.where(self.alive).select(*StructType.fromDDL(self.schema).names)

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one row per key and return the written rows. Idempotent for a given `batch_id`."""
        versioned = changes.select(
            *StructType.fromDDL(self.schema).names,
            lit(batch_id).cast("bigint").alias("batch_no"),
        )
        written = append_stateful(self.store, self.name, versioned, batch_id)
        self._runs.compact(self._newest)
        return written.drop("batch_no")
