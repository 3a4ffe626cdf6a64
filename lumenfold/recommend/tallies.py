"""Aggregate short lists of candidate photos by key and keep the top N per key.

Lists are shuffled whole. Their far more numerous entries are unpacked into arrays within a task, one batch at a time,
and only the top N become rows. Lists are packed as binary because Spark transfers arrays to Python element by element.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from lumenfold.operators.batches import arrow_schema
from lumenfold.operators.ranking import top_per_group
from lumenfold.sources.folders import materialize

# Fibonacci hashing multiplier, which distributes evenly spaced ids uniformly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShortIds:
    """Encodes ids as offsets from `first`, which halves their size if the id range fits in a 32-bit integer."""

    first: int
    data_type: str

    @classmethod
    def of(cls, rows: DataFrame) -> "ShortIds":
        min_id, max_id = rows.agg(F.min("photo_id"), F.max("photo_id")).first()
        return (
            cls(min_id, "int")
            if min_id is not None and max_id - min_id < 2**31
            else cls(0, "bigint")
        )

    def shorten(self, photo_id: Column) -> Column:
        return (photo_id - self.first).cast(self.data_type)


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    return np.append(
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )


def _is_key_start(rows: pa.RecordBatch) -> np.ndarray:
    return _differs_from_previous(
        np.asarray(rows["key"].fill_null(0)), np.asarray(rows["key"].is_null())
    )


def _is_group_start(rows: pa.RecordBatch) -> np.ndarray:
    return _is_key_start(rows) | _differs_from_previous(np.asarray(rows["part"]))


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack integer `values` into a binary array, with one list per pair of consecutive `offsets`."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def _unpack_lists(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Unpack lists of the given `sizes` into one flat array, filling null lists with zeros."""
    is_valid = np.asarray(packed.is_valid())
    non_null = packed.drop_null().cast(pa.large_binary())
    if not len(non_null):
        return np.zeros(sizes.sum(), np.int64)
    _, offsets, data = non_null.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [non_null.offset, non_null.offset + len(non_null)]
    ]
    values = np.frombuffer(
        data[start:end], f"i{(end - start) // sizes[is_valid].sum()}"
    )
    if is_valid.all():
        return values
    filled = np.zeros(sizes.sum(), values.dtype)
    filled[is_valid.repeat(sizes)] = values
    return filled


def pack_adjacent_rows(rows: DataFrame) -> DataFrame:
    """Collapse adjacent rows with the same `key` into one, with their count as `size` and other columns as packed lists.

    There is no shuffle, so a key may produce several rows. It produces few if the table was written sorted by key.
    """
    list_cols = [name for name in rows.columns if name != "key"]
    schema = f"key {dict(rows.dtypes)['key']}, size int, {', '.join(f'{name} binary' for name in list_cols)}"
    batch_schema = arrow_schema(schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offsets = np.append(np.flatnonzero(_is_key_start(batch)), len(batch))
            packed = [pack_lists(batch[name].to_numpy(), offsets) for name in list_cols]
            yield pa.record_batch(
                [batch["key"].take(offsets[:-1]), np.diff(offsets), *packed],
                schema=batch_schema,
            )

    return rows.mapInArrow(pack_batches, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := int(np.flatnonzero(_is_group_start(batch))[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _argsort_within_groups(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort `values` within each group. `group_ids` must be ascending.

    One composite key sorts much faster than two keys, and faster still if it has spare bits for the element's index.
    """
    value_range = int(values.max()) - int(values.min()) + 1
    index_bits = len(values).bit_length()
    key_bits = (value_range * (int(group_ids[-1]) + 1)).bit_length()
    if key_bits > 63:
        return np.lexsort((values, group_ids))
    sort_keys = group_ids * value_range + (values - values.min())
    if key_bits + index_bits > 63:
        return np.argsort(sort_keys, kind="stable")
    return np.sort(sort_keys << index_bits | np.arange(len(sort_keys))) & (
        2**index_bits - 1
    )


class CandidateAggregator:
    """Aggregates a batch of complete groups by photo. `groups` and `photos` hold the distinct pairs in ascending order."""

    def __init__(self, candidates: pa.RecordBatch):
        self._sizes = candidates["size"].to_numpy()
        photo_ids = _unpack_lists(candidates["photos"], self._sizes).astype(np.int64)
        row_indices = np.arange(len(candidates)).repeat(self._sizes)
        group_ids = _is_group_start(candidates).cumsum()[row_indices]
        self._offers = candidates
        self._entries = _argsort_within_groups(group_ids, photo_ids)
        self._rows, self._starts = row_indices[self._entries], np.flatnonzero(
            _differs_from_previous(group_ids, photo_ids[self._entries])
        )
        self.groups, self.photos = (
            group_ids[self._starts],
            photo_ids[self._entries[self._starts]],
        )

    def _values(self, name: str, indices: np.ndarray | slice) -> np.ndarray:
        if pa.types.is_integer((column := self._offers[name]).type):
            return column.to_numpy()[self._rows[indices]]
        return _unpack_lists(column, self._sizes)[self._entries[indices]]

    def first(self, name: str) -> np.ndarray:
        """Return a column's first value per group and photo."""
        return self._values(name, self._starts)

    def total(self, name: str) -> np.ndarray:
        """Return a column's sum per group and photo."""
        return np.add.reduceat(
            self._values(name, slice(None)), self._starts, dtype=np.int64
        )

    def best(
        self, scores: np.ndarray, n: int
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """Return the `key, part`, rank and index of each group's top `n` non-negative scores."""
        order = _argsort_within_groups(self.groups, -scores)
        starts = np.flatnonzero(_differs_from_previous(self.groups))
        ranks = np.arange(1, len(order) + 1) - starts.repeat(
            np.diff(starts, append=len(order))
        )
        is_selected = (ranks <= n) & (scores[order] >= 0)
        indices = order[is_selected]
        return (
            self._offers.select(["key", "part"]).take(
                self._rows[self._starts[indices]]
            ),
            ranks[is_selected],
            indices,
        )


def _replace_columns(
    rows: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(name, rows[name]) for name in rows.schema.names],
        schema=rows.schema,
    )


def _partition_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge rows that differ only in their lists, then hash-partition the entries by photo id.

    Each merged row produces one row per non-empty part, with the part number stored in `parts`.
    """
    list_cols = [
        field.name for field in batch.schema if not pa.types.is_integer(field.type)
    ]
    scalar_cols = [
        name for name in batch.schema.names if name not in (*list_cols, "size")
    ]
    batch = batch.sort_by([(name, "ascending") for name in scalar_cols])
    group_keys = [
        *(batch[name].fill_null(0) for name in scalar_cols),
        *(column.is_null() for column in batch.columns),
    ]
    sizes = batch["size"].to_numpy()
    row_indices = np.arange(len(batch)).repeat(sizes)
    entries = {name: _unpack_lists(batch[name], sizes) for name in list_cols}
    group_ids = _differs_from_previous(*map(np.asarray, group_keys)).cumsum()[
        row_indices
    ]
    hashes = (entries["photos"].astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
        np.int64
    )
    part_ids = hashes % batch["parts"].to_numpy()[row_indices] + 1

    order = _argsort_within_groups(group_ids, part_ids)
    offsets = np.append(
        np.flatnonzero(_differs_from_previous(group_ids, part_ids[order])), len(order)
    )
    first_indices = order[offsets[:-1]]
    part_rows = batch.take(row_indices[first_indices])
    packed = {
        name: pc.if_else(
            part_rows[name].is_valid(), pack_lists(entries[name][order], offsets), None
        )
        for name in list_cols
    }
    return _replace_columns(
        part_rows, size=np.diff(offsets), parts=part_ids[first_indices], **packed
    )


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Salt skewed keys (`parts` > 1) by hashing each entry's photo id to a 1-based `part`. Other keys get `part` 0.

    Entries stay packed in lists, so salting a key does not create one row per entry.
    """
    for batch in batches:
        is_skewed = batch["parts"].to_numpy() > 1
        unsalted = batch.filter(~is_skewed)
        yield _replace_columns(
            unsalted, parts=np.zeros(len(unsalted), np.int64)
        ).rename_columns({"parts": "part"})
        if is_skewed.any():
            yield _partition_candidates(batch.filter(is_skewed)).rename_columns(
                {"parts": "part"}
            )


def rank_top_candidates(
    candidates: DataFrame,
    ids: ShortIds,
    score_fn: Callable[[CandidateAggregator], Sequence[np.ndarray]],
    metric_cols: Sequence[str],
    n: int,
    tasks: int,
) -> DataFrame:
    """Materialize each key's top `n` photos as `key, rank, photo_id` and `metric_cols`, breaking ties by smaller id.

    Each input row has a `key`, a packed `photos` list encoded with `ids`, its `size` (at least 1), and any extra
    integer columns: either a scalar per row, or a packed list with one value per photo, where null means all zeros.
    `score_fn` returns one array per metric: the first is the score, and a negative score excludes the photo.
    To salt keys that are too large for one task, supply a `parts` column with the number of parts per key, or a
    `part` column already assigned by `deal`.
    """
    if "parts" in candidates.columns:
        candidates = candidates.mapInArrow(
            deal, candidates.withColumnRenamed("parts", "part").schema
        )
    is_salted = "part" in candidates.columns
    with_part = (
        candidates
        if is_salted
        else candidates.withColumn("part", lit(0).cast("bigint"))
    )
    bigint_fields = ", ".join(f"{name} bigint" for name in ("photo_id", *metric_cols))
    schema = (
        f"key {dict(candidates.dtypes)['key']}, part bigint, rank int, {bigint_fields}"
    )
    batch_schema = arrow_schema(schema)

    def select_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for agg in map(CandidateAggregator, _align_batches_to_groups(batches)):
            metrics = score_fn(agg)
            group_keys, ranks, indices = agg.best(metrics[0], n)
            columns = [
                *group_keys.columns,
                ranks,
                agg.photos[indices] + ids.first,
                *(values[indices] for values in metrics),
            ]
            yield pa.record_batch(columns, schema=batch_schema)

    partitioned = with_part.repartition(tasks, "key", "part").sortWithinPartitions(
        "key", "part"
    )
    top_candidates = materialize(partitioned.mapInArrow(select_top_n, schema))
    if is_salted:
        merged = top_per_group(
            top_candidates.where("part > 0"),
            ["key"],
            [desc(metric_cols[0]), "photo_id"],
            n,
        )
        top_candidates = top_candidates.where("part = 0").unionByName(
            materialize(merged)
        )
    return top_candidates.drop("part")
