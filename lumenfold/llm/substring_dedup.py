"""Exact deduplication of long substrings (Lee et al., 2022), by suffix sorting in independent shards.

A *window* is the substring of `min_bytes` bytes at some position. Its *anchor* (minimizer) is the smallest hash
of its n-grams, so equal windows have equal anchors, and adjacent windows usually share one. A *segment* is a
run of windows with the same anchor. The job has three steps:

1. Count anchors without shuffling any text. A segment with a unique anchor cannot contain a duplicate.
2. Shuffle the remaining segments by anchor. Each shard sorts its suffixes blockwise with a difference cover,
   which makes equal windows adjacent, and marks all but the first occurrence.
3. Remove the marked windows from their documents.

Hashes determine only where bytes are compared, never whether they are equal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from lumenfold.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    run_start_mask,
    find,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    slices,
    to_binary,
    to_list,
)
from lumenfold.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    prepare_documents,
    map_chunks,
    map_columns,
    total_text_bytes,
)
from lumenfold.llm.exchange import (
    BLOCKS_SCHEMA,
    BUCKET_RECORDS,
    by_bucket,
    partition_by_key,
    from_blocks,
    find_duplicate_keys,
    settle,
    share,
    task_count,
    to_blocks,
)
from lumenfold.llm.suffix_sort import find_duplicate_positions
from lumenfold.sources.folders import temporary_folder

SHARD_BYTES = 8 * 2**20
HOT_ANCHOR_SEGMENTS = 2**16
_MAX_HOT_ANCHORS = 2**22
_TILE_WINDOWS = 2**15
_SPLIT_WINDOWS = 2**16

_SEGMENT = np.dtype(
    [
        ("key", "<u8"),
        ("windows", "<u4"),
        ("start", "<u4"),
        ("weight", "<u4"),
        ("id", "<i8"),
    ]
)
_MARK = np.dtype([("start", "<u4"), ("end", "<u4"), ("id", "<i8")])
_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>, kept binary"


def _choose_gram_bytes(min_bytes: int) -> int:
    """Choose the n-gram size: a power of two from 8 to 32, at most half the window where possible."""
    return min(32, max(8, 2 ** (min_bytes.bit_length() - 2)))


def _find_anchors(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and a mask of windows ending in their anchor."""
    gram_bytes = _choose_gram_bytes(min_bytes)
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    ends_with_anchor = np.zeros(len(data) + 1, bool)
    for tile_start in range(0, len(data) - min_bytes + 1, _TILE_WINDOWS):
        tile = data[tile_start : tile_start + _TILE_WINDOWS + min_bytes - 1]
        gram_hashes = mix64(np.ndarray(len(tile) - 7, "<u8", tile, strides=(1,)))
        width = 8
        while width < gram_bytes:
            gram_hashes = (
                gram_hashes[:-width] * (GOLDEN_GAMMA + np.uint64(width))
                + gram_hashes[width:]
            )
            width = 2 * width
        min_hashes = gram_hashes
        while width < min_bytes:
            step = min(width - gram_bytes + 1, min_bytes - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        positions.append(tile_start + run_starts)
        anchors.append(min_hashes[run_starts])
        ends_with_anchor[tile_start : tile_start + len(min_hashes)] = (
            min_hashes == gram_hashes[min_bytes - gram_bytes :]
        )
    is_run_start = run_start_mask(anchors := np.concatenate(anchors))
    return (
        np.concatenate(positions)[is_run_start],
        anchors[is_run_start],
        ends_with_anchor,
    )


def _build_segments(chunk: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Group a chunk's windows into segments of at most `min_bytes` windows.

    A segment in which the anchor recurs may itself contain duplicate windows, so it gets weight 2.
    """
    data, offsets = from_binary(chunk["text"])
    positions, anchors, ends_with_anchor = _find_anchors(data, min_bytes)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([positions, offsets, window_ends]))
    segment_counts = -(-np.diff(boundaries) // min_bytes)
    starts = (
        np.repeat(boundaries[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * min_bytes
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    ends_with_anchor[starts] = False
    in_bounds = starts < window_ends[doc_indices]

    segments = np.zeros(np.count_nonzero(in_bounds), _SEGMENT)
    segments["windows"] = np.diff(starts, append=len(data))[in_bounds]
    segments["weight"] = 1 + np.logical_or.reduceat(ends_with_anchor, starts)[in_bounds]
    starts = starts[in_bounds]
    doc_indices = doc_indices[in_bounds]
    segments["key"] = anchors[np.searchsorted(positions, starts, "right") - 1]
    segments["id"], segments["start"] = (
        chunk["doc_id"].to_numpy()[doc_indices],
        starts - offsets[doc_indices],
    )
    return segments


def _group_by_document(
    blocks: DataFrame, num_buckets: int, record_dtype: np.dtype, name: str
) -> DataFrame:
    """Collect each document's records into one row. `blocks` must be bucketed by the records' `id`."""

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = from_blocks(batches, record_dtype)
        records = records.take(np.argsort(records["id"]))
        offsets = run_offsets(records["id"])
        yield records["id"][offsets[:-1]], to_binary(records, offsets)

    return map_columns(
        by_bucket(blocks, num_buckets), group_partition, f"doc_id bigint, {name} binary"
    )


def _count_anchors(
    texts: DataFrame, num_buckets: int, min_bytes: int, hot_segments: int
) -> DataFrame:
    """Return blocks of segments with a repeated anchor, bucketed by document, plus (anchor, total) for hot anchors."""

    def partition_segments(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield partition_by_key(_build_segments(chunk, min_bytes), num_buckets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        segments, anchors, totals = find_duplicate_keys(from_blocks(batches, _SEGMENT))
        bucket_ids, blocks = to_blocks(
            segments, hash_to_bucket(segments["id"], num_buckets)
        )
        yield bucket_ids, blocks, pa.nulls(len(blocks)), pa.nulls(len(blocks))
        hot_indices = np.flatnonzero(totals >= hot_segments)
        yield pa.nulls(len(hot_indices)), pa.nulls(len(hot_indices)), anchors[
            hot_indices
        ].view(np.int64), totals[hot_indices]

    partitioned_df = by_bucket(
        map_chunks(
            texts.sortWithinPartitions("doc_id"), partition_segments, BLOCKS_SCHEMA
        ),
        num_buckets,
    )
    return map_columns(
        partitioned_df, count_partition, f"{BLOCKS_SCHEMA}, anchor bigint, total bigint"
    )


def _build_shard_rows(
    segments: np.ndarray, contents: list[bytes], num_shards: int
) -> Columns:
    """Assign segments to shards. Exact duplicates need no comparison, so they are routed by document without content."""
    first_seen = {}
    is_duplicate = np.array(
        [first_seen.setdefault(content, i) != i for i, content in enumerate(contents)],
        bool,
    )
    shard_ids = hash_to_bucket(
        np.where(is_duplicate, segments["id"].astype(np.uint64), segments["key"]),
        num_shards,
    )
    fields = (segments[name].astype(np.int64) for name in ("id", "start", "windows"))
    return shard_ids, *fields, pa.array(contents, pa.binary(), mask=is_duplicate)


def _route_segments(
    chunk: pa.RecordBatch, min_bytes: int, hot_anchors: np.ndarray, num_shards: int
) -> Iterator[Columns]:
    """Route segments to shards by anchor. To avoid skew, each window of a hot anchor is routed by its own hash."""
    data, offsets = from_binary(chunk["text"])
    segments = from_binary(chunk["segments"], _SEGMENT)[0]
    segments = segments.take(np.lexsort((segments["start"], segments["id"])))
    doc_ids = chunk["doc_id"].to_numpy()
    text = data.tobytes()
    doc_order = np.argsort(doc_ids)

    def extract_contents(subset: np.ndarray) -> list[bytes]:
        starts = (
            offsets[doc_order[np.searchsorted(doc_ids[doc_order], subset["id"])]]
            + subset["start"]
        )
        ends = starts + subset["windows"] + min_bytes - 1
        return [
            text[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    is_hot = find(hot_anchors, segments["key"]) >= 0
    yield _build_shard_rows(
        segments[~is_hot], extract_contents(segments[~is_hot]), num_shards
    )
    skewed_segments = segments[is_hot]
    for batch_start, batch_end in slices(
        lengths_to_offsets(skewed_segments["windows"]), _SPLIT_WINDOWS
    ):
        batch = skewed_segments[batch_start:batch_end]
        windows = np.repeat(batch, batch["windows"])
        windows["start"], windows["windows"] = (
            concat_ranges(batch["start"], batch["windows"]),
            1,
        )
        window_contents = extract_contents(windows)
        windows["key"] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, window_contents),
            np.uint64,
            len(window_contents),
        )
        yield _build_shard_rows(windows, window_contents, num_shards)


def _build_marks(
    doc_ids: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, min_bytes: int
) -> np.ndarray:
    marks = np.zeros(len(starts), _MARK)
    marks["id"], marks["start"], marks["end"] = (
        doc_ids,
        starts,
        starts + window_counts + min_bytes - 1,
    )
    return marks


def _mark_shard(rows: pa.Table, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield the byte ranges covered by a shard's duplicate windows."""
    location_columns = ("doc_id", "start", "windows")
    duplicate_rows = rows.filter(rows["content"].is_null())
    yield _build_marks(
        *(duplicate_rows[name].to_numpy() for name in location_columns), min_bytes
    )

    rows = rows.drop_null().sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids, starts, window_counts = (
        rows[name].to_numpy() for name in location_columns
    )
    text, offsets = from_binary(rows["content"])
    duplicate_positions = find_duplicate_positions(
        text, concat_ranges(offsets[:-1], window_counts), min_bytes
    )
    run_bounds = run_offsets(duplicate_positions - np.arange(len(duplicate_positions)))
    run_starts = duplicate_positions[run_bounds[:-1]]
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    yield _build_marks(
        doc_ids[row_indices],
        starts[row_indices] + run_starts - offsets[row_indices],
        np.diff(run_bounds),
        min_bytes,
    )


def _mark_repeats(
    texts: DataFrame,
    anchor_counts: DataFrame,
    num_buckets: int,
    min_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the byte ranges to remove (`marks`) for each document with duplicate windows."""
    spark = texts.sparkSession
    segment_count = (
        anchor_counts.agg(F.sum(length("records"))).first()[0] or 0
    ) // _SEGMENT.itemsize
    num_shards = task_count(
        spark,
        segment_count * (3 * min_bytes - _choose_gram_bytes(min_bytes)) // 2,
        shard_bytes,
    )
    # The totals sum to at most twice the segment count, which bounds how many anchors pass this filter.
    hot_anchors_df = anchor_counts.where(
        col("total") > 2 * segment_count // _MAX_HOT_ANCHORS
    ).select("anchor")
    hot_anchors = share(
        spark, np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64))
    )

    def route_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        return _route_segments(chunk, min_bytes, hot_anchors.value, num_shards)

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if shard_batches := list(batches):
            marks = np.concatenate(
                list(_mark_shard(pa.Table.from_batches(shard_batches), min_bytes))
            )
            yield to_blocks(marks, hash_to_bucket(marks["id"], num_buckets))

    candidates_df = _group_by_document(
        anchor_counts.select("bucket", "records").dropna(),
        num_buckets,
        _SEGMENT,
        "segments",
    )
    schema = "bucket int, doc_id bigint, start bigint, windows bigint, content binary"
    # A segment's shard depends on the duplicates in its chunk, so a retried task must produce the same chunks.
    sorted_df = texts.join(candidates_df, "doc_id").sortWithinPartitions("doc_id")
    routed_df = map_chunks(sorted_df, route_chunk, schema, CHUNK_BYTES // 2)
    return _group_by_document(
        map_columns(by_bucket(routed_df, num_shards), mark_partition, BLOCKS_SCHEMA),
        num_buckets,
        _MARK,
        "marks",
    )


def _remove_marked_spans(chunk: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = from_binary(chunk["text"])
    marks, mark_offsets = from_binary(chunk["marks"].fill_null(b""), _MARK)
    doc_indices = offsets_to_row_indices(mark_offsets)
    order = np.argsort(offsets[doc_indices] + marks["start"])
    starts = offsets[doc_indices] + marks["start"][order]
    running_max_end = np.maximum.accumulate(offsets[doc_indices] + marks["end"][order])
    is_span_start = run_start_mask(doc_indices) | (starts > np.roll(running_max_end, 1))
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    removed_lengths = row_sums(ends - starts, span_offsets)
    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    retained_bytes = to_binary(
        retained_bytes, offsets - lengths_to_offsets(removed_lengths)
    )
    yield chunk["doc_id"], np.diff(offsets), removed_lengths, to_list(
        spans, span_offsets
    ), retained_bytes


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
    hot_segments: int = HOT_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every substring of `min_bytes` UTF-8 bytes that also occurs earlier.

    Earlier means a smaller `doc_id`, or an earlier start in the same document; matches may overlap, but
    never cross documents. The result has `n_bytes`, `n_removed`, the maximal removed `spans` as half-open
    byte ranges, and the `kept` bytes. A span boundary may split a multibyte character.

    Each task sorts about `shard_bytes` of text. An anchor with at least `hot_segments` segments is spread over all
    shards; neither setting affects the result. Null texts are treated as empty, texts shorter than `min_bytes`
    are unchanged, long texts are not truncated, and duplicate rows count once.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = prepare_documents(docs)
    expected_segments = (
        2 * total_text_bytes(texts) // (min_bytes - _choose_gram_bytes(min_bytes) + 2)
    )
    num_buckets = task_count(docs.sparkSession, expected_segments, BUCKET_RECORDS)
    with temporary_folder(docs.sparkSession) as temp_dir:
        anchor_counts = settle(
            _count_anchors(texts, num_buckets, min_bytes, hot_segments),
            temp_dir / "anchors",
        )
        marks = settle(
            _mark_repeats(texts, anchor_counts, num_buckets, min_bytes, shard_bytes)
        )
    return map_chunks(
        texts.join(marks, "doc_id", "left"), _remove_marked_spans, _RESULT
    )
