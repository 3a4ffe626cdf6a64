"""Test every context in a corpus of word ids and retain the entries of those that pass the divergence test.

The trunk (the most frequent contexts) is counted by (context, word) pair, with partial aggregation before the shuffle.
Every other context belongs to a branch of bounded size, which a single task builds from its tokens' visit records.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from lumenfold.llm.arrays import hash_to_bucket, find, build_records
from lumenfold.llm.corpus import Columns, map_columns
from lumenfold.llm.exchange import BUCKET_RECORDS, by_bucket, settle, share, task_count
from lumenfold.llm.rare_contexts import (
    BRANCH_ENTRY_DTYPE,
    build_branches,
    make_visit_dtype,
)
from lumenfold.llm.record_tables import (
    COUNT,
    DEALT,
    RECORDS,
    LookupRequest,
    read_all_records,
    pack_by_bucket,
    look_up,
    map_each_row,
    pack_records,
    sum_by_key,
    unpack_records,
)
from lumenfold.llm.suffix_tree import (
    ENTRY_DTYPE,
    ROOT,
    STATE_BITS,
    DivergenceTest,
    Trunk,
    successor_key,
)
from lumenfold.llm.word_ids import (
    CHUNKS_SCHEMA,
    EMPTY_CONTEXT,
    NO_WORD,
    Tokens,
    extend_contexts,
)
from lumenfold.operators.sets import union_by_name
from lumenfold.sources.folders import Folder, temporary_folder

BRANCH_TOKENS = 2**18
MAX_TRUNK_STATES = 2 ** (STATE_BITS - 1)
# Expected number of samples of a context with `branch_tokens` tokens when sampling to find the trunk.
_SAMPLED_PER_BRANCH = 64
_WAVE_TOKENS = 2**22
_VISIT_WAVES = 4

# Words that follow a context only once are stored in separate rows, flagged by `once`.
ENTRIES = f"{RECORDS}, once boolean"
_CHANCE = np.dtype([("key", "<u8"), ("chance", "<f8")])
# A token assigned to a branch. Positions are delta-encoded: `gap` is the distance from the previous token in its wave.
_PLACED = np.dtype([("gap", "<u4"), ("state", "<u4"), ("chance", "<f8")])
_BY_STATE = "states array<bigint>, amounts array<double>"


def get_num_shuffle_rounds(
    num_tokens: int, most: int, num_table_records: int = 0
) -> int:
    """Return the number of rounds (waves) to split a shuffle into, capped at `most`.

    Per-token shuffle data is several times larger than the ids, so only one round is kept on disk at a time.
    Each round reshuffles the table it joins with, which is not worthwhile if that table is the larger side.
    """
    return min(num_tokens // max(_WAVE_TOKENS, num_table_records) + 1, most)


def _find_trunk(
    chunks: DataFrame, test: DivergenceTest, max_depth: int, branch_tokens: int
) -> Trunk:
    """Find the contexts with roughly `branch_tokens / 2` tokens or more, so that no other reaches `branch_tokens`.

    Frequencies are estimated from a random token sample, which only affects where a context is counted and tested.
    Each context needs a minimum sample count; `branch_tokens` is raised if more than `MAX_TRUNK_STATES` could qualify.
    """
    vocab = test.smoothing.words
    branch_tokens = max(branch_tokens, 2 * max_depth * vocab.tokens / MAX_TRUNK_STATES)
    sample_rate = min(_SAMPLED_PER_BRANCH / branch_tokens, 1)
    vocab_bc = share(chunks.sparkSession, vocab)

    def sample_contexts(chunk: pa.RecordBatch) -> Iterator[Columns]:
        tokens = Tokens.of(chunk, vocab_bc.value)
        rng = np.random.default_rng(chunk["chunk"][0].as_py() % 2**64)
        sampled = np.flatnonzero(rng.random(len(tokens.ids)) < sample_rate)
        parents = np.full(len(tokens.ids), EMPTY_CONTEXT)
        for depth, (positions, contexts) in enumerate(
            tokens.contexts(max_depth, lambda _: True, sampled), 1
        ):
            yield np.full(len(positions), depth), contexts.view(np.int64), parents[
                positions
            ].view(np.int64)
            parents[positions] = contexts

    sample_df = map_each_row(
        chunks, sample_contexts, "depth int, context bigint, parent bigint"
    )
    frequent = (
        sample_df.groupBy(*sample_df.columns)
        .count()
        .where(col("count") >= max(sample_rate * branch_tokens / 2, 2))
    )
    frequent = frequent.toArrow().sort_by(
        [("depth", "ascending"), ("context", "ascending")]
    )
    contexts, parents = (
        np.append(EMPTY_CONTEXT, frequent[name].to_numpy().view(np.uint64))
        for name in ("context", "parent")
    )
    sort_order = np.argsort(contexts)
    return Trunk(
        contexts,
        sort_order[find(contexts[sort_order], parents)],
        np.append(0, frequent["depth"].to_numpy()),
    )


def _to_state_value_columns(state_values: np.ndarray) -> Columns:
    """Convert a dense array of per-state values to one sparse `_BY_STATE` row."""
    return [np.flatnonzero(state_values)], [state_values[state_values != 0]]


def _sum_by_state(rows: DataFrame, size: int) -> np.ndarray:
    sums = (
        rows.select(inline(arrays_zip("states", "amounts")))
        .groupBy("states")
        .sum("amounts")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _serialize_entries(entries: np.ndarray) -> Iterator[Columns]:
    for is_singleton in (False, True):
        yield *pack_records(
            entries.compress((entries["count"] == 1) == is_singleton)
        ), [is_singleton]


def _count_trunk(
    chunks: DataFrame, trunk: Trunk, test: DivergenceTest, folder: Folder
) -> tuple[Trunk, DataFrame]:
    """Return the trunk with `totals` and `types` populated, and a table of how often each word follows each state."""
    spark = chunks.sparkSession
    num_states = len(trunk.contexts)
    vocab = test.smoothing.words
    trunk_vocab_bc = share(spark, (trunk, vocab))
    num_buckets = task_count(spark, vocab.tokens, 2 * BUCKET_RECORDS)

    def count_pairs(chunk: pa.RecordBatch) -> Iterator[Columns]:
        trunk, vocab = trunk_vocab_bc.value
        tokens, keys = Tokens.of(chunk, vocab), []
        ids = tokens.ids
        states = trunk.longest_states(tokens)
        while len(ids):
            ids = ids[states != ROOT]
            states = states[states != ROOT]
            keys.append(Trunk.pair_key(ids, states))
            states = trunk.parents[states]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield pack_by_bucket(
            build_records(COUNT, keys, counts),
            hash_to_bucket(keys >> STATE_BITS, num_buckets),
        )

    def compute_state_stats(row: pa.RecordBatch) -> Iterator[Columns]:
        pair_counts = unpack_records(row, COUNT)
        _, states = Trunk.pair_of(pair_counts["key"])
        yield _to_state_value_columns(
            np.concatenate(
                [
                    np.bincount(states, weights, num_states)
                    for weights in (pair_counts["count"], None)
                ]
            )
        )

    pairs_df = settle(
        sum_by_key(map_each_row(chunks, count_pairs, DEALT), num_buckets), folder
    )
    totals, types = (
        _sum_by_state(
            map_each_row(pairs_df, compute_state_stats, _BY_STATE), 2 * num_states
        )
        .astype(np.int64)
        .reshape(2, num_states)
    )
    return replace(trunk, totals=totals, types=types), pairs_df


@dataclass(frozen=True)
class _TreeBuilder:
    """Build steps that run after the trunk is counted. `shared` broadcasts the trunk and the divergence test."""

    shared: Broadcast
    id_type: np.dtype
    max_depth: int
    waves: int

    @property
    def placed_schema(self) -> str:
        """The chunk schema plus one column of `_PLACED` records per wave, so each wave can prune the others."""
        return ", ".join(
            [
                CHUNKS_SCHEMA,
                *(f"wave_{wave} struct<{RECORDS}>" for wave in range(self.waves)),
            ]
        )

    def trunk_chances(self, row: pa.RecordBatch) -> Iterator[Columns]:
        """Compute each counted pair's leave-one-out probability and its contribution to its state's gain."""
        (trunk, test), pair_counts = self.shared.value, unpack_records(row, COUNT)
        probs, backoff_probs = trunk.left_out(pair_counts, test.smoothing)
        gains = np.bincount(
            Trunk.pair_of(pair_counts["key"])[1],
            pair_counts["count"] * np.log(probs / backoff_probs),
        )
        yield *pack_records(
            build_records(_CHANCE, pair_counts["key"], probs)
        ), *_to_state_value_columns(gains)

    def place(self, chunk: pa.Table) -> LookupRequest:
        """Assign each token in a chunk its longest trunk state, its probability there, and its branch's wave."""
        trunk, test = self.shared.value
        tokens = Tokens.of(chunk, test.smoothing.words)
        states = trunk.longest_states(tokens)
        non_root = np.flatnonzero(states != ROOT)

        def add_wave_columns(lookup_results: np.ndarray) -> Columns:
            depths = trunk.depths[states]
            preceding_ids = tokens.before(np.arange(len(states)), depths + 1)
            has_branch = (preceding_ids != NO_WORD) & (depths < self.max_depth)
            waves = np.where(
                has_branch,
                hash_to_bucket(Trunk.pair_key(preceding_ids, states), self.waves),
                self.waves,
            )
            probs = np.zeros(len(states))
            columns = chunk.columns
            probs[non_root] = lookup_results["chance"]
            for positions in (
                np.flatnonzero(waves == wave) for wave in range(self.waves)
            ):
                assignments = build_records(
                    _PLACED,
                    np.diff(positions, prepend=0),
                    states[positions],
                    probs[positions],
                )
                columns.append(
                    pa.StructArray.from_arrays(
                        pack_records(assignments), ["count", "records"]
                    )
                )
            return columns

        return Trunk.pair_key(tokens.ids[non_root], states[non_root]), add_wave_columns

    def visits(self, num_buckets: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Build visit records for one wave's tokens (the `placed` column) and hash-partition them by branch."""
        trunk, test = self.shared.value
        assignments = unpack_records(
            pa.RecordBatch.from_struct_array(chunk["placed"]), _PLACED
        )
        tokens = Tokens.of(chunk, test.smoothing.words)
        positions = np.cumsum(assignments["gap"], dtype=np.int64)
        depths = trunk.depths[assignments["state"]]
        visit_dtype = make_visit_dtype(self.id_type, self.max_depth)
        visits = build_records(
            visit_dtype,
            tokens.ids[positions],
            assignments["state"],
            assignments["chance"],
            NO_WORD,
        )
        for level, preceding_ids in enumerate(visits["older"].T, 1):
            preceding_ids[:] = tokens.before(positions, depths + level) * (
                depths + level <= self.max_depth
            )
        yield pack_by_bucket(
            visits,
            hash_to_bucket(
                extend_contexts(
                    trunk.contexts[assignments["state"]], visits["older"][:, 0]
                ),
                num_buckets,
            ),
        )

    def grow(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trunk, test = self.shared.value
        entries, branch_gains = build_branches(
            trunk,
            read_all_records(batches, make_visit_dtype(self.id_type, self.max_depth)),
            test,
        )
        yield *pack_records(entries), *_to_state_value_columns(branch_gains)


def _entries(
    trunk: Trunk, pairs_df: DataFrame, branches_df: DataFrame, is_retained: np.ndarray
) -> DataFrame:
    """Return the `ENTRY_DTYPE` records of the retained trunk states and of the branches attached to them."""
    spark = pairs_df.sparkSession
    states = np.flatnonzero(is_retained)[1:]
    is_retained_bc = share(spark, is_retained)
    contexts_bc = share(spark, trunk.contexts)

    def build_trunk_entries(row: pa.RecordBatch) -> Iterator[Columns]:
        pair_counts = unpack_records(row, COUNT)
        word_ids, pair_states = Trunk.pair_of(pair_counts["key"])
        keys = successor_key(contexts_bc.value[pair_states], word_ids)
        return _serialize_entries(
            build_records(ENTRY_DTYPE, keys, pair_counts["count"], 0).compress(
                is_retained_bc.value[pair_states]
            )
        )

    def build_branch_entries(row: pa.RecordBatch) -> Iterator[Columns]:
        branch_entries = unpack_records(row, BRANCH_ENTRY_DTYPE)
        retained_entries = branch_entries.compress(
            is_retained_bc.value[branch_entries["stem"]]
        )
        return _serialize_entries(
            build_records(
                ENTRY_DTYPE, *(retained_entries[name] for name in ENTRY_DTYPE.names)
            )
        )

    context_entries = build_records(
        ENTRY_DTYPE, trunk.contexts[states], trunk.totals[states], trunk.types[states]
    )
    return union_by_name(
        spark.createDataFrame(
            pa.table(
                [*pack_records(context_entries), [False]],
                names=["count", "records", "once"],
            )
        ),
        map_each_row(pairs_df, build_trunk_entries, ENTRIES),
        map_each_row(branches_df, build_branch_entries, ENTRIES),
    )


def build_retained_entries(
    chunks: DataFrame, test: DivergenceTest, max_depth: int, branch_tokens: int
) -> DataFrame:
    """Return a materialized `ENTRIES` table for all contexts of up to `max_depth` words that pass the test."""
    spark = chunks.sparkSession
    vocab = test.smoothing.words
    num_waves = get_num_shuffle_rounds(vocab.tokens, _VISIT_WAVES)
    num_buckets = task_count(spark, ceil(vocab.tokens / num_waves), BUCKET_RECORDS // 2)
    scored_schema = f"{RECORDS}, {_BY_STATE}"
    with temporary_folder(spark) as temp_dir:
        trunk, pairs_df = _count_trunk(
            chunks,
            _find_trunk(chunks, test, max_depth, branch_tokens),
            test,
            temp_dir / "pairs",
        )
        builder = _TreeBuilder(
            share(spark, (trunk, test)), vocab.id_type, max_depth, num_waves
        )
        num_states = len(trunk.contexts)

        with temporary_folder(spark) as assignments_dir:
            with temporary_folder(spark) as probs_dir:
                probs_df = settle(
                    map_each_row(pairs_df, builder.trunk_chances, scored_schema),
                    probs_dir / "chances",
                )
                assignments_df = look_up(
                    chunks, builder.place, probs_df, _CHANCE, builder.placed_schema
                )
                assignments_df = settle(assignments_df, assignments_dir / "placed")
                gains = _sum_by_state(probs_df, num_states)
            wave_dfs = (
                assignments_df.selectExpr(*chunks.columns, f"wave_{wave} AS placed")
                for wave in range(num_waves)
            )
            visit_dfs = (
                map_each_row(df, partial(builder.visits, num_buckets), DEALT)
                for df in wave_dfs
            )
            branch_dfs = (
                map_columns(by_bucket(df, num_buckets), builder.grow, scored_schema)
                for df in visit_dfs
            )
            branches_df = union_by_name(
                *(
                    settle(df, temp_dir / f"wave-{wave}")
                    for wave, df in enumerate(branch_dfs)
                )
            )

        is_retained = trunk.retained(
            gains + _sum_by_state(branches_df, num_states), test
        )
        return settle(_entries(trunk, pairs_df, branches_df, is_retained))
