"""Build the suffix tree contexts beyond the trunk, within a single task.

A branch starts where a token's history leaves the trunk: a rare context plus all longer contexts that have it as a
suffix. The token is shuffled to that branch as a visit record, which holds its leave-one-out probability in the trunk.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from lumenfold.llm.arrays import build_records
from lumenfold.llm.suffix_tree import (
    ENTRY_DTYPE,
    ROOT,
    DivergenceTest,
    Trunk,
    successor_key,
)
from lumenfold.llm.word_ids import NO_WORD, extend_contexts

# A branch entry. `stem` is the trunk state that the branch is attached to.
BRANCH_ENTRY_DTYPE = np.dtype([*ENTRY_DTYPE.descr, ("stem", "<u4")])


def make_visit_dtype(id_dtype: np.dtype, max_depth: int) -> np.dtype:
    """Return the visit record dtype, in which `older` holds the words that precede `state`.

    At the root, the probability can be derived from the word, so `chance` is stored as 0.
    """
    return np.dtype(
        [
            ("word", id_dtype),
            ("state", "<u4"),
            ("chance", "<f8"),
            ("older", id_dtype, (max_depth,)),
        ]
    )


class _Level(NamedTuple):
    """The contexts at one depth beyond the trunk, and their distinct (context, next word) pairs."""

    keys: np.ndarray
    totals: np.ndarray
    types: np.ndarray
    parents: np.ndarray
    stems: np.ndarray
    worth: np.ndarray
    pair_contexts: np.ndarray
    pair_keys: np.ndarray
    pair_counts: np.ndarray


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code of each value and, for each distinct value, the index of one occurrence and its count."""
    codes, uniques = pd.factorize(values)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(values))
    return codes, unique_idx, np.bincount(codes)


def _build_levels(
    trunk: Trunk, visits: np.ndarray, test: DivergenceTest
) -> list[_Level]:
    """Build one level per depth, extending only the contexts that are frequent enough to be tested."""
    words = visits["word"].copy()
    stems = visits["state"].copy()
    smoothing = test.smoothing
    visit_idx = np.arange(len(visits))
    contexts = trunk.contexts[stems]
    nodes = np.zeros(len(visits), np.int64)
    probs = np.where(stems == ROOT, smoothing.left_out_at_root(words), visits["chance"])
    levels = []
    for prev_words in visits["older"].T:
        active = np.flatnonzero(prev_words[visit_idx] != NO_WORD)
        visit_idx = visit_idx[active]
        probs = probs[active]
        parent_nodes = nodes[active]
        contexts = extend_contexts(contexts[active], prev_words[visit_idx])
        nodes, unique_idx, totals = _factorize(contexts)
        keys = contexts[unique_idx]
        parents = parent_nodes[unique_idx]
        node_stems = stems[visit_idx[unique_idx]]

        frequent = np.flatnonzero(totals[nodes] >= test.min_count)
        visit_idx = visit_idx[frequent]
        contexts = contexts[frequent]
        nodes = nodes[frequent]
        probs = probs[frequent]
        pair_keys = successor_key(contexts, words[visit_idx])
        pair_codes, unique_idx, counts = _factorize(pair_keys)
        pair_nodes = nodes[unique_idx]
        backoff_probs = probs[unique_idx]
        types = np.bincount(pair_nodes, minlength=len(totals))
        pair_probs = smoothing.left_out(
            counts, totals[pair_nodes], types[pair_nodes], backoff_probs
        )
        gain = test.worth(
            np.bincount(
                pair_nodes, counts * np.log(pair_probs / backoff_probs), len(totals)
            ),
            totals,
        )
        levels.append(
            _Level(
                keys,
                totals,
                types,
                parents,
                node_stems,
                gain,
                pair_nodes,
                pair_keys[unique_idx],
                counts,
            )
        )
        probs = pair_probs[pair_codes]
    return levels


def build_branches(
    trunk: Trunk, visits: np.ndarray, test: DivergenceTest
) -> tuple[np.ndarray, np.ndarray]:
    """Build and prune branches, returning the retained `BRANCH_ENTRY_DTYPE` records and the total gain per stem.

    `visits` must contain every visit of the branches being built.
    """
    levels, retained, entries = _build_levels(trunk, visits, test), np.ones(1, bool), []
    for depth in range(len(levels) - 1, 0, -1):
        np.add.at(
            levels[depth - 1].worth,
            levels[depth].parents,
            np.maximum(levels[depth].worth, 0),
        )
    for level in levels:
        retained = (level.worth > 0) & retained[level.parents]
        contexts = (
            column[retained]
            for column in (level.keys, level.totals, level.types, level.stems)
        )
        pair_idx = np.flatnonzero(retained[level.pair_contexts])
        pair_nodes = level.pair_contexts[pair_idx]
        entries += [
            build_records(BRANCH_ENTRY_DTYPE, *contexts),
            build_records(
                BRANCH_ENTRY_DTYPE,
                level.pair_keys[pair_idx],
                level.pair_counts[pair_idx],
                0,
                level.stems[pair_nodes],
            ),
        ]
    return np.concatenate(entries), np.bincount(
        levels[0].stems, np.maximum(levels[0].worth, 0)
    )
