"""Task-local operations on a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context: the last few words before a token. A context's parent drops its oldest word. The fitted
tree is a table of `ENTRY_DTYPE` records, one for each retained context and one for each word that followed it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from lumenfold.llm.word_ids import Tokens, WordCounts

ROOT = 0
STATE_BITS = 24

# A context entry counts the tokens and distinct `types` that followed it. A `successor_key` entry only has a count.
ENTRY_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8"), ("types", "<i8")])


def successor_key(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the key of each (context, word) pair. It differs from the context's key even for an unknown word."""
    return contexts + words + 1


@dataclass(frozen=True)
class Smoothing:
    """Absolute discounting that interpolates a context's distribution with its parent's.

    The root uses add-one smoothing over the known vocabulary plus one token for unknown words.
    """

    words: WordCounts
    discount: float

    def at_root(self, ids: np.ndarray) -> np.ndarray:
        return (self.words.of(ids) + 1) / (self.words.tokens + self.words.types + 1)

    def in_context(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        types: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        return (
            np.maximum(counts - self.discount, 0) + self.discount * types * parent_probs
        ) / totals

    def left_out_at_root(self, ids: np.ndarray) -> np.ndarray:
        return self.words.of(ids) / (self.words.tokens + self.words.types)

    def left_out(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        types: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the leave-one-out `in_context` probability, excluding the training token from its own counts."""
        return self.in_context(
            counts - 1, totals - 1, types - (counts == 1), parent_probs
        )


@dataclass(frozen=True)
class DivergenceTest:
    """Pruning criterion. A context's gain is its token count times its Kullback-Leibler divergence from its parent.

    Probabilities are leave-one-out estimates, since otherwise any sparse context would appear to diverge. A context
    is retained if its parent is retained and its net gain, including that of its retained descendants, is positive.
    """

    smoothing: Smoothing
    min_count: float
    min_divergence: float

    def worth(self, gains: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the gains net of `min_divergence` nats per token and the Bayesian information criterion penalty."""
        penalty = (
            self.min_divergence * totals + np.log1p(self.smoothing.words.tokens) / 2
        )
        return np.where(totals >= self.min_count, gains - penalty, -np.inf)


@dataclass(frozen=True)
class Trunk:
    """The contexts with too many tokens for one task. State `s` has key `contexts[s]`; parents precede children.

    Their successors are counted by `pair_key` and bucketed by word, so a task sees every state for its words.
    """

    contexts: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray | None = None
    types: np.ndarray | None = None

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.contexts)

    def longest_states(self, tokens: Tokens) -> np.ndarray:
        states = np.full(len(tokens.ids), ROOT)
        for positions, contexts in tokens.contexts(
            self.depths.max(), lambda keys: self._index.get_indexer(keys) > ROOT
        ):
            states[positions] = self._index.get_indexer(contexts)
        return states

    @staticmethod
    def pair_key(words: np.ndarray, states: np.ndarray) -> np.ndarray:
        return words.astype(np.uint64) << STATE_BITS | states.astype(np.uint64)

    @staticmethod
    def pair_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> STATE_BITS, (keys & (2**STATE_BITS - 1)).view(np.int64)

    def left_out(
        self, pair_counts: np.ndarray, smoothing: Smoothing
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's leave-one-out probability in its state and the parent state, given key-sorted counts."""
        keys = pair_counts["key"].copy()
        words, states = self.pair_of(keys)
        probs = np.empty(len(keys))
        parent_probs = smoothing.left_out_at_root(words)
        for depth in range(1, self.depths.max() + 1):
            level = np.flatnonzero(self.depths[states] == depth)
            level_states = states[level]
            if depth > 1:
                parent_probs[level] = probs[
                    np.searchsorted(
                        keys, self.pair_key(words[level], self.parents[level_states])
                    )
                ]
            probs[level] = smoothing.left_out(
                pair_counts["count"][level],
                self.totals[level_states],
                self.types[level_states],
                parent_probs[level],
            )
        return probs, parent_probs

    def retained(self, gains: np.ndarray, criterion: DivergenceTest) -> np.ndarray:
        """Return a mask of the states retained by pruning. `gains` must include the net gain of non-trunk subtrees."""
        net_gains = criterion.worth(gains, self.totals)
        levels = [
            np.flatnonzero(self.depths == depth)
            for depth in range(1, self.depths.max() + 1)
        ]
        for level in reversed(levels):
            np.add.at(net_gains, self.parents[level], np.maximum(net_gains[level], 0))
        is_retained = (net_gains > 0) | (self.depths == 0)
        for level in levels:
            is_retained[level] &= is_retained[self.parents[level]]
        return is_retained
