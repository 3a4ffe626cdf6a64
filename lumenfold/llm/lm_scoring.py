"""Fit a probabilistic suffix tree to all tokens of a corpus and use it to score documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, pmod, xxhash64

from lumenfold.llm.arrays import GOLDEN_GAMMA, from_list, lengths_to_offsets, row_sums
from lumenfold.llm.corpus import Columns, lean_workers
from lumenfold.llm.exchange import settle, share
from lumenfold.llm.lm_training import (
    BRANCH_TOKENS,
    build_retained_entries,
    get_num_shuffle_rounds,
)
from lumenfold.llm.record_tables import (
    LookupRequest,
    look_up,
    map_each_row,
    count_records,
    unpack_records,
)
from lumenfold.llm.suffix_tree import (
    ENTRY_DTYPE,
    DivergenceTest,
    Smoothing,
    successor_key,
)
from lumenfold.llm.word_ids import NO_WORD, Tokens, Vocabulary, WordCounts, split_words
from lumenfold.operators.sets import union_by_name
from lumenfold.sources.folders import temporary_folder
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store

FILTER_WORDS = 2**20
_TWO_BIT_MASKS = np.array(
    [1 << i | 1 << j for i in range(64) for j in range(64)], np.uint64
)
_SCORING_WAVES = 2
# Scores are summed in fixed point with this resolution, so they do not depend on how the corpus is partitioned.
_SCORE_UNIT = 2.0**-34

_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_METADATA_SCHEMA = (
    "counts array<bigint>, words array<bigint>, discount double, max_depth int"
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree. The vocabulary and `entries` are tables that grow with the corpus.

    On a newly fitted model, `training` holds the training documents as chunks of word ids.
    """

    vocabulary: Vocabulary
    entries: DataFrame
    discount: float
    max_depth: int
    training: DataFrame | None = None


@lean_workers()
def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 4,
    min_probability: float = 0.0,
    min_divergence: float = 0.02,
    discount: float = 0.9,
    branch_tokens: int = BRANCH_TOKENS,
) -> SuffixTreeModel:
    """Fit a probabilistic suffix tree to every token of `docs` (doc_id, text).

    A context of up to `max_depth` words is retained if it occurs at least twice (the minimum testable count) and
    its next-word distribution diverges from its parent's by `min_divergence` nats. For a smaller model, set
    `min_probability` to the fraction of all tokens a context must precede. Every successor of a retained context
    is counted, however rare. Duplicate rows are counted once. With empty input, every token gets probability 1.

    A context's tokens are shuffled to a single task only if there are fewer than about `branch_tokens`. This
    setting does not affect the fitted model.
    """
    if not 0 < discount <= 1 or max_depth < 1:
        raise ValueError(
            "the discount must be above 0 and at most 1, and contexts need at least one word"
        )
    with temporary_folder(docs.sparkSession) as scratch:
        tokenized_df = settle(split_words(docs), scratch / "split")
        vocabulary = Vocabulary.of(tokenized_df)
        chunks_df = vocabulary.number(tokenized_df)
    word_counts = vocabulary.counts
    criterion = DivergenceTest(
        Smoothing(word_counts, discount),
        max(min_probability * word_counts.tokens, 2),
        min_divergence,
    )
    entries_df = build_retained_entries(chunks_df, criterion, max_depth, branch_tokens)
    return SuffixTreeModel(vocabulary, entries_df, discount, max_depth, chunks_df)


def save_suffix_tree(
    model: SuffixTreeModel, store: Store, name: str = "suffix_tree"
) -> None:
    """Publish the model's tables as a single version, so readers never mix tables from different training runs."""
    histogram = model.vocabulary.counts
    settings_df = from_rows(
        store.spark,
        [(histogram.counts, histogram.words, float(model.discount), model.max_depth)],
        _METADATA_SCHEMA,
    )

    def write_tables(staging_path: str) -> None:
        for table_name, df in {
            "settings": settings_df,
            "words": model.vocabulary.table,
            "entries": model.entries,
        }.items():
            df.write.parquet(f"{staging_path}/{table_name}")

    store.publish_with(name, write_tables)


def load_suffix_tree(store: Store, name: str = "suffix_tree") -> SuffixTreeModel:
    spark = store.spark
    path = store.current_path(name)
    *histogram, discount, max_depth = spark.read.parquet(f"{path}/settings").first()
    words_df, entries_df = (
        spark.read.parquet(f"{path}/{table_name}")
        for table_name in ("words", "entries")
    )
    return SuffixTreeModel(
        Vocabulary(words_df, WordCounts(*np.array(histogram, np.int64))),
        entries_df,
        discount,
        max_depth,
    )


def _bloom_filter_bits(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's Bloom filter word index and two-bit mask, from the top 32 bits of a multiplicative hash."""
    hashes = contexts * GOLDEN_GAMMA
    hashes >>= 32
    hashes = hashes.view(np.int64)
    return hashes >> 12 & FILTER_WORDS - 1, _TWO_BIT_MASKS.take(hashes & 2**12 - 1)


def _build_context_bloom_filter(entries_df: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter of the retained contexts. False positives climb beyond about 10M contexts."""

    def compute_masks(row: pa.RecordBatch) -> Iterator[Columns]:
        records = unpack_records(row, ENTRY_DTYPE)
        word_indices, masks = _bloom_filter_bits(records["key"][records["types"] > 0])
        yield word_indices, masks.view(np.int64)

    merged_masks = (
        map_each_row(entries_df, compute_masks, "word int, bits bigint")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.uint64)
    bloom_filter[merged_masks[0].to_numpy()] = (
        merged_masks[1].to_numpy().view(np.uint64)
    )
    return bloom_filter


@dataclass(frozen=True)
class _Scorer:
    smoothing: Smoothing
    max_depth: int
    context_filter: np.ndarray

    def _may_be_retained(self, contexts: np.ndarray) -> np.ndarray:
        word_indices, masks = _bloom_filter_bits(contexts)
        return self.context_filter.take(word_indices) & masks == masks

    def question(self, chunk: pa.Table, min_count: int) -> LookupRequest:
        """Build a lookup request for each token's possibly retained contexts and its successor count in each."""
        tokens = Tokens.of(chunk, self.smoothing.words)
        levels = list(tokens.contexts(self.max_depth, self._may_be_retained))
        keys = [
            arr
            for positions, contexts in levels
            for arr in (contexts, successor_key(contexts, tokens.ids[positions]))
        ]

        def compute_scores(entries: np.ndarray) -> Columns:
            root_probs = self.smoothing.at_root(tokens.ids)
            offsets = lengths_to_offsets(tokens.lengths)
            probs = root_probs.copy()
            results = np.split(entries, np.cumsum([len(arr) for arr in keys[:-1]]))
            for (positions, _), contexts, successors in zip(
                levels, results[::2], results[1::2], strict=True
            ):
                retained = np.flatnonzero(contexts["count"])
                counts = np.maximum(successors["count"][retained], min_count)
                context_stats = (
                    counts,
                    contexts["count"][retained],
                    contexts["types"][retained],
                )
                probs[positions[retained]] = self.smoothing.in_context(
                    *context_stats, probs[positions[retained]]
                )
            quantized_scores = (
                np.rint(np.log10(p) / _SCORE_UNIT).astype(np.int64)
                for p in (root_probs, probs)
            )
            return (
                from_list(chunk["doc_ids"])[0],
                tokens.lengths,
                row_sums((tokens.ids != NO_WORD).astype(np.int64), offsets),
                np.full(len(tokens.lengths), self.smoothing.words.tokens),
                *(
                    row_sums(scores, offsets) * _SCORE_UNIT
                    for scores in quantized_scores
                ),
            )

        return np.concatenate(keys), compute_scores


@lean_workers()
def score_documents(
    docs: DataFrame, model: SuffixTreeModel, *, with_training: bool = False
) -> DataFrame:
    """Return a log10 probability `score` for each of `docs` (doc_id, text), using each token's longest retained context.

    `base_score` uses only the root context, `n_tokens` counts the words plus the end token, `n_known` counts the
    tokens seen in training, and `train_tokens` is the training corpus size. `with_training` also scores a newly
    fitted model's training documents without re-reading them; their ids must not overlap with those in `docs`.

    A null or blank text has only the end token. Long texts are not truncated, and duplicate rows are counted once.
    """
    with temporary_folder(docs.sparkSession) as scratch:
        chunks_df = model.vocabulary.number(
            settle(split_words(docs), scratch / "split")
        )
    repeated_df = model.entries.where("NOT once")
    scorer = _Scorer(
        Smoothing(model.vocabulary.counts, model.discount),
        model.max_depth,
        _build_context_bloom_filter(repeated_df),
    )
    broadcast_scorer = share(docs.sparkSession, scorer)

    def score_chunks(
        chunks_df: DataFrame, entries_df: DataFrame, min_count: int
    ) -> Iterator[DataFrame]:
        for round_idx in range(
            num_rounds := get_num_shuffle_rounds(
                count_records(chunks_df), _SCORING_WAVES, count_records(entries_df)
            )
        ):
            round_df = chunks_df.where(pmod(xxhash64("chunk"), num_rounds) == round_idx)
            yield settle(
                look_up(
                    round_df,
                    lambda chunk: broadcast_scorer.value.question(chunk, min_count),
                    entries_df,
                    ENTRY_DTYPE,
                    _SCORES_SCHEMA,
                )
            )

    # A training token occurs at least once after each of its contexts, so singleton entries need not be looked up.
    training_scores = (
        score_chunks(model.training, repeated_df, 1) if with_training else ()
    )
    return union_by_name(*score_chunks(chunks_df, model.entries, 0), *training_scores)
