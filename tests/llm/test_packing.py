import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm.packing import assemble_sequences, pack_documents
from lumenfold.llm.packing_plan import SumIndex, best_fit_patterns, plan_patterns
from lumenfold.llm.queries import VOCABULARY, packed_sequences, packing_encoder
from tests.llm.brute_force import token_bytes
from tests.llm.prose import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows_equal, records

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=25)


def histogram_to_counts(histogram: dict, capacity: int = 40) -> np.ndarray:
    return np.array([histogram.get(length, 0) for length in range(capacity + 1)])


def sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


@given(histograms)
@settings(deadline=None)
def test_plan_assigns_every_piece_exactly_once(histogram):
    patterns = plan_patterns(histogram, 40)
    assert all(
        sum(pattern.lengths) <= 40 and pattern.sequences > 0 for pattern in patterns
    )
    assert (
        Counter(
            length
            for pattern in patterns
            for length in pattern.lengths * pattern.sequences
        )
        == histogram
    )


@given(histograms)
@settings(deadline=None)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    gaps = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=40)
        if best_gap < 40:
            gaps.remove(best_gap)
        gaps.append(best_gap - length)
    patterns = best_fit_patterns(histogram_to_counts(histogram))
    assert [
        40 - sum(pattern.lengths)
        for pattern in patterns
        for _ in range(pattern.sequences)
    ] == sorted(gaps)


@given(histograms)
@settings(deadline=None)
def test_sum_index_updates_when_lengths_are_exhausted(histogram):
    index = SumIndex(histogram_to_counts(histogram))
    for length, count in histogram.items():
        index.take(length, count)
        assert all(
            np.array_equal(ways, SumIndex(index.counts).ways[num_parts])
            for num_parts, ways in index.ways.items()
        )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), min_size=1, max_size=25),
    st.integers(0, 3),
    st.data(),
)
@settings(deadline=None, max_examples=500)
def test_sum_index_finds_most_balanced_feasible_complement(histogram, parts, data):
    first_length = data.draw(st.sampled_from(sorted(histogram)))
    gap = data.draw(st.integers(0, 40))
    eligible_lengths = sorted(
        (length for length in histogram if length <= first_length), reverse=True
    )
    candidates = (
        (first_length, *rest)
        for rest in combinations_with_replacement(eligible_lengths, parts)
        if sum(rest) == gap
    )
    expected = min(
        (lengths for lengths in candidates if Counter(lengths) <= Counter(histogram)),
        default=None,
    )
    assert (
        SumIndex(histogram_to_counts(histogram)).complement((first_length,), gap, parts)
        == expected
    )


@given(
    histograms | st.dictionaries(st.integers(10, 22), st.integers(1, 300), min_size=8)
)
@settings(deadline=None)
def test_plan_never_needs_more_sequences_than_best_fit(histogram):
    assert sequences(plan_patterns(histogram, 40)) <= sequences(
        best_fit_patterns(histogram_to_counts(histogram))
    )


def test_exact_complements_beat_best_fit_on_its_worst_case():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sequences(plan_patterns(histogram, 100)) == 9
    assert sequences(best_fit_patterns(histogram_to_counts(histogram, 100))) == 11


def test_long_pieces_without_exact_complement_are_packed_with_shorter_pieces():
    assert sequences(plan_patterns({58: 4, 40: 2, 30: 4}, 100)) == 5


def test_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = plan_patterns(histogram, 512)
    assert len(patterns) < 3 * 512
    assert (
        sequences(patterns)
        <= 1.0001 * sum(length * count for length, count in histogram.items()) / 512
    )
    with pytest.raises(ValueError, match="every piece"):
        plan_patterns({513: 1}, 512)


def expected_pieces(texts: dict, capacity: int) -> list[tuple]:
    return [
        (doc_id, piece_index, start, len(piece_bytes) // 4, zlib.crc32(piece_bytes))
        for doc_id, text in texts.items()
        for encoded_ids in [token_bytes(text, 0, VOCABULARY)]
        for piece_index, start in enumerate(range(0, len(encoded_ids) // 4, capacity))
        for piece_bytes in [encoded_ids[4 * start : 4 * (start + capacity)]]
    ]


def assert_tightly_packed(packed_df, capacity: int) -> None:
    sequence_lengths = Counter()
    for piece in sorted(records(packed_df), key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        max(sequence_lengths.values()) <= capacity
        and len(sequence_lengths) <= sequence_lengths.total() / capacity + 2
    )


def test_packing_preserves_ids_for_edge_cases_and_skewed_lengths(make_docs):
    texts = (
        EDGE_CASE_TEXTS
        | {i: random_text(i % 40, i) for i in range(150)}
        | dict.fromkeys(range(200, 300), "a copy")
    )
    texts[500] = random_text(10_000, 0)
    packed_df = pack_documents(make_docs(texts), packing_encoder(), capacity=64)
    assert_rows_equal(
        packed_df.drop("ids", "sequence_id", "offset"), expected_pieces(texts, 64)
    )
    assert_tightly_packed(packed_df, 64)
    sequences_by_id = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    for piece in records(packed_df):
        sequence = sequences_by_id[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_equal_length_pieces_are_ordered_by_doc_id(make_docs):
    packed_df = pack_documents(
        make_docs(dict.fromkeys([9, -4, 7, 2, 30], "a")), packing_encoder(), capacity=4
    )
    assert [
        row.doc_id for row in packed_df.orderBy("sequence_id", "offset").collect()
    ] == [-4, 2, 7, 9, 30]


def test_empty_table(make_docs):
    assert_rows_equal(
        assemble_sequences(pack_documents(make_docs({}), packing_encoder())), []
    )


def test_packs_sample_corpus(spark, small_dir, small_texts):
    packed_df = packed_sequences(spark, small_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(small_texts, 2048)
    )
    assert_tightly_packed(packed_df, 2048)
