import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm.queries import repeated_substrings
from lumenfold.llm.substring_dedup import remove_repeated_substrings
from lumenfold.llm.suffix_sort import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    find_duplicate_positions,
)
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, edited, random_text
from tests.support import assert_rows_equal

repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"abcabd"]),
        st.integers(1, 70),
    ),
    max_size=8,
).map(lambda runs: b"".join(pattern * count for pattern, count in runs))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(repetitive_bytes)
@settings(deadline=None)
def test_sorted_buckets_concatenate_to_suffix_array(text):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    suffix_array = [
        start
        for bucket in sorter.sorted_buckets(np.arange(len(text)), bucket_suffixes=16)
        for start in bucket
    ]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


@given(repetitive_bytes, st.integers(8, 100))
@settings(deadline=None)
def test_duplicate_positions_include_all_but_first_occurrence(text, length):
    starts = range(len(text) - length + 1)
    positions = find_duplicate_positions(
        np.frombuffer(text, np.uint8), np.array(starts, int), length
    )
    assert positions.tolist() == [
        start for start in starts if text.index(text[start : start + length]) < start
    ]


def make_duplicate_corpus() -> dict:
    passage = random_text(60, 1)
    long_text = random_text(30_000, 2)
    return EDGE_CASE_TEXTS | {
        1: f"{random_text(20, 3)} {passage} {random_text(20, 4)}",
        2: passage,
        3: f"{passage[:100]}#{random_text(30, 5)}#{passage[150:249]}#",
        4: "ab" * 55,
        5: "é" * 5_000,
        # The only earlier occurrence of document 8's text spans the boundary between documents 6 and 7.
        6: f"{random_text(20, 6)} {random_text(30, 7)[:80]}",
        7: f"{random_text(30, 7)[80:160]}#{random_text(20, 8)}",
        8: random_text(30, 7)[:160],
        9: f"{long_text} {long_text[5_000:9_000]}",
        10: edited(long_text, 300, 9),
        **{
            100
            + i: f"{random_text(12, 100 + i)} {passage[:70]} {random_text(12, 200 + i % 20)}"
            for i in range(60)
        },
        **{200 + i: f"{random_text(3, 300 + i)} {passage}" for i in range(40)},
    }


@pytest.mark.parametrize(
    "options", [{}, {"min_bytes": 20, "shard_bytes": 50_000, "hot_segments": 3}]
)
def test_edge_cases_and_injected_duplicates_match_brute_force(make_docs, options):
    texts = make_duplicate_corpus()
    expected = brute_force.substring_dedup(texts, options.get("min_bytes", 100))
    assert_rows_equal(remove_repeated_substrings(make_docs(texts), **options), expected)


def test_brute_force_respects_min_length_and_document_boundaries():
    removed_bytes = {
        row[0]: row[2]
        for row in brute_force.substring_dedup(make_duplicate_corpus(), 100)
    }
    assert (removed_bytes[1], removed_bytes[3], removed_bytes[4], removed_bytes[8]) == (
        0,
        100,
        108,
        0,
    )


def test_empty_input(make_docs):
    assert_rows_equal(remove_repeated_substrings(make_docs({})), [])


def test_sample_corpus_matches_brute_force(spark, small_dir, small_texts):
    expected = [
        (
            doc_id,
            size,
            removed_bytes,
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        for doc_id, size, removed_bytes, spans, deduplicated_text in brute_force.substring_dedup(
            small_texts, 100
        )
    ]
    assert_rows_equal(repeated_substrings(spark, small_dir), expected)
