"""Tests for tokenization, Simple-8b encoding and token file I/O."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm import simple8b, tokens
from lumenfold.llm.queries import VOCABULARY, token_file_digests
from lumenfold.llm.token_files import read_token_files, write_token_files
from lumenfold.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.brute_force import token_bytes
from tests.llm.prose import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = ["<|endoftext|>", "'s", "ΟΔΟΣ", *"́e\xa0 \x85\x1cİ7!.,é \n\x0b"]
edge_case_texts = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join),
    max_size=5,
)
id_runs = st.lists(
    st.tuples(st.integers(0, 32), st.integers(0, 700), st.integers(0, 99)), max_size=8
)


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file(tokenizer_path(VOCABULARY), end_id=1)


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    text_encoder = TextEncoder.from_file(tokenizer_path(name), end_id=5)

    @given(edge_case_texts)
    @settings(deadline=None)
    def assert_ids_match(texts):
        ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
        expected = [token_bytes(text, 5, name) for text in texts]
        assert [
            token_ids.tobytes() for token_ids in np.split(ids, offsets)[1:-1]
        ] == expected

    assert_ids_match()


@given(id_runs, st.floats(0, 1), st.floats(0, 1))
@settings(deadline=None)
def test_simple8b_decodes_any_range_losslessly(runs, fraction_a, fraction_b):
    chunks = [
        np.random.default_rng(seed).integers(2**bits, size=size)
        for bits, size, seed in runs
    ]
    ids = np.concatenate([[], *chunks]).astype(np.uint32)
    encoded = simple8b.encode(ids)
    start, stop = sorted((int(fraction_a * len(ids)), int(fraction_b * len(ids))))
    assert np.array_equal(simple8b.decode(encoded, 0, len(ids)), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_simple8b_packs_max_ids_per_word():
    ids = np.array(
        [*[0] * 240, *[1] * 60, 1, 2, 3, 2**15 - 1, 2**32 - 1, 7, simple8b.ESCAPE, 9],
        np.uint32,
    )
    encoded = simple8b.encode(ids)
    assert simple8b.COUNTS[encoded.words >> np.uint64(60)].tolist() == [
        240,
        60,
        4,
        3,
        1,
    ]
    assert int(encoded.words[2]) == 12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1
    assert encoded.escapes.tolist() == [2**32 - 1, simple8b.ESCAPE]


def expected_token_rows(texts: dict) -> list[tuple]:
    ids_by_doc = {
        doc_id: token_bytes(texts[doc_id], 1, VOCABULARY) for doc_id in sorted(texts)
    }
    offsets = accumulate(
        (len(packed) // 4 for packed in ids_by_doc.values()), initial=0
    )
    return [
        (doc_id, offset, len(packed) // 4, packed)
        for (doc_id, packed), offset in zip(ids_by_doc.items(), offsets, strict=False)
    ]


def test_token_files_round_trip_edge_cases_and_detect_corruption(
    spark, make_docs, encoder, output_dir
):
    texts = (
        EDGE_CASE_TEXTS
        | {i * 37 % 101: random_text(i, i) for i in range(100)}
        | {500: random_text(40_000, 0)}
    )
    write_token_files(make_docs(texts), output_dir, encoder, frame_bytes=1_000)
    assert_rows_equal(read_token_files(spark, output_dir), expected_token_rows(texts))
    expected_in_range = [row for row in expected_token_rows(texts) if 7 <= row[0] <= 40]
    assert_rows_equal(
        read_token_files(spark, output_dir, first_id=7, last_id=40), expected_in_range
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_docs(texts), output_dir, encoder)

    # Simulate corruption by overwriting the end of a shard.
    shard_path = min(Path(output_dir, "shards").iterdir())
    shard_path.write_bytes(shard_path.read_bytes()[:-20] + b"\xff" * 20)
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, output_dir).collect()


def test_empty_input(spark, make_docs, encoder, output_dir):
    write_token_files(make_docs({}), output_dir, encoder)
    assert_rows_equal(read_token_files(spark, output_dir), [])


def test_sample_corpus_digests_match_reference(spark, small_dir, small_texts):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_token_rows(small_texts)
    ]
    assert_rows_equal(token_file_digests(spark, small_dir), expected)
