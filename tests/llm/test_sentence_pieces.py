import hashlib
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lumenfold.llm.arrays import lengths_to_offsets
from lumenfold.llm.merge_agenda import PieceModel, apply_bpe_merges
from lumenfold.llm.queries import PIECE_VOCABULARY, piece_round_trips
from lumenfold.llm.sentence_pieces import (
    BATCH_BYTES,
    decode_documents,
    encode_documents,
)
from lumenfold.llm.tokens import ID_TYPE, tokenizer_path
from lumenfold.sources.local import from_rows
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows_equal, get_executed_plan

MODEL = PieceModel.from_file(tokenizer_path(PIECE_VOCABULARY))


def library_ids(text: str | None) -> list[int]:
    return MODEL.library.encode(text or "", add_bos=True, add_eos=True)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-3, 0)),
)
def test_bpe_merges_highest_scoring_pair_first_and_leftmost_on_ties(text, scores):
    costs = {piece: -score for piece, score in scores.items()}
    assert list(apply_bpe_merges(text, costs)) == brute_force.bpe_merge(text, scores)


@given(
    st.lists(st.text() | st.text(" ▁\n\tthe.ing-=01é漢🙂<s>"), min_size=1, max_size=5)
)
@settings(deadline=None, max_examples=300)
def test_encode_matches_sentencepiece(texts):
    ids, offsets = MODEL.encode(texts)
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2) | st.integers(0, 300) | st.integers(0, 31_999)),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_decode_matches_sentencepiece(rows):
    ids = np.array([token_id for row in rows for token_id in row], ID_TYPE)
    assert MODEL.decode(
        ids, lengths_to_offsets(list(map(len, rows)))
    ).to_pylist() == list(map(MODEL.library.decode, rows))


def test_edge_case_and_long_texts_round_trip(make_docs):
    texts = EDGE_CASE_TEXTS | {
        1: "<s> <unk> <0x41>",
        2: " " * 1_001,
        3: "a" * 100_000,
        4: random_text(BATCH_BYTES // 2, 1),
    }
    encoded_df = encode_documents(make_docs(texts), MODEL, check=False)
    expected = [
        (doc_id, pack_token_ids(library_ids(text)), text or "")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(decode_documents(encoded_df, MODEL, check=False), expected)


def test_decodes_null_out_of_range_and_invalid_utf8_ids(spark):
    encoded_df = from_rows(
        spark,
        [
            (1, None),
            (2, pack_token_ids([2**32 - 1])),
            (3, pack_token_ids([229, 148, 264])),
        ],
        "doc_id int, ids binary",
    )
    assert_rows_equal(
        decode_documents(encoded_df, MODEL).drop("ids"),
        [(1, ""), (2, " ⁇ "), (3, "�� a")],
    )


def test_rejects_non_bpe_model(make_docs):
    # Append a synthetic field to the serialized model to override its type to unigram.
    unigram_model = PieceModel(MODEL.definition + b"\x12\x02\x18\x01")
    with pytest.raises(PythonException, match="encodes document 7 differently"):
        encode_documents(make_docs({7: random_text(200, 0)}), unigram_model).collect()


def test_empty_input(make_docs):
    assert_rows_equal(
        decode_documents(encode_documents(make_docs({}), MODEL), MODEL), []
    )


def test_sample_corpus_matches_sentencepiece(spark, small_dir, small_texts):
    def compute_count_and_digests(ids: list[int]) -> tuple:
        return len(ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), MODEL.library.decode(ids).encode())
        )

    result_df = piece_round_trips(spark, small_dir)
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert_rows_equal(
        result_df,
        [
            (doc_id, *compute_count_and_digests(library_ids(text)))
            for doc_id, text in small_texts.items()
        ],
    )
