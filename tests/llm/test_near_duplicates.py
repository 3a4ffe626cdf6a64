import numpy as np
import pyarrow as pa
import pytest

from lumenfold.llm.components import connected_components
from lumenfold.llm.exchange import rebatch_by_key
from lumenfold.llm.minhash import Shingles
from lumenfold.llm.near_duplicates import (
    MultiIndex,
    find_hamming_components,
    near_duplicate_classes,
)
from lumenfold.llm.queries import near_duplicate_documents
from lumenfold.sources.local import from_rows
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, edited, random_text, random_words
from tests.support import assert_rows_equal


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(400, 440)),
    ]
    edges += [(7, 7), (900, 901), (901, 900)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        from_rows(spark, edges, "a bigint, b bigint"), task_links=40
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_rebatch_by_key_never_splits_a_key():
    keys = np.repeat(np.arange(30), np.arange(30) % 11 + 1)
    tables = list(
        rebatch_by_key(iter(pa.table({"key": keys}).to_batches(7)), "key", limit=100)
    )
    assert np.array_equal(np.concatenate([table["key"] for table in tables]), keys)
    assert sum(len(table["key"].unique()) for table in tables) == 30
    assert max(table.nbytes for table in tables) <= 100 + 11 * 8


@pytest.mark.parametrize("size", [9, 90, 900])
def test_signature_agreement_approximates_jaccard_similarity(size):
    word_lists = [random_words(size * 10 // 9, seed) for seed in range(100)]
    texts = pa.array(
        " ".join(part) for words in word_lists for part in (words[:size], words[-size:])
    )
    signatures = Shingles.of_words(texts, 1).signatures(144)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.015)


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=5, chunk_symbols=8, chunk_errors=2)]
)
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, index):
    rng, rows = np.random.default_rng(2), []
    for pair in range(40):
        signature = rng.integers(256, size=index.symbols).astype(np.uint8)
        # Mismatches spread as evenly as possible across chunks are the worst case for the pigeonhole principle.
        positions = rng.permuted(
            np.arange(index.symbols).reshape(index.chunks, -1), axis=1
        )
        perturbed = signature.copy()
        perturbed[rng.permutation(positions).T.ravel()[: index.radius + pair % 2]] ^= 1
        rows += [(2 * pair, signature.tobytes()), (2 * pair + 1, perturbed.tobytes())]
    result_df = find_hamming_components(
        from_rows(spark, rows, "id bigint, payload binary"), index
    )
    assert_rows_equal(result_df, [(2 * pair + 1, 2 * pair) for pair in range(0, 40, 2)])


def make_duplicate_corpus() -> dict:
    words = random_words(200, 1)
    page = random_text(150, 2)
    long_text = random_text(30_000, 3)
    return EDGE_CASE_TEXTS | {
        1: " ".join(words[:104]),
        2: " ".join(words[:84]).upper(),
        3: " ".join(words[:67]),
        4: "two words",
        5: " Two\n\nwords ",
        6: long_text,
        7: edited(long_text, 100, 4),
        8: f"{long_text[:100_000]} {random_text(15_000, 5)}",
        9: "",
        **{100 + i: edited(page, 1 + i % 5, i) for i in range(150)},
        **{300 + i: page for i in range(50)},
        **{400 + i: edited(edited(page, 5, 4), 1, i) for i in range(10)},
    }


@pytest.mark.parametrize("block_bytes", [2**21, 20_000])
def test_edge_cases_and_large_clusters_match_brute_force(
    make_docs, without_broadcasts, block_bytes
):
    texts = make_duplicate_corpus()
    expected = brute_force.near_duplicates(texts, 5)
    assert [row[2] for row in expected if 1 <= row[0] <= 9] == [
        1,
        1,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
    ]
    assert_rows_equal(
        near_duplicate_classes(make_docs(texts), block_bytes=block_bytes), expected
    )


def test_rejects_threshold_with_low_index_recall(make_docs):
    assert MultiIndex().recall(0.8) > 0.9998
    with pytest.raises(ValueError, match="misses too many"):
        near_duplicate_classes(make_docs({}), threshold=0.5)


def test_empty_table(make_docs):
    assert_rows_equal(near_duplicate_classes(make_docs({})), [])


def test_sample_corpus_matches_brute_force(spark, small_dir, small_texts):
    assert_rows_equal(
        near_duplicate_documents(spark, small_dir),
        brute_force.near_duplicates(small_texts, 2),
    )
