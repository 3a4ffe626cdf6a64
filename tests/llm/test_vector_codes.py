import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm.orchard import OrchardIndex
from lumenfold.llm.queries import compressed_embeddings
from lumenfold.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    with_label_errors,
)
from tests.llm import brute_force
from tests.support import assert_rows_equal, read_table, rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_VECTORS = [
    (-1, None, 1),
    (-2, [None] * 8, 1),
    (-3, [float("nan")] * 80, 1),
    (-4, [0.5, float("-inf")], None),
]

grid_points = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=20
)


@given(grid_points, grid_points, st.sampled_from([1, 10**5, 2**51]), st.randoms())
@settings(deadline=None, max_examples=300)
def test_search_returns_lowest_index_nearest_centroid_for_any_initial_guess(
    centroids, points, scale, rng
):
    centroids, points = np.array(centroids) * scale, np.array(points) * scale
    indices, errors, _ = OrchardIndex(centroids).search(
        points, np.array(rng.choices(range(len(centroids)), k=len(points)))
    )
    expected = [
        brute_force.nearest_entry(point, centroids.tolist())
        for point in points.tolist()
    ]
    assert list(zip(errors.tolist(), indices.tolist(), strict=True)) == expected


def test_search_prunes_distant_centroids():
    centroids, points = np.split(
        np.random.default_rng(0).integers(-1000, 1000, (2_000, 3)), [256]
    )
    index = OrchardIndex(centroids)
    assert index.search(points, index.first_guesses(points))[2].mean() < 0.15


@pytest.mark.parametrize("fixture", ["spark", "without_broadcasts"])
def test_codes_match_brute_force_with_ties_and_skewed_vectors_and_labels(
    request, make_table, fixture
):
    request.getfixturevalue(fixture)
    random_vectors = (
        np.random.default_rng(1).integers(-6, 6, (600, 8)) / 2048
    ).tolist()
    vectors = {7 * i: random_vectors[i if i % 3 else 0] for i in range(600)}
    labels = {vec_id: (None, 1, 1, 1, 2)[vec_id % 5] for vec_id in vectors}
    vectors_df = make_table(
        [(vec_id, vectors[vec_id], labels[vec_id]) for vec_id in reversed(vectors)]
        + INVALID_VECTORS,
        SCHEMA,
    )

    codebooks, (centroids, codes) = fit_codebooks(
        vectors_df, entries=20
    ), brute_force.product_quantize(vectors, 4, 20, 4)
    assert codebooks.entries.tolist() == centroids
    error_by_label = sum(
        (Counter({labels[vec_id]: error}) for vec_id, (_, error) in codes.items()),
        Counter(),
    )
    expected = [
        (vec_id, labels[vec_id], *encoded, error_by_label[labels[vec_id]])
        for vec_id, encoded in codes.items()
    ]
    assert_rows_equal(
        with_label_errors(encode_vectors(vectors_df, codebooks)), expected
    )


def test_zero_pads_short_vectors_and_reconstructs_small_dataset(make_table):
    vectors_df = make_table(
        [(1, [0.25, -0.5, 1.0, 2.0, 3.0], 1), (2, [], 1), (3, [-0.0001], 1)], SCHEMA
    ).drop("label")
    codebooks = fit_codebooks(vectors_df)
    quantized = [
        (1, [256, -512, 1024, 2048, 3072, 0, 0, 0]),
        (2, [0] * 8),
        (3, [-1] + [0] * 7),
    ]
    decoded_df = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
    assert_rows_equal(
        decoded_df,
        [
            (vec_id, [(level + 0.5) / 1024 for level in levels])
            for vec_id, levels in quantized
        ],
    )
    assert_rows_equal(
        encode_vectors(make_table([(9, [1.0] * 9, 1)], SCHEMA), codebooks),
        [(9, 1, None, None)],
    )


def test_errors_for_large_components_are_exact_or_null_on_overflow(make_table):
    vectors = {1: [0.0], 2: [1e9], 3: [1e9 + 3e6], 4: [0.5], 5: [-1e12], 6: [-2e12]}
    vectors_df = make_table(
        [(vec_id, vector, vec_id // 2) for vec_id, vector in vectors.items()], SCHEMA
    )
    _, codes = brute_force.product_quantize(vectors, 1, 2, 1)
    actual = rows(
        with_label_errors(
            encode_vectors(
                vectors_df, fit_codebooks(vectors_df, parts=1, entries=2, rounds=1)
            )
        )
    )
    assert [row[2:4] for row in actual] == [
        (code, error if error < 2**63 else None) for code, error in codes.values()
    ]
    assert [row[4] for row in actual] == [
        None,
        *[codes[2][1] + codes[3][1]] * 2,
        None,
        None,
        None,
    ]
    assert fit_codebooks(
        make_table([(1, [-1e308], 1)], SCHEMA), parts=1
    ).entries.tolist() == [[[-(2**53)]]]


def test_empty_input_and_invalid_or_empty_vectors(make_table):
    for input_rows, expected in (
        ([], []),
        (INVALID_VECTORS, []),
        ([(1, [], 3)], [(1, 3, bytes(4), 0, 0)]),
    ):
        vectors_df = make_table(input_rows, SCHEMA)
        assert_rows_equal(
            with_label_errors(encode_vectors(vectors_df, fit_codebooks(vectors_df))),
            expected,
        )


def test_sample_embeddings_match_brute_force_with_fitted_and_reloaded_codebooks(
    spark, small_dir, output_dir
):
    input_rows = read_table(small_dir, "embeddings")
    codebooks, codes = brute_force.product_quantize(
        {row["vec_id"]: row["embedding"] for row in input_rows}, 4, 256, 4
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = sum(
        (Counter({row["label"]: codes[row["vec_id"]][1]}) for row in input_rows),
        Counter(),
    )
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row in input_rows
        for code, error in [codes[row["vec_id"]]]
    ]
    assert_rows_equal(compressed_embeddings(spark, small_dir, output_dir), expected)
    assert_rows_equal(
        compressed_embeddings(spark, small_dir, model_from=output_dir, rounds=0),
        expected,
    )
