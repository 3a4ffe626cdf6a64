import numpy as np
import pytest

from lumenfold.llm import embedding_dedup
from lumenfold.llm.embedding_dedup import cluster_duplicate_embeddings
from lumenfold.llm.quantizer import ProductQuantizer, normalize_vectors
from lumenfold.llm.queries import embedding_duplicates
from tests.llm import brute_force
from tests.support import assert_rows_equal, read_table, rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_approximate_distances_are_within_quantization_error():
    unit_vectors = normalize_vectors(np.random.default_rng(0).normal(size=(2_000, 30)))
    quantizer = ProductQuantizer.fit(
        unit_vectors[:1_500], lists=8, subspace_dimensions=4
    )
    indexed_vectors = unit_vectors[1_500:1_900]
    queries = unit_vectors[1_900:]
    codes, errors = quantizer.encode(indexed_vectors, np.full(len(indexed_vectors), 3))
    exact_distances = np.linalg.norm(indexed_vectors[:, None] - queries, axis=2)
    assert (
        np.abs(
            np.sqrt(quantizer.squared_distances(queries, 3, codes)) - exact_distances
        )
        <= errors[:, None] + 1e-4
    ).all()
    assert errors.mean() < 0.45


def test_high_recall_at_threshold_and_no_matches_below_it(make_table):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(rng.normal(size=(2_000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_vectors(unit_vectors[:1_500], 0.9301, rng),
            rotate_vectors(unit_vectors[1_500:], 0.9299, rng),
        ]
    )
    actual = rows(
        cluster_duplicate_embeddings(
            make_table([(i, list(row), 1) for i, row in enumerate(vectors)], SCHEMA)
        )
    )
    match_counts = np.array([row[1] for row in actual])
    assert match_counts[:1_500].mean() >= 0.99
    assert match_counts.max() == 1 and not match_counts[1_500:2_000].any()


@pytest.mark.parametrize("tile_vectors", [4_096, 25])
def test_large_duplicate_clusters_match_brute_force(
    make_table, without_broadcasts, tile_vectors
):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    near_duplicates = rotate_vectors(
        np.repeat(unit_vectors[:1], 150, axis=0), 0.965, rng
    )
    vectors = np.vstack(
        [
            unit_vectors,
            near_duplicates,
            np.repeat(unit_vectors[:2], 40, axis=0),
            7 * unit_vectors[2:9],
        ]
    ).astype(np.float32)
    labels = [i % 7 == 6 for i in range(len(vectors))]
    embeddings_df = make_table(
        [(i, row.tolist(), int(labels[i])) for i, row in enumerate(vectors)], SCHEMA
    )
    result_df = cluster_duplicate_embeddings(
        embeddings_df, tile_vectors=tile_vectors, min_probes=len(vectors)
    )
    assert_rows_equal(result_df, brute_force.embedding_classes(vectors, labels, 0.93))


def test_only_candidate_vectors_are_shuffled_to_other_inverted_lists(
    make_table, monkeypatch
):
    rng = np.random.default_rng(4)
    shuffle_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(assignments_df, tile_vectors):
        shuffle_counts.append(
            tuple(assignments_df.selectExpr("count(*)", "count(embedding)").first())
        )
        return original_tiles(assignments_df, tile_vectors)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    unit_vectors = normalize_vectors(rng.normal(size=(3_000, 64)))
    vectors = np.vstack(
        [unit_vectors, rotate_vectors(unit_vectors[:20], 0.99, rng)]
    ).astype(np.float32)
    embeddings_df = make_table(
        [(i, row.tolist(), 1) for i, row in enumerate(vectors)], SCHEMA
    )
    expected = brute_force.embedding_classes(vectors, [1] * len(vectors), 0.93)
    assert_rows_equal(
        cluster_duplicate_embeddings(embeddings_df, tile_vectors=256), expected
    )
    (assignment_count, indexed_count), (_, fetched_count) = shuffle_counts
    assert indexed_count == len(vectors) < assignment_count / 5 and fetched_count < 200


def test_recall_within_a_dense_cluster(make_table):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_vectors(rng.normal(size=(2_000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_vectors(np.repeat(unit_vectors[:1], 1_000, axis=0), 0.995, rng),
        ]
    ).astype(np.float32)
    actual = rows(
        cluster_duplicate_embeddings(
            make_table([(i, row.tolist(), 1) for i, row in enumerate(vectors)], SCHEMA)
        )
    )
    assert [row[1:] for row in actual[2_000:]] == [(1_000, 0, False)] * 1_000


def test_invalid_vectors_have_no_matches(make_table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    input_rows = [
        (1, [3e38, 3e38], 1),
        (2, [1e-40, 1e-40], 1),
        (3, [1.0, 1.0, 0.0], 1),
        (4, [2.0, 2.0, 0.1], 1),
    ]
    input_rows += [
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in input_rows[4:]]
    assert_rows_equal(
        cluster_duplicate_embeddings(make_table(input_rows, SCHEMA)), expected
    )


@pytest.mark.parametrize("table", [[], [(8, [2.0], 1)]])
def test_empty_and_single_row_tables(make_table, table):
    assert_rows_equal(
        cluster_duplicate_embeddings(make_table(table, SCHEMA)),
        [(8, 0, 8, True)] * len(table),
    )


def test_sample_table_matches_brute_force(spark, small_dir):
    input_rows = sorted(
        read_table(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in input_rows])
    labels = [row["label"] for row in input_rows]
    assert_rows_equal(
        embedding_duplicates(spark, small_dir),
        brute_force.embedding_classes(vectors, labels, 0.93),
    )
