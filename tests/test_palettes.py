"""Check dominant colors against a reference k-means run on independently decoded pixels."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest

from lumenfold.images.palettes import ALGORITHMS, fit_pooled_palettes, pooled_pixels
from lumenfold.learning import blocks, kmeans
from lumenfold.plans import catalog, images
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table
from tests.brute_force import fit_kmeans_centers, cost, levels, squared_distances
from tests.odd_tables import SAMPLE_TIMESTAMP
from tests.pictures import bmp, noise
from tests.support import assert_rows_equal, records


def assert_near_optimal_cost(palettes: dict, pixels: dict, k: int) -> None:
    actual_cost = reference_cost = 0
    for name, image in pixels.items():
        points = image.reshape(-1, 3)
        actual_cost += cost(points, palettes[name]) / len(points)
        reference_cost += cost(
            points, np.ceil(fit_kmeans_centers(points[:: 1 + len(points) // 3000], k))
        ) / len(points)
    assert actual_cost <= 1.15 * reference_cost


@pytest.fixture(scope="module")
def pool(sample_pixels) -> np.ndarray:
    return np.concatenate(
        [image.reshape(-1, 3) for image in sample_pixels(lossless=True).values()]
    )


def best_pool_cost(pool: np.ndarray, k: int) -> float:
    return cost(pool, fit_kmeans_centers(pool[::7], k))


def test_dominant_colors(spark, data_dir, sample_pixels):
    result = dict(
        list(
            images.dominant_colors(spark, data_dir)
            .toPandas()
            .sort_values("color_rank")
            .groupby("file_name")
        )
    )
    assert result.keys() == sample_pixels().keys()
    for name, image in sample_pixels().items():
        colors, points = result[name], image.reshape(-1, 3)
        assert list(colors["color_rank"]) == list(
            range(1, min(4, len(np.unique(points, axis=0))) + 1)
        )
        sort_keys = list(zip(-colors["pixel_count"], colors["hex_color"], strict=True))
        assert sort_keys == sorted(sort_keys) and colors["pixel_count"].min() > 0
        assert {colors["pixel_count"].sum(), *colors["pixel_total"]} == {len(points)}
        assert np.allclose(
            colors["pixel_share"] @ levels(colors["hex_color"]),
            points.mean(axis=0) + 0.5,
            atol=0.501,
        )
    assert_near_optimal_cost(
        {name: levels(colors["hex_color"]) for name, colors in result.items()},
        sample_pixels(),
        4,
    )


def test_image_with_many_colors_is_clustered_using_all_pixels(spark, make_input):
    image = noise(220, 220, levels=100) + 150 * (np.arange(220) < 55)[:, None, None]
    data_dir = make_input(image_files=[("big", SAMPLE_TIMESTAMP, bmp(image))])
    result = (
        images.dominant_colors(spark, data_dir, k=2)
        .toPandas()
        .sort_values("color_rank")
    )
    assert list(result["pixel_count"]) == [165 * 220, 55 * 220]
    assert np.array_equal(
        levels(result["hex_color"]),
        np.ceil([image[55:].mean(axis=(0, 1)), image[:55].mean(axis=(0, 1))]),
    )


@pytest.mark.parametrize("k", [4, 10])
def test_error_bound_holds_when_colors_outnumber_coarse_grid_cells(
    spark, make_input, k
):
    image = noise(220, 220)
    assert len(np.unique(image.reshape(-1, 3), axis=0)) > 32**3
    result = images.dominant_colors(
        spark, make_input(image_files=[("big", SAMPLE_TIMESTAMP, bmp(image))]), k=k
    ).toPandas()
    assert_near_optimal_cost({"big": levels(result["hex_color"])}, {"big": image}, k)


def test_annotation_is_idempotent_and_rejects_unreadable_files(
    spark, odd_dir, output_dir
):
    for _ in range(2):
        result = {
            row.pop("file_name"): list(row.values())
            for row in records(catalog.annotate_images(spark, odd_dir, output_dir))
        }
    assert result["dot.png"] == ["1x1", "square", ["Zebra", "Ápple"], ["#ff0000"]]
    assert result['a "b" +%é/*~🌄.png'] == [
        "24x8",
        "landscape",
        [],
        ["#c8c8c8", "#0a0a0a"],
    ]
    assert (
        result["speckles.v1.jpg"][:2] == ["3x5", "portrait"]
        and len(result["speckles.v1.jpg"][3]) == 5
    )

    store = Store(spark, output_dir)
    files = Path(store.current_path("annotations")).glob("*.json")
    written = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(record["Filename"] for record in written) == sorted(result)
    assert list(written[0]) == [
        "Filename",
        "Dominant Colors",
        "Auto Tags",
        "User Tags",
        "Image Size",
        "Orientation",
    ]
    assert_rows_equal(
        store.current("palettes_rejected").select("file_name", "reason"),
        [("cut.png", "cut_off"), ("empty.jpg", "empty")],
    )


def test_quantize_images(spark, data_dir, sample_pixels):
    result = dict(
        list(
            images.quantize_images(spark, data_dir)
            .toPandas()
            .sort_values(["y", "x"])
            .groupby("file_name")
        )
    )
    pixels = sample_pixels(lossless=True)
    assert result.keys() == pixels.keys()
    for name, image in result.items():
        source = levels(image["source_color"])
        quantized = levels(image["new_color"])
        assert np.array_equal(source, pixels[name].reshape(-1, 3))
        assert (
            image["new_color"].nunique() <= 10
            and image.groupby("source_color")["new_color"].nunique().max() == 1
        )
        min_distances = np.sqrt(
            squared_distances(source, np.unique(quantized, axis=0)).min(axis=1)
        )
        assert (
            np.linalg.norm(source - quantized, axis=1) <= min_distances + 2 * 3**0.5
        ).all()
        for column, channel_mask in {
            "rg_color": [1, 1, 0],
            "rb_color": [1, 0, 1],
            "gb_color": [0, 1, 1],
        }.items():
            assert np.array_equal(levels(image[column]), quantized * channel_mask)
    assert_near_optimal_cost(
        {name: levels(set(image["new_color"])) for name, image in result.items()},
        pixels,
        10,
    )


def test_palette_size_sweep(spark, data_dir, output_dir, pool):
    result = dict(
        list(
            images.palette_size_sweep(spark, data_dir, output_dir)
            .toPandas()
            .sort_values("cluster_no")
            .groupby("k")
        )
    )
    assert list(result) == list(range(2, 22))
    for k, clusters in result.items():
        sq_distances = squared_distances(
            pool, clusters[["center_r", "center_g", "center_b"]]
        )
        assert list(clusters["cluster_no"]) == list(range(1, k + 1)) and set(
            clusters["pixel_total"]
        ) == {len(pool)}
        assert list(clusters["pixel_count"]) == list(
            np.bincount(sq_distances.argmin(axis=1))
        )
        assert clusters["pixel_count"].is_monotonic_decreasing
        assert np.allclose(
            clusters["squared_error"],
            np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1)),
        )
    for k in (2, 7, 21):
        assert result[k]["squared_error"].sum() <= 1.15 * best_pool_cost(pool, k)
    assert (
        Store(spark, output_dir).current("fit_times").where("seconds > 0").count() == 20
    )


def test_sweep_stops_at_distinct_color_count(spark, odd_dir):
    result = images.palette_size_sweep(spark, odd_dir).toPandas()
    assert sorted(set(result["k"])) == list(range(2, 17))
    assert result[result["k"] == 16]["squared_error"].sum() == 0


def test_minibatch_palette(spark, data_dir, pool):
    result = (
        images.minibatch_palette(spark, data_dir).toPandas().sort_values("cluster_no")
    )
    centers = result[["center_r", "center_g", "center_b"]]
    counts = result["pixel_count"]
    assert list(counts) == sorted(
        np.bincount(squared_distances(pool, centers).argmin(axis=1)), reverse=True
    )
    assert np.allclose(
        result["marker_size"],
        np.interp(counts, (counts.min(), counts.max()), (50, 2000)),
    )
    assert len(result) == 10 and cost(pool, centers) <= 1.2 * best_pool_cost(pool, 10)


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_distributed_iterations_improve_on_initial_centers(
    spark, data_dir, pool, monkeypatch, algorithm
):
    with pooled_pixels(load_table(spark, data_dir, "image_files")) as pixels:
        seeds, seed_centers = [], kmeans.seed_centers
        monkeypatch.setattr(
            kmeans,
            "seed_centers",
            lambda *args: seeds.append(seed_centers(*args)) or seeds[-1],
        )
        fitted = fit_pooled_palettes(pixels, [10], algorithm)[10]
    assert all(cost(centers, np.unique(pool, axis=0)) == 0 for centers in seeds)
    assert fitted.cost < 0.9 * min(cost(pool, centers) for centers in seeds)


def test_single_color_image_yields_one_cluster(spark, make_input):
    data_dir = make_input(
        image_files=[("flat", SAMPLE_TIMESTAMP, bmp(np.full((2, 3, 3), 7)))]
    )
    assert_rows_equal(
        images.minibatch_palette(spark, data_dir), [(1, 6, 7.0, 7.0, 7.0, 6, 50.0)]
    )


def test_compare_palettes(spark, data_dir, pool):
    result = dict(
        list(
            images.compare_palettes(spark, data_dir)
            .toPandas()
            .sort_values("cluster_no")
            .groupby("algorithm")
        )
    )
    centers = {name: np.stack(clusters["center"]) for name, clusters in result.items()}
    for algorithm, other in (("full", "minibatch"), ("minibatch", "full")):
        sq_distances = squared_distances(centers[algorithm], centers[other])
        assert centers[algorithm].tolist() == sorted(centers[algorithm].tolist())
        assert list(result[algorithm]["nearest_other"]) == list(
            sq_distances.argmin(axis=1) + 1
        )
        assert np.allclose(result[algorithm]["distance"] ** 2, sq_distances.min(axis=1))
        assert cost(pool, centers[algorithm]) <= 1.2 * best_pool_cost(pool, 10)


def test_full_and_minibatch_sweep_errors_start_at_variance_and_stay_close(
    spark, data_dir, pool
):
    result = images.compare_palette_sweeps(spark, data_dir, largest=6).toPandas()
    errors = result.pivot(index="k", columns="algorithm", values="mean_squared_error")
    assert list(errors.index) == [1, 2, 3, 4, 5, 6]
    for colors, error in zip(
        result["colors"], result["mean_squared_error"], strict=True
    ):
        assert cost(pool, levels(colors)) / len(pool) == pytest.approx(error, rel=0.01)
    assert np.allclose(errors.loc[1], pool.var(axis=0).sum(), rtol=0.002)
    assert errors["full"].is_monotonic_decreasing and np.allclose(
        errors["minibatch"], errors["full"], rtol=0.2
    )


def test_color_names_cover_all_pixels(spark, make_input):
    flag = np.array([[[250, 0, 0], [240, 9, 9], [0, 0, 200]]])
    sky = np.array([[[0, 0, 255]]])
    data_dir = make_input(
        image_files=[
            ("flag", SAMPLE_TIMESTAMP, bmp(flag)),
            ("sky", SAMPLE_TIMESTAMP, bmp(sky)),
            ("empty", SAMPLE_TIMESTAMP, b""),
        ]
    )
    assert_rows_equal(
        images.collection_color_shares(spark, data_dir),
        [("red", 1, 2, 0.5), ("blue", 2, 2, 0.5)],
    )


def test_minibatch_step_reads_only_its_batch(spark):
    def summarize(block):
        return np.array(
            [
                len(block.weights),
                block.weights.sum(),
                block.weights @ block.features[:, 0],
            ]
        )

    def record_step(summary):
        recorder.steps.append(summary)
        recorder.done = len(recorder.steps) == 5

    recorder = SimpleNamespace(
        done=False, steps=[], summarize=summarize, absorb=record_step
    )
    points = spark.range(40_000).selectExpr(
        "id", "array(id % 2) AS x", "1 + 2 * (id % 2) AS w"
    )
    with mock.patch.object(blocks, "BATCHES_PER_DRAW", 3), blocks.cached_blocks(
        points, ["id"], "x", weight="w"
    ) as training_blocks:
        training_blocks.train_on_batches([recorder], 1_000 / 80_000, seed=0)
    assert len({tuple(step) for step in recorder.steps}) == 5
    assert all(
        850 < size <= weight < 1_150 and 0.68 < odd / weight < 0.82
        for size, weight, odd in recorder.steps
    )
