"""Test data splits, categorical encoding, regression, k-means and approximate aggregates against exact results."""

import json
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit, sqrt

from lumenfold.learning import blocks
from lumenfold.learning.blocks import cached_blocks
from lumenfold.learning.encoding import CodeBook
from lumenfold.learning.kmeans import kmeans
from lumenfold.learning.regression import (
    fit_trends,
    linear_regression,
    aggregate_by_x,
    evaluate_trend,
)
from lumenfold.learning.scaling import Scaler
from lumenfold.plans import catalog, feedback, populations, wines
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import MEASURES
from tests.brute_force import (
    fit_kmeans_centers,
    cost,
    photo_attributes,
    fit_exact_polynomial,
)
from tests.support import assert_rows_equal, read_table, records, rows


def load_time_series(
    data_dir: str, first_year: int = 0
) -> dict[str, list[tuple[int, int]]]:
    series_by_place = defaultdict(list)
    for place, year, population in (
        row.values()
        for row in read_table(data_dir, "populations")
        if None not in row.values()
    ):
        if year >= first_year:
            series_by_place[place].append((year, population))
    return {place: sorted(points) for place, points in series_by_place.items()}


def yearly_means(points: list[tuple[int, int]]) -> dict[int, float]:
    return {
        year: mean(
            population for point_year, population in points if point_year == year
        )
        for year, _ in points
    }


def test_polynomial_forecasts_match_exact_fit(spark, tables):
    expected = [
        (place, degree, year, observed, trend(year))
        for place, points in load_time_series(tables, 1960).items()
        for degree in (2, 3)
        if len(dict(points[:50])) > degree
        for trend in [fit_exact_polynomial(points[:50], degree)]
        for year, observed in yearly_means(points[50:]).items()
    ]
    actual = rows(populations.population_polynomial_forecast(spark, tables))
    assert expected and actual == [
        pytest.approx(row, abs=1e-4) for row in sorted(expected)
    ]


def test_gaps_are_filled_from_the_quadratic_trend(spark, tables):
    expected = [
        (place, year, observed.get(year), trend(year), observed.get(year, trend(year)))
        for place, points in load_time_series(tables).items()
        if len(observed := yearly_means(points)) >= 3
        for trend in [fit_exact_polynomial(points, 2)]
        for year in range(1900, 2031)
    ]
    assert_rows_equal(populations.fill_population_gaps(spark, tables), expected)


def test_fit_trends_on_quadratic_and_cubic_data(spark):
    points_df = from_rows(
        spark,
        [(power, x, x**power) for power in (2, 3) for x in range(6)],
        "power int, x int, y bigint",
    )
    trends_df = fit_trends(
        aggregate_by_x(points_df, "power", "x", "y"), "power", "x", [1, 3, 6]
    )
    result_df = trends_df.select(
        "power", "degree", evaluate_trend(lit(0)), evaluate_trend(lit(6))
    ).where("power = 2 OR degree = 3")
    assert_rows_equal(
        result_df, [(2, 1, -10 / 3, 30 - 10 / 3), (2, 3, 0.0, 36.0), (3, 3, 0.0, 216.0)]
    )


def test_fit_trends_on_floating_point_values(spark):
    points_df = from_rows(
        spark,
        [("a", x, 0.25 + 1e-5 * x * x) for x in (-3, 0, 0, 1, 7)],
        "key string, x int, y double",
    )
    trends_df = fit_trends(aggregate_by_x(points_df, "key", "x", "y"), "key", "x", [2])
    assert_rows_equal(
        trends_df.select("train_rows", evaluate_trend(lit(100))), [(5, 0.35)]
    )


def test_multiple_regression(spark, tables):
    measurements = pd.DataFrame(read_table(tables, "wine_samples"))[
        list(MEASURES)
    ].to_numpy(float)
    target, *predictors = measurements[np.isfinite(measurements).all(axis=1)].T
    coefficients, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(target)), *predictors]), target
    )
    r_squared = 1 - residual / target.var() / len(target)
    expected = [
        (term, value, len(target), r_squared)
        for term, value in zip(["intercept", *MEASURES[1:]], coefficients, strict=True)
    ]
    assert_rows_equal(wines.wine_multiple_regression(spark, tables), expected)


def test_regression_with_collinear_or_constant_columns(spark):
    df = from_rows(
        spark,
        [(i / 10, 3 * i / 10 + 1, 0.1) for i in range(9)],
        "a double, b double, flat double",
    )
    assert linear_regression(df, ["a", "b"], "flat").isEmpty()
    assert linear_regression(df, ["a", "flat"], "b").isEmpty()
    assert_rows_equal(
        linear_regression(df, ["a"], "flat"),
        [("intercept", 0.1, 9, None), ("a", 0.0, 9, None)],
    )


def test_random_split_is_exact_uniform_and_independent_of_row_order(
    spark, data_dir, make_input
):
    actual = rows(wines.random_split_exact(spark, data_dir))
    is_test = np.array([name == "test" for _, _, name, _ in actual])
    assert {is_test.sum(), *(size for *_, size in actual)} == {-(-len(actual) // 5)}
    assert all(
        abs(quarter.mean() - 0.2) < 4 / len(actual) ** 0.5
        for quarter in np.array_split(is_test, 4)
    )
    assert (
        rows(
            wines.random_split_exact(
                spark,
                make_input(wine_samples=read_table(data_dir, "wine_samples")[::-1]),
            )
        )
        == actual
    )
    assert rows(wines.random_split_exact(spark, data_dir, seed=1)) != actual
    assert rows(wines.random_split_exact(spark, make_input(wine_samples=[(5,)]))) == [
        (5, None, "test", 1)
    ]


def test_saved_scaler_transforms_new_data(spark, output_dir):
    fitted = Scaler.fit(
        from_rows(spark, [(1.0, 0.1), (3.0, 0.1), (2.0, 0.1)], "a double, flat double"),
        ["a", "flat"],
    )
    scaler = Scaler.from_table(
        Store(spark, output_dir).publish("scaling", fitted.table(spark))
    )
    new_df = from_rows(spark, [(5.0, 2.1)], "a double, flat double")
    result_df = new_df.select(
        scaler.standardized(), scaler.ranged(50, 2000), scaler.unit_ranged()
    )
    assert_rows_equal(
        result_df, [([3 / (2 / 3) ** 0.5, 2.0], [3950.0, 3950.0], [2.0, 0.0])]
    )


def test_saved_codebook_rejects_unknown_values(spark, output_dir):
    store = Store(spark, output_dir)
    CodeBook.fit(
        from_rows(spark, [("b",), ("B",), (None,), ("d",)], "word string"), ["word"]
    ).published(store, "codes")
    codebook = CodeBook.from_table(store.current("codes"))
    assert_rows_equal(
        codebook.encode(
            from_rows(spark, [("d",), (None,)], "word string"), {"word": "no"}
        ),
        [("d", 2), (None, None)],
    )
    assert [codebook.locate({"word": word}) for word in "Abc"] == [[-0.5], [1], [1.5]]
    with pytest.raises(Exception, match="the codes of word lack c"):
        codebook.encode(
            from_rows(spark, [("c",)], "word string"), {"word": "no"}
        ).collect()
    with pytest.raises(Exception, match="the codes of word lack 3"):
        codebook.decode(from_rows(spark, [(3,)], "no bigint"), {"word": "no"}).collect()


def test_kmeans_finds_two_separated_clusters(spark):
    points_df = from_rows(
        spark, [([x, y],) for x in (1, 10) for y in range(1, 11)], "point array<int>"
    )
    with cached_blocks(points_df, ["point"], "point") as cached:
        clustering = kmeans(cached, 2, starts=10)
    assert (
        clustering.centers.tolist() == [[1, 5.5], [10, 5.5]] and clustering.cost == 165
    )
    assert_rows_equal(
        points_df.groupBy(col("point")[0], clustering.assign("point")).count(),
        [(1, 0, 10), (10, 1, 10)],
    )


def test_kmeans_isolates_single_outlier(spark):
    points_df = spark.range(50_000).selectExpr(
        "id", "array(IF(id = 777, 1e9, id % 100)) AS point"
    )
    with cached_blocks(points_df, ["id"], "point") as cached:
        assert kmeans(cached, 2, starts=1).sizes.tolist() == [49_999, 1]


def test_tree_aggregation_is_independent_of_partitioning(spark, monkeypatch):
    for name, value in {
        "MAX_BLOCK_ROWS": 20,
        "BLOCKS_PER_TASK": 2,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    totals = []
    for num_partitions in (1, 7):
        with cached_blocks(
            spark.range(0, 500, 1, num_partitions),
            ["id"],
            array(sqrt("id")),
            weight="id",
        ) as cached:
            assert cached.tasks == 13
            totals.append(
                np.concatenate(
                    cached.sum(
                        [
                            lambda block: block.weights @ block.features,
                            lambda block: block.weights.sum(),
                        ]
                    )
                )
            )
    assert np.array_equal(*totals) and np.allclose(
        totals[0], [(np.arange(500) ** 1.5).sum(), 124_750]
    )


def test_city_clustering_is_near_optimal(spark, data_dir):
    actual = populations.cluster_cities(spark, data_dir).toPandas()
    cities = actual.loc[actual.index.repeat(actual["copies"])]
    points = cities[["founded_year", "population"]]
    centers = cities[["center_year", "center_population"]].to_numpy()
    assert np.allclose(
        points.groupby(cities["cluster_no"].to_numpy()).transform("mean"), centers
    )
    assert cities.groupby("cluster_no")["population"].mean().is_monotonic_increasing
    assert ((points.to_numpy() - centers) ** 2).sum() <= 1.005 * cost(
        points, fit_kmeans_centers(points, 2)
    )


def test_only_valid_recent_cities_are_clustered(spark, odd_dir, make_input):
    small_city_cluster = (0, 4902 / 3, 50 / 3)
    expected = [
        ("a", 1501, 10, 2, *small_city_cluster),
        ("b", 1900, 30, 1, *small_city_cluster),
        ("", 1700, 999_999_999, 1, 1, 1700.0, 999_999_999.0),
    ]
    assert_rows_equal(populations.cluster_cities(spark, odd_dir), expected)
    duplicate_points_json = json.dumps(
        [{"cityLabel": label, "year": 1600, "population": 5} for label in "ab"]
    )
    result_df = populations.cluster_cities(
        spark, make_input(data_files=[("cities/a.json", duplicate_points_json)])
    )
    assert_rows_equal(
        result_df, [(label, 1600, 5, 1, 0, 1600.0, 5.0) for label in "ab"]
    )


def test_stratified_samples_belong_to_their_group_and_are_unbiased(spark, tables):
    groups = defaultdict(list)
    samples_by_group = defaultdict(dict)
    for photo_id, attributes in photo_attributes(tables).items():
        groups[attributes[:2]].append(photo_id)
    for color, theme, sample_rank, group_size, photo_id in rows(
        catalog.sample_photos_per_group(spark, tables)
    ):
        assert (
            group_size == len(groups[color, theme]) and photo_id in groups[color, theme]
        )
        samples_by_group[color, theme][photo_id] = sample_rank
    assert {key: list(sample.values()) for key, sample in samples_by_group.items()} == {
        key: [1, 2, 3][: len(photo_ids)] for key, photo_ids in groups.items()
    }
    signs = [
        np.sign(photo_id - np.median(groups[key]))
        for key, sample in samples_by_group.items()
        for photo_id in sample
    ]
    assert abs(np.mean(signs)) < 3 / len(signs) ** 0.5


def test_initial_vectors_are_uniform_independent_and_deterministic_per_photo(
    spark, data_dir, make_input
):
    actual = rows(catalog.seeded_start_vectors(spark, data_dir))
    vectors = np.array([vector for *_, vector in actual])
    error_scale = len(actual) ** -0.5
    assert (
        all(zeros == [0.0] * 8 for _, zeros, _ in actual)
        and 0 <= vectors.min()
        and vectors.max() < 1
    )
    assert np.allclose(
        vectors.mean(axis=0), 0.5, atol=1.5 * error_scale
    ) and np.allclose((vectors < 0.25).mean(axis=0), 0.25, atol=2.5 * error_scale)
    assert np.allclose(np.corrcoef(vectors.T), np.eye(8), atol=5 * error_scale)
    assert rows(
        catalog.seeded_start_vectors(
            spark, make_input(photos=[(actual[5][0], "alone")])
        )
    ) == [actual[5]]


def test_approximate_quartiles_are_within_rank_tolerance(spark, tables):
    populations_by_year = defaultdict(list)
    for _, year, population in (
        row.values() for row in read_table(tables, "populations")
    ):
        if None not in (year, population):
            populations_by_year[year].append(population)
    actual = rows(populations.approx_population_quartiles(spark, tables))
    assert [row[:4] for row in actual] == [
        (year, len(values), min(values), max(values))
        for year, values in sorted(populations_by_year.items())
    ]
    for year, count, _, _, *quartiles in actual:
        for quartile, value in enumerate(quartiles, 1):
            ranks = [
                rank
                for rank, population in enumerate(sorted(populations_by_year[year]), 1)
                if population == value
            ]
            assert (
                min(abs(rank - quartile * count / 4) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, tables):
    distinct_by_month = defaultdict(lambda: (set(), set(), set()))
    row_counts = Counter()
    for row in read_table(tables, "photo_feedback"):
        month = row["rated_at"].date().replace(day=1)
        row_counts[month] += 1
        for seen, values in zip(
            distinct_by_month[month],
            ([row["user_id"]], [row["photo_id"]], row["user_tags"] or []),
            strict=True,
        ):
            seen.update(set(values) - {None})
    actual = records(feedback.approx_feedback_distincts(spark, tables))
    assert {row["month_start"]: row["row_count"] for row in actual} == row_counts
    for month, _, *estimates in (row.values() for row in actual):
        assert estimates == pytest.approx(
            [len(seen) for seen in distinct_by_month[month]], rel=0.03
        )
