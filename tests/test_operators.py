"""Test general-purpose operators, including skewed keys and code paths used only for large tables."""

import math
import random
import statistics
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    spark_partition_id,
    xxhash64,
)

from lumenfold.learning.splits import (
    ceil_percent,
    floor_percent,
    nested_splits,
    random_split,
)
from lumenfold.operators import charts, joins, matrices, selection
from lumenfold.operators.aggregates import group_count, means
from lumenfold.operators.joins import join_lookup, bloom_filter_by_keys
from lumenfold.operators.ordering import number_rows, zip_rows
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.rows import cast_columns, explode_range, filter_truthy
from lumenfold.operators.text import filter_palindromes
from lumenfold.operators.user_code import map_batches, map_rows, map_series, reduce_with
from lumenfold.plans.arithmetic import exact_product
from lumenfold.plans.languages import paradigm_year_crosstab
from lumenfold.sources.local import evenly_spaced, from_rows, integer_series
from lumenfold.sources.store import Store
from tests.support import assert_rows_equal, get_executed_plan, rows


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing to keep all shuffle partitions, as Spark does for large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    facts_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
        "id",
        "map(1, id) AS more",
    )
    lookup_df = spark.range(0, 2000).selectExpr("int(id DIV 2) AS key", "-id AS value")
    assert rows(join_lookup(facts_df, lookup_df, "key", how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(
    spark, without_broadcasts, without_coalescing
):
    facts_df = spark.range(8000).selectExpr("IF(id % 2 = 0, 7, id) AS key", "id")
    lookup_df = spark.range(8000).toDF("key")
    assert largest_partition_share(facts_df.join(lookup_df, "key")) > 0.5
    assert largest_partition_share(join_lookup(facts_df, lookup_df, "key")) < 0.16


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, without_broadcasts, without_coalescing
):
    facts_df = spark.range(0, 8000, 1, 40).selectExpr("IF(id % 2 = 0, 7, id) AS key")
    joined_df = join_lookup(facts_df, spark.range(8000).toDF("key"), "key")
    assert joined_df.count() == 8000 and largest_partition_share(joined_df) < 0.25


def test_higher_partition_count_salts_more_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda df: 500)
    facts_df = spark.range(20_000).selectExpr("IF(id < 15000, id % 1000, id) AS key")
    salt_counts_df = facts_df.select(
        "key", joins._salt_counts(facts_df, xxhash64("key")).alias("parts")
    )
    assert_rows_equal(
        salt_counts_df.selectExpr("key < 1000", "parts").distinct(),
        [(False, 1), (True, 6)],
    )


def test_broadcasts_lookup_only_within_size_threshold(spark):
    facts_df = spark.range(10)
    assert "Broadcast" in get_executed_plan(
        join_lookup(facts_df, spark.range(100), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookup(facts_df, spark.range(10**9), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookup(facts_df, spark.range(100), "id", lookup_bytes=2**40)
    )


def test_rows_are_numbered_across_partitions_and_sliced_like_a_list(
    spark, without_coalescing
):
    df = spark.range(500).selectExpr("IF(id % 3 = 0, 0, id * 37 % 101) AS value", "id")
    numbered = number_rows(df, [desc("value"), "id"], start=1)
    expected = [
        (*row, i)
        for i, row in enumerate(sorted(rows(df), key=lambda row: (-row[0], row[1])), 1)
    ]
    assert len(numbered.rows.inputFiles()) == 8 and numbered.size == 500
    for start, stop in [(None, None), (10, 20), (-5, None), (490, 900), (20, 10)]:
        assert_rows_equal(numbered.slice(start, stop), expected[start:stop])
    assert_rows_equal(
        numbered.head(2).union(numbered.tail(3)).union(numbered.tail(0)),
        expected[:2] + expected[-3:],
    )


def test_zip_rows_truncates_to_shorter_input(spark):
    zipped_df = zip_rows(
        integer_series(spark, 1, 20, "a"),
        ["a"],
        integer_series(spark, 10, 20, "b"),
        ["b"],
    )
    assert_rows_equal(
        zipped_df.selectExpr("a * b"),
        [(a * b,) for a, b in zip(range(1, 20), range(10, 20), strict=False)],
    )


@pytest.mark.parametrize(
    ("data_type", "extremes"),
    [
        ("bigint", [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1]),
        ("double", [-1.7e308, 5e-324, 1e-323, 1.7e308]),
    ],
)
@pytest.mark.parametrize("sort_rows", [0, 40])
def test_order_statistics_match_sorted_values(
    spark, monkeypatch, data_type, extremes, sort_rows
):
    monkeypatch.setattr(selection, "SORT_ROWS", sort_rows)
    rng = random.Random(0)
    groups = {
        "wide": [
            *extremes,
            *[3] * 300,
            *(rng.randint(-(10**6), 10**6) for _ in range(600)),
        ],
        None: [1, 2],
        "one": [9],
    }
    df = from_rows(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        f"k string, v {data_type}",
    )
    actual = selection.order_statistics(
        df, "v", lambda size: [-1, 1, size - 2, size, *range(0, size, 37)], "k"
    )
    for key, values in groups.items():
        positions = {1, len(values) - 2, *range(0, len(values), 37)} & set(
            range(len(values))
        )
        assert actual[key] == selection.GroupOrderStatistics(
            len(values), {position: sorted(values)[position] for position in positions}
        )


def test_splits_are_exact_disjoint_and_nested(spark, monkeypatch):
    monkeypatch.setattr(selection, "SORT_ROWS", 50)
    df = spark.range(1001).selectExpr(
        "id", "CASE WHEN id = 0 THEN 'rare' WHEN id % 10 > 0 THEN 'common' END AS kind"
    )
    stratified = random_split(df, "id", floor_percent(70), strata="kind")
    expected_counts = [
        (None, "train", 70),
        (None, "test", 30),
        ("common", "train", 630),
        ("common", "test", 270),
        ("rare", "test", 1),
    ]
    assert_rows_equal(
        stratified.labelled.groupBy("kind", "split_name").count(), expected_counts
    )
    assert (
        (stratified.train.count(), stratified.test.count())
        == (stratified.train_rows, stratified.test_rows)
        == (700, 301)
    )
    splits = nested_splits(
        df, "id", [floor_percent(0), ceil_percent(10), ceil_percent(100)]
    )
    assert [
        rows(split.train.selectExpr("count(*)", "max(id)")) for split in splits
    ] == [
        [(0, None)],
        [(101, 100)],
        [(1001, 1000)],
    ]


def test_top_per_group_limits_before_shuffle_and_keeps_ties(spark):
    df = from_rows(spark, [("a", 3), ("a", 3), ("a", 1), (None, 2)], "k string, v int")
    top_df = top_per_group(df, ["k"], [desc("v")], 1, ties=True)
    assert "rank(v" in get_executed_plan(top_df) and "1, Partial" in get_executed_plan(
        top_df
    )
    assert_rows_equal(top_df, [("a", 3, 1), ("a", 3, 1), (None, 2, 1)])


def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded_df = explode_range(
        from_rows(spark, [(0,), (None,), (1,), (400_000,)], "n int"), "n", "step"
    )
    assert_rows_equal(
        exploded_df.groupBy("n").agg(count("*"), count_distinct("step"), F.max("step")),
        [(1, 1, 1, 0), (400_000, 400_000, 400_000, 399_999)],
    )
    assert largest_partition_share(exploded_df) < 0.25


def test_invalid_cast_raises_when_strict_and_returns_null_otherwise(spark):
    df = from_rows(spark, [("1", "1.5"), (None, "x")], "a string, b string")
    assert_rows_equal(
        cast_columns(df, {"a": "int", "b": "double"}, strict=False),
        [(1, 1.5), (None, None)],
    )
    assert_rows_equal(cast_columns(df, {"a": "int"}), [(1, "1.5"), (None, "x")])
    with pytest.raises(Exception, match="b is no double: x"):
        cast_columns(df, {"b": "double"}).collect()


def test_falsy_values_of_every_type_are_dropped(spark):
    values = [
        (True, 0.5, " ", b"\0", [None], {1: 0}),
        (False, 0.0, "", b"", [], {}),
        (None,) * 6,
    ]
    df = from_rows(
        spark,
        values,
        "a boolean, b double, c string, d binary, e array<int>, f map<int, int>",
    )
    assert [rows(filter_truthy(df, name).select("a")) for name in df.columns] == [
        [(True,)]
    ] * 6


def test_group_count_null_handling_and_palindrome_filtering(spark):
    df = from_rows(
        spark, [("aba", 1), ("aba", None), ("ab", 1), (None, 1)], "k string, v int"
    )
    assert_rows_equal(group_count(df, ["k"], "v"), [("aba", 1), ("ab", 1)])
    assert_rows_equal(
        group_count(df, ["k"], dropna=False), [("aba", 2), ("ab", 1), (None, 1)]
    )
    assert_rows_equal(filter_palindromes(df, "k", keep=False), [("ab", 1)])


def test_arithmetic_geometric_and_harmonic_means(spark):
    numbers = range(1, 101)
    expected = (
        100,
        5050.0,
        50.5,
        statistics.geometric_mean(numbers),
        statistics.harmonic_mean(numbers),
    )
    assert_rows_equal(means(evenly_spaced(spark, 1, 100, 100, "x"), "x"), [expected])
    assert integer_series(spark, 10, 0, "x").isEmpty()


def test_wide_crosstab_and_its_transpose(spark):
    counts_df = from_rows(
        spark,
        [(1, "a.b", 5), (2, "A.B", 7), (2, "", 1)],
        "year int, kind string, n bigint",
    )
    wide_df = charts.crosstab_wide(counts_df, "year", "kind", "n")
    transposed_df = charts.crosstab_wide(counts_df, "kind", "year", "n")
    assert (wide_df.columns, rows(wide_df)) == (
        ["year", "_", "A.B", "a.b_"],
        [(1, 0, 0, 5), (2, 1, 7, 0)],
    )
    assert (transposed_df.columns, rows(transposed_df)) == (
        ["kind", "1", "2"],
        [("", 0, 1), ("A.B", 0, 7), ("a.b", 5, 0)],
    )
    with pytest.raises(ValueError, match="more than 2 values of kind"):
        charts.crosstab_wide(counts_df, "year", "kind", "n", max_columns=2)


def test_long_crosstab_has_no_cardinality_limit(spark):
    counts_df = spark.range(charts.MAX_COLUMNS + 2).selectExpr(
        "id % 3 AS year", "id AS kind", "5L AS n"
    )
    cells_df = charts.crosstab_long(counts_df, "year", "kind", "n")
    assert_rows_equal(
        cells_df.groupBy("n").count(),
        [(0, 2 * (charts.MAX_COLUMNS + 2)), (5, charts.MAX_COLUMNS + 2)],
    )


def test_crosstab_over_column_limit_is_written_in_blocks(spark, make_input, output_dir):
    paradigms = [f"p{i:05}" for i in range(charts.MAX_COLUMNS + 1)]
    data_dir = make_input(
        language_records=[
            ("x", name, 2000 + i // 9_000) for i, name in enumerate(paradigms)
        ]
    )
    assert paradigm_year_crosstab(spark, data_dir, output_dir).count() == 2 * len(
        paradigms
    )
    table_path = Store(spark, output_dir).current_path("years_by_paradigm")
    blocks = [
        pq.read_table(f"{table_path}/columns-{i}").sort_by("release_year").to_pydict()
        for i in range(11)
    ]
    assert all(block.pop("release_year") == [2000, 2001] for block in blocks)
    expected = [
        (name, [int(i < 9_000), int(i >= 9_000)]) for i, name in enumerate(paradigms)
    ]
    assert [column for block in blocks for column in block.items()] == expected


def test_large_matrices_use_block_multiplication(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_SHARED_CELLS", 0)
    monkeypatch.setattr(matrices, "BLOCK_ROWS", 12)
    left, right = np.split(np.random.default_rng(0).integers(-2, 3, (110, 5)), [60])
    matrix_dfs = [
        from_rows(spark, enumerate(matrix), f"{key} int, v array<bigint>")
        for key, matrix in (("i", left), ("j", right))
    ]
    products_df = matrices.multiply_transposed(*matrix_dfs, "p", "bigint")
    expected = left @ right.T
    assert "Join" not in get_executed_plan(
        products_df
    ) and "Aggregate" not in get_executed_plan(products_df)
    assert_rows_equal(
        products_df, [(*index, value) for index, value in np.ndenumerate(expected)]
    )
    top_indices = np.argsort(-expected, axis=1, kind="stable")[:, :4]
    expected_top = [
        (i, j, expected[i, j], rank + 1) for (i, rank), j in np.ndenumerate(top_indices)
    ]
    assert_rows_equal(
        matrices.top_n_products(*matrix_dfs, 4, "p", "bigint"), expected_top
    )


@pytest.mark.parametrize("shared_cells", [1000, 0])
def test_matrix_product_with_small_and_large_right_matrix(
    spark, monkeypatch, shared_cells
):
    monkeypatch.setattr(matrices, "MAX_SHARED_CELLS", shared_cells)
    left, right = np.split(np.random.default_rng(0).normal(size=(9, 4)), [6])
    matrix_dfs = (
        from_rows(spark, enumerate(matrix), f"{key} int, v array<double>")
        for key, matrix in (("i", left), ("j", right))
    )
    assert_rows_equal(
        matrices.multiply_transposed(*matrix_dfs, "p"),
        [(*index, value) for index, value in np.ndenumerate(left @ right.T)],
    )


@pytest.mark.parametrize("shared_cells", [1000, 0])
def test_integer_matrix_product_raises_only_if_result_overflows(
    spark, monkeypatch, shared_cells
):
    monkeypatch.setattr(matrices, "MAX_SHARED_CELLS", shared_cells)
    left_df = from_rows(spark, [(0, [2**40, 2**40])], "i int, v array<bigint>")
    cancelling_df = from_rows(
        spark, [(0, [2**40, 1 - 2**40])], "j int, v array<bigint>"
    )
    assert_rows_equal(
        matrices.multiply_transposed(left_df, cancelling_df, "p", "bigint"),
        [(0, 0, 2**40)],
    )
    with pytest.raises(Exception, match="is no bigint"):
        matrices.multiply_transposed(
            left_df, left_df.toDF("j", "v"), "p", "bigint"
        ).collect()


def test_reduce_with_supports_grouped_and_global_aggregation(spark):
    numbers_df = spark.range(1, 20, numPartitions=5).selectExpr(
        "id", "nullif(id % 2, 0) AS odd"
    )
    assert_rows_equal(
        reduce_with(numbers_df, [], "id", exact_product, "decimal(38, 0)"),
        [(Decimal(math.factorial(19)), 19)],
    )
    assert_rows_equal(
        reduce_with(numbers_df, ["odd"], "id", math.lcm, "bigint"),
        [(None, 5040, 9), (1, 14_549_535, 10)],
    )


def test_udfs_receive_large_integers_and_nulls_unchanged(spark):
    df = from_rows(spark, [(2**62 + 1,), (None,)], "n bigint").coalesce(1)
    df = map_series(df, lambda numbers: numbers + 2, "n", "plus", "bigint")
    df = map_rows(df, lambda n, plus: f"{n} {plus}", ["n", "plus"], "text", "string")
    duplicated_df = map_batches(
        df,
        lambda batches: (
            output for batch in batches for output in (batch, batch[:0], batch)
        ),
        df.schema,
    )
    assert_rows_equal(
        duplicated_df,
        2
        * [
            (2**62 + 1, 2**62 + 3, f"{2**62 + 1} {2**62 + 3}"),
            (None, None, "None None"),
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, without_broadcasts
):
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    filtered_df = bloom_filter_by_keys(spark.range(200_000), keys_df, "id")
    assert (
        filtered_df.where("id % 10 = 0").count() == 20_000
        and filtered_df.count() < 20_010
    )
