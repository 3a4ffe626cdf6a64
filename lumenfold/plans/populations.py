"""Population jobs: summary statistics, rankings, trend forecasts and city clustering."""

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from lumenfold.functions.numbers import parse_unsigned_int, parse_year
from lumenfold.learning.blocks import cached_blocks
from lumenfold.learning.kmeans import kmeans
from lumenfold.learning.regression import (
    fill_series,
    fit_trends,
    predict_trends,
    split_series,
    aggregate_by_x,
    evaluate_trend,
)
from lumenfold.operators.aggregates import group_count, means
from lumenfold.operators.describe import approx_quartiles
from lumenfold.operators.ordering import zip_rows
from lumenfold.operators.ranking import top_distinct
from lumenfold.operators.validation import check_not_null
from lumenfold.plans.registry import job
from lumenfold.sources.folders import materialize, materialize_counted
from lumenfold.sources.local import from_rows
from lumenfold.sources.records import (
    parse_delimited_records,
    parse_json_records,
    filter_by_glob,
)
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table

PLACE = "place_label"
YEAR = "ref_year"
POPULATION = "population"
YEARLY_DATA_START_YEAR = 1960
FOUNDED_AFTER = 1500


def _load_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "populations").dropna()


def _train_test_split(
    spark: SparkSession, data_dir: str, train_rows: int
) -> tuple[DataFrame, DataFrame]:
    yearly_populations = _load_populations(spark, data_dir).where(
        col(YEAR) >= YEARLY_DATA_START_YEAR
    )
    return split_series(yearly_populations, PLACE, YEAR, POPULATION, train_rows)


@job
def population_file_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's valid and invalid line counts, min and max population, and earliest peak year."""
    files = filter_by_glob(
        load_table(spark, data_dir, "data_files"), "population/*.csv"
    )
    lines = parse_delimited_records(
        files, [YEAR, POPULATION], ",", quotes=False
    ).withColumn(YEAR, parse_year(YEAR))
    parsed_population = when(col(YEAR).isNotNull(), parse_unsigned_int(POPULATION, 18))
    file_stats = (
        lines.withColumn(POPULATION, parsed_population)
        .groupBy("file_path")
        .agg(
            count(POPULATION).alias("valid_lines"),
            count_if(isnull(POPULATION)).alias("invalid_lines"),
            F.min(POPULATION).alias("min_population"),
            F.max(POPULATION).alias("max_population"),
            min_by(
                YEAR, when(isnotnull(POPULATION), struct(-col(POPULATION), YEAR))
            ).alias("peak_year"),
        )
    )
    return (
        files.select("file_path")
        .join(file_stats, "file_path", "left")
        .fillna(0, ["valid_lines", "invalid_lines"])
    )


@job
def population_means_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total population and the arithmetic, geometric and harmonic means per year."""
    populations = load_table(spark, data_dir, "populations").where(isnotnull(YEAR))
    return means(populations, POPULATION, [YEAR]).withColumnRenamed(
        "total", "total_population"
    )


@job
def approx_population_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min and max population and approximate quartiles per year, without sorting."""
    populations = load_table(spark, data_dir, "populations").where(isnotnull(YEAR))
    return approx_quartiles(populations, POPULATION, [YEAR]).withColumnsRenamed(
        {"smallest": "min_population", "largest": "max_population"}
    )


@job
def top_distinct_populations(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the `n` largest distinct population values."""
    return top_distinct(
        load_table(spark, data_dir, "populations"), POPULATION, n, "value_rank"
    )


@job
def pair_rankings_by_position(
    spark: SparkSession, data_dir: str, *, then: int = 1970, now: int = 2020
) -> DataFrame:
    """Rank places by population in the years `then` and `now`, join on rank, and compute the population ratio."""

    def build_ranking_inputs(year: int) -> tuple[DataFrame, list]:
        max_by_place = (
            populations.where(col(YEAR) == year).groupBy(PLACE).agg(F.max(POPULATION))
        )
        return max_by_place.toDF(f"place_{year}", f"population_{year}"), [
            desc(f"population_{year}"),
            f"place_{year}",
        ]

    populations = _load_populations(spark, data_dir)
    paired = zip_rows(
        *build_ranking_inputs(then), *build_ranking_inputs(now), "rank_no", start=1
    )
    return paired.withColumn(
        "ratio", try_divide(f"population_{now}", f"population_{then}")
    )


@job
def population_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_rows: int = 40,
) -> DataFrame:
    """Fit a linear trend to each place's first `train_rows` rows since 1960, and compute RMSE on the rest.

    Rows are ordered by year, then population, and duplicates are included. A place needs at least two distinct
    training years. The test set predictions are published.
    """
    train, test = _train_test_split(spark, data_dir, train_rows)
    trends = materialize(
        fit_trends(aggregate_by_x(train, PLACE, YEAR, POPULATION), PLACE, YEAR, [1])
    )
    predictions = predict_trends(test, trends, PLACE, YEAR).select(
        PLACE, YEAR, col(POPULATION).alias("actual"), "predicted", "copies"
    )
    test_metrics = (
        Store(spark, output_dir)
        .publish("linear_predictions", predictions)
        .groupBy(PLACE)
        .agg(
            F.sum("copies").alias("test_rows"),
            expr("sqrt(sum(copies * pow(predicted - actual, 2)) / sum(copies))").alias(
                "test_rmse"
            ),
        )
    )
    return trends.join(test_metrics, PLACE, "left").select(
        PLACE,
        "train_rows",
        coalesce("test_rows", lit(0)).alias("test_rows"),
        col("coefficients")[1].alias("slope"),
        evaluate_trend(lit(0)).alias("intercept"),
        "test_rmse",
    )


@job
def population_polynomial_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_rows: int = 50,
) -> DataFrame:
    """Fit quadratic and cubic trends to each place's first `train_rows` rows since 1960, and predict the rest."""
    train, test = (
        aggregate_by_x(df, PLACE, YEAR, POPULATION)
        for df in _train_test_split(spark, data_dir, train_rows)
    )
    trends = Store(spark, output_dir).publish(
        "polynomial_trends", fit_trends(train, PLACE, YEAR, [2, 3])
    )
    return predict_trends(test, trends, PLACE, YEAR).select(
        PLACE, "degree", YEAR, "actual", "predicted"
    )


@job
def fill_population_gaps(
    spark: SparkSession, data_dir: str, *, first_year: int = 1900, last_year: int = 2030
) -> DataFrame:
    """Interpolate and extrapolate each place's population with a quadratic trend, alongside the observed values.

    A place needs at least three distinct years. `actual` is the mean of a year's observations. Predictions are
    not clipped, so they may be negative far outside the observed range.
    """
    yearly_aggregates = aggregate_by_x(
        _load_populations(spark, data_dir), PLACE, YEAR, POPULATION
    )
    return fill_series(yearly_aggregates, PLACE, YEAR, 2, first_year, last_year)


@job
def cluster_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    starts: int = 10,
) -> DataFrame:
    """Cluster cities founded after 1500 by founding year and population, numbering clusters by ascending population."""
    files = filter_by_glob(load_table(spark, data_dir, "data_files"), "cities/*.json")
    city_cols = ["city_label", "founded_year", POPULATION]
    records = (
        parse_json_records(files, "cityLabel string, year string, population string")
        .withColumnsRenamed({"cityLabel": "city_label", "year": "founded_year"})
        .withColumns(
            {
                "founded_year": parse_year("founded_year"),
                POPULATION: parse_unsigned_int(POPULATION, 9),
            }
        )
    )
    valid = Store(spark, output_dir).sift("cities", check_not_null(records, *city_cols))
    recent_cities = valid.where(col("founded_year") > FOUNDED_AFTER)
    cities, row_count = materialize_counted(
        group_count(recent_cities, city_cols, name="copies")
    )

    features = array("founded_year", POPULATION)
    with cached_blocks(
        cities, city_cols, features, weight="copies", size=row_count
    ) as blocks:
        clustered = cities.withColumn(
            "nearest", kmeans(blocks, k, starts).assign(features)
        )
    exact_mean_exprs = (
        expr(f"sum(double({name}) * copies) / sum(copies) AS {name}")
        for name in city_cols[1:]
    )
    center_rows = clustered.groupBy("nearest").agg(*exact_mean_exprs).collect()
    indexed_centers = [
        (i, *center)
        for i, center in enumerate(
            sorted(center_rows, key=itemgetter(POPULATION, "founded_year"))
        )
    ]
    centers = from_rows(
        spark,
        indexed_centers,
        "cluster_no int, nearest int, center_year double, center_population double",
    )
    return clustered.join(broadcast(centers), "nearest").drop("nearest")
