"""Least-squares regression: per-group polynomial trends and linear models over a whole table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    reverse,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType

from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sets import union_by_name
from lumenfold.sources.folders import materialize
from lumenfold.sources.local import from_rows

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
MIN_EIGENVALUE = 1e-11


def split_series(
    df: DataFrame, by: str, x: str, y: str, train_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split each group into its first `train_rows` rows, ordered by `x, y`, and the remaining test rows.

    Duplicate rows are collapsed into one, with their count in `copies`.
    """
    points_df = materialize(df.groupBy(by, x, y).agg(count("*").alias("copies")))
    prior_rows = F.sum("copies").over(Window.partitionBy(by).orderBy(x, y)) - col(
        "copies"
    )
    head_df = top_per_group(points_df, [by], [x, y], train_rows)
    train_df = head_df.select(
        by, x, y, least("copies", train_rows - prior_rows).alias("taken")
    ).where("taken > 0")
    test_df = points_df.join(train_df, [by, x, y], "left").selectExpr(
        by, x, y, "copies - coalesce(taken, 0) AS copies"
    )
    return train_df.withColumnRenamed("taken", "copies"), test_df.where("copies > 0")


def aggregate_by_x(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Return the row count (`copies`), sum (`total`) and mean (`actual`) of `y` per group and integer `x`.

    Integer values are summed exactly.
    """
    weight = col("copies") if "copies" in df.columns else lit(1)
    value = col(y).cast(
        "decimal(19, 0)"
        if isinstance(df.schema[y].dataType, IntegralType)
        else "double"
    )
    sums_df = df.groupBy(by, x).agg(
        F.sum(weight).alias("copies"), F.sum(value * weight).alias("total")
    )
    return sums_df.withColumn("actual", expr("double(total) / copies"))


def _fit_linear_trends(sums_df: DataFrame, by: str, x: str) -> DataFrame:
    """Fit a line per group from weighted sums. Both axes are shifted by integers to keep integer sums exact."""
    window = Window.partitionBy(by)
    x_origin = F.min(x).over(window).cast("bigint")
    y_origin = rint(F.min("actual").over(window))
    moments_df = (
        sums_df.withColumns({"origin": x_origin, "base": y_origin})
        .selectExpr(
            "*", f"double({x} - origin) AS dx", "double(total) - copies * base AS dy"
        )
        .groupBy(by, "origin", "base")
        .agg(
            expr("count(*) AS points"),
            expr("sum(copies) AS n"),
            expr("sum(copies * dx) AS sx"),
            expr("sum(copies * dx * dx) AS sxx"),
            expr("sum(dy) AS sy"),
            expr("sum(dx * dy) AS sxy"),
        )
    )
    slopes_df = moments_df.where("points > 1").withColumn(
        "slope", expr("(n * sxy - sx * sy) / (n * sxx - sx * sx)")
    )
    return slopes_df.selectExpr(
        by,
        "1 AS degree",
        "n AS train_rows",
        "origin",
        "array(base + (sy - slope * sx) / n, slope) AS coefficients",
    )


def _least_squares(
    xs: pa.Array, counts: pa.Array, means: pa.Array, degree: int
) -> pa.Array:
    """Fit degrees 0 to `degree` to each series in a batch, returning one padded coefficient list per series.

    Powers of years are nearly collinear, so each series is projected onto its own orthogonal polynomials
    (Forsythe, 1957) in extended precision. If a series has too few points for a degree, that term contributes zero.
    """
    sizes = xs.value_lengths().to_numpy()
    series_idx = xs.value_parent_indices().to_numpy()
    x, weights, residuals = (
        column.flatten().to_numpy().astype(np.longdouble)
        for column in (xs, counts, means)
    )

    def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights * left * right, sizes.cumsum() - sizes)

    fits = np.zeros((len(sizes), degree + 1, degree + 1), np.longdouble)
    values = np.ones_like(x)
    coeffs = np.eye(1, degree + 1, dtype=np.longdouble).repeat(len(sizes), axis=0)
    basis = []
    for power in range(degree + 1):
        for prev_values, prev_coeffs, squared_norm in basis:
            projection = inner_product(values, prev_values) / squared_norm
            values = values - projection[series_idx] * prev_values
            coeffs = coeffs - projection[:, None] * prev_coeffs
        squared_norm = np.where(sizes > power, inner_product(values, values), np.inf)
        basis_weight = inner_product(residuals, values) / squared_norm
        residuals = residuals - basis_weight[series_idx] * values
        fits[:, power:] += (basis_weight[:, None] * coeffs)[:, None]
        basis.append((values, coeffs, squared_norm))
        values = values * x
        coeffs = np.roll(coeffs, 1, axis=1)
    return pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1) * (degree + 1) ** 2, fits.astype(float).ravel()
    )


def _fit_polynomial_trends(
    sums_df: DataFrame, by: str, x: str, degrees: Sequence[int]
) -> DataFrame:
    """Fit polynomials per group, returning the `fit_trends` columns plus each group's `points`."""
    max_degree = max(degrees)

    @arrow_udf("array<double>")
    def solve(xs: pa.Array, counts: pa.Array, means: pa.Array) -> pa.Array:
        return _least_squares(xs, counts, means, max_degree)

    series_df = sums_df.groupBy(by).agg(
        F.sum("copies").alias("train_rows"),
        expr(f"(bigint(min({x})) + max({x})) DIV 2").alias("origin"),
        sort_array(collect_list(struct(x, "copies", "actual"))).alias("points"),
    )
    offsets = transform(f"points.{x}", lambda x_value: x_value - col("origin"))
    coefficients = F.slice(
        "fits", col("degree") * (max_degree + 1) + 1, col("degree") + 1
    ).alias("coefficients")
    return (
        series_df.withColumn("fits", solve(offsets, "points.copies", "points.actual"))
        .withColumn("degree", explode(lit(list(degrees))))
        .where("size(points) > degree")
        .select(by, "degree", "train_rows", "origin", coefficients, "points")
    )


def fit_trends(
    sums_df: DataFrame, by: str, x: str, degrees: Sequence[int]
) -> DataFrame:
    """Fit a least-squares polynomial per group and `degree` to the output of `aggregate_by_x`.

    Fits with too few distinct `x` values are omitted. `coefficients` are in ascending powers of `x - origin`.
    Linear fits use built-in aggregates. Other degrees use a vectorized UDF that receives one mean per `x`
    (such as a year) instead of the raw rows, and solves all groups in a batch at once.
    """
    nonlinear = [degree for degree in degrees if degree != 1]
    linear_dfs = [_fit_linear_trends(sums_df, by, x)] if 1 in degrees else []
    return union_by_name(
        *linear_dfs,
        *(
            [_fit_polynomial_trends(sums_df, by, x, nonlinear).drop("points")]
            if nonlinear
            else []
        ),
    )


def evaluate_trend(x: Column) -> Column:
    """Evaluate the polynomial in a `fit_trends` row at `x`."""
    offset = x - col("origin")
    return aggregate(
        reverse("coefficients"),
        lit(0.0),
        lambda acc, coefficient: acc * offset + coefficient,
    )


def predict_trends(
    points_df: DataFrame, trends_df: DataFrame, by: str, x: str
) -> DataFrame:
    """Join points to their group's trend and add the `predicted` value. Groups without a trend are dropped."""
    return join_lookup(points_df, trends_df, by).withColumn(
        "predicted", evaluate_trend(col(x))
    )


def fill_series(
    sums_df: DataFrame, by: str, x: str, degree: int, start: int, end: int
) -> DataFrame:
    """Impute missing values for every `x` from `start` to `end` inclusive, in each group that has a trend.

    `filled` is the `actual` value if present, and the `predicted` value otherwise.
    """
    trends_df = _fit_polynomial_trends(sums_df, by, x, [degree]).withColumn(
        "known", map_from_arrays(f"points.{x}", "points.actual")
    )
    return (
        trends_df.withColumn(x, explode(sequence(lit(start), lit(end))))
        .select(
            by,
            x,
            col("known")[col(x)].alias("actual"),
            evaluate_trend(col(x)).alias("predicted"),
        )
        .withColumn("filled", coalesce("actual", "predicted"))
    )


def linear_regression(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit ordinary least squares and return `term, coefficient, rows_used, r_squared`.

    Coefficients are derived from means and covariances computed in a single scan. The result is empty if
    there is no unique solution.
    """
    columns = [*feature_cols, target_col]
    covar_exprs = [
        f"covar_pop({left}, {right})"
        for i, left in enumerate(columns)
        for right in columns[i:]
    ]
    num_rows, means, upper_triangle = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(covar_exprs)})",
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    if num_rows:
        covariance[np.triu_indices(len(columns))] = covariance.T[
            np.triu_indices(len(columns))
        ] = upper_triangle
    stddevs = np.sqrt(covariance.diagonal()[:-1])

    result_rows = []
    if num_rows > len(feature_cols) and stddevs.all():
        correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] > MIN_EIGENVALUE:
            slopes = (
                np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
            )
            r_squared = (
                slopes @ covariance[:-1, -1] / covariance[-1, -1]
                if covariance[-1, -1]
                else None
            )
            coefficients = zip(
                ("intercept", *feature_cols),
                (means[-1] - slopes @ means[:-1], *slopes),
                strict=True,
            )
            result_rows = [
                (term, value, num_rows, r_squared) for term, value in coefficients
            ]
    return from_rows(
        df.sparkSession,
        result_rows,
        "term string, coefficient double, rows_used bigint, r_squared double",
    )
