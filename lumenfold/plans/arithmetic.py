"""Arithmetic jobs: exact per-group reductions and row-wise vector operations."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, forall

from lumenfold.functions import vectors
from lumenfold.functions.numbers import is_finite
from lumenfold.operators.sizes import spread
from lumenfold.operators.user_code import reduce_with
from lumenfold.plans.registry import job
from lumenfold.sources.tables import load_table

MAX_DIGITS = 38
_OVERFLOW_THRESHOLD = 10**MAX_DIGITS


def exact_product(
    left: Decimal | int | None, right: Decimal | int | None
) -> int | None:
    """Multiply integers. `None` represents overflow beyond 38 digits, and propagates unless multiplied by zero."""
    if left is None or right is None:
        return 0 if 0 in (left, right) else None
    product = int(left) * int(right)
    return product if abs(product) < _OVERFLOW_THRESHOLD else None


@job
def fold_exact_products(
    spark: SparkSession, data_dir: str, *, function: Callable = exact_product
) -> DataFrame:
    """Compute the exact product and product of squares of each order's line numbers, or null beyond 38 digits.

    Any associative, commutative `function` of two integers can replace multiplication. The two
    columns then hold the reduced value and its square.
    """
    result_type = f"decimal({MAX_DIGITS}, 0)"
    line_items = spread(load_table(spark, data_dir, "lineitem")).dropna(
        subset=["l_linenumber"]
    )
    order_products = reduce_with(
        line_items, ["l_orderkey"], "l_linenumber", function, result_type, "factors"
    )
    product = col("l_linenumber")
    # The square of a product has at most 38 digits if and only if the product has at most 19.
    narrowed_product = product.try_cast(f"decimal({MAX_DIGITS // 2}, 0)")
    return order_products.select(
        "l_orderkey",
        "factors",
        product.alias("exact_product"),
        (narrowed_product * narrowed_product).alias("squares_product"),
    )


@job
def embedding_vector_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply vector operations to the two halves of each embedding, treated as real and imaginary parts for `moduli`."""
    is_valid = expr("size(embedding) > 0 AND size(embedding) % 2 = 0") & forall(
        "embedding", is_finite
    )
    embeddings = (
        load_table(spark, data_dir, "embeddings")
        .where(is_valid)
        .selectExpr(
            "vec_id",
            "CAST(embedding AS array<double>) AS whole",
            "int(size(embedding) DIV 2) AS half",
        )
    )
    return embeddings.selectExpr(
        "vec_id", "slice(whole, 1, half) AS a", "slice(whole, half + 1, half) AS b"
    ).select(
        "vec_id",
        vectors.add("a", "b").alias("sums"),
        vectors.subtract("a", "b").alias("differences"),
        vectors.multiply("a", "b").alias("products"),
        vectors.scale("a", 2).alias("scaled"),
        vectors.moduli("a", "b").alias("moduli"),
        vectors.dot("a", "b").alias("dot_product"),
        vectors.mean("a").alias("mean_a"),
    )
