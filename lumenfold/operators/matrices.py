"""Operations on distributed matrices, stored as DataFrames with one vector per row."""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from lumenfold.functions.columns import nested_literal
from lumenfold.operators.batches import arrow_schema
from lumenfold.operators.product_search import greatest_cells
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sizes import shuffle_partitions
from lumenfold.sources.folders import materialize

MAX_SHARED_CELLS = 1_000_000
# Target rows per block. Blocks get fewer rows if they would otherwise exceed the cell limit.
BLOCK_ROWS, BLOCK_CELLS = 2048, 4_000_000
# Top-N search never materializes the full product of two blocks, so only the input block size needs a limit.
SEARCH_BLOCK_BYTES = 64 * 2**20

Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


def position_stats(df: DataFrame, vector_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `total`, `mean`, `smallest` and `largest` value at each vector `position`, per group."""
    elements = df.select(*by, posexplode(vector_col).alias("position", "value"))
    return elements.groupBy(*by, "position").agg(
        F.sum("value").alias("total"),
        avg("value").alias("mean"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )


def sum_vectors(df: DataFrame, vector_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the element-wise sum of each group's vectors or flattened matrices."""
    sorted_totals = sort_array(collect_list(struct("position", "total")))
    return (
        position_stats(df, vector_col, by)
        .groupBy(*by)
        .agg(sorted_totals["total"].alias(vector_col))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(vectors)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _matmul_transposed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right.T`. Integer inputs use the faster float64 routines when the result is exact."""
    if left.dtype.kind == "f":
        return left @ right.T
    upper_bound = (
        np.abs(left, dtype=float).max(initial=0)
        * np.abs(right, dtype=float).sum(axis=1).max()
    )
    if upper_bound < 2**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    products = left @ right.T
    if (
        upper_bound >= 2**62
        and (products != left.astype(object) @ right.T.astype(object)).any()
    ):
        raise OverflowError("a product is no bigint")
    return products


def _multiply_broadcast(vector_col: str, matrix: np.ndarray, data_type: str) -> Column:
    """Return an array of each vector's dot products with the rows of a small matrix."""

    def multiply_batch(batch: pa.Array) -> pa.Array:
        products = _matmul_transposed(_to_matrix(batch), matrix).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(products) + 1, len(matrix)), products
        )

    return arrow_udf(multiply_batch, f"array<{data_type}>")(
        col(vector_col).cast(f"array<{data_type}>")
    )


def _as_vectors(side: DataFrame, data_type: str) -> DataFrame:
    key = col("key").alias(side.columns[0])
    return side.toDF("key", "vector").select(
        key, col("vector").cast(f"array<{data_type}>").alias("_vector")
    )


def _count_rows_and_cells(side: DataFrame) -> tuple[int, int]:
    """Return the row count and the total number of vector elements."""
    return side.agg(count("*"), zeroifnull(F.sum(size("_vector")))).first()


def _multiply_tiled(
    sides: Sequence[DataFrame],
    block_counts: Sequence[int],
    tasks: int,
    product_ddl: str,
    compute_cells: Callable[[np.ndarray, np.ndarray], Cells],
) -> DataFrame:
    """Hash-partition the two sides into `block_counts` row blocks and multiply each pair of blocks as one tile.

    Each vector is shuffled once per block of the other side rather than once per row. `compute_cells` returns the
    row indices, column indices and values to emit for a tile, whose columns are sorted by right key. `product_ddl`
    is the name and type of the value column.
    """
    schema = ", ".join([*(" ".join(side.dtypes[0]) for side in sides), product_ddl])
    blocks_per_axis = dict(zip(("down", "across"), block_counts, strict=True))
    output_schema = arrow_schema(schema)
    task_id = (
        (col("down").cast("bigint") * blocks_per_axis["across"] + col("across")) % tasks
    ).cast("int")

    def group_by_tile(side: DataFrame, hash_axis: str, replica_axis: str):
        return (
            side.toDF("key", "vector")
            .withColumn(hash_axis, pmod(F.hash("key"), blocks_per_axis[hash_axis]))
            .withColumn(
                replica_axis,
                explode(sequence(lit(0), lit(blocks_per_axis[replica_axis] - 1))),
            )
            .withColumn("task", task_id)
            .repartitionById(tasks, "task")
            .groupBy("task", *blocks_per_axis)
        )

    def multiply_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not len(left_block) or not len(right_block):
            return output_schema.empty_table()
        right_block = right_block.sort_by("key")
        rows, columns, products = compute_cells(
            _to_matrix(left_block["vector"]), _to_matrix(right_block["vector"])
        )
        return pa.table(
            [left_block["key"].take(rows), right_block["key"].take(columns), products],
            schema=output_schema,
        )

    return (
        group_by_tile(sides[0], "down", "across")
        .cogroup(group_by_tile(sides[1], "across", "down"))
        .applyInArrow(multiply_blocks, schema)
    )


def _compute_all_cells(left: np.ndarray, right: np.ndarray) -> Cells:
    return (
        *np.indices((len(left), len(right))).reshape(2, -1),
        _matmul_transposed(left, right).ravel(),
    )


def multiply_transposed(
    left: DataFrame, right: DataFrame, product_col: str, data_type: str = "double"
) -> DataFrame:
    """Multiply `left` by the transpose of `right`, returning one row per cell.

    Each input has a unique key column and a vector column. `data_type` is `double` or `bigint`. A right side of up
    to `MAX_SHARED_CELLS` cells is broadcast, so the left side is not shuffled. Larger inputs use tiled multiplication.
    In both cases integer results are exact, and overflow raises only if a cell's final value does not fit the type.
    """
    (left_key, left_vector), (right_key, right_vector) = left.columns, right.columns
    right = materialize(
        right.select(
            right_key, col(right_vector).cast(f"array<{data_type}>").alias("_right")
        )
    )
    if not 0 < (right.agg(F.sum(size("_right"))).first()[0] or 0) <= MAX_SHARED_CELLS:
        sides = [_as_vectors(side, data_type) for side in (left, right)]
        block_counts = [
            max(ceil(num_rows / BLOCK_ROWS), ceil(num_cells / BLOCK_CELLS), 1)
            for num_rows, num_cells in map(_count_rows_and_cells, sides)
        ]
        tasks = min(prod(block_counts), shuffle_partitions(left))
        return _multiply_tiled(
            sides, block_counts, tasks, f"{product_col} {data_type}", _compute_all_cells
        )

    keys, vectors = zip(*right.collect(), strict=True)
    products = posexplode(
        _multiply_broadcast(left_vector, np.array(vectors), data_type)
    ).alias("_position", product_col)
    key = get(
        nested_literal(list(keys), f"array<{dict(right.dtypes)[right_key]}>"),
        "_position",
    )
    return left.select(left_key, products).select(
        left_key, key.alias(right_key), product_col
    )


def top_n_products(
    left: DataFrame,
    right: DataFrame,
    n: int,
    product_col: str,
    data_type: str = "double",
) -> DataFrame:
    """Return the `n` largest dot products per left row, with a 1-based `rank`. Ties go to the smaller right key.

    Unlike `multiply_transposed`, this never materializes the full product: each tile emits only its local top `n` per
    row and prunes cells that cannot qualify. NaN and negative infinity products are excluded.
    """
    use_int32 = data_type == "bigint" and all(
        side.dtypes[1][1] == "array<int>" for side in (left, right)
    )
    sides = [
        _as_vectors(side, "int" if use_int32 else data_type) for side in (left, right)
    ]
    sizes = list(map(_count_rows_and_cells, sides))
    block_counts = [
        max(ceil(num_cells * (4 if use_int32 else 8) / SEARCH_BLOCK_BYTES), 1)
        for _, num_cells in sizes
    ]
    # Split the side with more rows further if there are too few tiles to use all cores.
    larger_side = int(sizes[1] >= sizes[0])
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    block_counts[larger_side] = max(
        block_counts[larger_side],
        min(
            ceil(num_cores / block_counts[1 - larger_side]),
            ceil(sizes[larger_side][0] / BLOCK_ROWS),
        ),
    )
    compute_cells = partial(greatest_cells, n=max(n, 1), multiply=_matmul_transposed)
    candidates = _multiply_tiled(
        sides,
        block_counts,
        prod(block_counts),
        f"{product_col} {data_type}",
        compute_cells,
    )
    return top_per_group(
        candidates, left.columns[:1], [desc(product_col), right.columns[0]], n
    )
