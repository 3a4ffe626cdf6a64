"""Top-N inner product search is exact and avoids unnecessary computation and shuffling."""

import re

import numpy as np
import pytest

from lumenfold.operators import matrices
from lumenfold.sources.local import from_rows
from tests.support import assert_rows_equal, get_executed_plan


def test_vector_replication_stays_low_for_large_inputs(spark):
    left, right = (
        spark.range(rows).selectExpr(f"id AS k{rows}", "array(id, 1)")
        for rows in (50_000, 2_500_000)
    )
    replica_counts = re.findall(
        r"pmod\(hash\(\w+#\w+, 42\), (\d+)\)",
        get_executed_plan(matrices.top_n_products(left, right, 3, "p")),
    )
    assert sorted(map(int, replica_counts)) == [
        1,
        spark.sparkContext.defaultParallelism,
    ]


def test_merges_top_n_across_tiles_without_integer_overflow(spark, monkeypatch):
    monkeypatch.setattr(matrices, "SEARCH_BLOCK_BYTES", 200)
    left, right = np.split(
        np.random.default_rng(0).integers(-2, 3, (70, 3)) * (2**28 + 1), [30]
    )
    dfs = (
        from_rows(spark, enumerate(vectors), f"{key} int, v array<int>")
        for key, vectors in (("i", left), ("j", right))
    )
    products = left @ right.T
    top_indices = np.argsort(-products, axis=1, kind="stable")[:, :3]
    expected = [
        (i, j, products[i, j], rank + 1) for (i, rank), j in np.ndenumerate(top_indices)
    ]
    assert_rows_equal(matrices.top_n_products(*dfs, 3, "p", "bigint"), expected)
