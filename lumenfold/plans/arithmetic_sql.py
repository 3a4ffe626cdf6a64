"""DuckDB reference queries for the arithmetic jobs."""

FOLD_EXACT_PRODUCTS = """
    WITH folded AS (
        SELECT l_orderkey, count(*) AS factors,
               list_reduce(list(l_linenumber::HUGEINT ORDER BY abs(l_linenumber)),
                           lambda a, b: if(a = 0 OR abs(a) <= repeat('9', 38)::HUGEINT // abs(b), a, NULL) * b) AS p
        FROM lineitem WHERE l_linenumber IS NOT NULL GROUP BY l_orderkey
    )
    SELECT l_orderkey, factors, p::DECIMAL(38, 0) AS exact_product,
           (if(abs(p) <= repeat('9', 19)::HUGEINT, p, NULL) * p)::DECIMAL(38, 0) AS squares_product
    FROM folded
"""

EMBEDDING_VECTOR_MATH = """
    WITH halves AS (
        SELECT vec_id, list_zip(whole[:len(whole) // 2], whole[len(whole) // 2 + 1:]) AS pairs
        FROM (SELECT vec_id, embedding::DOUBLE[] AS whole FROM embeddings)
        WHERE len(whole) > 0 AND len(whole) % 2 = 0 AND len([1 FOR x IN whole IF isfinite(x)]) = len(whole)
    )
    SELECT vec_id, [p[1] + p[2] FOR p IN pairs] AS sums, [p[1] - p[2] FOR p IN pairs] AS differences,
           [p[1] * p[2] FOR p IN pairs] AS products, [2 * p[1] FOR p IN pairs] AS scaled,
           [sqrt(p[1] ** 2 + p[2] ** 2) FOR p IN pairs] AS moduli,
           list_sum([p[1] * p[2] FOR p IN pairs]) AS dot_product, list_avg([p[1] FOR p IN pairs]) AS mean_a
    FROM halves
"""
