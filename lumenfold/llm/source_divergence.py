"""Audit how term distributions diverge between the sources of each language.

Every source, and every language as a whole, assigns each term in the language's vocabulary an integer weight: its
smoothed frequency in parts per billion. The divergence of weights `p` and `q` is `floor((p - q)**2 / (p + q))`, a
summand of the triangular discrimination. All arithmetic is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lumenfold.llm.arrays import lengths_to_offsets, row_sums, stable_argsort
from lumenfold.llm.corpus import deduplicate_by_key
from lumenfold.llm.term_counts import SHARD_BYTES, count_terms
from lumenfold.operators.batches import arrow_schema
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sizes import spread
from lumenfold.sources.folders import materialize

WEIGHT_SCALE = 1_000_000_000
PRIOR_COUNT = 2
TILE_SOURCES = 32
TILE_TERMS = 8192

_GROUP = ["lang", "source"]
_PAIR_SUMS = "lang string, source string, item string, value bigint"


def _weight(count: str, total: str) -> Column:
    """Compute the smoothed term weight. Decimal arithmetic is slow, so it is only a fallback for 64-bit overflow."""
    smoothed_count = f"bigint({count} + {PRIOR_COUNT})"
    denominator = f"greatest({total} + {PRIOR_COUNT} * vocabulary, 1)"
    bigint_product = f"try_multiply({smoothed_count}, {WEIGHT_SCALE})"
    decimal_product = f"CAST({smoothed_count} AS decimal(20, 0)) * {WEIGHT_SCALE}"
    return expr(
        f"1 + coalesce({bigint_product} DIV {denominator}, {decimal_product} DIV {denominator})"
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_group_totals(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each `lang, source` with its `total` term count and its language's `lang_total` and `vocabulary` size."""
    language_totals = term_counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), count_distinct("term").alias("vocabulary")
    )
    source_totals = term_counts.groupBy(*_GROUP).agg(F.sum("count").alias("total"))
    group_totals = (
        docs.select(*_GROUP)
        .distinct()
        .join(source_totals, _GROUP, "left")
        .join(language_totals, "lang", "left")
    )
    return materialize(group_totals.fillna(0))


def _compute_tile_sums(
    cells: pa.Table, low_block: int, num_baseline_terms: int
) -> list[dict]:
    """Compute one tile's partial divergence sums between the sources in its low and high blocks.

    A cell with a null term holds a source's default weight `z` for absent terms. The divergence of `a` and `b`
    starts from a baseline of `z_a` versus `z_b` for every vocabulary term, and is corrected first for terms in `a`
    and then for terms in `b`. The cost thus scales with the number of entries rather than the vocabulary size.
    """
    has_term = pc.is_valid(cells["term"])
    source_rows = cells.filter(pc.invert(has_term)).sort_by("block")
    term_rows = cells.filter(has_term)
    source_indices = pc.index_in(
        term_rows["source"], source_rows["source"].combine_chunks()
    ).to_numpy()
    order = stable_argsort(source_indices)
    offsets = lengths_to_offsets(
        np.bincount(source_indices, minlength=len(source_rows))
    )
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()[order]
    weights = term_rows["weight"].to_numpy()[order]
    sources = source_rows["source"].to_pylist()
    default_weights = source_rows["weight"].to_numpy()
    row_defaults = default_weights[source_indices[order]]
    num_low_sources = int(np.sum(source_rows["block"].to_numpy() == low_block))

    partial_sums = []
    for left in range(num_low_sources):
        right_start = (
            num_low_sources if num_low_sources < len(source_rows) else left + 1
        )
        left_slice = slice(offsets[left], offsets[left + 1])
        right_slice = slice(offsets[right_start], None)
        baseline = _triangular_discrimination(
            default_weights[left], default_weights[right_start:]
        )
        unique_weights, weight_counts = np.unique(
            weights[left_slice], return_counts=True
        )
        left_corrections = weight_counts @ (
            _triangular_discrimination(
                unique_weights[:, None], default_weights[right_start:]
            )
            - baseline
        )
        weight_by_term = np.full(len(terms.dictionary), default_weights[left])
        weight_by_term[term_ids[left_slice]] = weights[left_slice]
        left_weights = weight_by_term[term_ids[right_slice]]
        right_corrections = _triangular_discrimination(
            left_weights, weights[right_slice]
        ) - _triangular_discrimination(left_weights, row_defaults[right_slice])
        divergences = (
            num_baseline_terms * baseline
            + left_corrections
            + row_sums(right_corrections, offsets[right_start:] - offsets[right_start])
        )
        pairs = zip(sources[right_start:], divergences.tolist(), strict=True)
        partial_sums += [
            {"source": sources[left], "item": right_source, "value": value}
            for right_source, value in pairs
        ]
    return partial_sums


def _compute_pairwise_divergences(
    group_totals: DataFrame, term_weights: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Sum the divergence over the vocabulary for each pair of sources in a language, emitting both directions.

    Sources are partitioned into blocks and terms into slices. A tile covers two blocks and one slice, so its size is
    bounded regardless of the number of sources and terms.
    """
    language_window = Window.partitionBy("lang")
    output_schema = arrow_schema(_PAIR_SUMS)
    tile_layout = materialize(
        group_totals.select(
            *_GROUP,
            "vocabulary",
            _weight("0", "total").alias("weight"),
            ceil(
                row_number().over(language_window.orderBy("source")) / tile_sources
            ).alias("block"),
            ceil(F.count("*").over(language_window) / tile_sources).alias("blocks"),
            expr(f"vocabulary DIV {tile_terms} + 1 AS slices"),
        )
    )
    default_cells = tile_layout.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    term_cells = join_lookup(
        term_weights.select(*_GROUP, "term", "weight"),
        tile_layout.drop("weight"),
        _GROUP,
    )
    cells = (
        term_cells.withColumn("slice", pmod(xxhash64("term"), col("slices")))
        .unionByName(default_cells, allowMissingColumns=True)
        .withColumn("other", explode(sequence(lit(1), "blocks")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "blocks", "slices")
    )

    def evaluate_tile(tile_key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        lang, vocab_size, slice_index, low_block, _ = (
            value.as_py() for value in tile_key
        )
        partial_sums = _compute_tile_sums(
            cells, low_block, 0 if slice_index else vocab_size
        )
        return pa.Table.from_pylist(
            [{"lang": lang, **pair} for pair in partial_sums], output_schema
        )

    return (
        cells.groupBy("lang", "vocabulary", "slice", "low", "high")
        .applyInArrow(evaluate_tile, _PAIR_SUMS)
        .groupBy(*_GROUP, "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
        )
    )


def _find_overrepresented_terms(term_weights: DataFrame) -> DataFrame:
    """Return each source's observed terms whose weight exceeds the language-wide weight, with their divergence."""
    return (
        term_weights.withColumn("usual", _weight("lang_count", "lang_total"))
        .where("weight > usual")
        .selectExpr(
            *_GROUP,
            "term AS item",
            "(weight - usual) * (weight - usual) DIV (weight + usual) AS value",
        )
    )


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    top_terms: int = 10,
    shard_bytes: int = SHARD_BYTES,
    tile_sources: int = TILE_SOURCES,
    tile_terms: int = TILE_TERMS,
) -> DataFrame:
    """Return `lang, source, part, item, value, rank` per language and source in `docs` (doc_id, text, lang, source).

    A language's vocabulary is the terms found in at least `min_documents` of its documents; see `count_terms`. Where
    `part` is `pair`, `item` is another source of the language and `value` is the divergence summed over the
    vocabulary. Where it is `term`, the items are the source's `top_terms` most overrepresented terms relative to
    its language. Ranks start at 1 for the largest value, with ties broken by `item` in UTF-8 order.

    A null text, language or source is treated as empty. A source with no terms still gets its pairs, all 0 if the
    vocabulary is empty. Long texts are not truncated, and duplicate rows count once. `shard_bytes`, `tile_sources`
    and `tile_terms` bound memory usage and do not affect the result.
    """
    filled_columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in (*_GROUP, "text")
    )
    docs = deduplicate_by_key(
        docs.select("doc_id", *filled_columns), "doc_id", "text"
    ).drop("doc_id")
    term_counts = count_terms(spread(docs), min_documents, shard_bytes)
    group_totals = _compute_group_totals(docs, term_counts)
    term_weights = join_lookup(term_counts, group_totals, _GROUP).withColumn(
        "weight", _weight("count", "total")
    )

    order_by = [desc("value"), "item"]
    pairs_df = _compute_pairwise_divergences(
        group_totals, term_weights, tile_sources, tile_terms
    )
    pairs_df = pairs_df.withColumn(
        "rank", row_number().over(Window.partitionBy(*_GROUP).orderBy(*order_by))
    )
    terms_df = top_per_group(
        _find_overrepresented_terms(term_weights), _GROUP, order_by, top_terms
    )
    report_df = pairs_df.withColumn("part", lit("pair")).unionByName(
        terms_df.withColumn("part", lit("term"))
    )
    return report_df.select(*_GROUP, "part", "item", "value", "rank")
