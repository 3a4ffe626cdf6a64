"""Window functions that stay parallel with skewed keys or no partition key.

A plain window shuffles all rows of a key to one task. Here, a long timeline is range-partitioned into spans at sampled
boundaries, and each span becomes its own window partition. The state that a frame needs from earlier spans is carried
forward: their totals and last values, or their trailing rows. Keys with few rows are not split, and cost no more than
in a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    last,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sizes import shuffle_partitions
from lumenfold.sources.folders import materialize

MIN_SPAN_ROWS = 1000
SPANS_PER_PARTITION = 4
SAMPLES_PER_SPAN = 16

_KEY = "_timeline"
_SPAN = "_span"
_GOES_ON = "_goes_on"


def _composite_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a null-safe join key. Without keys, return a non-literal 0 so that Spark still uses a hash join."""
    return struct(*keys) if keys else F.hash(*order) % 1


@dataclass(frozen=True)
class _Spans:
    """Rows range-partitioned into spans, and the window to evaluate over them.

    If `is_cut`, each row has a span index (`_SPAN`) and a flag for whether its key has a later span (`_GOES_ON`).
    """

    rows: DataFrame
    window: WindowSpec
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], min_rows: int = 0
    ) -> "_Spans":
        """Split `df` into spans, with at least `min_rows` rows between consecutive boundaries.

        There are at most about `SPANS_PER_PARTITION` boundaries per shuffle partition, so they can be broadcast.
        """
        rows_per_span = max(
            MIN_SPAN_ROWS, df.count() // (SPANS_PER_PARTITION * shuffle_partitions(df))
        )
        samples_per_span = max(SAMPLES_PER_SPAN, min_rows)
        sort_key = struct(*order)
        boundaries = materialize(
            df.where(
                xxhash64(*keys, *order) % max(rows_per_span // samples_per_span, 1) == 0
            )
            .select(_composite_key(keys, order).alias(_KEY), sort_key.alias("cut"))
            .distinct()
            .withColumn(
                "no", row_number().over(Window.partitionBy(_KEY).orderBy("cut"))
            )
            .where(col("no") % samples_per_span == 0)
            .groupBy(_KEY)
            .agg(sort_array(collect_list("cut")).alias("_cuts"))
        )
        if not (max_boundaries := boundaries.agg(F.max(size("_cuts"))).first()[0]):
            return cls(df, Window.partitionBy(*keys).orderBy(*order), False)

        rows = df.withColumns({_KEY: _composite_key(keys, order), _SPAN: lit(0)}).join(
            broadcast(boundaries), _KEY, "left"
        )
        # Binary search for the span index, unrolled so that it stays in whole-stage codegen.
        for bit in reversed(range(max_boundaries.bit_length())):
            is_at_or_after_boundary = (
                get("_cuts", col(_SPAN) + (2**bit - 1)) <= sort_key
            )
            rows = rows.withColumn(
                _SPAN, col(_SPAN) + when(is_at_or_after_boundary, 2**bit).otherwise(0)
            )
        rows = rows.withColumn(
            _GOES_ON, sort_key < try_element_at("_cuts", lit(-1))
        ).drop("_cuts")
        return cls(rows, Window.partitionBy(*keys, _SPAN).orderBy(*order), True)


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and the `latest` non-null values per key, up to and including the current row.

    `order` sorts ascending with nulls first, and should be unique within a key. `df` is read several times, so pass a
    table scan or a materialized DataFrame.
    """
    sums, latest, spans = sums or {}, latest or {}, _Spans.of(df, keys, order)

    def build_running_columns(
        values: Mapping[str, Column], window: WindowSpec
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: (F.sum(value) if name in sums else last(value, True)).over(frame)
            for name, value in values.items()
        }

    running_cols = build_running_columns({**sums, **latest}, spans.window)
    if not spans.is_cut:
        return df.withColumns(running_cols)

    span_aggregates = [F.sum(value).alias(name) for name, value in sums.items()]
    span_aggregates += [
        max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
        for name, value in latest.items()
    ]
    carryover = (
        spans.rows.where(_GOES_ON)
        .groupBy(_KEY, _SPAN)
        .agg(*span_aggregates)
        .withColumns(
            build_running_columns(
                {name: col(name) for name in running_cols},
                Window.partitionBy(_KEY).orderBy(_SPAN),
            )
        )
        .select(
            _KEY, (col(_SPAN) + 1).alias(_SPAN), struct(*running_cols).alias("_carried")
        )
    )

    def merge_carryover(name: str) -> Column:
        span_value = col(name)
        carried_value = col("_carried")[name]
        return coalesce(
            *([span_value + carried_value] if name in sums else []),
            span_value,
            carried_value,
        )

    rows = spans.rows.join(broadcast(carryover), [_KEY, _SPAN], "left").withColumns(
        running_cols
    )
    return rows.withColumns(
        {name: merge_carryover(name) for name in running_cols}
    ).drop(_KEY, _SPAN, _GOES_ON, "_carried")


def apply_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply `transform` to add lags and rolling aggregates over a window partitioned by `keys` and sorted by `order`.

    Their combined lookback must not exceed `lookback` rows, because each span is padded with that many rows from the
    previous span. See `with_running_values` for the input requirements.
    """
    spans = _Spans.of(df, keys, order, lookback)
    if not spans.is_cut:
        return transform(df, spans.window)
    overlap_rows = top_per_group(
        spans.rows.where(_GOES_ON),
        [*keys, _SPAN],
        list(map(desc, order)),
        lookback,
        "_lent",
    )
    rows = spans.rows.unionByName(
        overlap_rows.withColumn(_SPAN, col(_SPAN) + 1), allowMissingColumns=True
    )
    return (
        transform(rows, spans.window)
        .where("_lent IS NULL")
        .drop(_KEY, _SPAN, _GOES_ON, "_lent")
    )
