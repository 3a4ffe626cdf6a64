"""Exact order statistics without a global sort.

The first pass finds each group's value range. Each later pass builds a histogram of about 1,000 bins
over every range that contains a requested position, narrowing it about 1,000-fold. Only bin counts are
shuffled, so a heavily skewed value is just a bin with a large count. Once each range contains at most
`SORT_ROWS` values, the remaining values are sorted.
"""

import bisect
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    row_number,
)
from pyspark.sql.types import IntegralType

from lumenfold.functions.columns import ColumnOrName, as_column, nested_literal
from lumenfold.sources.local import collect_bounded

CELL_BITS = 10
SORT_ROWS = 100_000
MAX_GROUPS = 1000


@dataclass
class GroupOrderStatistics:
    """A group's value count and its values at the requested positions."""

    size: int
    values: dict[int, int | float] = field(default_factory=dict)


@dataclass(frozen=True)
class _Span:
    """A closed range of `size` values containing some of a group's requested positions, with `before` values below."""

    group: Hashable
    low: int | float
    high: int | float
    size: int
    before: int
    wanted: tuple[int, ...]

    def narrow(self, bins: list[tuple]) -> Iterator["_Span"]:
        """Yield a sub-span for each `(low, high, count)` bin that contains a requested position."""
        bins = sorted(bins)
        offsets = list(accumulate((count for _, _, count in bins), initial=self.before))
        for i, positions in groupby(
            self.wanted, lambda position: bisect.bisect_right(offsets, position) - 1
        ):
            yield _Span(self.group, *bins[i], offsets[i], tuple(positions))


def _filter_to_spans(values: DataFrame, spans: list[_Span]) -> DataFrame:
    """Keep the values that fall within a span, adding that span's index and fields as columns."""
    group_type, value_type = (data_type for _, data_type in values.dtypes)
    span_fields = f"span: int, low: {value_type}, high: {value_type}, before: bigint, wanted: array<bigint>"
    spans_by_group = {None: []}
    for span_id, span in enumerate(spans):
        spans_by_group.setdefault(span.group, []).append(
            {"span": span_id, **asdict(span)}
        )
    group_keys = nested_literal(list(spans_by_group), f"array<{group_type}>")
    group_index = coalesce(
        array_position(group_keys, col("value_group")) - 1, lit(0)
    ).cast("int")
    group_spans = get(
        nested_literal(
            list(spans_by_group.values()), f"array<array<struct<{span_fields}>>>"
        ),
        group_index,
    )
    return values.select("*", inline(group_spans)).where("value BETWEEN low AND high")


def _narrow_spans(values: DataFrame, spans: list[_Span]) -> list[_Span]:
    if isinstance(values.schema["value"].dataType, IntegralType):
        bin_expr = f"value DIV (shiftright(high, {CELL_BITS}) - shiftright(low, {CELL_BITS}) + 1)"
    else:
        bin_expr = f"floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {2**CELL_BITS})"
    # Give the maximum value its own bin so that every pass makes progress.
    grouped = _filter_to_spans(values, spans).groupBy(
        "span", expr("value = high"), expr(bin_expr)
    )
    bins_by_span = [[] for _ in spans]
    for span_id, *_, low, high, count in grouped.agg(
        F.min("value"), F.max("value"), F.count("*")
    ).collect():
        bins_by_span[span_id].append((low, high, count))
    return [
        sub_span
        for span, bins in zip(spans, bins_by_span, strict=True)
        for sub_span in span.narrow(bins)
    ]


def _select_by_sorting(values: DataFrame, spans: list[_Span]) -> list[tuple]:
    """Sort small spans and return `(group, position, value)` for each requested position."""
    position = (
        col("before")
        + row_number().over(Window.partitionBy("span").orderBy("value"))
        - 1
    )
    ranked_df = _filter_to_spans(values, spans).withColumn("position", position)
    return (
        ranked_df.where("array_contains(wanted, position)")
        .select("value_group", "position", "value")
        .collect()
    )


def order_statistics(
    df: DataFrame,
    value: ColumnOrName,
    get_positions: Callable[[int], Iterable[int]],
    by: str | None = None,
    max_groups: int = MAX_GROUPS,
) -> dict[Hashable, GroupOrderStatistics]:
    """Return each group's values at the 0-based ascending sort positions given by `get_positions(size)`.

    Values must be integers or finite floats. Nulls and out-of-range positions are skipped. Group keys must be
    strings or numbers; without `by` there is a single group, `None`. Exceeding `max_groups` raises an error.
    """
    group = col(by) if by else lit(None).cast("int")
    values = df.select(
        group.alias("value_group"), as_column(value).alias("value")
    ).where("value IS NOT NULL")
    ranges = values.groupBy("value_group").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    stats_by_group, spans = {}, []
    for key, low, high, size in collect_bounded(ranges, max_groups, "groups to rank"):
        stats_by_group[key] = GroupOrderStatistics(size)
        if positions := sorted(
            {position for position in get_positions(size) if 0 <= position < size}
        ):
            spans.append(_Span(key, low, high, size, 0, tuple(positions)))

    while large_spans := [
        span for span in spans if span.low < span.high and span.size > SORT_ROWS
    ]:
        spans = [
            *set(spans).difference(large_spans),
            *_narrow_spans(values, large_spans),
        ]
    results = [
        (span.group, position, span.low)
        for span in spans
        if span.low == span.high
        for position in span.wanted
    ]
    if unresolved_spans := [span for span in spans if span.low < span.high]:
        results += _select_by_sorting(values, unresolved_spans)
    for key, position, selected_value in results:
        stats_by_group[key].values[position] = selected_value
    return stats_by_group
