"""Numeric feature transforms: scaling by training set statistics, and polynomial expansion."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, var_pop

from lumenfold.sources.local import from_rows


class ColumnStats(NamedTuple):
    """Summary statistics for a column, all `None` if it had no values. `variance` is the population variance."""

    feature: str
    mean: float | None
    variance: float | None
    minimum: float | None
    maximum: float | None

    @property
    def is_constant(self) -> bool:
        return self.minimum == self.maximum

    def standardized(self) -> Column:
        return (col(self.feature) - self.mean) / (
            1.0 if self.is_constant else self.variance**0.5
        )

    def along_range(self) -> Column:
        return (col(self.feature) - self.minimum) / (
            1.0 if self.is_constant else self.maximum - self.minimum
        )


@dataclass(frozen=True)
class Scaler:
    """Scales columns into a feature array. Constant columns use a divisor of 1, and values are never clipped."""

    spreads: Sequence[ColumnStats]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        agg_fns = (avg, var_pop, F.min, F.max)
        summary = train_df.select(
            *(array(*(agg_fn(name) for agg_fn in agg_fns)) for name in columns)
        ).first()
        return cls(
            [
                ColumnStats(name, *stats)
                for name, stats in zip(columns, summary, strict=True)
            ]
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        return cls(
            [
                ColumnStats(*row[1:])
                for row in sorted(df.select("position", *ColumnStats._fields).collect())
            ]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        schema = "position int, feature string, mean double, variance double, minimum double, maximum double"
        return from_rows(
            spark,
            [(position, *stats) for position, stats in enumerate(self.spreads)],
            schema,
        )

    def standardized(self) -> Column:
        return array(*(stats.standardized() for stats in self.spreads))

    def unit_ranged(self) -> Column:
        """Min-max scale each column's training range to [0, 1]. Constant columns always map to 0."""
        return array(
            *(
                lit(0.0) if stats.is_constant else stats.along_range()
                for stats in self.spreads
            )
        )

    def ranged(self, low: float, high: float) -> Column:
        """Min-max scale each column's training range to [`low`, `high`]."""
        return array(
            *(low + (high - low) * stats.along_range() for stats in self.spreads)
        )


def polynomial_terms(columns: Sequence[str], degree: int) -> Column:
    """Return all monomials up to `degree`: the constant term first, then ordered by degree and column order."""
    monomials = (
        factors
        for power in range(degree + 1)
        for factors in combinations_with_replacement(columns, power)
    )
    return expr(
        f"array({', '.join(' * '.join(('1D', *factors)) for factors in monomials)})"
    )
