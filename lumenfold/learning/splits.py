"""Train/test splits with exact sizes.

Each split finds the cutoff key of the training set and filters on it, so the rows themselves are
neither sorted nor shuffled. Keys must be unique, non-null integers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from lumenfold.functions.columns import ColumnOrName, as_column, case_when
from lumenfold.functions.draws import SEED, random_sort_key
from lumenfold.operators.selection import MAX_GROUPS, order_statistics

TrainSize = Callable[[int], int]


@dataclass(frozen=True)
class Split:
    table: DataFrame
    is_train: Column
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.table.where(self.is_train)

    @property
    def test(self) -> DataFrame:
        return self.table.where(~self.is_train)

    @property
    def labelled(self) -> DataFrame:
        """All rows, with a `split_name` column set to "train" or "test"."""
        return self.table.withColumn(
            "split_name", when(self.is_train, "train").otherwise("test")
        )


def floor_percent(percent: int) -> TrainSize:
    return lambda size: size * percent // 100


def ceil_percent(percent: int) -> TrainSize:
    return lambda size: -(-size * percent // 100)


def ordered_split(
    df: DataFrame,
    sort_key: ColumnOrName,
    size_fn: TrainSize,
    strata: str | None = None,
    max_strata: int = MAX_GROUPS,
) -> Split:
    """Assign the first `size_fn(n)` of `n` rows, ordered by `sort_key`, to the training set.

    If `strata` is given, each of up to `max_strata` strata is split separately.
    """
    stats_by_stratum = order_statistics(
        df, sort_key, lambda size: [size_fn(size) - 1], strata, max_strata
    )
    branches = [
        (
            col(strata).eqNullSafe(stratum) if strata else lit(True),
            as_column(sort_key) <= cutoff,
        )
        for stratum, stats in stats_by_stratum.items()
        for cutoff in stats.values.values()
    ]
    train_rows = sum(size_fn(stats.size) for stats in stats_by_stratum.values())
    test_rows = sum(stats.size for stats in stats_by_stratum.values()) - train_rows
    return Split(
        df,
        case_when(branches, False) if branches else lit(False),
        train_rows,
        test_rows,
    )


def random_split(
    df: DataFrame,
    key_col: str,
    size_fn: TrainSize,
    strata: str | None = None,
    seed: int = SEED,
    max_strata: int = MAX_GROUPS,
) -> Split:
    """Split randomly, based only on the seed and the set of keys. Pass `strata` to preserve class proportions."""
    return ordered_split(
        df, random_sort_key(key_col, seed=seed), size_fn, strata, max_strata
    )


def nested_splits(
    df: DataFrame, sort_key: ColumnOrName, size_fns: Sequence[TrainSize]
) -> list[Split]:
    """Return an `ordered_split` for each training size, sharing the same passes over the data."""
    stats = order_statistics(
        df, sort_key, lambda size: [size_fn(size) - 1 for size_fn in size_fns]
    ).get(None)
    size = stats.size if stats else 0
    return [
        Split(
            df,
            as_column(sort_key) <= stats.values[count - 1] if count else lit(False),
            count,
            size - count,
        )
        for count in (size_fn(size) for size_fn in size_fns)
    ]
