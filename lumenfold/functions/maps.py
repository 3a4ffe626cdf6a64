"""Map column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    sort_array,
)

from lumenfold.functions.arrays import sort_by_key
from lumenfold.functions.columns import ColumnOrName


def without_key(map_col: ColumnOrName, key: object) -> Column:
    return map_filter(map_col, lambda entry_key, _: entry_key != lit(key))


def with_entry(map_col: ColumnOrName, key: object, value: object) -> Column:
    """Set `key` to `value`, overwriting any existing entry."""
    return map_concat(without_key(map_col, key), create_map(lit(key), lit(value)))


def sort_entries_by_key(map_col: ColumnOrName) -> Column:
    return sort_array(map_entries(map_col))


def sort_entries_by_count(map_col: ColumnOrName) -> Column:
    """Return the entries sorted by descending numeric value, breaking ties by key."""
    return sort_by_key(map_entries(map_col), lambda entry: -entry["value"])
