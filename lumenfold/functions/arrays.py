"""Array column helpers. Indices are zero-based, and an index past the end never raises or pads the array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_insert,
    array_size,
    coalesce,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lumenfold.functions.columns import ColumnOrName


def or_empty(items: ColumnOrName) -> Column:
    return coalesce(items, array())


def replace_at(items: ColumnOrName, index: int, value: object) -> Column:
    return transform(items, lambda item, i: when(i == index, value).otherwise(item))


def insert_at(items: ColumnOrName, index: int, value: object) -> Column:
    """Insert `value` before `index`, or append it if the index is past the end."""
    return array_insert(items, least(lit(index), array_size(items)) + 1, lit(value))


def distinct_values(items: ColumnOrName) -> Column:
    """Return the distinct non-null elements, or an empty array for null input."""
    return array_except(or_empty(items), array(lit(None)))


def sorted_set(items: ColumnOrName) -> Column:
    return sort_array(distinct_values(items))


def sort_by_key(
    items: ColumnOrName, key: Callable[[Column], Column], *, descending: bool = False
) -> Column:
    """Sort by a derived key, then by the element. Each key is computed once."""
    keyed = transform(
        items, lambda item: struct(key(item).alias("key"), item.alias("item"))
    )
    return sort_array(keyed, asc=not descending)["item"]


def positions_where(
    items: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    return array_compact(transform(items, lambda item, i: when(predicate(item), i)))


def zip_shortest(
    left: ColumnOrName, right: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine two arrays element-wise, truncating to the shorter one."""
    length = least(array_size(left), array_size(right))
    return zip_with(F.slice(left, 1, length), F.slice(right, 1, length), combine)


def total(items: ColumnOrName, data_type: str = "double") -> Column:
    return aggregate(items, lit(0).cast(data_type), lambda acc, item: acc + item)
