"""Helpers for writing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list, data_type: str) -> Column:
    """Convert a list to a single constant. `lit` would make a JVM call and an expression node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first branch whose condition is true, or `default` if none match."""
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first)).otherwise(
        default
    )
