"""Vector and small-matrix operations on array columns."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_size, expr, hypot, transform, try_divide

from lumenfold.functions.arrays import total, zip_shortest
from lumenfold.functions.columns import ColumnOrName, quoted


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zip_shortest(left, right, lambda a, b: a + b)


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zip_shortest(left, right, lambda a, b: a - b)


def multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zip_shortest(left, right, lambda a, b: a * b)


def moduli(real: ColumnOrName, imaginary: ColumnOrName) -> Column:
    """Compute the magnitudes of complex numbers from their real and imaginary parts."""
    return zip_shortest(real, imaginary, lambda a, b: hypot(a, b))


def scale(vector: ColumnOrName, factor: float) -> Column:
    return transform(vector, lambda value: value * factor)


def dot(left: ColumnOrName, right: ColumnOrName, data_type: str = "double") -> Column:
    return total(multiply(left, right), data_type)


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return total(zip_shortest(left, right, lambda a, b: (a - b) * (a - b)))


def mean(vector: ColumnOrName) -> Column:
    return try_divide(total(vector), array_size(vector))


@dataclass(frozen=True)
class Matrix:
    """A fixed-shape matrix view of a flat array column.

    `positions` maps each cell to its array index. Transposing and splitting only change these indices, and
    the result is a loop-free expression that Spark can compile.
    """

    column: str
    positions: np.ndarray

    @classmethod
    def of(cls, column: str, num_rows: int, num_cols: int) -> "Matrix":
        return cls(column, np.arange(num_rows * num_cols).reshape(num_rows, num_cols))

    def transposed(self) -> "Matrix":
        return Matrix(self.column, self.positions.T)

    def split_columns(self, num_blocks: int) -> list["Matrix"]:
        return [
            Matrix(self.column, block)
            for block in np.hsplit(self.positions, num_blocks)
        ]

    def _each_row(self, template: str, separator: str) -> Column:
        row_exprs = (
            separator.join(f"{quoted(self.column)}[{index}]" for index in row)
            for row in self.positions
        )
        return expr(f"array({', '.join(map(template.format, row_exprs))})")

    def flat(self) -> Column:
        return self._each_row("{}", ", ")

    def rows(self) -> Column:
        return self._each_row("array({})", ", ")

    def row_sums(self) -> Column:
        return self._each_row("{}", " + ")
