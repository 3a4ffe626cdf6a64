"""Label encoding for string columns. The mapping is a DataFrame, so it supports columns of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr

from lumenfold.functions.columns import case_when
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ordering import number_rows
from lumenfold.sources.store import Store

MISSING = "None"

_ENTRY_BYTES_EXPR = "sum(octet_length(value) + 32)"


@dataclass(frozen=True)
class CodeBook:
    """A `column_name, value, code` lookup table, with the estimated in-memory bytes of each column's entries."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CodeBook":
        """Assign codes 0, 1, 2, ... to each column's distinct non-null values in code point order."""
        distinct_df = (
            df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
        )
        codes_df = number_rows(distinct_df, ["column_name", "value"], "code").rows
        column_stats = (
            codes_df.groupBy("column_name")
            .agg(F.min("code"), expr(_ENTRY_BYTES_EXPR))
            .collect()
        )
        if column_stats:
            offset = case_when(
                (col("column_name") == name, min_code)
                for name, min_code, _ in column_stats
            )
            codes_df = codes_df.withColumn("code", col("code") - offset)
        return cls(codes_df, {name: size for name, _, size in column_stats})

    @classmethod
    def from_table(cls, table: DataFrame) -> "CodeBook":
        return cls(
            table,
            dict(table.groupBy("column_name").agg(expr(_ENTRY_BYTES_EXPR)).collect()),
        )

    def published(self, store: Store, name: str) -> "CodeBook":
        """Publish the lookup table for reuse on new data. Reload it with `from_table`."""
        return CodeBook(store.publish(name, self.table), self.sizes)

    def _translate(
        self,
        df: DataFrame,
        key_col: str,
        value_col: str,
        mappings: list[tuple[str, str, str]],
        strict: bool = True,
    ) -> DataFrame:
        result = df
        for column, source, target in mappings:
            lookup = self.table.where(col("column_name") == column).selectExpr(
                f"{key_col} AS {source}", f"{value_col} AS {target}"
            )
            result = join_lookup(
                result,
                lookup,
                source,
                "left",
                lookup_bytes=self.sizes.get(column, 0),
                keys_from=df,
            )
        validated_exprs = (
            f"IF({target} IS NULL AND {source} IS NOT NULL, "
            f"raise_error('the codes of {column} lack ' || {source}), {target}) AS {target}"
            for column, source, target in mappings
        )
        return result.selectExpr(
            *df.columns,
            *(validated_exprs if strict else (target for *_, target in mappings)),
        )

    def encode(
        self, df: DataFrame, code_cols: Mapping[str, str], *, strict: bool = True
    ) -> DataFrame:
        """Add a code column for each input column. Nulls are preserved; unseen values raise if `strict`."""
        return self._translate(
            df,
            "value",
            "code",
            [(name, name, code) for name, code in code_cols.items()],
            strict,
        )

    def decode(self, df: DataFrame, code_cols: Mapping[str, str]) -> DataFrame:
        """Restore each original column from its code column. Unknown codes raise an error."""
        return self._translate(
            df,
            "code",
            "value",
            [(name, code, name) for name, code in code_cols.items()],
        )

    def encode_list(
        self,
        df: DataFrame,
        columns: Sequence[str],
        output_col: str = "codes",
        *,
        strict: bool = True,
    ) -> DataFrame:
        """Encode several columns and add their codes as a single array column."""
        code_cols = {column: f"{column}_code" for column in columns}
        return self.encode(df, code_cols, strict=strict).select(
            *df.columns, array(*code_cols.values()).cast("array<int>").alias(output_col)
        )

    def locate(self, values: Mapping[str, str]) -> list[float]:
        """Look up the code of one value per column. Unseen values map to the midpoint of the adjacent codes."""

        def code_expr(column: str, value: str) -> Column:
            in_col = col("column_name") == column
            return (
                count_if(in_col & (col("value") < value))
                + count_if(in_col & (col("value") <= value))
                - 1
            ) / 2

        return list(
            self.table.agg(*(code_expr(*entry) for entry in values.items())).first()
        )


def slots(column: str, width: int | None = None) -> dict[str, Column]:
    """Return expressions for a string column or an array's first `width` elements, filling nulls with `MISSING`."""
    sources = (
        {column: column}
        if width is None
        else {f"{column}_{i}": f"get({column}, {i})" for i in range(width)}
    )
    return {
        name: expr(f"coalesce({source}, '{MISSING}')")
        for name, source in sources.items()
    }
