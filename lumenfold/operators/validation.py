"""Row-level validation. Invalid rows are flagged with a `reason` instead of dropped, so jobs can quarantine them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when


def apply_validation_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Set `reason` to the name of the first rule that evaluates to false or null, preserving any existing reason."""
    existing_reason = [col("reason")] if "reason" in df.columns else []
    failure_reasons = [
        when(condition, None).otherwise(reason) for reason, condition in rules.items()
    ]
    return df.withColumn("reason", coalesce(*existing_reason, *failure_reasons))


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Check that columns are not null. After parsing, null indicates a missing or malformed value."""
    return apply_validation_rules(
        df, **{f"invalid_{name}": isnotnull(name) for name in columns}
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NULL").drop("reason", "raw_text")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NOT NULL")
