"""Classification metrics, all derived from one small table of confusion counts.

The `by` columns identify the model, so multiple models can be evaluated in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from lumenfold.functions.numbers import share

SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(
    df: DataFrame, label_col: str, pred_col: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Count the `cases` of each observed `actual, predicted` pair, dropping rows where either is null."""
    pairs_df = df.select(
        *by, col(label_col).alias("actual"), col(pred_col).alias("predicted")
    )
    return (
        pairs_df.dropna(subset=["actual", "predicted"])
        .groupBy(*pairs_df.columns)
        .agg(count("*").alias("cases"))
    )


def _class_scores(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    actual_exprs = "actual, cases, 0L, IF(actual = predicted, cases, 0L)"
    pred_exprs = "predicted, 0L, cases, 0L"
    stacked_df = counts_df.selectExpr(
        *by, f"stack(2, {actual_exprs}, {pred_exprs}) AS (class, support, calls, hits)"
    )
    sums_df = stacked_df.groupBy(*by, "class").agg(
        *(F.sum(name).alias(name) for name in ("support", "calls", "hits"))
    )
    scores = (
        share("hits", "calls"),
        share("hits", "support"),
        share(expr("2 * hits"), expr("calls + support")),
    )
    return sums_df.withColumns(dict(zip(SCORES, scores, strict=True)))


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, `macro` and `weighted` averages, and accuracy."""

    def build_row(label: Column, score_fn, support: Column) -> Column:
        return struct(
            label.alias("row_label"),
            *(score_fn(name).alias(name) for name in SCORES),
            support.alias("support"),
        )

    total = F.sum("support")
    class_rows = collect_list(
        build_row(col("class").cast("string"), col, col("support"))
    )
    macro = build_row(lit("macro"), avg, total)
    weighted = build_row(
        lit("weighted"), lambda name: F.sum(col(name) * col("support")) / total, total
    )
    reports_df = (
        _class_scores(counts_df, by)
        .groupBy(*by)
        .agg(
            concat(class_rows, array(macro, weighted)).alias("report"),
            (F.sum("hits") / total).alias("accuracy"),
        )
    )
    return reports_df.where("accuracy IS NOT NULL").select(
        *by, inline("report"), "accuracy"
    )


def overall_scores(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of `correct` predictions, `accuracy` and `macro_f1`."""
    return (
        _class_scores(counts_df, by)
        .groupBy(*by)
        .agg(
            F.sum("hits").alias("correct"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            avg("f1_score").alias("macro_f1"),
        )
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the dense confusion matrix, with counts also normalized by actual and by predicted class."""
    classes = array_union(collect_set("actual"), collect_set("predicted"))
    all_pairs_df = (
        counts_df.groupBy(*by)
        .agg(classes.alias("classes"))
        .withColumn("actual", explode("classes"))
        .select(*by, "actual", explode("classes").alias("predicted"))
    )
    matrix_df = all_pairs_df.join(counts_df, all_pairs_df.columns, "left").fillna(
        0, ["cases"]
    )
    return matrix_df.withColumns(
        {
            name: share(
                "cases", F.sum("cases").over(Window.partitionBy(*by, class_col))
            )
            for name, class_col in (
                ("share_of_true", "actual"),
                ("share_of_predicted", "predicted"),
            )
        }
    )
