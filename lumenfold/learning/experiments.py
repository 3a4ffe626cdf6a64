"""Shared helpers for classification jobs: predict with one or more models and publish evaluation metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from lumenfold.learning.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
    overall_scores,
)
from lumenfold.learning.models import FEATURES, ArrayModel
from lumenfold.operators.sizes import spread
from lumenfold.sources.store import Store


def predict_with_models(
    df: DataFrame, models: Mapping[tuple, ArrayModel], by: Sequence[str]
) -> DataFrame:
    """Return one prediction per input row and model in a single scan. Model keys populate the `by` columns."""
    structs = (
        struct(
            *(lit(value).alias(name) for name, value in zip(by, key, strict=True)),
            model.prediction().alias("predicted"),
        )
        for key, model in models.items()
    )
    return (
        spread(df)
        .withColumn("_models", array(*structs))
        .select(*df.columns, inline("_models"))
        .drop(FEATURES)
    )


def publish_scores(
    store: Store,
    name: str,
    predictions_df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    **extras: DataFrame,
) -> None:
    """Publish `<name>_report` and `<name>_confusion` for test predictions, plus any tables in `extras`."""
    counts_df = confusion_counts(predictions_df, label, by=by)
    tables = {
        "report": classification_report(counts_df, by),
        "confusion": confusion_matrix(counts_df, by),
        **extras,
    }
    store.publish_all({f"{name}_{suffix}": table for suffix, table in tables.items()})


def compare_models(
    store: Store,
    name: str,
    models: Mapping[tuple, ArrayModel],
    by: Sequence[str],
    test_df: DataFrame,
    label: str,
) -> DataFrame:
    """Publish the models' test predictions, reports and confusion matrices, and return their overall metrics."""
    predictions_df = store.publish(
        f"{name}_predictions", predict_with_models(test_df, models, by)
    )
    publish_scores(store, name, predictions_df, label, by)
    return overall_scores(confusion_counts(predictions_df, label, by=by), by)
