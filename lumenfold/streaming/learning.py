"""Online learning: each micro-batch of examples updates the model saved by the previous batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lumenfold.learning.models import (
    ArrayModel,
    ClassLabels,
    Estimator,
    Examples,
    parameters_schema,
)
from lumenfold.sources.store import Store
from lumenfold.streaming.runner import start


@dataclass(frozen=True)
class OnlineModel:
    """An incrementally trained model. Parameters are saved by batch ID so that no batch is applied twice."""

    store: Store
    name: str
    estimator: Estimator
    classes: ClassLabels

    def latest(self) -> tuple[ArrayModel, int]:
        """Return the latest model and the number of examples it was trained on."""
        schema = f"{parameters_schema(self.classes)}, trained_rows bigint"
        saved_params = self.store.appended(
            self.name, schema, self.store.batches(self.name)[-1:]
        )
        count_row = saved_params.select("trained_rows").first()
        return self.estimator.model_type.from_table(saved_params), (
            count_row[0] if count_row else 0
        )

    def learn(
        self,
        examples: DataFrame,
        keys: Sequence[str],
        label_col: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Train on a stream of examples, skipping those whose label is not in `classes`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in self.store.batches(self.name) or not (
                batch_size := batch_df.count()
            ):
                return
            previous_model, trained_rows = self.latest()
            model = self.estimator.fit(
                Examples(batch_df, keys, label_col, self.classes, batch_size),
                previous_model,
            )
            total_rows = lit(trained_rows + batch_size).cast("bigint")
            self.store.append(
                self.name,
                model.table(self.store.spark).withColumn("trained_rows", total_rows),
                batch_id,
            )

        valid_examples = examples.where(col(label_col).isin(*self.classes.values))
        return start(self.store, self.name, valid_examples, process_batch, every=every)
