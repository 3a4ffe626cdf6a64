"""Build tables from a knowledge graph stored as triples with columns `subj, pred, obj, lang`.

Each property is read as a separate small relation, so its filter is pushed down to the scan and
triples are deduplicated before they can cause join fan-out.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lumenfold.operators.joins import join_lookup

INSTANCE_OF = "instance_of"
LABEL = "label"


@dataclass(frozen=True)
class Property:
    """A predicate with an optional language filter. `parse` converts the object string; null results are dropped."""

    pred: str
    lang: str | None = None
    parse: Callable[[str], Column] = col

    def pairs(self, triples: DataFrame, subject_col: str, value_col: str) -> DataFrame:
        matches = triples.where(col("pred") == self.pred)
        if self.lang is not None:
            matches = matches.where(col("lang") == self.lang)
        return (
            matches.select(
                col("subj").alias(subject_col), self.parse("obj").alias(value_col)
            )
            .dropna()
            .distinct()
        )


def find_subjects(
    triples: DataFrame, output_col: str, obj: str, pred: str = INSTANCE_OF
) -> DataFrame:
    """Return the distinct subjects matching `pred` and `obj`, by default the instances of a class."""
    matches = triples.where((col("pred") == pred) & (col("obj") == obj))
    return matches.select(col("subj").alias(output_col)).distinct()


def build_entity_table(
    entities: DataFrame, triples: DataFrame, **properties: Property
) -> DataFrame:
    """Add one column per property to a table of distinct entity IDs (star join).

    Entities missing a property are dropped. Multi-valued properties produce one row per value.
    """
    (key,) = entities.columns
    for name, prop in properties.items():
        entities = entities.join(prop.pairs(triples, key, name), key)
    return entities


def follow(
    df: DataFrame, triples: DataFrame, join_key: str, via: str, **properties: Property
) -> DataFrame:
    """Add properties of the entity in column `join_key`, which was reached through predicate `via` (chain join).

    The join key may be heavily skewed. Hot keys are detected from that predicate's triples alone, so `df`
    is computed only once.
    """
    target_keys = triples.where(col("pred") == via).select(col("obj").alias(join_key))
    for name, prop in properties.items():
        df = join_lookup(
            df, prop.pairs(triples, join_key, name), join_key, keys_from=target_keys
        )
    return df


def attach_labels(
    df: DataFrame, triples: DataFrame, lang: str, **id_columns: str
) -> DataFrame:
    """Add each entity's lexicographically first label in `lang`, falling back to its ID. Preserves the row count."""
    label_triples = triples.where((col("pred") == LABEL) & (col("lang") == lang))
    labels = label_triples.groupBy("subj").agg(F.min("obj"))
    labelled_df = df
    for name, id_col in id_columns.items():
        labelled_df = join_lookup(
            labelled_df, labels.toDF(id_col, name), id_col, "left", keys_from=df
        )
    return labelled_df.select(
        *df.columns,
        *(coalesce(name, id_col).alias(name) for name, id_col in id_columns.items())
    )
