"""Test that results are deterministic under task retries.

After an executor is lost, some shuffle readers have consumed a task's first attempt while others read its retry.
The retry may receive its rows in a different order, and therefore in different batches. Results must not depend on that.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from lumenfold.llm import (
    corpus,
    linking,
    lm_scoring,
    lm_training,
    record_tables,
    substring_dedup,
)
from lumenfold.llm.exchange import by_bucket, settle
from lumenfold.llm.line_dedup import remove_repeated_lines
from lumenfold.llm.near_duplicates import near_duplicate_classes
from tests.llm.prose import edited, random_text
from tests.support import rows

TEXTS = {
    i: f"{edited(random_text(120, i % 12), i % 3, i)}\n{random_text(30, 100 + i % 5)}"
    for i in range(72)
}


def in_a_new_order(texts):
    """Permute the rows within each partition, using a different seed for every task attempt."""

    def permute(batches):
        table = pa.Table.from_batches(batches)
        rng = np.random.default_rng(TaskContext.get().taskAttemptId())
        yield from table.take(rng.permutation(len(table))).to_batches()

    return texts.mapInArrow(permute, texts.schema)


def from_two_attempts(df, buckets):
    first_attempt_df = settle(df)
    second_attempt_df = settle(df)
    return by_bucket(
        first_attempt_df.where("bucket % 2 = 0").union(
            second_attempt_df.where("bucket % 2 = 1")
        ),
        buckets,
    )


def scores(docs):
    return lm_scoring.score_documents(
        docs, lm_scoring.fit_suffix_tree(docs, max_depth=2, branch_tokens=20)
    )


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "12")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "operator",
    [
        substring_dedup.remove_repeated_substrings,
        remove_repeated_lines,
        near_duplicate_classes,
        scores,
    ],
)
def test_results_are_unchanged_when_buckets_come_from_different_attempts(
    make_docs, small_batches, monkeypatch, operator
):
    # The long text has no duplicate content. It makes the documents the larger join side, so they are not broadcast.
    docs = settle(make_docs(TEXTS | {-1: random_text(20_000, 999)}).coalesce(1))
    expected = rows(operator(docs))
    monkeypatch.setattr(corpus, "spread", in_a_new_order)
    for module in (substring_dedup, linking, lm_training, record_tables):
        monkeypatch.setattr(module, "by_bucket", from_two_attempts)
    for module in (
        "substring_dedup",
        "line_dedup",
        "near_duplicates",
        "lm_training",
        "record_tables",
        "word_ids",
    ):
        monkeypatch.setattr(f"lumenfold.llm.{module}.task_count", lambda *_: 2)
    assert rows(operator(docs)) == expected
