"""Test helpers for capturing Spark query plans and jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from tests.support import get_executed_plan


@contextmanager
def scratch_plans() -> Iterator[list[str]]:
    """Capture the physical plans of the intermediate Parquet tables written in this context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def started_jobs(spark) -> Iterator[list[int]]:
    """Capture the ids of Spark jobs started in this context. The list is populated on exit."""
    job_ids = []
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
