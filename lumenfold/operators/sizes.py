"""Size-based heuristics for broadcasting and partitioning."""

from math import ceil

from pyspark.sql import DataFrame

from lumenfold.sources.folders import materialize

MIN_TASK_INPUT_BYTES = 2**20
MIN_TASK_SHARE = 1 / 64


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for scans but tends to overestimate joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether the given or estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) if size_bytes is None else size_bytes
    ) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def measured(df: DataFrame) -> DataFrame:
    """Materialize a possibly small table for accurate size statistics, unless its estimate already allows broadcast."""
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    return _get_sql_conf(df).numShufflePartitions()


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before work that is expensive relative to the shuffle size, such as exploding rows.

    Adaptive query execution would coalesce these small partitions into a few slow tasks, so the count is set
    explicitly: the session's shuffle partition count, or just enough to use all cores for a small input.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // MIN_TASK_INPUT_BYTES,
    )
    return df.repartition(min(shuffle_partitions(df), target_partitions), *keys)


def task_count(df: DataFrame, total_work: int, work_per_task: int) -> int:
    """Return the task count that caps each task at about `work_per_task`, regardless of the shuffle partition setting.

    Smaller workloads are spread across cores as long as each task gets about `MIN_TASK_SHARE` of a full load or more.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(total_work / work_per_task),
        min(num_cores, ceil(total_work / work_per_task / MIN_TASK_SHARE)),
        1,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits across all cores, before expensive per-row work.

    Inputs that are large or have many files already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(df) < num_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )
