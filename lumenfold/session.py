"""SparkSession builder with defaults tuned for these jobs. The jobs also run with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming and iterative jobs reuse more generated classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression takes longer than many small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("lumenfold").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
