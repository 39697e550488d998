"""Spark session builder with default settings tuned for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings don't affect results; any session can run the jobs.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # When the rule partitions are this small, AQE uses a shuffled hash join and skips the sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Rules and requests are many times larger in memory than on disk. Scaling the planner's size
    # estimates keeps broadcast tables from greatly exceeding the threshold.
    "spark.sql.sources.fileCompressionFactor": "16",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Lets a task keep a sketch per region and month without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Each aggregation and sort allocates a memory page per task, regardless of row count.
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share much of their generated code; these two settings let Spark compile it only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "wardstone", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
