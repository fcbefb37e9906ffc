"""SparkSession builder for the CLI and tests. Jobs accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Unlike INT96, TIMESTAMP_MICROS has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams list their source table every micro-batch; without a cap, that runs one task per load.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording a Python call site for every Column operation dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the `spark-submit` setting is used."""
    builder = SparkSession.builder.appName("farelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
