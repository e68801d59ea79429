"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

import os

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode inputs are small and file access is cheap, so use small partitions and list
# directories on the driver instead of launching a Spark job.
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure resources, credentials and connectors via `settings`."""
    defaults = _DEFAULTS | (
        _LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
