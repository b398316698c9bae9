"""SparkSession factories. The library works with any session and leaves its config unchanged."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"

# Query planning and compilation dominate on megabyte-scale inputs. These settings reduce both.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.driver.memory": "8g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession."""
    conf = {
        **_LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gridlake")
    return builder.config(map=conf).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the ``spark-submit`` session, falling back to the active session or a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("gridlake").getOrCreate()
    return SparkSession.getActiveSession() or get_local_session(os.cpu_count() or 1)
