"""SparkSession factories with configuration tuned for these jobs.

No job depends on these settings for correctness or leaves the session configuration modified.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Invalid casts and overflows must fail the job instead of producing nulls.
    "spark.sql.ansi.enabled": "true",
    # Lookups that exceed the broadcast threshold rely on AQE splitting skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task holds one month plus a few out-of-month rows, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile larger methods, so Spark should split the code above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A build generates more classes than the default cache holds, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session for a submitted job; the cluster sets master, memory and parallelism."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("flagfall").config(map=options).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with input splits and shuffle partitions sized for small inputs."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        # The local file system already writes its own checksums.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    return create_session({**local_settings, **(settings or {})})
