"""SparkSession setup for local mode. On a cluster, pass your own session to the library instead."""

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession with one shuffle partition per core."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        # Zones compress to about 12 bytes per row, so even small files benefit from multiple scan tasks.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # All tasks share one JVM in local mode: favour throughput, and keep short tasks from allocating large pages.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.buffer.pageSize": "4m",
        # Many reports have stages in common. These two settings let them reuse compiled code from the codegen cache.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("spanlens")
    return builder.config(map=defaults | (settings or {})).getOrCreate()
