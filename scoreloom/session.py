"""SparkSession factories for the CLI and tests.

The library works with any session. On a cluster, ``spark.checkpoint.dir`` must be set.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which expressions over many classes can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs reuse the same few expressions; caching the generated classes keeps them JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_cluster_session(app_name: str) -> SparkSession:
    """Get or create the session configured by ``spark-submit``, with the recommended settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned for small tables, with minimal logging and no Spark UI."""
    local_conf = {
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": memory,
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("scoreloom")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **local_conf, **(settings or {})}
    ).getOrCreate()
