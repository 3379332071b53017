"""SparkSession builders with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Jobs run many short queries over wide tables. These settings reduce per-query overhead from capturing call
    # sites, rendering plans for listeners, per-session class loading, and recompiling generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and shared directory are configured through spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(app_name: str, cores: int = 8, memory: str = "12g") -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Over TCP, every Python task waits for delayed ACKs, which dominates the runtime on small tables.
        "spark.python.unix.domain.socket.enabled": "true",
    }
    spark = build_session(app_name, settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
