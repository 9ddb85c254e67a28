"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

from tillworks.sources.store import KEYS_PER_LIST

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this type has the statistics that readers need for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # For longer IN lists, the Parquet reader uses only the min and max keys to skip pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST),
    # Recording a Python call site for every column slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One settlement batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream's session gets its own class loader and recompiles all generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE sends the full plan description to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tillworks", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `SETTINGS` affects only performance, not results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )
