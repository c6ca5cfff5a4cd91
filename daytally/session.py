"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# No setting in this module affects results. These two must be set at session startup. Streaming and iterative
# jobs plan the same steps repeatedly, so they benefit from a larger codegen cache and from skipping call-site capture.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Forcing skew join optimization lets AQE split a hot join key even if that adds a shuffle.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(
    app_name: str = "daytally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and the cluster configuration override `DEFAULT_SETTINGS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
