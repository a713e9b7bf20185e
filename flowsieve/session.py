"""Build a Spark session tuned for this project's jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
HUGE_METHOD_LIMIT = 8000

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # With dozens of stored models, have Spark split the stage rather than run it interpreted.
    "spark.sql.codegen.hugeMethodLimit": str(HUGE_METHOD_LIMIT),
    # A job generates more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams use their own scheduler pool, so training in the same application cannot starve them.
    "spark.scheduler.mode": "FAIR",
    # Capturing the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "flowsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
