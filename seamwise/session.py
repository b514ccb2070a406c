"""SparkSession setup and performance defaults for this workload."""

from pyspark.sql import SparkSession

PERFORMANCE_DEFAULTS = {
    # A packed row holds an entire export column and is expensive to process relative to its size,
    # so even small files and shuffles benefit from being split across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join keys across tasks even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution resize the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults for settings that are not already configured. They do not affect results."""
    sc = spark.sparkContext
    parallelism = str(2 * sc.defaultParallelism)
    settings = {
        **PERFORMANCE_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = parallelism
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("seamwise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())
