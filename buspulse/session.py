"""SparkSession builders for the CLI."""

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parsing JSON costs far more than reading it, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "128k",
    # The JVM does not JIT-compile longer methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single batch generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_SETTINGS = {
    # Use RocksDB because the open-window state of a large fleet does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_session() -> SparkSession:
    """Get or create a session whose master and resources are configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName("buspulse")
        .config(map=_COMMON_SETTINGS | _CLUSTER_SETTINGS)
        .getOrCreate()
    )


def create_local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.appName("buspulse").master(f"local[{cores}]")
    return builder.config(map=_COMMON_SETTINGS | local_settings).getOrCreate()
