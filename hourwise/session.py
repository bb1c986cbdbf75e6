"""Spark session setup for running the jobs in local mode."""

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs repeat the same few query plans, and capturing call sites doubles the cost of building them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Shuffled metrics compress so well that the default would leave most cores idle on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The default checkpoint manager spawns several processes for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def create_local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    memory: str = "4g",
    java_options: str = "",
) -> SparkSession:
    """Create a local session that logs only errors. The library itself requires none of these settings."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("hourwise")
        .config(map=LOCAL_SETTINGS)
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
