"""State store configuration for streaming jobs. The provider is fixed on a job's first run.

RocksDB is the default because it keeps even a large backlog from exhausting the heap. The on-heap
store is faster, and a job can opt in to it if its state is known to stay small.
"""

from pyspark.sql import SparkSession

_STORE = "spark.sql.streaming.stateStore"
_PROVIDERS = "org.apache.spark.sql.execution.streaming.state"

# Off-heap memory limit shared by all RocksDB state stores on an executor.
_ROCKSDB_MEGABYTES = 1024


def state_settings(
    spark: SparkSession, on_heap: bool, long_running: bool
) -> dict[str, str]:
    """Return a job's default state store settings, to apply unless the session overrides them."""
    if on_heap:
        settings = {
            f"{_STORE}.providerClass": f"{_PROVIDERS}.HDFSBackedStateStoreProvider",
            "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
        }
    else:
        settings = {
            f"{_STORE}.providerClass": f"{_PROVIDERS}.RocksDBStateStoreProvider",
            f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
            f"{_STORE}.rocksdb.maxMemoryUsageMB": str(_ROCKSDB_MEGABYTES),
            # Tracking the row count would add a read before every write.
            f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
            # Changelog checkpointing speeds up small batches, but every restart must replay the log.
            f"{_STORE}.rocksdb.changelogCheckpointing.enabled": str(
                long_running
            ).lower(),
        }
    if _is_local_mode(spark):
        # Limit the partition count: each one writes files in every batch, regardless of state size.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
