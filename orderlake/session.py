"""Default Spark options for these jobs. Options set by the deployment are never overridden."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_COMMON_OPTIONS = {
    # Unlike the legacy INT96 encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task that writes to a few partitions keeps a file open for each, instead of sorting all its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Replaced rows are written twice, so better compression benefits both writes.
    "spark.sql.parquet.compression.codec": "zstd",
}
_CLUSTER_OPTIONS = {
    # Keep the deduplication state of a high-volume stream off-heap, and upload only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_OPTIONS = {
    # Opening a local file is cheap, so even a small input is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Even a small result may write to many date partitions, so preserve its shuffle parallelism too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # On a local disk the default manager spawns several processes for each checkpoint file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# For writes to only one or two directories. Small shuffle partitions let the write and later scans use all cores.
SMALL_SHUFFLE_PARTITION_OPTIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"
}
# For scans whose tasks hold in-memory state for nearly every row.
SMALL_INPUT_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "8m"}


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_or_create_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session and apply the defaults permanently. For applications that run only these jobs."""
    spark = (builder or SparkSession.builder.appName("orderlake")).getOrCreate()
    _set_missing_options(spark, _get_default_options(spark))
    return spark


@contextmanager
def tuned(spark: SparkSession, further: dict[str, str] | None = None) -> Iterator[None]:
    """Temporarily set missing options for one read, write or stream start, then restore the session config."""
    applied_keys = _set_missing_options(
        spark, _get_default_options(spark) | (further or {})
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent jobs concurrently to make use of idle cores.

    Waits for all jobs to finish, then raises the first failure in submission order.
    """
    with tuned(spark), ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def _get_default_options(spark: SparkSession) -> dict[str, str]:
    if not runs_on_one_machine(spark):
        return _COMMON_OPTIONS | _CLUSTER_OPTIONS
    return (
        _COMMON_OPTIONS
        | _LOCAL_OPTIONS
        | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    )


def _set_missing_options(spark: SparkSession, options: dict[str, str]) -> list[str]:
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    return missing_keys
