"""SparkSession creation and tuning. Job results do not depend on these settings."""

import re
from collections.abc import Mapping
from math import ceil

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Results compress so well that file sizes underestimate their in-memory size. Keep the static
    # broadcast threshold low and let AQE choose join strategies and handle skew from runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let each task keep one writer open per year partition to avoid a sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Late reports are always accepted, so streaming state is never evicted and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
    # Use small partitions so that even a modest archive keeps all cores busy.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Per-session class loaders are unnecessary in a single process, as are checksum files on local disk.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

TASK_BYTES_SETTING = "spark.tallyward.resultBytesPerTask"
# About half a million result rows.
DEFAULT_TASK_BYTES = 4 * 2**20


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by `spark-submit`, applying `overrides` to the defaults."""
    builder = SparkSession.builder.appName("tallyward")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given number of cores."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **local_conf, **(overrides or {})})


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the target Parquet bytes of results per task, from the session config or the default."""
    return _parse_byte_size(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def tune_session_for_size(spark: SparkSession, result_bytes: int) -> SparkSession:
    """Return a session with enough partitions for a results table whose Parquet size is `result_bytes`.

    Spark sizes partitions by compressed bytes, but results are 30x larger in a sort or hash table, so the
    partition count must scale with the table. If `spark` has too few partitions, return a new session that
    inherits its other settings. `spark` itself is never modified.
    """
    get_conf = spark.conf.get
    cores = spark.sparkContext.defaultParallelism
    bytes_per_task = get_bytes_per_task(spark)
    num_tasks = ceil(result_bytes / bytes_per_task)
    partition_settings = [
        "spark.sql.files.minPartitionNum",
        "spark.sql.shuffle.partitions",
    ]
    overrides = {
        key: str(num_tasks)
        for key in partition_settings
        if int(get_conf(key) or cores) < num_tasks
    }
    if not overrides:
        return spark
    size_limits = {
        "spark.sql.files.openCostInBytes": bytes_per_task // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * bytes_per_task,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8
        * bytes_per_task,
    }
    overrides |= {
        key: str(min(limit, _parse_byte_size(get_conf(key))))
        for key, limit in size_limits.items()
    }
    # Without this, shuffle files from completed queries remain until the next garbage collection.
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    tuned_spark = spark.newSession()
    for key, value in (
        cleanup_conf | spark.conf.getAll | overrides
    ).items() - tuned_spark.conf.getAll.items():
        tuned_spark.conf.set(key, value)
    return tuned_spark


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as 64MB or 256k, to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
