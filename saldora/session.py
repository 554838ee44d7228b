"""Spark session setup, checkpointing and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from saldora.sources.folders import Folder

# Recommended settings. The jobs produce the same results in any session with ANSI mode enabled.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CONF_OVERRIDE_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("saldora").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Where the setting is left out, the folder lies in Spark's warehouse folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path not in current_dir
    ):
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        sc.setCheckpointDir(configured_dir or default_dir)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(
    df: DataFrame, partition_by: str | None = None, **options
) -> DataFrame:
    """Checkpoint ``df`` as Parquet so that the planner gets accurate size statistics.

    A regular checkpoint inherits its plan's size estimate. Iterative self-joins multiply that
    estimate until computing it takes longer than the job itself. The files are kept for the
    lifetime of the application.
    """
    spark = df.sparkSession
    path = Folder(spark, get_shared_dir(spark)).scratch_url("table")
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def sizes_at_most(spark: SparkSession, ceilings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap byte-size settings. A lock serializes overrides across threads."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _CONF_OVERRIDE_LOCK:
        original_conf = {name: spark.conf.get(name) for name in ceilings}
        try:
            for name, max_bytes in ceilings.items():
                spark.conf.set(name, min(parse_bytes(original_conf[name]), max_bytes))
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(df: DataFrame) -> int:
    """Return the task count for expensive operations on a scanned or checkpointed ``df``.

    Uses one task per partition, and at least one per core. By default, Spark sizes tasks by
    compressed bytes, which is a poor estimate of compute cost.
    """
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def get_target_bytes_per_task(spark: SparkSession, total_bytes: int) -> float:
    """Return the session's AQE target partition size for a shuffle of ``total_bytes``."""
    advisory_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    min_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    return max(
        min(total_bytes / spark.sparkContext.defaultParallelism, advisory_bytes),
        min_bytes,
    )


def run_concurrently[Result](
    spark: SparkSession, *tasks: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that large tables do not block small ones.

    Every task runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse_bytes(spark.conf.get(name))
