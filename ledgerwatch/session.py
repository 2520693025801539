"""Spark session configuration, shared work directories and job execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark would otherwise average block sizes and hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Compressed JSON and workbooks are expensive per byte, so parallelize even small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state grows with the request count, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many short, unattended steps: cache their shared generated code and skip diagnostics.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Force shuffle joins so output partitioning never depends on input files, even for skewed keys.
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults; `spark-submit` may supply the master."""
    builder = SparkSession.builder.appName("ledgerwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def create_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the first restores the original."""
    previous_value = spark.conf.get(setting)
    if previous_value == value:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def temporarily_enable_conf(
    spark: SparkSession, setting: str
) -> AbstractContextManager[None]:
    """Enable a boolean setting for the duration of the context."""
    return configured(spark, setting, "true")


@contextmanager
def spread_over(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Run joins and aggregations in this context with at least `tasks` tasks.

    Spark sizes tasks by compressed bytes, a poor estimate of an aggregation's memory usage.
    This is a no-op if the session already provides enough parallelism.
    """
    num_partitions = get_shuffle_partitions(spark)
    with ExitStack() as stack:
        if tasks > min(num_partitions, spark.sparkContext.defaultParallelism):
            settings = {
                **_SMALL_TASK_CONF,
                "spark.sql.shuffle.partitions": str(max(tasks, num_partitions)),
            }
            for setting, value in settings.items():
                stack.enter_context(configured(spark, setting, value))
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
