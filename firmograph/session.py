"""SparkSession setup for the CLI and session utilities shared by jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Opening a file is slow regardless of size, so don't coalesce many small folders into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A profile generates more classes than the default codegen cache holds, so a streaming query
    # would recompile them all for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark rebuilds the full plan description after every AQE stage while the executors sit idle.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(job_name: str) -> SparkSession:
    """Build a job's session. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"firmograph {job_name}")
        .config(map=SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that must not be coalesced based on data size."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def alongside(
    spark: SparkSession, step: Callable, *arguments: object
) -> Iterator[Future]:
    """Run ``step`` in a background thread during the ``with`` block to keep the executors busy.

    The step inherits the caller's job group and scratch scope. On exit, the block waits for the
    step to finish and re-raises its exception, if any.
    """
    run_in_context = inheritable_thread_target(spark)(copy_context().run)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_in_context, step, *arguments)
        yield future
        future.result()
