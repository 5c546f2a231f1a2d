"""Intermediate tables, written to shared cluster storage so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from firmograph.sources.folders import Location, unique_name

_RUN_ID = f"firmograph-{unique_name()}"

_tables_in_scope: ContextVar[list[Location]] = ContextVar("tables_in_scope")
_unscoped_tables: list[Location] = []


def _run_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmograph-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / _RUN_ID


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """A folder below ``spark.checkpoint.dir`` that nothing has used yet."""
    return _run_folder(spark) / f"{label}-{unique_name()}"


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates its lineage and gives the planner an accurate size for broadcast decisions. The
    table is deleted when the enclosing ``scratch_scope`` ends, or at interpreter exit if unscoped.
    """
    spark = frame.sparkSession
    folder = scratch_folder(spark, label)
    _tables_in_scope.get(_unscoped_tables).append(folder)
    frame.write.options(**options).partitionBy(*partition_by).parquet(folder.path)
    return spark.read.schema(frame.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables created by ``materialize`` within a block or decorated job.

    Nothing else is deleted. DataFrames that read these tables must not be used afterwards.
    """
    tables: list[Location] = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        _remove_tables(tables)


def _remove_tables(tables: list[Location]) -> None:
    for folder in tables:
        folder.file_system.delete(folder.hadoop_path, True)


@atexit.register
def _remove_unscoped_tables() -> None:
    # Best-effort cleanup: the file system is unreachable if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        _remove_tables(_unscoped_tables)
