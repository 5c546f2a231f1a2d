"""Helpers for writing DataFrames to files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmograph.sources.folders import Folder, Location, StagedOutput


def write_files(
    df: DataFrame,
    folder: Location,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    **options: str,
) -> None:
    """Write a DataFrame to a new folder, partitioned by the ``partition_by`` columns.

    Partitioned output is rebalanced first: a small partition gets one file instead of one per task,
    and a large one is split across many tasks. Disable ``rebalance`` if the rows already come from
    a shuffle or there are only a few output partitions.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        folder.path
    )


def publish_table(
    df: DataFrame,
    root: Folder,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Publish a DataFrame as the contents of ``root/name`` and read it back."""
    spark = df.sparkSession
    staged_output = StagedOutput(spark, root)
    options = {"ignoreNullFields": "true"}
    write_files(
        df, staged_output.draft, file_format, partition_by, rebalance, **options
    )
    folder = staged_output.publish(name)
    return (
        spark.read.format(file_format)
        .schema(df.schema)
        .load(folder.path)
        .to(df.schema.toNullable())
    )
