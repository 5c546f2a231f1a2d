"""Deliver rows to an external store in batches, directly from the executors."""

import itertools
import json
import math
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, StructType

from firmograph.functions.sql import quoted
from firmograph.sources.folders import Location

# Called on an executor with a batch ID and the batch's rows.
Receiver = Callable[[str, list[dict]], None]

_BATCHES_PER_SHARD = 25

# Serialize this module's code with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deliver_in_batches(
    rows: DataFrame, key_col: str, receiver: Receiver, batch_size: int
) -> None:
    """Send all rows to the receiver in non-empty batches of at most ``batch_size`` rows.

    Batch assignment and IDs depend only on the unique ``key_col``. After an executor failure or a
    rerun, a batch is resent with the same ID and rows, so a receiver that deduplicates by batch ID
    stores each row exactly once. The input is evaluated twice, so it should come from a
    materialized table.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    num_shards = max(1, math.ceil(rows.count() / (batch_size * _BATCHES_PER_SHARD)))
    sharded = rows.selectExpr(
        f"pmod(xxhash64({quoted(key_col)}), {num_shards}) AS shard", "struct(*) AS row"
    )
    position_expr = (
        f"row_number() OVER (PARTITION BY shard ORDER BY row.{quoted(key_col)}) - 1"
    )
    numbered = sharded.selectExpr("shard", f"{position_expr} AS position", "row")

    def send_partition(partition: Iterator[Row]) -> None:
        for batch_id, batch in itertools.groupby(
            partition,
            lambda item: f"{item.shard:05d}-{item.position // batch_size:05d}",
        ):
            receiver(batch_id, [item.row.asDict(recursive=True) for item in batch])

    numbered.sortWithinPartitions("shard", "position").foreachPartition(send_partition)


@dataclass(frozen=True)
class FolderReceiver:
    """Idempotent receiver that writes each batch as one JSON file in a shared folder.

    ``uri`` uses the ``Location.uri`` format: it includes the scheme and is not percent-encoded.
    """

    uri: str

    def __call__(self, batch_id: str, rows: list[dict]) -> None:
        arrow_uri = quote(self.uri, safe="/:@").replace("s3a://", "s3://", 1)
        file_system, folder = fs.FileSystem.from_uri(arrow_uri)
        target_path = f"{folder}/{batch_id}.json"
        if file_system.get_file_info(target_path).is_file:
            return
        file_system.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        batch = {"batch_id": batch_id, "rows": rows}
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(
                json.dumps(batch, ensure_ascii=False, default=_serialize_value).encode()
            )
        file_system.move(temp_path, target_path)


def read_received(
    spark: SparkSession, receiver: FolderReceiver, schema: StructType
) -> DataFrame:
    """Read the rows delivered to the receiver's folder, with ``batch_id`` and ``batch_size``."""
    batch_schema = StructType().add("batch_id", "string").add("rows", ArrayType(schema))
    if Location(spark, receiver.uri).exists():
        batches = spark.read.schema(batch_schema).json(receiver.uri)
    else:
        batches = spark.createDataFrame([], batch_schema)
    batches_with_size = batches.selectExpr("*", "size(rows) AS batch_size")
    return batches_with_size.selectExpr("inline(rows)", "batch_id", "batch_size")


def _serialize_value(value: object) -> str:
    """Convert a value to a string for JSON encoding.

    Timestamps reach Python in the executor's local time, so their UTC offset is included.
    """
    return (
        value.astimezone().isoformat() if hasattr(value, "astimezone") else str(value)
    )
