"""The ``warc`` Spark data source, for any file system that PyArrow supports.

The reader bin-packs whole files into partitions by size. Predicates on the record type and other
headers are pushed down and evaluated as soon as a record's headers are parsed. A payload is read
and decoded only if its record matches and the schema includes one of the ``CONTENT_COLUMNS``.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmograph.llm.warc_records import (
    MAX_INFLATED_BYTES,
    READ_ERRORS,
    Record,
    gzip_member,
    read_records,
    serialize_record,
)

# Maps each column that holds a raw header value to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "content_type": "Content-Type",
}
CONTENT_COLUMNS = {
    "http_status": "int",
    "payload_type": "string",
    "payload": "binary",
    "payload_encoding": "string",
}
COLUMNS = (
    dict.fromkeys(HEADER_COLUMNS, "string")
    | {
        "content_length": "bigint",
        "other_headers": "map<string,string>",
        "file": "string",
    }
    | CONTENT_COLUMNS
)

_PUSHDOWN_COLUMNS = (*HEADER_COLUMNS, "content_length")
_NAMED_HEADERS = {name.lower() for name in (*HEADER_COLUMNS.values(), "Content-Length")}
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512

_COMPARISONS: dict[type, Callable] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


def _open_location(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    uri = path.replace("s3a://", "s3://") if "://" in path else os.path.abspath(path)
    return FileSystem.from_uri(uri)


def _is_archive(relative_path: str) -> bool:
    is_hidden = any(name.startswith(("_", ".")) for name in relative_path.split("/"))
    return relative_path.endswith(_SUFFIXES) and not is_hidden


def _header_value(record: Record, column: str) -> str | int | None:
    if column == "content_length":
        return record.length
    return record.headers.get(HEADER_COLUMNS[column].lower())


def _header_row(record: Record) -> dict:
    other_headers = [
        field for field in record.headers.items() if field[0] not in _NAMED_HEADERS
    ]
    named_headers = {
        column: _header_value(record, column) for column in _PUSHDOWN_COLUMNS
    }
    return named_headers | {"other_headers": other_headers}


def _can_push_down(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _can_push_down(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_supported and ".".join(predicate.attribute) in _PUSHDOWN_COLUMNS


def _evaluate_predicate(predicate: api.Filter, record: Record) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, treating a missing header as null."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, record)
        return None if child_result is None else not child_result
    value = _header_value(record, predicate.attribute[0])
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)


class WarcReader(api.DataSourceReader):
    """Reads WARC records as Arrow batches.

    Options: ``maxPartitionBytes``, ``minPartitions`` and ``ignoreCorruptFiles``. A body that cannot
    be decompressed, or would exceed ``maxInflatedBytes``, is returned in full and still compressed,
    with its encoding in ``payload_encoding``.
    """

    def __init__(self, options: dict[str, str], schema: StructType):
        if unknown_columns := set(schema.names) - COLUMNS.keys():
            raise ValueError(f"WARC records have no columns {sorted(unknown_columns)}")
        self.options = options
        self.schema = schema
        self.predicates = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.predicates = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        file_system, root = _open_location(self.options["path"])
        files = [file_system.get_file_info(root)]
        if files[0].type != FileType.File:
            entries = file_system.get_file_info(FileSelector(root, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and _is_archive(f.path.removeprefix(root))
            ]
        target_bytes = sum(file.size for file in files) / int(
            self.options.get("minPartitions", 1)
        )
        max_bytes = min(
            int(self.options.get("maxPartitionBytes", 128 << 20)), target_bytes
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = _open_location(self.options["path"])
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(file_system, path) for path in partition.value
        ):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, file_system: FileSystem, path: str) -> Iterator[dict]:
        needs_content = not CONTENT_COLUMNS.keys().isdisjoint(self.schema.names)
        max_inflated_bytes = int(
            self.options.get("maxInflatedBytes", MAX_INFLATED_BYTES)
        )
        try:
            with io.BufferedReader(file_system.open_input_file(path), 1 << 16) as file:
                for record in read_records(file):
                    if all(
                        _evaluate_predicate(predicate, record)
                        for predicate in self.predicates
                    ):
                        content = (
                            record.content(max_inflated_bytes)._asdict()
                            if needs_content
                            else {}
                        )
                        yield _header_row(record) | {"file": path} | content
        except READ_ERRORS as error:
            if self.options.get("ignoreCorruptFiles", "false").lower() != "true":
                raise OSError(f"{path} is corrupt: {error}") from error


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows of ``HEADER_COLUMNS``, ``other_headers`` and a binary ``block`` as records.

    Options: ``compressionLevel`` (0 for uncompressed files) and ``maxFileBytes``. Tasks write to
    hidden staging files; only those from successful attempts are made visible on job commit.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.level = int(options.get("compressionLevel", 3))
        self.max_file_bytes = int(options.get("maxFileBytes", 256 << 20))

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                for row in batch.slice(start, 64).to_pylist():
                    named_headers = (
                        (name, row.get(column))
                        for column, name in HEADER_COLUMNS.items()
                    )
                    fields = chain(named_headers, row.get("other_headers") or ())
                    headers = {
                        name: value for name, value in fields if value is not None
                    }
                    record = serialize_record(headers, row["block"] or b"")
                    yield gzip_member(record, self.level) if self.level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        file_system, root = _open_location(self.path)
        file_system.create_dir(root)
        names, records = [], self._encoded(iterator)
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}")
            with file_system.open_output_stream(
                f"{root}/_{names[-1]}", None, 1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.max_file_bytes:
                        break
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        file_system, root = _open_location(self.path)
        file_system.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{root}/_{name}", f"{root}/{name}")


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use the mode 'append'")
        return WarcWriter(self.options)
