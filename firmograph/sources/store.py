"""Parquet tables that a job maintains across runs.

Data files are immutable. A job writes new folders and then one small manifest, ``commits/<n>``,
that lists the folders of each table and the batches applied so far. Commits are therefore atomic,
even across tables: a failure leaves either the old state or the new one. Redelivered batches are
detected. A store supports one writer at a time and any number of readers.

The cost of an upsert is proportional to its size. It appends a part with only the changed rows,
which supersede earlier rows with the same keys. For lookups, large parts are bucketed by company
into fixed-size buckets, and only the buckets of the requested companies are read. Bucketing is
lazy: it is done by the first lookup that benefits, not by one that would read most buckets anyway.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmograph.sources.folders import Folder, Location, unique_name
from firmograph.sources.writers import write_files


class Batch(NamedTuple):
    """A unit of work to commit: a named batch, a streaming micro-batch, or a set of feed files."""

    name: str
    number: int = 0
    files: tuple[str, ...] = ()

    @classmethod
    def of_loads(cls, *load_dates: date, job: str = "load") -> "Batch":
        """Create a batch from load dates. ``job`` namespaces the batches in a shared store."""
        return cls(f"{job}: {' '.join(map(str, sorted(load_dates)))}")

    @classmethod
    def of_files(cls, files: Iterable[str], job: str) -> "Batch":
        """Create a batch from feed files. Committing it records them in the job's ledger."""
        files = tuple(sorted(files))
        return cls(
            f"{job}/{hashlib.sha256(repr(files).encode()).hexdigest()[:24]}",
            files=files,
        )


@dataclass(frozen=True)
class Part:
    """A folder of rows written for a table, visible once committed.

    If the table has ``keys``, these rows supersede all rows of earlier parts with the same keys.
    """

    table: str
    folder: Location
    schema: StructType
    keys: Sequence[str] = ()

    @property
    def buckets(self) -> int:
        return int(self.folder.name.partition("-by-")[2] or 1)

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path).to(self.schema)


def _with_key_struct(
    rows: DataFrame, keys: Sequence[str], *other_columns: str
) -> DataFrame:
    """Pack the join keys into a struct, so nulls compare equal and skewed keys can be split."""
    return rows.selectExpr(*other_columns, f"struct({', '.join(keys)}) AS stored_key")


class Store:
    """A set of named tables under one root folder."""

    max_parts = 30
    bucket_bytes = 32 << 20
    compression = "zstd"

    def __init__(self, spark: SparkSession, path: Folder):
        self.spark = spark
        self.root = Location(spark, path)
        commits = (self.root / "commits").children()
        empty_state = {"version": 0, "applied": {}, "tables": {}}
        self._state = json.loads(commits[-1].read_text()) if commits else empty_state

    def has_applied(self, batch: Batch) -> bool:
        return self._state["applied"].get(batch.name, -1) >= batch.number

    def applied_loads(self, job: str = "load") -> list[date]:
        """Return the dates of a job's applied ``Batch.of_loads`` batches, oldest first."""
        batches = (name.partition(": ") for name in self._state["applied"])
        days = {
            day
            for job_name, _, dates in batches
            if job_name == job
            for day in dates.split()
        }
        return sorted(map(date.fromisoformat, days))

    def applied_files(self, job: str) -> set[str]:
        """Return the files of a job's applied ``Batch.of_files`` batches."""
        batch_names = (
            name for name in self._state["applied"] if name.startswith(f"{job}/")
        )
        ledgers = (self.root / "ledger" / name for name in batch_names)
        return {
            file
            for path in ledgers
            if path.exists()
            for file in json.loads(path.read_text())
        }

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def may_hold(self, table: str, column: str, values: Iterable[str]) -> list[str]:
        """Return the ``values`` that may occur in a column, based only on partition folder names.

        Values must not need path escaping. Nothing is pruned unless the column is the top-level
        partition column of every part.
        """
        folders = {
            child.name
            for part in self._parts(table)
            for child in part.folder.children()
        }
        is_partitioned = all(folder.startswith(f"{column}=") for folder in folders)
        return [
            value
            for value in values
            if not is_partitioned or f"{column}={value}" in folders
        ]

    def read(self, table: str, initial: DataFrame | None = None) -> DataFrame:
        """Read the table's latest committed snapshot, or ``initial`` before its first commit."""
        if not self.has(table):
            if initial is None:
                raise LookupError(f"the store at {self.root} has no table {table!r}")
            return initial
        parts = self._parts(table)
        return self._current(parts, [part.read() for part in parts])

    def lookup(
        self, table: str, keys_df: DataFrame, keys: Sequence[str] = ("ent_id",)
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on ``keys``, which must include ``ent_id``.

        ``keys_df`` is evaluated twice, so it should be cheap to compute.
        """
        parts = self._parts(table)
        bucket_counts, bucket_ids = list(map(self._bucket_count, parts)), set()
        if max(bucket_counts) > 1:
            ids_df = keys_df.selectExpr(
                f"pmod(xxhash64(ent_id), {max(bucket_counts)})"
            ).distinct()
            if not (bucket_ids := {bucket_id for (bucket_id,) in ids_df.collect()}):
                return parts[-1].read().limit(0)
            parts = self._in_buckets(parts, bucket_counts, bucket_ids)

        def read_matching_buckets(part: Part) -> DataFrame:
            if part.buckets == 1:
                return part.read()
            names = {f"bucket={bucket_id % part.buckets}" for bucket_id in bucket_ids}
            paths = [
                folder.path for name in names if (folder := part.folder / name).exists()
            ]
            reader = self.spark.read.schema(part.schema).option(
                "basePath", part.folder.path
            )
            return reader.parquet(*paths).to(part.schema)

        dfs = list(map(read_matching_buckets, parts))
        if len(parts) > 1 and list(keys) == list(parts[-1].keys):
            return self._current(parts, dfs, keys_df)
        rows = _with_key_struct(self._current(parts, dfs), keys, "*")
        distinct_keys = _with_key_struct(keys_df.select(*keys).distinct(), keys)
        return rows.join(distinct_keys, "stored_key", "left_semi").drop("stored_key")

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        keys: Sequence[str] = (),
    ) -> Part:
        """Write rows to a new, uncommitted part."""
        part = self._new_part(table, rows.schema, keys)
        self._write(rows, part.folder, partition_by, rebalance)
        return part

    def write_by_load(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> dict[date, Part]:
        """Write one part per date in the ``load`` column in a single pass, dropping that column."""
        staging_dir = self.root / "_drafts" / unique_name()
        schema = rows.drop("load").schema
        self._write(rows, staging_dir, ("load", *partition_by))
        parts = {}
        for folder in staging_dir.children():
            part = self._new_part(table, schema, keys)
            folder.move_to(part.folder)
            parts[date.fromisoformat(folder.name.removeprefix("load="))] = part
        return parts

    def commit(
        self, *batches: Batch, replace: Sequence[Part] = (), append: Sequence[Part] = ()
    ) -> None:
        """Atomically replace or append to tables and mark the batches as applied."""
        tables = dict(self._state["tables"])
        for part in replace:
            tables.pop(part.table, None)
        for part in (*replace, *append):
            parts = [*tables.get(part.table, {}).get("parts", ()), part.folder.name]
            schema = part.schema.jsonValue()
            tables[part.table] = {
                "schema": schema,
                "keys": list(part.keys),
                "parts": parts,
            }
        for batch in batches:
            if (
                batch.files
                and not (ledger_file := self.root / "ledger" / batch.name).exists()
            ):
                self._put(ledger_file, batch.files)
        applied = self._state["applied"] | {
            batch.name: batch.number for batch in batches
        }
        state = {
            "version": self._state["version"] + 1,
            "applied": applied,
            "tables": tables,
        }
        self._put(self.root / "commits" / f"{state['version']:010d}", state)
        self._state = state

    def replace(self, table: str, rows: DataFrame, *batches: Batch) -> None:
        """Overwrite one table and commit."""
        self.commit(*batches, replace=[self.write(table, rows)])

    def add(self, batch: Batch, *parts: Part) -> None:
        """Commit a batch, skipping empty parts of existing tables, then compact if needed."""
        new_parts = [
            part
            for part in parts
            if not (self.has(part.table) and part.read().isEmpty())
        ]
        self.commit(batch, append=new_parts)
        for part in new_parts:
            self.fold(part.table)

    def fold(self, table: str, max_parts: int | None = None) -> None:
        """Compact a table's newer parts into one if it has more than ``max_parts`` parts.

        Leading parts larger than all later ones combined are skipped to limit write amplification.
        """
        parts = self._parts(table) if self.has(table) else []
        if len(parts) > (max_parts or self.max_parts):
            sizes, start = [part.folder.size() for part in parts], 0
            while start < len(parts) - 2 and sizes[start] > sum(sizes[start + 1 :]):
                start += 1
            rows = self._current(parts[start:], [part.read() for part in parts[start:]])
            compacted = self.write(
                table, rows, _get_partition_columns(parts[-1]), keys=parts[-1].keys
            )
            self.commit(replace=[*parts[:start], compacted])

    def superseded_folders(self) -> list[Location]:
        """List the data folders not referenced by the latest commit, for retention cleanup."""
        return [
            folder
            for table, entry in self._state["tables"].items()
            for folder in (self.root / table).children()
            if folder.name not in entry["parts"]
        ]

    def _current(
        self,
        parts: Sequence[Part],
        dfs: Sequence[DataFrame],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the DataFrames read from the parts, dropping superseded rows.

        Only the keys of the later parts are aggregated; full rows are just filtered. With multiple
        keyed parts, the same join also restricts the result to the keys in ``keys_df``, if given.
        """
        if len(parts) == 1 or not (keys := parts[-1].keys):
            return _union(dfs)
        indexed_dfs = [
            df.selectExpr("*", f"{index} AS part") for index, df in enumerate(dfs)
        ]
        latest = (
            _union(indexed_dfs[1:])
            .groupBy(*keys)
            .agg(F.max("part").alias("latest_part"))
        )
        if keys_df is not None:
            updated_keys = _union(indexed_dfs[1:]).selectExpr(*keys, "part")
            latest = (
                updated_keys.union(keys_df.selectExpr(*keys, "0"))
                .groupBy(*keys)
                .agg(
                    F.max("part").alias("latest_part"),
                    (F.min("part") == 0).alias("is_wanted"),
                )
                .filter("is_wanted")
            )
        latest = _with_key_struct(latest, keys, "latest_part")
        how = "left" if keys_df is None else "inner"
        joined = _with_key_struct(_union(indexed_dfs), keys, "*").join(
            latest, "stored_key", how
        )
        return joined.filter("latest_part IS NULL OR part = latest_part").to(
            parts[-1].schema
        )

    def _bucket_count(self, part: Part) -> int:
        """Return a part's bucket count, or its target count if unbucketed (a power of two)."""
        if part.buckets > 1 or (size := part.folder.size()) < 2 * self.bucket_bytes:
            return part.buckets
        return 1 << (size // self.bucket_bytes - 1).bit_length()

    def _in_buckets(
        self, parts: list[Part], counts: list[int], bucket_ids: set[int]
    ) -> list[Part]:
        """Bucket each unbucketed part where ``bucket_ids`` cover at most half; return all parts."""

        def bucket_if_needed(part: Part, num_buckets: int) -> Part:
            buckets_to_read = {bucket_id % num_buckets for bucket_id in bucket_ids}
            if part.buckets == num_buckets or 2 * len(buckets_to_read) > num_buckets:
                return part
            bucketed = self._new_part(
                part.table, part.schema, part.keys, f"-by-{num_buckets}"
            )
            rows = part.read().selectExpr(
                "*", f"pmod(xxhash64(ent_id), {num_buckets}) AS bucket"
            )
            self._write(
                rows, bucketed.folder, ("bucket", *_get_partition_columns(part))
            )
            return bucketed

        updated_parts = list(map(bucket_if_needed, parts, counts))
        if any(part is not old for part, old in zip(updated_parts, parts)):
            self.commit(replace=updated_parts)
        return updated_parts

    def _write(
        self,
        rows: DataFrame,
        folder: Location,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        write_files(
            rows,
            folder,
            "parquet",
            partition_by,
            rebalance,
            compression=self.compression,
        )

    def _put(self, target: Location, content: object) -> None:
        staging_file = self.root / "_drafts" / unique_name()
        staging_file.write_text(json.dumps(content))
        staging_file.move_to(target)

    def _parts(self, table: str) -> list[Part]:
        entry = self._state["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        keys = entry.get("keys", ())
        return [
            Part(table, self.root / table / name, schema, keys)
            for name in entry["parts"]
        ]

    def _new_part(
        self, table: str, schema: StructType, keys: Sequence[str], suffix: str = ""
    ) -> Part:
        folder = self.root / table / f"part={unique_name()}{suffix}"
        return Part(table, folder, schema.toNullable(), keys)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return _union(dfs[:mid]).union(_union(dfs[mid:])) if mid else dfs[0]


def _get_partition_columns(part: Part) -> list[str]:
    """Infer a part's partition columns from its folder layout, keeping those in the schema."""
    columns, folder = [], part.folder
    while partition_dirs := [child for child in folder.children() if "=" in child.name]:
        folder = partition_dirs[0]
        columns.append(folder.name.partition("=")[0])
    return [name for name in columns if name in part.schema.names]
