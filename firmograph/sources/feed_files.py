"""Text file I/O for the feed (``transform/<collection>/<date>/``) and the raw exports.

A feed file is identified by its path relative to the feed root. It must not change once written;
additional lines for the same collection and date arrive as new files.
"""

import re
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmograph.functions.sql import literal
from firmograph.sources.folders import Folder, Location
from firmograph.sources.tables import SCHEMAS, repartition_small_input
from firmograph.sources.writers import write_files

# Split on line feeds only, so carriage returns within a line are preserved.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_FEED_FOLDER_PATTERN = literal(
    r".*/(transform/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2}))(/.*|\z)"
)
_FEED_COLUMNS = (
    f"regexp_extract(_metadata.file_path, {_FEED_FOLDER_PATTERN}, 1) AS folder",
    f"try_cast(regexp_extract(_metadata.file_path, {_FEED_FOLDER_PATTERN}, 2) AS DATE) AS load_date",
    "value AS raw_line",
    f"url_decode(replace(regexp_replace(_metadata.file_path, {_FEED_FOLDER_PATTERN}, '$1$3'), '+', '%2B'))"
    " AS file",
)
_FEED_SCHEMA = f"{SCHEMAS['feed_lines']}, file string"


def _glob_alternatives(names: Sequence[object] | None, default_pattern: str) -> str:
    return default_pattern if names is None else "{" + ",".join(map(str, names)) + "}"


def _list_feed_folders(
    spark: SparkSession,
    root: Folder,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> list[Location]:
    pattern = f"transform/{_glob_alternatives(collections, '*')}/{_glob_alternatives(load_dates, _DATE_GLOB)}"
    return [] if "{}" in pattern else Location(spark, root).glob(pattern)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], _FEED_SCHEMA)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return repartition_small_input(
        spark.read.options(**_TEXT_OPTIONS)
        .text(escaped_paths)
        .selectExpr(*_FEED_COLUMNS)
    )


def read_feed(
    spark: SparkSession,
    root: Folder,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read ``root/transform`` as ``folder``, ``load_date``, ``raw_line`` and ``file`` columns.

    Only the folders for the given collections and dates are scanned; the default is all folders.
    """
    folders = _list_feed_folders(spark, root, collections, load_dates)
    return _read_lines(spark, [folder.path for folder in folders])


def list_feed_files(
    spark: SparkSession,
    root: Folder,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> list[str]:
    """List the files ``read_feed`` would scan, as relative paths matching its ``file`` column."""
    paths = []
    for folder in _list_feed_folders(spark, root, collections, load_dates):
        rel_path = "/".join(folder.path.split("/")[-3:])
        is_folder = folder.file_system.getFileStatus(folder.hadoop_path).isDirectory()
        paths += (
            [f"{rel_path}/{file}" for file in folder.files()]
            if is_folder
            else [rel_path]
        )
    return paths


def read_feed_files(
    spark: SparkSession, root: Folder, files: Sequence[str]
) -> DataFrame:
    """Read the given paths from ``list_feed_files``, with the same schema as ``read_feed``."""
    return _read_lines(spark, [f"{root}/{file}" for file in files])


def build_file_listing(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return ``file`` and ``load_date`` for paths from ``list_feed_files`` without opening them."""
    files_df = spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))
    return files_df.selectExpr(
        "file", "try_cast(split_part(file, '/', 3) AS DATE) AS load_date"
    )


def load_date_of(file: str) -> date:
    """Parse the load date from a path returned by ``list_feed_files``."""
    return date.fromisoformat(file.split("/")[2])


def list_feed_dates(spark: SparkSession, root: Folder) -> set[date]:
    """Return the load dates for which any collection has a folder."""
    return {
        date.fromisoformat(folder.name) for folder in _list_feed_folders(spark, root)
    }


def stream_feed(spark: SparkSession, root: Folder, **options: str) -> DataFrame:
    """Stream feed files as they arrive, with the same schema as ``read_feed``."""
    reader = spark.readStream.options(**_TEXT_OPTIONS, **options)
    return reader.text(f"{root}/transform/*/{_DATE_GLOB}").selectExpr(*_FEED_COLUMNS)


def list_tagged_origins(
    spark: SparkSession,
    root: Folder,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> dict[str, list[str]]:
    """Map each feed folder to its export origins, so the feed itself tracks processed exports."""
    return {
        "/".join(folder.path.split("/")[-3:]): [
            child.name for child in folder.children()
        ]
        for folder in _list_feed_folders(spark, root, collections, load_dates)
    }


def stage_tagged_lines(
    tagged: DataFrame, staging_dir: Location
) -> dict[str, dict[str, Location]]:
    """Write ``tagged_line`` to staging and return the locations keyed by feed folder and origin.

    Each can then be published as ``transform/<collection>/<load_date>/<origin>`` with one rename.
    """
    partition_cols = ("collection", "load_date", "origin")
    write_files(
        tagged.select(*partition_cols, "tagged_line"),
        staging_dir,
        "text",
        partition_cols,
        lineSep="\n",
    )
    staged_dirs: dict[str, dict[str, Location]] = {}
    for partition_dir in staging_dir.glob(
        "/".join(f"{column}=*" for column in partition_cols)
    ):
        *folder_parts, origin = (
            name.partition("=")[2] for name in partition_dir.path.split("/")[-3:]
        )
        staged_dirs.setdefault("/".join(["transform", *folder_parts]), {})[
            origin
        ] = partition_dir
    return staged_dirs


def _select_export_lines(lines: DataFrame, root: Location) -> DataFrame:
    """Add each line's root-relative export path. A folder of part files counts as one export."""
    depth = len([name for name in root.uri().split("/") if name])
    strip_pattern = literal(rf"\A(?:[^/]+/+){{{depth}}}|/part-[^/]*\z")
    path_expr = f"regexp_replace(_metadata.file_path, {strip_pattern}, '') AS file_path"
    return with_origin(lines.selectExpr(path_expr, "value AS raw_line"))


def with_origin(exports: DataFrame) -> DataFrame:
    """Add ``origin``, which identifies a line's source as ``<file hash>-<version hash>``.

    It is derived from the file's name, size and modification time, so files can be skipped without
    being opened. Lines without Spark file metadata fall back to ``file_path`` and a content hash.
    """
    if "origin" in exports.columns:
        return exports
    try:
        with_metadata = exports.select(
            "*", exports.metadataColumn("_metadata").alias("file")
        )
        name_expr, version_expr = (
            "file.file_name",
            "file.file_size, file.file_modification_time",
        )
    except AnalysisException:
        checksum = F.expr("sum(CAST(xxhash64(raw_line) AS DECIMAL(20, 0))) AS content")
        with_metadata = exports.join(
            exports.groupBy("file_path").agg(checksum), "file_path"
        )
        name_expr, version_expr = "''", "content"
    origin_expr = f"concat(hex(xxhash64(file_path, {name_expr})), '-', hex(xxhash64({version_expr}))) AS origin"
    return with_metadata.selectExpr("file_path", "raw_line", origin_expr)


def read_exports(spark: SparkSession, root: Folder) -> DataFrame:
    """Read ``root/exports`` as ``file_path``, ``raw_line`` and ``origin`` columns."""
    lines = spark.read.options(**_TEXT_OPTIONS).text(f"{root}/exports")
    return _select_export_lines(lines, Location(spark, root))


def stream_exports(spark: SparkSession, root: Folder, **options: str) -> DataFrame:
    """Stream export files as they arrive, with the same schema as ``read_exports``."""
    lines = spark.readStream.options(**_TEXT_OPTIONS, **options).text(f"{root}/exports")
    return _select_export_lines(lines, Location(spark, root))
