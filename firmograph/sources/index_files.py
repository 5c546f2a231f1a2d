"""File-backed search indexes, stored as JSON Lines in ``<root>/indexes/index_name=<name>/``.

An update rewrites only the files that contain a changed document. The renames that swap them are
recorded in a write-ahead journal, which is committed with the job state before any file is moved.
Opening the indexes after an interruption completes the swap, so no batch is lost or applied twice.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmograph.functions.sql import literal
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.sources.folders import Folder, Location, StagedOutput, unique_name
from firmograph.sources.store import Batch, Part, Store
from firmograph.sources.writers import write_files

DOCUMENT_KEY = ("index_name", "ent_id", "doc_id")

_BUILT_LINES_PATH = "_updates/built_lines"

_BACKSLASH = literal("\\")


def _with_ids(documents: DataFrame) -> DataFrame:
    """Add ``ent_id`` and ``doc_id``, skipping JSON parsing if they come first and are unescaped."""

    def before_nth_quote(n: int) -> str:
        return f"""substring_index(document, '"', {n})"""

    first_value, second_value = (
        f"""substring_index({before_nth_quote(n)}, '"', -1)""" for n in (4, 8)
    )
    is_unescaped = f"NOT contains({before_nth_quote(8)}, {_BACKSLASH})"
    is_child = f"""{before_nth_quote(8)} = concat('{{"docId":"', {first_value}, '","entId":"', {second_value})"""
    is_company = (
        """startswith(document, '{"entId":"') AND NOT contains(document, '"docId"')"""
    )
    ids_expr = (
        f"CASE WHEN {is_child} AND {is_unescaped} THEN array({second_value}, {first_value}) "
        f"WHEN {is_company} AND {is_unescaped} THEN array({first_value}, NULL) "
        "ELSE array(get_json_object(document, '$.entId'), get_json_object(document, '$.docId')) END"
    )
    return with_pushdown_barrier(documents, ids=ids_expr).selectExpr(
        "*", "ids[0] AS ent_id", "ids[1] AS doc_id"
    )


def write_indexes(
    documents: DataFrame, root: Folder, staged_lines: Location | None = None
) -> None:
    """Overwrite all indexes with ``index_name`` and ``document`` rows, resetting the update state.

    ``staged_lines`` holds the parsed source lines of the documents and is published with them.
    """
    staged_output = StagedOutput(documents.sparkSession, root)
    write_files(documents, staged_output.draft, "text", ["index_name"], rebalance=False)
    if staged_lines is not None:
        staged_lines.move_to(staged_output.draft / _BUILT_LINES_PATH)
    staged_output.publish("indexes")


class IndexFiles:
    """Reads and updates the indexes under a root folder, tracking update state in ``store``.

    The ``built_lines`` folder exists only if the build published its parsed lines.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        self.root = Location(spark, root)
        self._folder = self.root / "indexes"
        if not self._folder.exists():
            raise FileNotFoundError(
                f"there are no indexes below {root}; build them first"
            )
        self.store = Store(spark, self._folder / "_updates")
        self.built_lines = self._folder / _BUILT_LINES_PATH
        for journal in (self.store.root / "swaps").children():
            self._finish(journal)

    def read(self, index_names: Sequence[str] | None = None) -> DataFrame:
        """Read ``DOCUMENT_KEY``, JSON ``document`` and ``file`` from the given or all indexes."""
        index_paths = {
            folder.name.partition("=")[2]: folder.path
            for folder in self._folder.children()
        }
        return self._read(
            [
                path
                for name, path in index_paths.items()
                if index_names is None or name in index_names
            ]
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        lines = self.root.spark.read.schema("value string").text(
            paths, recursiveFileLookup=True
        )
        documents = lines.selectExpr(
            "value AS document", "substring_index(_metadata.file_path, '/', -2) AS file"
        ).selectExpr(
            "*", "substring_index(substring_index(file, '/', 1), '=', -1) AS index_name"
        )
        return _with_ids(documents).select(*DOCUMENT_KEY, "document", "file")

    def swap(
        self, old_docs: DataFrame, new_docs: DataFrame, batch: Batch, *state: Part
    ) -> None:
        """Delete ``old_docs`` (rows from ``read``) and insert ``new_docs`` in a single commit.

        ``old_docs`` must include every stored document that matches one of its keys.
        """
        swap_id = unique_name()
        affected_files = [
            row.file for row in old_docs.select("file").distinct().collect()
        ]
        key_expr = f"struct({', '.join(DOCUMENT_KEY)}) AS key"
        existing_docs = self._read(
            [f"{self._folder}/{file}" for file in affected_files]
        ).selectExpr("*", key_expr)
        unchanged_docs = existing_docs.join(
            old_docs.selectExpr(key_expr), "key", "left_anti"
        )
        merged_docs = unchanged_docs["index_name", "document"].union(
            new_docs["index_name", "document"]
        )
        staging_dir = self.root / "_drafts" / swap_id
        write_files(merged_docs, staging_dir, "text", partition_by=["index_name"])

        staged_files = [
            f"{index.name}/{f.name}"
            for index in staging_dir.children()
            for f in index.children()
        ]
        moves = [
            (f"_drafts/{swap_id}/{file}", f"indexes/{file}") for file in staged_files
        ]
        moves += [
            (f"indexes/{file}", f"_replaced/{swap_id}/indexes/{file}")
            for file in affected_files
        ]
        journal = self.store.root / "swaps" / swap_id
        journal.write_text(json.dumps(moves))
        self.store.commit(batch, Batch(f"swap {swap_id}"), append=state)
        self._finish(journal)
        for part in state:
            self.store.fold(part.table)

    def _finish(self, journal: Location) -> None:
        if self.store.has_applied(Batch(f"swap {journal.name}")):
            for source, target in json.loads(journal.read_text()):
                if not (self.root / target).exists():
                    (self.root / source).move_to(self.root / target)
        journal.move_to(self.store.root / "closed_swaps" / journal.name)
