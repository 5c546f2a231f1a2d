"""Tests for stores, published outputs and scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from firmograph.session import alongside
from firmograph.sources.scratch import materialize, scratch_folder, scratch_scope
from firmograph.sources.store import Batch, Store
from firmograph.sources.writers import publish_table
from tests.building import november


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_rows_are_not_visible_until_committed(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("a", spark.range(1), Batch("first"))
    replace_part = store.write("a", spark.range(5, 7))
    append_part = store.write("b", spark.range(9, 10))

    restarted_store = Store(spark, tmp_path)
    assert ids(restarted_store.read("a")) == [0]
    assert not restarted_store.has("b") and not restarted_store.has_applied(
        Batch("second")
    )

    store.commit(Batch("second"), replace=[replace_part], append=[append_part])
    reopened = Store(spark, tmp_path)
    assert (ids(reopened.read("a")), ids(reopened.read("b"))) == ([5, 6], [9])
    assert reopened.has_applied(Batch("first")) and reopened.has_applied(
        Batch("second")
    )
    assert len(reopened.superseded_folders()) == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(Batch("stream", 3))
    with pytest.raises(FileExistsError):
        second_writer.commit(Batch("stream", 4))
    reopened = Store(spark, tmp_path)
    assert reopened.has_applied(Batch("stream", 2)) and not reopened.has_applied(
        Batch("stream", 4)
    )


def test_compaction_preserves_rows_and_skips_large_part(spark, tmp_path):
    store = Store(spark, tmp_path)
    large_part = store.write("a", spark.range(10_000))
    store.commit(append=[large_part])
    for start in range(10_000, 10_003):
        store.commit(append=[store.write("a", spark.range(start, start + 1))])
    store.fold("a", max_parts=2)
    assert ids(store.read("a")) == list(range(10_003))
    parts = {Path(path).parent.name for path in store.read("a").inputFiles()}
    assert len(parts) == 2 and large_part.folder.name in parts


def test_applied_loads_are_tracked_per_job(spark, tmp_path):
    days = november(22), november(23)
    Store(spark, tmp_path).commit(
        Batch.of_loads(*days, job="one"), Batch.of_loads(days[0])
    )
    store = Store(spark, tmp_path)
    assert (store.applied_loads("one"), store.applied_loads()) == (
        list(days),
        [days[0]],
    )


def test_reading_missing_table_raises_without_default(spark, tmp_path):
    assert ids(Store(spark, tmp_path).read("a", spark.range(2))) == [0, 1]
    with pytest.raises(LookupError):
        Store(spark, tmp_path).read("a")


def test_rerun_replaces_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    publish_table(spark.range(2), tmp_path, "result")
    assert ids(publish_table(spark.range(5, 6), tmp_path, "result")) == [5]

    (archived_path,) = tmp_path.glob("_replaced/*/result")
    assert ids(spark.read.parquet(str(archived_path))) == [0, 1]
    assert (tmp_path / "notes.txt").exists()


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    publish_table(spark.range(2), tmp_path, "result")
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(
            spark.range(2).filter("raise_error('stopped on purpose') IS NULL"),
            tmp_path,
            "result",
        )
    assert ids(spark.read.parquet(str(tmp_path / "result"))) == [0, 1]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(1), "before")
    with scratch_scope():
        scoped_df = materialize(outer_df, "within")
        assert exists(scoped_df)
    assert exists(outer_df) and not exists(scoped_df)


def mock_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_tables_use_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/shared"})
    assert scratch_folder(session, "x").path.startswith(
        "hdfs://cluster/shared/firmograph-"
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session({}), "x")


def test_background_step_inherits_job_scratch_scope(spark):
    with scratch_scope():
        with alongside(spark, materialize, spark.range(3), "aside") as future:
            assert spark.range(2).count() == 2
        assert future.done() and ids(future.result()) == [0, 1, 2]
        file = Path(future.result().inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_background_step_failure_propagates_to_job(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, divmod, 1, 0):
        spark.range(1).count()
