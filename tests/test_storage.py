"""Tests for scratch tables and commit-based tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from linkloom import filesystem, scratch
from linkloom.sources.commits import CommitTable, KeyedTable, PartitionOverwriteTable
from tests.support import Stopped, assert_rows_equal, create_df, stop

SCHEMA = "key string, value int"


def get_local_path(staged: scratch.Staged) -> Path:
    return Path(urlparse(staged.folder.path).path)


def make_mock_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_uses_configured_checkpoint_dir():
    assert (
        scratch.get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_scratch_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_mock_session("yarn", {}))


def test_replacement_and_scope_exit_delete_only_their_own_scratch_data(spark):
    unscoped = scratch.Staged(spark.range(3))
    with scratch.scope():
        first = scratch.Staged(unscoped.rows)
        second = first.replaced_by(first.rows.filter("id > 0"))
        assert (
            second.count,
            get_local_path(first).exists(),
            get_local_path(second).exists(),
        ) == (2, False, True)
    assert not get_local_path(second).exists()
    assert unscoped.rows.count() == 3


def test_commit_is_idempotent_per_commit_number(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), SCHEMA)
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.commit(create_df(spark, [("a", 1)], SCHEMA), number=3)
    assert not table.commit(create_df(spark, [("a", 2)], SCHEMA), number=3)
    assert table.commit(create_df(spark, [("a", 3)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 1), ("a", 3)])
    assert_rows_equal(table.read(as_of=3), [("a", 1)])


def test_incomplete_commit_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    table = CommitTable(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(filesystem, "touch", stop)
        table.commit(create_df(spark, [("lost", 1)], SCHEMA))
    assert table.read().isEmpty()
    table.commit(create_df(spark, [("kept", 1)], SCHEMA), number=0)
    assert_rows_equal(table.read(), [("kept", 1)])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_after=2)
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"a": None}, {"c": 3, "b": 3}, {"c": 4}, {}):
        table.commit(create_df(spark, updates.items(), SCHEMA))
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert [commit.since for commit in reopened.commits()] == [0, 1, 1, 3, 1]
    assert_rows_equal(reopened.read(as_of=3), [("a", None), ("b", 3), ("c", 4)])
    assert_rows_equal(
        table.lookup(create_df(spark, [("c",), ("z",)], "key string")), [("c", 4)]
    )


def test_compaction_preserves_appended_rows_and_reduces_commits_read(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), SCHEMA, sorted_by=["key"], fold_after=2)
    for number in range(1, 6):
        table.commit(
            create_df(spark, [("a", 0), (str(number), number)], SCHEMA), number
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_rows_equal(
        table.lookup(create_df(spark, [("a",), ("3",), (None,)], "key string")),
        [("a", 0)] * 5 + [("3", 3)],
    )


def test_commit_overwrites_only_partitions_in_its_input(spark, tmp_path):
    table = PartitionOverwriteTable(
        spark, str(tmp_path / "a table"), SCHEMA, partition="key"
    )
    table.commit(create_df(spark, [("01", 1), ("01", 2), ("1", 3)], SCHEMA))
    table.commit(create_df(spark, [("01", 4), ("2", 5)], SCHEMA))
    assert_rows_equal(table.read(), [("01", 4), ("1", 3), ("2", 5)])
