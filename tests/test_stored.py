"""Stored tables: replacing labels, stopped loads and turned-down loads."""

from __future__ import annotations

import pytest

from tradeshare.sources.io import list_stage_folders
from tradeshare.sources.stored import Store, StoredTable


def table(spark, rows):
    return spark.createDataFrame(rows, "P string, v int")


def found(stored, version=None):
    return sorted(tuple(r) for r in stored.read(version).collect())


def test_labels_are_replaced_and_versions_stay(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path / "t"), "P")
    assert stored.read() is None and stored.labels() == []
    assert stored.replace(table(spark, [("a", 1), ("b", 2), ("c", 9)]), ["a", "b"]) == 2
    assert stored.replace(table(spark, [("b", 3), ("b", 4)]), ["b"]) == 2
    assert stored.replace(table(spark, []), ["d"]) == 0
    assert found(stored) == [("a", 1), ("b", 3), ("b", 4)] and stored.labels() == ["a", "b", "d"]
    assert found(stored, 1) == [("a", 1), ("b", 2)]
    assert stored.replace(table(spark, []), ["a", "b"]) == 0 and found(stored) == []


def test_a_stopped_load_changes_nothing(spark, tmp_path, monkeypatch):
    stored = StoredTable(spark, str(tmp_path / "t"), "P")
    stored.replace(table(spark, [("a", 1)]), ["a"])

    def stop(*args):
        raise RuntimeError("stopped before the rename")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "publish_text", stop)
        with pytest.raises(RuntimeError):
            stored.replace(table(spark, [("a", 2)]), ["a"])
    assert found(stored) == [("a", 1)] and stored.version() == 1


def test_a_turned_down_load_stays_unseen(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path / "t"), "P")
    assert stored.replace(table(spark, [("a", 1)]), ["a"], accept=lambda n: n == 2) is None
    assert stored.read() is None


def test_a_version_is_taken_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish_text("x.json", "first")
    with pytest.raises(Exception, match="exists"):
        store.publish_text("x.json", "second")
    assert store.read_text("x.json") == "first"


def test_finished_stages_are_found_on_any_file_system(spark, tmp_path):
    for name in ("b", "a"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}")
    (tmp_path / "stopped").mkdir()
    assert list_stage_folders(spark, f"file:{tmp_path}") == ["a", "b"]
    assert list_stage_folders(spark, f"{tmp_path}/none") == []
