"""Tests that warehouse table updates are atomic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hirelake.jobs.build import compact_table
from hirelake.sources.filesystem import Folder
from hirelake.sources.scratch import ScratchFolder, get_checkpoint_dir
from hirelake.sources.warehouse import DuplicateKeyError, Warehouse
from tests.support import SimulatedCrash, make_df, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "id int, value string", values).coalesce(1)


def append(warehouse, table_name, df):
    with warehouse.update() as update:
        return update.append(table_name, df)


def test_failed_update_commits_nothing(warehouse, rows):
    append(warehouse, "a", rows((1, "old")))
    with pytest.raises(SimulatedCrash), warehouse.update() as update:
        update.upsert("a", rows((1, "new")), ["id"])
        update.replace("b", rows((2, "new")))
        raise SimulatedCrash
    assert list(warehouse.latest()) == ["a"]
    assert collect_sorted_tuples(warehouse.latest()["a"]) == [(1, "old")]


def test_release_remains_readable_after_later_commits(warehouse, rows):
    append(warehouse, "a", rows((1, "old")))
    previous_release = warehouse.latest()
    with warehouse.update() as update:
        update.replace("a", update["a"].replace("old", "new"))
    assert (
        collect_sorted_tuples(previous_release["a"]),
        collect_sorted_tuples(warehouse.latest()["a"]),
    ) == ([(1, "old")], [(1, "new")])


def test_upsert_is_idempotent_and_rewrites_only_affected_folders(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "odd name 100%+é"))
    [unaffected_file] = append(warehouse, "a", rows((1, "kept"))).inputFiles()
    [affected_file] = append(warehouse, "a", rows((2, "old"), (3, "kept"))).inputFiles()
    for _ in range(2):
        with warehouse.update() as update:
            update.upsert("a", rows((2, None), (4, "added")), ["id"])
        assert collect_sorted_tuples(warehouse.latest()["a"]) == [
            (1, "kept"),
            (2, None),
            (3, "kept"),
            (4, "added"),
        ]
    assert {unaffected_file, affected_file} & set(
        warehouse.latest()["a"].inputFiles()
    ) == {unaffected_file}


def test_upsert_rejects_duplicate_source_keys(warehouse, rows):
    with pytest.raises(DuplicateKeyError, match="7"), warehouse.update() as update:
        update.upsert("a", rows((7, "x"), (7, "y")), ["id"])
    assert "a" not in warehouse.latest()


def test_append_rejects_schema_mismatch(warehouse, rows):
    append(warehouse, "a", rows((1, "x")))
    with pytest.raises(ValueError, match="has the columns"):
        append(warehouse, "a", rows((2, "y")).drop("value"))


def test_restate_applies_changes_without_rewriting_unchanged_rows(warehouse, rows):
    [unaffected_file] = append(warehouse, "a", rows((1, "same"))).inputFiles()
    append(warehouse, "a", rows((2, "gone"), (3, "old")))
    with warehouse.update() as update:
        update.restate(
            "a", update["a"], rows((1, "same"), (3, "new"), (4, None)), ["id"]
        )
    assert collect_sorted_tuples(warehouse.latest()["a"]) == [
        (1, "same"),
        (3, "new"),
        (4, None),
    ]
    assert unaffected_file in warehouse.latest()["a"].inputFiles()


def test_apply_once_skips_replayed_steps(warehouse, rows):
    for step in (0, 1, 1, 0):
        warehouse.apply_once(
            "job", "run", step, lambda update: update.append("a", rows((1, "x")))
        )
    assert warehouse.latest()["a"].count() == 2


def test_state_is_bounded_and_loads_without_directory_listing(warehouse, monkeypatch):
    monkeypatch.delattr(Folder, "_glob")
    for run_number in range(1, 21):
        warehouse.apply_once("job", f"run {run_number}", 0, lambda _: None)
        assert (warehouse.latest().number, warehouse.latest().steps) == (
            run_number,
            {"job": [f"run {run_number}", 0]},
        )


def test_conflicting_concurrent_update_commits_nothing(warehouse, rows):
    with pytest.raises(FileExistsError), warehouse.update() as stale_update:
        stale_update.replace("a", rows((1, "slower")))
        append(warehouse, "a", rows((1, "faster")))
    assert collect_sorted_tuples(warehouse.latest()["a"]) == [(1, "faster")]


def test_cleanup_removes_only_folders_from_current_run(spark, warehouse, rows):
    append(warehouse, "a", rows((1, "earlier run")))
    [earlier_run_folder] = warehouse.latest().locations(warehouse.latest().tables["a"])
    later_run = Warehouse(spark, warehouse.root)
    for value in ("superseded", "kept"):
        with later_run.update() as update:
            update.replace("a", rows((1, value)))
    later_run.remove_own_superseded()
    assert (
        warehouse.unused_folders(),
        collect_sorted_tuples(warehouse.latest()["a"]),
    ) == ([earlier_run_folder], [(1, "kept")])


def test_compaction_preserves_rows_and_reduces_file_count(warehouse, rows):
    for row_id in range(3):
        append(warehouse, "a", rows((row_id, "x")))
    compact_table(warehouse, "a")
    compacted_df = warehouse.latest()["a"]
    assert (collect_sorted_tuples(compacted_df), len(compacted_df.inputFiles())) == (
        [(0, "x"), (1, "x"), (2, "x")],
        1,
    )


def test_only_superseded_folders_are_listed_as_unused(warehouse, rows):
    append(warehouse, "a", rows((1, "kept")))
    append(warehouse, "a", rows((2, "old")))
    superseded_path = warehouse.latest().tables["a"].paths[-1]
    with warehouse.update() as update:
        update.upsert("a", rows((2, "new")), ["id"])
    assert warehouse.unused_folders() == [f"{warehouse.root}/{superseded_path}"]


def test_scratch_folder_uses_checkpoint_dir_and_removes_only_its_own_files(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.iterdir())
    with ScratchFolder(spark) as scratch:
        assert collect_sorted_tuples(scratch.keep(rows((1, "x")))) == [(1, "x")]
        assert len(set(checkpoint_dir.iterdir()) - initial_entries) == 1
    assert set(checkpoint_dir.iterdir()) == initial_entries


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
