from pathlib import Path
from types import SimpleNamespace

import pytest

from epipanel.jobs.maintenance import run_maintenance
from epipanel.sources import filesystem
from epipanel.sources.scratch import get_shared_folder, stage, workspace
from epipanel.sources.store import PARTS_PER_MERGE, RetiredVersionError, Store
from tests.support import tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, value int"
    ).coalesce(1)


def test_uncommitted_writes_are_not_visible_to_readers(store, rows):
    store.publish(a=rows(("x", 1)), b=rows(("x", 1)))
    txn = store.begin()
    txn.replace("a", rows(("x", 2)))
    txn.append("b", rows(("y", 2)))
    assert tuples(store.read("a")) == tuples(store.read("b")) == [("x", 1)]
    txn.commit(why="test")
    assert (tuples(store.read("a")), tuples(store.read("b"))) == (
        [("x", 2)],
        [("x", 1), ("y", 2)],
    )
    assert store.current().notes == {"why": "test"}
    assert tuples(store.version(1).read("a")) == [("x", 1)]


def test_reading_unpublished_table_raises_without_fallback_schema(store):
    with pytest.raises(FileNotFoundError):
        store.read("a")
    assert store.read("a", if_absent="key string").isEmpty()


def test_commit_on_stale_version_fails(store, rows):
    stale_txn = store.begin()
    store.publish(a=rows(("x", 1)))
    with pytest.raises(FileExistsError):
        stale_txn.commit()
    assert "a" in store


def test_replace_keys_overwrites_or_deletes_all_rows_for_each_key(store, rows):
    txn = store.begin()
    txn.replace("a", rows((None, 0), ("x", 1), ("x", 2), ("y", 3), ("z", 4)), ["key"])
    txn.replace_keys(
        "a",
        rows((None, 0), ("x", 0), ("y", 0)).select("key"),
        rows((None, 5), ("x", 7)),
    )
    assert tuples(txn.commit().read("a")) == [(None, 5), ("x", 7), ("z", 4)]


def test_upsert_reads_and_rewrites_only_affected_buckets(store, rows):
    txn = store.begin()
    txn.replace("a", rows(*((str(value), value) for value in range(100))), ["key"])
    before, txn = txn.commit(), store.begin()
    assert (
        len(before.read_matching("a", rows(("7", 0)).select("key")).inputFiles()) == 1
    )
    txn.upsert_newer("a", rows(("7", 700)), ["key"], ["value"])
    after = txn.commit()
    assert (len(after.folders()), len(after.folders() - before.folders())) == (8, 1)
    assert tuples(after.read("a").exceptAll(before.read("a"))) == [("7", 700)]


def test_upsert_writes_only_newer_rows(store, rows):
    txn = store.begin()
    txn.replace("a", rows(("x", 5), ("y", 5), ("z", None)), ["key"])
    upserted_df = txn.upsert_newer(
        "a", rows(("w", 1), ("x", 5), ("y", 6), ("z", 1)), ["key"], ["value"]
    )
    assert tuples(upserted_df) == [("w", 1), ("y", 6), ("z", 1)]
    assert tuples(txn.read("a")) == [("w", 1), ("x", 5), ("y", 6), ("z", 1)]


def test_appended_parts_are_compacted_without_data_loss(store, rows):
    part_counts = []
    for value in range(PARTS_PER_MERGE**2):
        txn = store.begin()
        txn.append_unseen(
            "a",
            rows(("first", value), ("again", value // 2)).dropDuplicates(["value"]),
            "value",
        )
        part_counts.append(len(txn.commit().tables["a"].parts))
    assert (max(part_counts), part_counts[-1]) == (2 * (PARTS_PER_MERGE - 1), 1)
    assert tuples(store.read("a").select("value")) == [
        (value,) for value in range(PARTS_PER_MERGE**2)
    ]


@pytest.fixture
def three_versions(store, rows):
    """Commit three versions and return the rows of each. The last two share most buckets with the first."""
    contents = []
    for batch in (
        [(str(value), value) for value in range(50)],
        [("1", 100)],
        [("2", 200)],
    ):
        txn = store.begin()
        txn.upsert_newer("a", rows(*batch), ["key"], ["value"])
        contents.append(tuples(txn.commit().read("a")))
    return contents


def test_maintenance_deletes_files_not_referenced_by_retained_versions(
    store, three_versions
):
    report = run_maintenance(store, keep=2)
    assert [
        tuples(store.version(version).read("a")) for version in report.kept
    ] == three_versions[1:]
    referenced = {
        Path(file).name
        for version in report.kept
        for file in store.version(version).read("a").inputFiles()
    }
    assert {
        file.name for file in Path(store.root, "data").rglob("*.parquet")
    } == referenced
    assert report.bytes_after < report.bytes_before and report.unneeded == []
    with pytest.raises(RetiredVersionError, match="oldest kept is 2"):
        store.version(1)
    rerun = run_maintenance(store, keep=3)
    assert (rerun.kept, rerun.files_before, rerun.files_after) == (
        report.kept,
        report.files_after,
        report.files_after,
    )


def test_maintenance_reports_but_does_not_delete_folders_from_earlier_runs(
    spark, store, three_versions
):
    report = run_maintenance(Store(spark, store.root), keep=1)
    assert report.files_after == report.files_before
    assert len(report.unneeded) == 2 and all(
        Path(folder).is_dir() for folder in report.unneeded
    )
    assert not set(report.unneeded) & set(
        map(store.data_path, store.current().folders())
    )


def test_interrupted_maintenance_leaves_retained_versions_readable(
    store, three_versions, monkeypatch
):
    def remove_then_interrupt(*args, remove=filesystem.remove_own_folder):
        remove(*args)
        raise InterruptedError

    monkeypatch.setattr(filesystem, "remove_own_folder", remove_then_interrupt)
    with pytest.raises(InterruptedError):
        run_maintenance(store, keep=1)
    assert tuples(store.read("a")) == three_versions[-1]


def test_workspace_tables_are_deleted_on_exit(spark):
    with workspace(spark, "test") as materialize:
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_stage_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in stage(spark.range(3), "test").inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(sparkContext=sc, conf={"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
