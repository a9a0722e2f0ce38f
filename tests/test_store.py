"""Store releases are published atomically and do not rewrite unaffected data."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from binledger import read_tables
from binledger.sources.scratch import scratch_folder, stage, temporary_staging
from binledger.sources.store import BY_MONTH, Store
from binledger.sources.tables import run_concurrently
from tests.sites import collect_rows

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


@pytest.fixture
def bills(spark):
    return lambda *rows: spark.createDataFrame(rows, "id bigint, month date, bill int")


@pytest.fixture
def store(spark, out, bills):
    store = Store(spark, out)
    with store.publish() as draft:
        draft.replace(
            "bills", bills((1, MARCH, 10), (2, APRIL, 20), (3, None, 30)), BY_MONTH
        )
    return store


def stored(store):
    return sorted(store.latest().read("bills").collect())


def test_uncommitted_writes_are_isolated_and_roll_back_on_failure(spark, store, bills):
    rows_before = stored(store)
    with pytest.raises(KeyboardInterrupt), store.publish() as draft:
        draft.replace("bills", bills((9, APRIL, 90)))
        draft.replace("other", spark.range(1))
        assert stored(store) == rows_before
        raise KeyboardInterrupt
    assert stored(store) == rows_before and list(store.latest().tables) == ["bills"]


def test_readers_have_snapshot_isolation(store, bills):
    snapshot_df = store.latest().read("bills")
    with store.publish() as draft:
        draft.replace("bills", bills())
    assert snapshot_df.count() == 3 and stored(store) == []


def test_latest_returns_highest_numbered_release(store):
    for step in range(12):
        with store.publish() as draft:
            draft.notes["step"] = step
    assert (store.latest().number, store.latest().notes) == (13, {"step": 11})


def test_conflicting_concurrent_commit_is_rejected(store, bills):
    with pytest.raises(FileExistsError), store.publish() as slow_writer:
        slow_writer.replace("bills", bills((8, APRIL, 80)))
        with store.publish() as fast_writer:
            fast_writer.replace("bills", bills((9, APRIL, 90)))
    assert stored(store) == [(9, APRIL, 90)]


def test_append_adds_directories_without_rewriting_existing_ones(store, bills):
    dirs_before = set(store.latest().tables["bills"].folders)
    with store.publish() as draft:
        assert collect_rows(draft.append("bills", bills((4, APRIL, 40))), "id") == [
            (4,)
        ]
    assert (
        dirs_before < set(store.latest().tables["bills"].folders)
        and len(stored(store)) == 4
    )


def test_upsert_rewrites_only_affected_partitions(store, bills):
    dirs_before = set(store.latest().tables["bills"].folders)
    with store.publish() as draft:
        updates_df = bills((3, APRIL, 31), (2, APRIL, 21))
        draft.upsert("bills", updates_df, ["id"], removed=bills((3, None, 30)))
    assert stored(store) == [(1, MARCH, 10), (2, APRIL, 21), (3, APRIL, 31)]
    (unchanged_dir,) = dirs_before & set(store.latest().tables["bills"].folders)
    assert unchanged_dir.endswith("month=2025-03-01")


def test_rows_outside_overwritten_partitions_are_rejected(store, bills):
    with pytest.raises(ValueError, match="outside"), store.publish() as draft:
        draft.replace_divisions("bills", bills((5, MARCH, 50)), BY_MONTH, [APRIL])


def test_copied_store_reads_its_own_files(spark, store, out, tmp_path):
    copy_dir = shutil.copytree(out, tmp_path / "copy")
    bills_df = read_tables(spark, copy_dir)["bills"]
    assert bills_df.count() == 3 and all(
        str(copy_dir) in path for path in bills_df.inputFiles()
    )


def test_reading_directory_without_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tables(spark, tmp_path)


def test_temporary_staging_removes_its_own_tables_only(spark):
    def input_file_exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    persistent_df = stage(spark.range(3))
    with temporary_staging(spark):
        (temporary_df,) = run_concurrently([lambda: stage(spark.range(3))])
        assert input_file_exists(temporary_df)
    assert input_file_exists(persistent_df) and not input_file_exists(temporary_df)


def test_cluster_staging_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    conf = {"spark.checkpoint.dir": "hdfs:/shared/"}
    fake_spark = SimpleNamespace(sparkContext=context, conf=conf)
    assert scratch_folder(fake_spark).startswith("hdfs:/shared/binledger-app-1/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
