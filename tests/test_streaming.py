"""Streams match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from binledger import read_tables
from binledger.plans.maintenance import compact_store
from binledger.plans.pickups import merge_pickup_feed
from binledger.sources.feeds import get_rejected_messages
from binledger.sources.files import SharedPath
from binledger.sources.store import Store
from binledger.streaming.balances import stream_company_debt, stream_monthly_bills
from binledger.streaming.onboarding import stream_onboard_companies
from binledger.streaming.pickups import (
    stream_collection_rounds,
    stream_ingest_pickups,
    stream_workshop_volumes,
)
from binledger.streaming.runner import Pace
from tests.sites import EXPORTED_TABLES, collect_rows, write_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class StreamingSite:
    """A test site in which one table is a streaming file source directory."""

    def __init__(self, base_dir: Path, source_table: str, **tables):
        self.site = base_dir / "site"
        self._streamed = source_table
        self._inbox = self.site / f"{source_table}.parquet"
        self._inbox.mkdir(parents=True)
        for name in EXPORTED_TABLES.keys() - {source_table}:
            write_rows(self.site / f"{name}.parquet", name, tables.get(name, []))

    def deliver(self, rows):
        file_index = len(list(self._inbox.iterdir()))
        temp_file = self._inbox / "_unfinished"
        write_rows(temp_file, self._streamed, rows)
        temp_file.rename(self._inbox / f"part-{file_index}.parquet")


def make_failing_publish(after_publishing: bool):
    """Return a ``create_text`` stub that raises just before or after publishing a release."""
    publish = SharedPath.create_text

    def create_text(path, text):
        if after_publishing:
            publish(path, text)
        raise OSError("stopped for the test")

    return create_text


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path, out):
    source = StreamingSite(tmp_path, "pickup_feed", trash_cans=[(1,)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_ingest_pickups, spark, source.site, out, Pace(every="1 second")
        )
        for seq in (1, 2):
            source.deliver([{"seq": seq, "op": "insert", "trash_can_id": 1}])
            deadline = time.monotonic() + 120
            while (
                Store(spark, out).latest().number < seq and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert sorted(collect_rows(future.result(), "seq")) == [(1,), (2,)]


def test_stream_resumes_after_store_compaction(spark, tmp_path, out):
    source = StreamingSite(tmp_path, "pickup_feed", trash_cans=[(1,)])
    messages = [{"seq": seq, "op": "insert", "trash_can_id": 1} for seq in (1, 2, 3)]
    source.deliver(messages[:1])
    source.deliver(messages[1:2])
    stream_ingest_pickups(spark, source.site, out, ONE_FILE_PER_BATCH)
    compact_store(spark, out)
    assert all(
        len(table.folders) == 1 for table in Store(spark, out).latest().tables.values()
    )
    source.deliver(messages)
    ingested_df = stream_ingest_pickups(spark, source.site, out)
    assert sorted(collect_rows(ingested_df, "seq")) == [(1,), (2,), (3,)]


def test_stream_without_files_is_empty(spark, tmp_path, out):
    assert stream_workshop_volumes(
        spark, StreamingSite(tmp_path, "pickup_feed").site, out
    ).isEmpty()


def test_stream_rejects_store_owned_by_another_job(spark, tmp_path, out):
    source = StreamingSite(tmp_path, "pickup_feed")
    stream_ingest_pickups(spark, source.site, out)
    with pytest.raises(ValueError, match="another job"):
        stream_workshop_volumes(spark, source.site, out)


def test_invalid_inserts_are_quarantined_once(spark, tmp_path, out):
    source = StreamingSite(tmp_path, "pickup_feed", trash_cans=[(1,)])
    message = {"seq": 1, "op": "insert", "trash_can_id": 1, "dump_date": "2025-02-30"}
    source.deliver([message])
    source.deliver([message])
    assert stream_ingest_pickups(spark, source.site, out, ONE_FILE_PER_BATCH).isEmpty()
    quarantined_df = get_rejected_messages(read_tables(spark, out), "pickup_feed")
    assert collect_rows(quarantined_df, "dump_date", "reason") == [
        ("2025-02-30", "dump_date:bad_date")
    ]


def test_late_pickup_merges_two_sessions_across_midnight(spark, tmp_path, out):
    def make_pickup(seq, sent_at):
        return {"seq": seq, "op": "insert", "trash_can_id": 1, "sent_at": sent_at}

    source = StreamingSite(tmp_path, "pickup_feed", trash_cans=[(1, 1, "2.00", 7)])
    source.deliver(
        [make_pickup(1, "2025-05-01 23:40"), make_pickup(3, "2025-05-02 00:40")]
    )
    source.deliver([make_pickup(4, "2025-05-02 01:10:00.000001")])
    assert stream_collection_rounds(spark, source.site, out).count() == 3
    source.deliver([make_pickup(2, "2025-05-02 00:10")])
    assert sorted(collect_rows(stream_collection_rounds(spark, source.site, out))) == [
        (7, "2025-05-01 23:40:00", "2025-05-02 00:40:00", 3, "6.00"),
        (7, "2025-05-02 01:10:00.000001", "2025-05-02 01:10:00.000001", 1, "2.00"),
    ]


def test_late_request_replaces_company_with_same_inn_in_all_three_tables(
    spark, tmp_path, out
):
    source = StreamingSite(tmp_path, "company_requests", companies=[(100,)])
    source.deliver([{"seq": 9, "sent_at": "2025-05-09", "inn": 5}])
    assert collect_rows(
        stream_onboard_companies(spark, source.site, out), "company_id"
    ) == [(109,)]
    source.deliver([{"seq": 2, "sent_at": "2025-05-02", "inn": 5}])
    stream_onboard_companies(spark, source.site, out)
    stored_tables = read_tables(spark, out)
    for name in ("companies", "leaders_of_companies", "lease_contract"):
        assert collect_rows(stored_tables[name], "company_id") == [(102,)]
    rejected_df = get_rejected_messages(stored_tables, "company_requests")
    assert collect_rows(rejected_df, "seq", "reason") == [(9, "inn:duplicate")]


def test_micro_batch_rewrites_only_affected_month_partitions(spark, tmp_path, out):
    tables = {
        "companies": [(1,)],
        "trash_cans": [(1,)],
        "trash_cans_companies": [(1, 1)],
    }
    source = StreamingSite(tmp_path, "coming_out", **tables)
    source.deliver([(1, "2025-03-05", 1, "1.00"), (2, "2025-04-05", 1, "2.00")])
    files_before = set(stream_monthly_bills(spark, source.site, out).inputFiles())
    source.deliver([(3, "2025-03-06", 1, "4.00")])
    files_after = set(stream_monthly_bills(spark, source.site, out).inputFiles())
    assert files_before & files_after == {
        path for path in files_before if "month=2025-04-01" in path
    }


@pytest.mark.parametrize(
    ("stream", "streamed", "first", "second"),
    [
        (
            stream_company_debt,
            "pickup_feed",
            {"seq": 1, "op": "update", "coming_out_id": 1, "is_paid": "1"},
            {"seq": 2, "op": "update", "coming_out_id": 2**21, "is_paid": "1"},
        ),
        (
            stream_collection_rounds,
            "pickup_feed",
            {"seq": 1, "op": "insert", "trash_can_id": 1, "sent_at": "2025-05-01"},
            {"seq": 2, "op": "insert", "trash_can_id": 1, "sent_at": "2025-05-09"},
        ),
        (
            stream_onboard_companies,
            "company_requests",
            {"seq": 1, "inn": 5, "sent_at": "2025-05-01"},
            {"seq": 2, "inn": 6, "sent_at": "2025-05-09"},
        ),
    ],
)
def test_micro_batch_neither_reads_nor_rewrites_unrelated_partitions(
    spark, tmp_path, out, stream, streamed, first, second
):
    def get_partition_dirs():
        tables = Store(spark, out).latest().tables.values()
        return {path for table in tables if table.division for path in table.folders}

    pickups = [(1, None, 1), (2**21, None, 1)]
    source = StreamingSite(
        tmp_path, streamed, trash_cans=[(1, 1, "1.00", 7)], coming_out=pickups
    )
    source.deliver([first])
    stream(spark, source.site, out)
    dirs_before = get_partition_dirs()
    # Corrupt these files on purpose, so that reading any of them would fail the micro-batch.
    for partition_dir in dirs_before:
        for file in Path(partition_dir.removeprefix("file:")).glob("*.parquet"):
            file.write_text("not Parquet")
    source.deliver([second])
    stream(spark, source.site, out)
    assert dirs_before and dirs_before < get_partition_dirs()
