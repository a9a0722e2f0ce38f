"""Check that incremental runs on a job's own store produce the same result as one full run."""

import random
from datetime import date, datetime

import pytest

from binledger import Tables, read_tables, write_tables
from binledger.operators.inserts import insert_rows
from binledger.operators.updates import update_rows
from binledger.plans import (
    build,
    maintenance,
    month_end,
    onboarding,
    pickups,
    registers,
)
from binledger.plans.scheduled import keep_reports_current
from binledger.reports.billing import monthly_bills
from binledger.reports.containers import price_at_send_time
from binledger.sources.feeds import get_rejected_messages
from binledger.sources.store import Store
from binledger.sources.tables import StaleSource
from binledger.streaming.balances import stream_monthly_bills
from tests.ahead import precompute_cases
from tests.awkward import generate_edge_case_rows
from tests.sites import (
    to_multiset,
    run_reference_sql,
    collect_rows,
    write_rows,
    write_site,
)

# Maps each job to its input feed and target table.
INCREMENTAL_JOBS = {
    pickups.merge_pickup_feed: ("pickup_feed", "coming_out"),
    pickups.update_pickups: ("pickup_feed", "coming_out"),
    pickups.ingest_pickup_batches: ("pickup_feed", "coming_out"),
    month_end.close_month: ("pickup_feed", "statements"),
    registers.update_containers: ("master_changes", "trash_cans"),
    registers.update_companies: ("master_changes", "companies"),
    registers.update_waste_types: ("master_changes", "type_of_waste"),
    registers.tariff_change_impact: ("master_changes", "price_list"),
}

SINGLE_TENANT_TABLES = {
    "companies": [(1,)],
    "workshops": [(1,)],
    "price_list": [(1, "glass", "100.00")],
    "trash_cans": [(1, 1, "1.00", 1)],
    "trash_cans_companies": [(1, 1)],
    "coming_out": [(n, f"2025-0{n}-10", 1, "100.00", False) for n in (2, 3, 4)],
}


def get_reused_months(spark, out, table_name):
    """Return the months whose partitions the latest release reuses from the previous one."""
    store = Store(spark, out)
    latest = store.latest()
    previous = store.release(store.latest().number - 1)
    reused_paths = set(latest.tables[table_name].folders) & set(
        previous.tables[table_name].folders
    )
    return sorted(path[-10:-3] for path in reused_paths)


@pytest.fixture(scope="module")
def in_parts_and_at_once(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("parts")

    def run(job):
        (feed, target_table), tables = INCREMENTAL_JOBS[job], generate_edge_case_rows()
        site_dir = root / job.__name__
        site_dir.mkdir()
        source = write_site(site_dir, **tables)
        out = f"{site_dir}-parts"
        full_out = f"{site_dir}-once"
        messages = random.Random(1).sample(tables[feed], len(tables[feed]))
        for batch_index in range(3):
            write_rows(site_dir / f"{feed}.parquet", feed, messages[batch_index::3])
            job(spark, out if batch_index else source, out)
        job(spark, awkward, full_out)
        stored_dfs = (
            read_tables(spark, store)[target_table] for store in (out, full_out)
        )
        return [to_multiset(df.toArrow().to_pylist()) for df in stored_dfs]

    yield from precompute_cases(request, test_three_shuffled_deliveries_equal_one, run)


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_three_shuffled_deliveries_equal_one(in_parts_and_at_once, job):
    incremental_rows, full_run_rows = in_parts_and_at_once(job=job)
    assert full_run_rows and incremental_rows == full_run_rows


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_batch_fails_atomically_regardless_of_arrival_order(
    spark_at_scale, site, out, order
):
    site_dir = source = site(trash_cans=[(1,)])
    for seq in order:
        message = {"seq": seq, "batch_id": 7, "op": "insert", "trash_can_id": seq}
        write_rows(f"{site_dir}/pickup_feed.parquet", "pickup_feed", [message])
        pickups.ingest_pickup_batches(spark_at_scale, source, out)
        source = out
    stored_tables = read_tables(spark_at_scale, out)
    reasons = sorted(
        collect_rows(
            get_rejected_messages(stored_tables, "pickup_feed"), "seq", "reason"
        )
    )
    assert reasons == [(1, "rolled_back"), (2, "trash_can_id:unknown")]
    assert stored_tables["coming_out"].isEmpty()


def test_history_is_preserved_after_master_data_updates(spark, awkward, out):
    registers.update_containers(spark, awkward, out)
    registers.update_prices(spark, out, out)
    for query in (registers.container_history, price_at_send_time):
        assert to_multiset(
            query(spark, out).toArrow().to_pylist()
        ) == run_reference_sql(query, awkward)


def test_batch_and_streaming_bills_match_after_build_and_merge(
    spark, site, out, tmp_path
):
    insert_message = {
        "seq": 5,
        "op": "insert",
        "trash_can_id": 1,
        "dump_date": "2025-04-11",
    }
    delete_message = {"seq": 6, "op": "delete", "coming_out_id": 2}
    build.build_site_dataset(
        spark,
        site(**SINGLE_TENANT_TABLES, pickup_feed=[insert_message, delete_message]),
        out,
    )

    def publish_and_verify_bills():
        published_df = month_end.publish_monthly_reports(spark, out, out).filter(
            "report = 'bills'"
        )
        streamed_df = stream_monthly_bills(spark, out, str(tmp_path / "live"))
        assert to_multiset(streamed_df.select("month", "bill")) == to_multiset(
            published_df.select("month", "total")
        )
        return {
            month[:7]: bill
            for month, bill in collect_rows(streamed_df, "month", "bill")
        }

    assert publish_and_verify_bills() == dict.fromkeys(
        ["2025-02", "2025-03", "2025-04"], "100.00"
    )
    pickups.merge_pickup_feed(spark, out, out)
    assert publish_and_verify_bills() == {"2025-03": "100.00", "2025-04": "200.00"}
    assert collect_rows(monthly_bills(spark, out), "bill") == [("200.00",)]
    assert get_reused_months(spark, out, "bills_by_month") == ["2025-03"]


def test_stale_source_is_rejected_unless_rebuilding(spark, site, out):
    site_dir = site(company_requests=[{"seq": 1, "sent_at": "2025-05-01"}])
    onboarding.onboard_companies(spark, site_dir, out)
    with pytest.raises(StaleSource, match="onboard companies"):
        pickups.merge_pickup_feed(spark, site_dir, out)
    assert read_tables(spark, out)["companies"].count() == 1
    assert write_tables(read_tables(spark, site_dir), out, rebuild=True)[
        "companies"
    ].isEmpty()


def test_single_row_writes_reuse_unaffected_partitions(spark, site, out):
    pickups.store_pickups_by_month(spark, site(**SINGLE_TENANT_TABLES), out)
    now = datetime(2025, 5, 1)
    payment_df = spark.sql("SELECT 3L AS coming_out_id, true AS is_paid")
    write_tables(
        update_rows(read_tables(spark, out), "coming_out", payment_df, now), out
    )
    assert get_reused_months(spark, out, "coming_out") == ["2025-02", "2025-04"]
    pickup_df = spark.sql(
        "SELECT 1 AS seq, 1L AS trash_can_id, DATE '2025-03-01' AS dump_date"
    )
    stored_tables = write_tables(
        insert_rows(read_tables(spark, out), "coming_out", pickup_df, now), out
    )
    assert get_reused_months(spark, out, "coming_out") == [
        "2025-02",
        "2025-03",
        "2025-04",
    ]
    is_paid_by_id = dict(
        collect_rows(stored_tables["coming_out"], "coming_out_id", "is_paid")
    )
    assert is_paid_by_id == {2: False, 3: True, 4: False, 5: False}


def test_scheduled_runs_handle_late_messages_and_recompute_only_changed_months(
    spark, site, out, tmp_path
):
    write_tables(read_tables(spark, site(**SINGLE_TENANT_TABLES)), out)

    def run_and_get_debt_months(run_day, *messages):
        feed_path = tmp_path / f"{run_day}.parquet"
        write_rows(feed_path, "pickup_feed", messages)
        debts_df = keep_reports_current(spark, out, str(feed_path), run_day).filter(
            "report = 'debt'"
        )
        return sorted(month[:7] for (month,) in collect_rows(debts_df, "month"))

    payment_update = {"seq": 20, "op": "update", "coming_out_id": 3, "is_paid": "1"}
    future_insert = {
        "seq": 30,
        "op": "insert",
        "trash_can_id": 1,
        "dump_date": "2025-05-02",
    }
    assert run_and_get_debt_months(
        date(2025, 4, 30), payment_update, future_insert
    ) == ["2025-02", "2025-04"]
    late_messages = [
        payment_update | {"seq": 10, "is_paid": "0"},
        future_insert | {"seq": 11, "dump_date": "2025-04-02"},
    ]
    assert run_and_get_debt_months(None, *late_messages, future_insert) == [
        "2025-02",
        "2025-04",
        "2025-05",
    ]
    assert get_reused_months(spark, out, "bills_by_month") == ["2025-02", "2025-03"]
    stored_df = read_tables(spark, out)["coming_out"]
    assert sorted(collect_rows(stored_df, "coming_out_id")) == [
        (2,),
        (3,),
        (4,),
        (15,),
        (34,),
    ]


def test_lists_folders_not_referenced_by_recent_releases(spark, out):
    snapshots = [
        write_tables(Tables(spark, {"contacts": spark.range(n + 1)}), out)
        for n in range(3)
    ]
    ((expired_dir,),) = maintenance.expired_folders(spark, out).collect()
    assert snapshots[0].stored["contacts"].folders == [f"{expired_dir}/table=contacts"]
    assert snapshots[0]["contacts"].count() == 1
