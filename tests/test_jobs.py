"""Check the persisted output and idempotency of the batch jobs."""

from datetime import date

import pytest

from binledger import read_tables
from binledger.plans import (
    build,
    deletes,
    month_end,
    onboarding,
    pickups,
    registers,
    renumbering,
)
from binledger.quality import constraints
from binledger.schema import BILLING_DAY, JOURNALS, NORMALISED_TABLES, ORIGINAL_TABLES
from binledger.sources.feeds import get_rejected_messages
from binledger.sources.files import SharedPath
from binledger.sources.store import Store
from binledger.sources.tables import run_concurrently
from binledger.streaming.balances import stream_monthly_bills
from tests.ahead import precompute_cases
from tests.sites import to_multiset, run_reference_sql, collect_rows


def folders(spark, out, table_name):
    return set(Store(spark, out).latest().tables[table_name].folders)


def read_output_tables(spark, out):
    """Return the rows of every table that has data files under the output store."""
    tables = read_tables(spark, out)
    output_names = [
        name
        for name in tables
        if any(out in folder for folder in tables.stored[name].folders)
    ]
    return {
        name: to_multiset(tables[name].toArrow().to_pylist()) for name in output_names
    }


@pytest.fixture(scope="module")
def reruns(request, spark, awkward, tmp_path_factory):
    """Provide each job's tables after one run and after reruns on its input and its own output."""
    root = tmp_path_factory.mktemp("reruns")

    def run(job):
        out = str(root / job.__name__)
        job(spark, awkward, out)
        first_output = read_output_tables(spark, out)
        job(spark, awkward, out)
        job(spark, out, out)
        return first_output, read_output_tables(spark, out)

    yield from precompute_cases(request, test_running_again_changes_nothing, run)


@pytest.mark.parametrize(
    "job",
    [
        pickups.ingest_pickup_batches,
        pickups.merge_pickup_feed,
        pickups.backfill_amounts,
        onboarding.onboard_companies,
        registers.insert_containers,
        registers.insert_waste_types,
        registers.update_containers,
        registers.container_history,
        deletes.delete_cascade,
        deletes.delete_blockers,
        renumbering.rekey_registers,
        renumbering.merge_duplicate_companies,
        month_end.close_month,
        month_end.restate_bills,
    ],
)
def test_running_again_changes_nothing(reruns, job):
    first_output, rerun_output = reruns(job=job)
    assert first_output and rerun_output == first_output


def test_build_enforces_constraints_and_quarantines_rejected_rows(spark, awkward, out):
    table_summaries = build.build_site_dataset(spark, awkward, out).collect()
    assert constraints.check_not_null(spark, out).collect() == []
    assert constraints.check_unique(spark, out).collect() == []
    assert constraints.check_foreign_keys(spark, out).collect() == []
    invalid_tables_df = (
        constraints.check_domains(spark, out).select("table_name").distinct()
    )
    assert collect_rows(invalid_tables_df) == [("company_requests",)]
    raw_tables = read_tables(spark, awkward)
    built_tables = read_tables(spark, out)
    assert built_tables["type_of_waste"].filter("hazard_class IS NULL").isEmpty()
    for row in table_summaries:
        rejected_count = sum(
            copies
            for (copies,) in collect_rows(
                built_tables[f"refused_{row.table_name}"], "copies"
            )
        )
        assert (
            built_tables[row.table_name].count() + rejected_count
            == raw_tables[row.table_name].count()
        )


def test_source_and_normalised_layouts_produce_same_reports(spark, awkward, out):
    build.copy_dataset(spark, awkward, out)
    normalised = read_tables(spark, out)
    assert {table.name for table in NORMALISED_TABLES} <= set(normalised)
    expected = build.standard_reports(read_tables(spark, awkward), BILLING_DAY)
    actual = build.standard_reports(normalised, BILLING_DAY)
    assert run_concurrently(df.collect for df in actual.values()) == run_concurrently(
        df.collect for df in expected.values()
    )


def test_merge_records_rejected_messages_with_reasons(spark, site, out):
    site_dir = site(
        trash_cans=[(1,)],
        coming_out=[(1, None, 1), (2, None, 1)],
        pickup_feed=[
            {"seq": 1, "op": "delete", "coming_out_id": 1},
            {"seq": 2, "op": "update", "coming_out_id": 1},
            {"seq": 3, "op": "update", "coming_out_id": 9},
            {"seq": 4, "op": "delete", "coming_out_id": 2, "is_paid": "yes"},
            {"seq": 5, "op": "insert", "trash_can_id": 9},
            {"seq": 6, "op": "insert", "trash_can_id": 1, "total_amount": "about 5"},
            {"seq": 7, "op": "delete", "coming_out_id": 8},
        ],
    )
    merged_df = pickups.merge_pickup_feed(spark, site_dir, out)
    assert sorted(collect_rows(merged_df, "coming_out_id")) == [(2,), (8,)]
    rejected_df = get_rejected_messages(read_tables(spark, out), "pickup_feed")
    assert dict(collect_rows(rejected_df, "seq", "reason")) == {
        2: "already_deleted",
        3: "not_found",
        4: "is_paid:bad_bit",
        5: "trash_can_id:unknown",
        7: "not_found",
    }


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_pickup_changes_rewrite_only_affected_partitions(request, session, site, out):
    spark = request.getfixturevalue(session)
    site_dir = site(
        coming_out=[(1, "2025-02-10"), (2, "2025-03-10"), (3, "2025-04-10"), (4, None)],
        pickup_feed=[
            {"seq": 1, "op": "update", "coming_out_id": 4, "dump_date": "2025-03-11"}
        ],
    )

    def run_and_get_reused_months(job, *args):
        before = folders(spark, out, "coming_out")
        job(spark, *args)
        return sorted(
            path[-10:-3] for path in before & folders(spark, out, "coming_out")
        )

    pickups.store_pickups_by_month(spark, site_dir, out)
    assert run_and_get_reused_months(pickups.update_pickups, out, out) == [
        "2025-02",
        "2025-04",
    ]
    assert run_and_get_reused_months(
        pickups.rewrite_month, site_dir, out, BILLING_DAY
    ) == ["2025-02", "2025-03"]


def test_ingested_pickups_are_appended_to_existing_rows(spark, awkward, out):
    inserted_df = pickups.ingest_pickup_batches(spark, awkward, out).filter(
        "status = 'inserted'"
    )
    original_df = read_tables(spark, awkward)["coming_out"]
    stored_df = read_tables(spark, out)["coming_out"]
    assert to_multiset(stored_df) == to_multiset(original_df) + to_multiset(
        inserted_df.select(original_df.columns)
    )


def test_onboarding_inserts_same_ids_into_all_three_tables(spark, awkward, out):
    accepted_df = onboarding.onboard_companies(spark, awkward, out).filter(
        "tran_result = 'ok'"
    )
    before = read_tables(spark, awkward)
    after = read_tables(spark, out)
    requests_df = accepted_df.join(before["company_requests"].distinct(), "seq")
    added_rows = to_multiset(requests_df.select("company_id", "sent_at", "sent_at"))
    assert added_rows
    audit_cols = ["company_id", "created_at", "updated_at"]
    for name in ("companies", "leaders_of_companies", "lease_contract"):
        assert (
            to_multiset(after[name].select(audit_cols))
            == to_multiset(before[name].select(audit_cols)) + added_rows
        )


@pytest.mark.parametrize(
    "job",
    [
        deletes.delete_cascade,
        deletes.delete_blockers,
        renumbering.rekey_companies,
        renumbering.rekey_containers,
        renumbering.merge_duplicate_companies,
    ],
)
def test_cascades_create_no_new_orphan_rows(spark, awkward, out, job):
    job(spark, awkward, out)
    before, after = (
        set(
            collect_rows(
                constraints.check_foreign_keys(spark, path), "column_name", "missing_id"
            )
        )
        for path in (awkward, out)
    )
    assert after <= before


def test_only_unblocked_rows_are_deleted(spark, data_dir, out):
    site_dir = data_dir / "sf0.001"
    outcomes = deletes.delete_blockers(spark, site_dir, out).collect()
    before = read_tables(spark, site_dir)
    after = read_tables(spark, out)
    deleted_keys = {
        (name, row[0])
        for name in deletes.RESTRICT_TABLES
        for row in to_multiset(before[name]) - to_multiset(after[name])
    }
    assert deleted_keys and deleted_keys == {
        row[:2] for row in outcomes if row.status == "deleted"
    }
    blocker_count = sum(
        row.blocking_containers + row.blocking_links for row in outcomes
    )
    assert after["delete_blockers"].count() == blocker_count


def test_company_merge_deduplicates_tax_ids_and_links(spark, awkward, out):
    renumbering.merge_duplicate_companies(spark, awkward, out)
    tables_with_duplicates = {
        table
        for (table,) in collect_rows(constraints.check_unique(spark, out), "table_name")
    }
    assert tables_with_duplicates <= {"contacts", "workshops"}


def test_master_data_updates_do_not_rewrite_pickups(spark, awkward, out):
    registers.tariff_change_impact(spark, awkward, out)
    registers.update_containers(spark, out, out)
    updated_tables = {"price_list", "trash_cans"}
    history_tables = {
        JOURNALS["master_changes"].name,
        *map(ORIGINAL_TABLES.get, updated_tables),
    }
    assert set(read_output_tables(spark, out)) == updated_tables | history_tables


def test_close_month_overwrites_only_its_statements_partition(spark, awkward, out):
    march_rows = to_multiset(
        month_end.close_month(spark, awkward, out, date(2025, 3, 1))
    )
    march_partitions = folders(spark, out, "statements")
    april_df = month_end.close_month(spark, out, out, date(2025, 4, 2))
    assert to_multiset(april_df) == run_reference_sql(month_end.close_month, awkward)
    assert march_partitions < folders(spark, out, "statements")
    assert to_multiset(
        read_tables(spark, out)["statements"].drop("month")
    ) == march_rows + to_multiset(april_df)


def test_restated_bills_equal_original_bills_with_changes_applied(spark, awkward, out):
    bills = {
        row[:2]: row[3] or 0 for row in run_reference_sql(stream_monthly_bills, awkward)
    }
    restated_rows = month_end.restate_bills(spark, awkward, out).collect()
    bills |= {row[:2]: row.bill_after for row in restated_rows}
    stored_df = read_tables(spark, out)["restated_bills"]
    assert to_multiset(stored_df) == to_multiset(
        (*key, bill) for key, bill in bills.items()
    )


def test_publish_resumes_after_interruption_and_republishes_one_month(
    spark, awkward, out, monkeypatch
):
    original_create_text = SharedPath.create_text
    job = month_end.publish_monthly_reports

    def interrupt_after_first_release(path, text):
        original_create_text(path, text)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "create_text", interrupt_after_first_release)
        job(spark, awkward, out, months_per_release=5)
    initial_partitions = folders(spark, out, "bills_by_month")
    assert to_multiset(job(spark, awkward, out)) == run_reference_sql(job, awkward)
    all_partitions = folders(spark, out, "bills_by_month")
    assert len(initial_partitions) == 5 and initial_partitions < all_partitions

    assert to_multiset(
        job(spark, awkward, out, republish=[BILLING_DAY])
    ) == run_reference_sql(job, awkward)
    (replaced_partition,) = all_partitions - folders(spark, out, "bills_by_month")
    assert replaced_partition.endswith("month=2025-04-01")
