"""Test the physical plans of reports when every table is too large to broadcast."""

import re

import pytest

from binledger import read_tables
from binledger.operators import skew
from binledger.operators.pricing import price_pickups
from binledger.plans.build import standard_reports
from binledger.plans.pickups import store_pickups_by_month
from binledger.quality.constraints import check_foreign_keys
from binledger.reports import billing, debt, extracts, volumes
from binledger.schema import BILLING_DAY
from binledger.sources import sieve


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_log_scan(plan):
    nodes = plan.split("\n\n")
    return next(node for node in nodes if re.search(r"ReadSchema:.*total_amount", node))


def test_standard_reports_avoid_broadcast_cartesian_and_python_operators(
    spark_at_scale, awkward, explain
):
    for name, report_df in standard_reports(
        read_tables(spark_at_scale, awkward), BILLING_DAY
    ).items():
        assert not re.search(
            "Broadcast|Cartesian|Python|Arrow", explain(report_df)
        ), name


def test_month_filter_is_pushed_down_and_columns_are_pruned(
    spark_at_scale, awkward, explain
):
    scan = find_log_scan(explain(billing.monthly_bills(spark_at_scale, awkward)))
    assert (
        "GreaterThanOrEqual(dump_date,2025-04-01), LessThanOrEqual(dump_date,2025-04-30)"
        in scan
    )
    assert (
        "struct<dump_date:date,trash_can_id:bigint,total_amount:decimal(10,2)>" in scan
    )


def test_unpaid_filter_is_pushed_down(spark_at_scale, awkward, explain):
    assert "EqualTo(is_paid," in find_log_scan(
        explain(debt.company_debt(spark_at_scale, awkward))
    )


def test_month_partitioned_log_uses_partition_pruning(spark, awkward, out, explain):
    store_pickups_by_month(spark, awkward, out)
    for report in (
        billing.monthly_bills,
        billing.bill_change,
        extracts.same_month_pickups,
    ):
        assert re.search(
            r"PartitionFilters: \[.*month#", find_log_scan(explain(report(spark, out)))
        )


def test_top_n_per_workshop_is_limited_before_shuffle(spark_at_scale, awkward, explain):
    plan = explain(volumes.top_tenants_per_workshop(spark_at_scale, awkward))
    assert "row_number(), 3, Partial" in plan


def test_filter_is_pushed_down_through_salted_join(spark_at_scale, awkward, explain):
    tables = read_tables(spark_at_scale, awkward)
    plan = explain(
        price_pickups(tables, tables["coming_out"]).filter("dump_date = '2025-04-01'")
    )
    assert "_slice" in plan and "EqualTo(dump_date,2025-04-01)" in plan


def test_hot_keys_are_cached_per_table_and_join_key(
    spark_at_scale, awkward, monkeypatch
):
    def build_pricing_plan():
        tables = read_tables(spark_at_scale, awkward)
        price_pickups(tables, tables["coming_out"])

    build_pricing_plan()
    monkeypatch.setattr(
        skew, "planning_sample", lambda df: pytest.fail("sampled again")
    )
    build_pricing_plan()


def test_foreign_key_check_does_not_shuffle_large_log(spark, data_dir, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    orphans_df = check_foreign_keys(session, data_dir / "sf0.01").filter(
        "table_name = 'coming_out'"
    )
    assert not orphans_df.isEmpty() and "hashpartitioning" not in explain(orphans_df)


def test_bloom_joins_are_exact_and_filter_has_few_false_positives(spark_at_scale):
    large_df = spark_at_scale.range(200_000)
    small_df = spark_at_scale.range(0, 200_000, 40)
    assert sieve.bloom_join(large_df, small_df, ["id"]).count() == 5000
    assert (
        sieve.bloom_anti_join(large_df, small_df, ["id"]).filter("id % 40 != 0").count()
        == 195_000
    )
    assert (
        sieve._apply_bloom_filter(large_df, small_df, ["id"], "left_semi").count()
        < 5100
    )
