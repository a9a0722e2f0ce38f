"""Test that approximate aggregates stay within their stated error bounds."""

from datetime import date

import pytest

from binledger.reports.estimates import (
    QUANTILES,
    active_between,
    approx_active_counts,
    approx_amount_quantiles,
)
from tests.brute_force import read_enriched_pickups, group_by_key, read_ids
from tests.sites import collect_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward):
    return awkward if request.param == "awkward" else data_dir / "sf0.01"


def count_exact_activity(by_month, end_month, num_months):
    """Count pickups and distinct containers and tenants for ``num_months`` through ``end_month``."""
    end_index = end_month.year * 12 + end_month.month
    pickups = [
        pickup
        for offset in range(num_months)
        for pickup in by_month.get(end_index - offset, [])
    ]
    tenants = {tenant for pickup in pickups for tenant in pickup["users"]}
    return (
        len(pickups),
        len({pickup["trash_can_id"] for pickup in pickups}),
        len(tenants),
    )


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_monthly_and_range_active_counts_are_within_tolerance(spark, folder, out):
    monthly_counts = approx_active_counts(spark, folder, out).collect()
    by_month = group_by_key(
        (d.year * 12 + d.month, p)
        for p in read_enriched_pickups(folder)
        if (d := p["dump_date"])
    )
    assert len(monthly_counts) == len(by_month)
    for row in monthly_counts:
        pickup_count, *distinct_counts = count_exact_activity(by_month, row.month, 1)
        assert row.pickups == pickup_count
        assert [row.containers, row.companies] == approx_counts(distinct_counts)
        assert row.companies_12m == approx_counts(
            count_exact_activity(by_month, row.month, 12)[2]
        )
    quarter_counts = active_between(
        spark, out, date(2025, 1, 1), date(2025, 3, 1)
    ).first()
    assert tuple(quarter_counts) == approx_counts(
        count_exact_activity(by_month, date(2025, 3, 1), 3)
    )


def test_active_counts_include_month_without_tenants(spark, site):
    site_dir = site(
        trash_cans=[(1,)], coming_out=[(1, "2025-04-02", 1), (2, "2025-03-02", 2)]
    )
    assert collect_rows(approx_active_counts(spark, site_dir)) == [
        ("2025-04-01", 1, 1, 0, 0)
    ]


def test_amount_quantiles_are_within_tolerance(spark, folder):
    category_ids = read_ids(folder, "price_list")
    remaining_groups = group_by_key(
        ((p["category_id"], p["dump_date"].year), p["total_amount"])
        for p in read_enriched_pickups(folder)
        if p["category_id"] in category_ids
        and p["dump_date"]
        and p["total_amount"] is not None
    )
    for row in approx_amount_quantiles(spark, folder).collect():
        amounts = remaining_groups.pop((row.category_id, row.year))
        assert row.pickups == len(amounts)
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert sum(a <= row[name] for a in amounts) >= (quantile - 0.005) * len(
                amounts
            )
            assert sum(a < row[name] for a in amounts) <= (quantile + 0.005) * len(
                amounts
            )
    assert not remaining_groups


@pytest.mark.parametrize("estimate", [approx_active_counts, approx_amount_quantiles])
def test_empty_log_returns_no_rows(spark, site, estimate):
    assert estimate(spark, site()).collect() == []
