"""Report edge cases: month boundaries, duplicate names, nulls, ties and rounding."""

from datetime import date

import pytest
from pyspark.sql.functions import current_date

from binledger import read_tables
from binledger.plans.views import register_views
from binledger.reports import billing, debt, volumes
from tests.sites import to_multiset, collect_rows


@pytest.fixture
def billed(site):
    """Site factory: one tenant and container per ``(name, day, amount)`` pickup, ids from 1."""

    def create_site(*pickups):
        numbered = list(enumerate(pickups, 1))
        return site(
            companies=[
                {"company_id": n, "short_name": name} for n, (name, _, _) in numbered
            ],
            trash_cans=[(n, 1, "1.00", n) for n, _ in numbered],
            trash_cans_companies=[(n, n) for n, _ in numbered],
            coming_out=[(n, day, n, amount, False) for n, (_, day, amount) in numbered],
        )

    return create_site


def test_monthly_bills_cover_full_calendar_month(spark, billed):
    days = ["2025-03-31", "2025-04-01", "2025-04-30", "2025-05-01", None]
    site_dir = billed(*(("A", day, "1.00") for day in days))
    assert collect_rows(
        billing.monthly_bills(spark, site_dir, date(2025, 4, 2)), "id"
    ) == [(2,), (3,)]
    assert debt.unpaid_bills(spark, site_dir).count() == len(days)


def test_empty_month_reports_only_decrease_from_previous_month(spark, billed):
    site_dir = billed(("A", "2025-03-10", "5.00"))
    assert volumes.top_workshop_tenants(spark, site_dir).isEmpty()
    assert collect_rows(billing.bill_change(spark, site_dir)) == [("A", "-5.00")]


def test_strict_reports_ignore_other_years_even_in_january(spark, billed):
    amounts = {"2025-01-09": "10.00", "2024-01-09": "30.00"}
    amounts |= {"2024-12-09": "1.00", "2023-12-09": "2.00"}
    site_dir = billed(*(("A", day, amount) for day, amount in amounts.items()))
    as_of = date(2025, 1, 31)
    assert collect_rows(billing.cost_share(spark, site_dir, as_of), "part") == [
        ("0.25",)
    ]
    assert collect_rows(billing.cost_share_strict(spark, site_dir, as_of), "part") == [
        ("1.00",)
    ]
    assert collect_rows(billing.bill_change(spark, site_dir, as_of)) == [("A", "7.00")]
    assert collect_rows(billing.bill_change_strict(spark, site_dir, as_of)) == [
        ("A", "9.00")
    ]


def test_equivalent_names_merge_when_grouped_by_name_but_not_by_id(spark, billed):
    names = ["Éco", "eco", "éco", "eco ", "ЁЖ", "еж", "мой", "мои"]
    site_dir = billed(*((name, "2025-04-10", "1.00") for name in names))
    assert billing.monthly_bills(spark, site_dir).count() == len(names)
    assert collect_rows(billing.bill_change(spark, site_dir)) == [
        ("eco", "3.00"),
        ("ЁЖ", "2.00"),
        *((name, "1.00") for name in ("eco ", "мои", "мой")),
    ]


@pytest.mark.parametrize(
    ("march", "expected"), [("2.00", ["3.00", "-2.00"]), ("-3.00", ["3.00"])]
)
def test_null_tenant_names_never_match_across_months(spark, billed, march, expected):
    site_dir = billed((None, "2025-04-10", "3.00"), (None, "2025-03-10", march))
    assert collect_rows(billing.bill_change(spark, site_dir)) == [
        (None, value) for value in expected
    ]
    assert collect_rows(billing.pickup_frequency(spark, site_dir)) == [(1, 0)]


def test_tiers_use_rounded_share(spark, billed):
    amounts = {"a": "722.00", "b": "95.00", "c": "94.00", "d": "45.00", "e": "44.00"}
    shares_df = billing.cost_share(
        spark, billed(*((n, "2025-04-10", a) for n, a in amounts.items()))
    )
    tiers = [
        (share, status.split()[0]) for _, share, status in collect_rows(shares_df)
    ][1:]
    assert tiers == [
        ("0.10", "main"),
        ("0.09", "important"),
        ("0.05", "important"),
        ("0.04", "side"),
    ]


def test_zero_total_returns_null_shares(spark, billed):
    site_dir = billed(("a", "2025-04-10", "5.00"), ("b", "2025-04-10", "-5.00"))
    shares = collect_rows(billing.cost_share(spark, site_dir), "part", "status")
    assert shares == [(None, "side waste generator")] * 2
    assert (
        collect_rows(billing.cost_concentration(spark, site_dir), "running_share")
        == [(None,)] * 2
    )


def test_ties_are_broken_by_ascending_id_and_name(spark, site):
    site_dir = site(
        price_list=[(1, "Paper"), (2, "Glass"), (3, "PAPER"), (4, None), (5, "Mixed")],
        trash_cans=[
            (1, 1, "1.00", 9),
            (2, 2, "2.00", 8),
            (3, 3, "1.00", 9),
            (4, 4),
            (5, 5, "2.00"),
        ],
        coming_out=[(n, "2025-04-10", n) for n in range(1, 6)],
    )
    assert collect_rows(volumes.busiest_workshop(spark, site_dir)) == [(8, "2.00")]
    ranking = [(1, "Glass", "2.00"), (2, "PAPER", "2.00"), (3, None, None)]
    assert collect_rows(volumes.recycling_ranking(spark, site_dir)) == ranking


def test_shared_container_is_billed_in_full_or_split_to_the_cent(spark, site):
    site_dir = site(
        companies=[(1,), (2,), (3,)],
        trash_cans=[(1,)],
        trash_cans_companies=[(3, 1), (2, 1), (2, 1), (1, 1), (0, 1)],
        coming_out=[
            (n, "2025-04-10", 1, amount)
            for n, amount in enumerate(["1.01", "-0.10", None])
        ],
    )
    assert sorted(collect_rows(billing.split_shared_bills(spark, site_dir))) == [
        (1, "0.91", "0.30"),
        (2, "0.91", "0.31"),
        (3, "0.91", "0.30"),
    ]


def test_debt_and_billing_reports_reconcile(spark, awkward):
    unpaid_totals_df = (
        debt.unpaid_bills(spark, awkward).groupBy("id", "short_name").sum("bill")
    )
    assert to_multiset(unpaid_totals_df) == to_multiset(
        debt.company_debt(spark, awkward)
    )
    april = (
        billing.billing_reconciliation(spark, awkward)
        .filter("month = '2025-04-01'")
        .first()
    )
    split_totals_df = (
        billing.split_shared_bills(spark, awkward)
        .groupBy()
        .sum("full_bill", "split_bill")
    )
    assert tuple(split_totals_df.first()) == (
        april.billed,
        april.logged - april.unbilled,
    )


def test_views_support_current_date_and_can_be_replaced(spark, billed):
    today = spark.sql("SELECT current_date()").first()[0]
    tables = read_tables(
        spark, billed(("Now", today, "1.00"), ("Then", "2001-01-01", "1.00"))
    )
    register_views(tables, current_date())
    assert collect_rows(spark.table("companies_bill"), "short_name") == [("Now",)]
    register_views(tables, date(2001, 1, 31))
    assert collect_rows(spark.table("companies_bill"), "short_name") == [("Then",)]
    assert spark.table("lease_contract").isEmpty()
