"""End-to-end test of pricing and all standard reports on a site small enough to verify by hand."""

from datetime import date

import pytest

from binledger import read_tables
from binledger.plans.build import rebuild_and_report
from tests.sites import collect_rows, write_site

# Container id, category, volume in m³, workshop and pickup months in 2021. Every container
# except 12 is linked to the company with the same id. March is paid and April is unpaid.
CONTAINERS = [
    (1, 5, "15.28", 1, (3, 4)),
    (2, 4, "5.06", 2, (3, 4)),
    (3, 5, "13.00", 3, (3,)),
    (4, 1, "3.16", 4, (3, 4)),
    (5, 5, "4.21", 5, (3,)),
    (6, 5, "17.96", 6, (3, 4)),
    (7, 5, "14.44", 7, (3,)),
    (8, 4, "12.17", 8, (3,)),
    (9, 5, "7.42", 9, (3,)),
    (10, 5, "2.10", 10, (3,)),
    (11, 1, "10.45", 1, (3, 4)),
    (12, 4, "4.20", 2, (4,)),
    (13, 1, "11.90", 3, (4,)),
    (19, 5, "13.16", 9, (4,)),
]
APRIL_BILLS = [
    (1, "T01", "9634.04"),
    (2, "T02", "609.73"),
    (4, "T04", "316.00"),
    (6, "T06", "11323.78"),
    (11, "T11", "1045.00"),
    (13, "T13", "1190.00"),
    (19, "T19", "8297.38"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tenant_ids = range(1, 21)
    site_dir = write_site(
        tmp_path_factory.mktemp("example"),
        companies=[
            {
                "company_id": n,
                "short_name": f"T{n:02}",
                "leader": {},
                "lease": {"num": f"L-{n}"},
            }
            for n in tenant_ids
        ],
        contacts=[(1, "Site office")],
        workshops=[(n, n, f"Hall {n}") for n in range(1, 11)],
        price_list=[
            (1, "Plastic", "100.00"),
            (4, "Metal", "120.50"),
            (5, "Mixed", "630.50"),
        ],
        trash_cans=[container[:4] for container in CONTAINERS],
        trash_cans_companies=[(n, n) for n, *_ in CONTAINERS if n != 12],
        company_links=[
            *((n, "workshop", (n - 1) % 10 + 1) for n in tenant_ids),
            *((n, "contact", None, None, 1) for n in tenant_ids),
        ],
        coming_out=[
            (100 * month + n, date(2021, month, 15), n, None, month == 3)
            for n, *_, months in CONTAINERS
            for month in months
        ],
    )
    out = str(tmp_path_factory.mktemp("reports"))
    summary_df = rebuild_and_report(spark, site_dir, out, as_of=date(2021, 4, 30))
    return read_tables(spark, out), summary_df


@pytest.fixture
def reports(run):
    return run[0]


def test_half_a_cent_is_rounded_up(reports):
    half_cent_df = reports["coming_out"].filter("trash_can_id IN (5, 8)")
    assert sorted(collect_rows(half_cent_df, "total_amount")) == [
        ("1466.49",),
        ("2654.41",),
    ]


def test_bills_and_debts(reports):
    assert (
        collect_rows(reports["monthly_bills"])
        == collect_rows(reports["company_debt"])
        == APRIL_BILLS
    )
    unpaid = [
        (n, name, "2021-04-15", bill, "not paid") for n, name, bill in APRIL_BILLS
    ]
    assert collect_rows(reports["unpaid_bills"]) == unpaid
    assert collect_rows(reports["pickup_frequency"]) == [(1, 7)]


def test_cost_share_denominator_includes_unlinked_container(reports):
    main_shares = [("T06", "0.34"), ("T01", "0.29"), ("T19", "0.25")]
    side_shares = [("T13", "0.04"), ("T11", "0.03"), ("T02", "0.02"), ("T04", "0.01")]
    assert collect_rows(reports["cost_share"]) == [
        *((*share, "main waste generator") for share in main_shares),
        *((*share, "side waste generator") for share in side_shares),
    ]


def test_bill_change_from_march(reports):
    assert collect_rows(reports["bill_change"]) == [
        ("T19", "8297.38"),
        ("T13", "1190.00"),
        *((name, "0.00") for name in ("T01", "T02", "T04", "T06", "T11")),
        ("T10", "-1324.05"),
        ("T08", "-1466.49"),
        ("T05", "-2654.41"),
        ("T09", "-4678.31"),
        ("T03", "-8196.50"),
        ("T07", "-9104.42"),
    ]


def test_volumes(reports):
    by_workshop = [
        (1, "25.73"),
        (6, "17.96"),
        (9, "13.16"),
        (3, "11.90"),
        (2, "9.26"),
        (4, "3.16"),
    ]
    assert collect_rows(reports["workshop_volumes"], "number", "total") == by_workshop
    assert collect_rows(reports["top_workshop_tenants"]) == [("T01",), ("T11",)]
    assert collect_rows(reports["recycling_ranking"]) == [
        (1, "Plastic", "25.51"),
        (2, "Metal", "9.26"),
    ]


def test_run_summary(run):
    assert sorted(collect_rows(run[1])) == [
        ("bill_change", 13, "-17936.80"),
        ("company_debt", 7, "32415.93"),
        ("company_profiles", 20, None),
        ("cost_share", 7, "0.98"),
        ("monthly_bills", 7, "32415.93"),
        ("pickup_frequency", 1, "7.00"),
        ("recycling_ranking", 2, "34.77"),
        ("top_workshop_tenants", 2, None),
        ("unpaid_bills", 7, "32415.93"),
        ("workshop_directory", 20, None),
        ("workshop_volumes", 6, "81.17"),
    ]
