"""Check query edge cases against manually calculated results on small datasets."""

from datetime import date, timedelta

import pytest

from binledger.catalog import all_jobs
from binledger.schema import BILLING_DAY
from tests.ahead import precompute_cases
from tests.sites import to_multiset, collect_rows, write_site

# Tenant 1 uses containers 1 and 2, and shares container 2 with tenant 2. Container 3 has no tenant.
SITE_TABLES = {
    "companies": [
        {
            "company_id": 1,
            "short_name": "A",
            "leader": {"full_name": "Head"},
            "lease": {"num": "L1", "start_date": "2025-04-01"},
        },
        {"company_id": 2, "short_name": "B", "leader": {}},
    ],
    "contacts": [(1, None, 77), (2, None, 55)],
    "workshops": [(1,), (2,)],
    "type_of_waste": [
        (1, "scrap", None, None, True, None, True, False),
        (2, "dust", None, 5),
    ],
    "price_list": [(1, "glass", "10.00"), (5, "mixed", "1.00")],
    "trash_cans": [(1, 1, "2.00", 1), (2, 5, "6.00", 2), (3, 1, "1.00", 1)],
    "trash_cans_companies": [(1, 1), (1, 1), (1, 2), (2, 2)],
    "company_links": [
        (1, "workshop", 1),
        (1, "waste", None, 2),
        (1, "waste", None, 1),
        (1, "contact", None, None, 1),
        (1, "contact", None, None, 2),
        (2, "contact", None, None, 9),
    ],
    "coming_out": [
        (1, "2025-03-31", 1, "20.00", False),
        (2, "2025-04-01", 1, "20.00", True),
        (3, "2025-04-06", 2, "6.00", False),
        (4, "2025-04-06", 2, None, None),
        (5, "2025-04-07", 3, "10.00", False),
    ],
}


def unpaid(*dates_and_amounts):
    pickup_rows = [
        (n, day, 1, amount, False)
        for n, (day, amount) in enumerate(dates_and_amounts, 1)
    ]
    return {"coming_out": pickup_rows}


def update(seq, target, key, **values):
    message = {
        "seq": seq,
        "sent_at": f"2025-05-0{seq}",
        "target": target,
        "op": "update",
    }
    return message | key | values | {"set_columns": list(values)}


TENANT_1 = {"company_id": 1}
TENANT_2 = {"company_id": 2}
CONTAINER_1 = {"trash_can_id": 1}
PICKUP_INSERT = {"op": "insert", "trash_can_id": 1}
DEBT_BY_AGE_DAYS = {
    -1: "1.00",
    30: "2.00",
    31: "4.00",
    60: "8.00",
    61: "16.00",
    90: "32.00",
    91: "64.00",
}

# Maps each query name to its SITE_TABLES overrides and expected rows.
CASES = {
    "debt_aging": (
        unpaid(
            *(
                (BILLING_DAY - timedelta(n), amount)
                for n, amount in DEBT_BY_AGE_DAYS.items()
            ),
            (None, "0.50"),
        ),
        [(1, "3.00", "12.00", "48.00", "64.00", "0.50", "127.50", "2025-01-29")],
    ),
    "backdated_pickups": (
        unpaid(
            ("2025-04-15", None),
            ("2025-04-01", None),
            (None, None),
            ("2025-03-31", None),
        ),
        [(4, "2025-03-31", "2025-04-15", 15, True)],
    ),
    "unpaid_streaks": (
        unpaid(
            *(
                (f"{m}-09", "1.00")
                for m in "2024-11 2024-12 2025-01 2025-03 2025-04".split()
            )
        ),
        [(1, "2024-11-01", "2025-01-01", 3, "3.00")],
    ),
    "bill_history": (
        unpaid(("2024-03-09", "1.00"), ("2025-03-09", "5.00"), ("2025-04-09", "3.00")),
        [
            (1, "2024-03-01", "1.00", "1.00", None, "1.00"),
            (1, "2025-03-01", "5.00", "5.00", "1.00", "6.00"),
            (1, "2025-04-01", "3.00", "-2.00", None, "9.00"),
        ],
    ),
    "unusual_bills": (
        unpaid(
            *(
                (date(2024, m, 1), str(x))
                for m, x in enumerate([9, 9, 10, 10, 11, 15, 16], 1)
            )
        ),
        [(1, "2024-07-01", "16.00", "10.0000", "1.0000")],
    ),
    "container_service_gaps": (
        unpaid(
            *((f"2025-{day}", None) for day in "04-01 04-02 04-02 04-06 05-01".split())
        ),
        [(1, 3, "2025-04-06", 24, 2.5, 4), (2, 0, *[None] * 4), (3, 0, *[None] * 4)],
    ),
    "container_charge_periods": (
        unpaid(
            *(("2025-04-01", x) for x in ["1.00"] * 70 + [None, "2.00"] + ["1.00"] * 40)
        ),
        [
            (1, 1, "1.00", "2025-04-01", "2025-04-01", 70, None),
            (1, 2, "2.00", "2025-04-01", "2025-04-01", 1, "1.00"),
            (1, 3, "1.00", "2025-04-01", "2025-04-01", 40, "2.00"),
        ],
    ),
    "price_at_send_time": (
        {
            "master_changes": [
                update(2, "trash_cans", CONTAINER_1, value="3.00"),
                update(3, "trash_cans", CONTAINER_1, value="4.00")
                | {"sent_at": "2025-05-02"},
            ],
            "pickup_feed": [
                PICKUP_INSERT | {"seq": 1, "sent_at": "2025-05-02"},
                PICKUP_INSERT | {"seq": 9, "sent_at": "2025-05-01 23:59:59.999999"},
            ],
        },
        [(1, 1, "4.00", "10.00", "40.00"), (9, 1, "2.00", "10.00", "20.00")],
    ),
    "update_companies": (
        {
            "master_changes": [
                update(1, "companies", TENANT_1, short_name="a"),
                update(2, "companies", TENANT_1, short_name="A"),
                update(3, "companies", TENANT_1, short_name="A"),
                update(
                    4, "companies", TENANT_2, short_name="x" * 129, is_subsidiary=True
                ),
            ]
        },
        [
            (1, None, "A", None, None, "2025-05-02 00:00:00"),
            (2, None, "B", None, None, None),
        ],
    ),
    "update_waste_types": (
        {
            "master_changes": [
                update(1, "type_of_waste", {"waste_id": 1}),
                update(
                    2, "type_of_waste", {"waste_id": 2}, name=None, hazard_class=None
                ),
            ]
        },
        [
            (1, "scrap", None, 4, True, None, True, False),
            (2, None, None, 5, *[None] * 4),
        ],
    ),
    "check_pickup_feed": (
        {
            "pickup_feed": [
                PICKUP_INSERT
                | {"seq": 1, "dump_date": "2024-02-29", "total_amount": "-12345678.9"},
                {
                    "seq": 2,
                    "op": "insert",
                    "dump_date": "2025-02-29",
                    "is_paid": "NULL",
                },
                {"seq": 3, "op": "update", "is_paid": " 1", "total_amount": "1."},
            ]
        },
        [
            (2, "dump_date", "bad_date"),
            (2, "trash_can_id", "missing"),
            (3, "coming_out_id", "missing"),
            (3, "is_paid", "bad_bit"),
            (3, "total_amount", "bad_amount"),
        ],
    ),
    "debt_lost_by_deletes": (
        {
            "master_changes": [
                {"seq": 1, "target": "trash_cans", "op": "delete"} | CONTAINER_1
            ]
        },
        [(1, False, 1, "20.00", "6.00")],
    ),
    "implausible_values": (
        {
            "trash_cans": [(1, 1, "0.00")],
            "type_of_waste": [(1, None, "1 11 111 11 11 5", 6)],
        },
        [
            ("trash_cans", 1, "value", "not_positive"),
            ("type_of_waste", 1, "hazard_class", "out_of_range"),
            ("type_of_waste", 1, "hazard_class", "contradicts_code"),
        ],
    ),
    "query_registered_views": (
        {},
        [(1, "A", "26.00", 2, "L1", 55), (2, "B", "6.00", 0, None, None)],
    ),
    "incomplete_profiles": ({}, [(2, "B", False, True, True)]),
    "double_entered_pickups": ({}, [(2, "2025-04-06", 2, 3, "0.00", "0.00")]),
    "questionable_charges": (
        {},
        [
            (1, "before_lease", 1, 1, "20.00"),
            (1, "foreign_workshop", 2, 1, "6.00"),
            (2, "foreign_workshop", 2, 1, "6.00"),
        ],
    ),
    "unbilled_containers": ({}, [(3, 1, 1, "10.00", "2025-04-07", 1)]),
    "invoice_lines": (
        {},
        [
            (1, 1, 1, "glass", 1, "2.00", "20.00", 0, "26.00"),
            (1, 2, 5, "mixed", 2, "12.00", "6.00", 1, "26.00"),
            (2, 1, 5, "mixed", 2, "12.00", "6.00", 1, "6.00"),
        ],
    ),
    "volume_change": (
        {},
        [(1, "2.00", "14.00", "12.00", 6.0), (2, "0.00", "12.00", "12.00", None)],
    ),
    "tenant_recycling_rates": (
        {},
        [
            (1, "2025-03-01", "2.00", "2.00", 1.0),
            (1, "2025-04-01", "14.00", "2.00", 1 / 7),
            (2, "2025-04-01", "12.00", "0.00", 0.0),
        ],
    ),
    "volume_cost_totals": (
        {
            "coming_out": [
                (1, None, 1, "1.00"),
                (2, None, 1),
                (3, None, 3),
                (4, None, 9, "5.00"),
            ]
        },
        [
            ("workshop", None, 1, 1, 3, 2, "5.00", "1.00"),
            ("category", None, 1, None, 3, 2, "5.00", "1.00"),
            ("month", None, None, None, 3, 2, "5.00", "1.00"),
            ("all", None, None, None, 3, 2, "5.00", "1.00"),
        ],
    ),
    "top_tenants_per_workshop": (
        {},
        [(1, 1, 1, "A", "2.00"), (2, 1, 1, "A", "12.00"), (2, 2, 2, "B", "12.00")],
    ),
    "workshop_peak_load": (
        {},
        [(1, "2025-04-01", "4.00", 2, 3), (2, "2025-04-06", "12.00", 2, 1)],
    ),
    "sellable_waste_sources": ({}, [(1, "scrap", 1, 1, "2.00")]),
    "tenant_dossier": (
        {},
        [
            (
                1,
                "A",
                "Head",
                "L1",
                [1, 2],
                [1],
                [1, 2],
                2,
                "8.00",
                "2025-04-06",
                "26.00",
            ),
            (2, "B", None, None, [], [], [], 1, "6.00", "2025-04-06", "6.00"),
        ],
    ),
    "workshop_hazard_profile": ({}, [(1, 1, 2, 4, 1, 1), (2, 0, 0, None, 0, 0)]),
    "approx_busiest_tenants": (
        {},
        [("2025-03-01", 1, 1, 1), ("2025-04-01", 1, 3, 5), ("2025-04-01", 2, 2, 5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by_hand")
    jobs = all_jobs()

    def run(name):
        (root / name).mkdir()
        return collect_rows(
            jobs[name](spark, write_site(root / name, **SITE_TABLES | CASES[name][0]))
        )

    yield from precompute_cases(
        request, test_the_rows_are_those_worked_out_by_hand, run
    )


@pytest.mark.parametrize("name", CASES)
def test_the_rows_are_those_worked_out_by_hand(results, name):
    assert to_multiset(results(name=name)) == to_multiset(CASES[name][1])
