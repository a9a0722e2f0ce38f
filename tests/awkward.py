"""Generate random, skewed site data covering the edge cases that the table schemas allow.

All names, numbers and addresses are synthetic, and invalid values are intentional. Only the serial
ids are unique and non-null; any other value may be null, unmatched or duplicated.
Id 1 of every table is a hot key that receives about a third of all references.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from binledger.schema import WASTE_TYPES

NAMES = [
    *(
        "Acme",
        "ACME",
        "acmé",
        "Acme ",
        "Acne",
        "Acmes",
        "Came",
        "Ёлка",
        "елка",
        "Елки",
        "",
    ),
    *(
        'Tab\there "quoted"\nand \\N',
        "🏭" * 128,
        "🏭" * 129,
        "Zeta",
        "zeta",
        "Omega",
        "a",
        "b",
    ),
]
DATE_TEXTS = [
    *(
        "2025-04-30",
        "2025-04-01",
        "2025-05-04",
        "2025-05-05",
        "2025-03-31",
        "2024-02-29",
    )
    * 5,
    *(
        "NULL",
        "NULL",
        "2025-02-30",
        "2025-5-7",
        " 2025-05-07",
        "2025-05-07\n",
        "0000-01-01",
        "",
    ),
]
FLAG_TEXTS = [*("0", "1") * 12, "NULL", "NULL", "2", "true", " 1", "null"]
AMOUNT_TEXTS = [
    "12.50",
    "-3",
    "NULL",
    "1.234",
    "123456789",
    "1e3",
    "5.",
    "７",
    "8\n",
    "",
]
AMOUNTS = [*("100.00", "100.01") * 4, "0.00", "-33.34", "0.05", "999.99", "60000.00"]
VOLUMES = ["0.75", "1.10", "4.21", "0.00", "999.99", "-1.00"]
PRICES = ["630.50", "120.50", "0.00", "-62.50", "0.01"]
WASTE_FLAGS = [field.name for field in WASTE_TYPES.fields if field.type == "boolean"]
SIZES = {
    "company_id": 40,
    "contact_id": 25,
    "workshop_id": 24,
    "waste_id": 20,
    "category_id": 9,
    "trash_can_id": 50,
    "coming_out_id": 2500,
}

# The feed timestamps span the start of daylight saving time in New York.
FEEDS_START = datetime(2025, 3, 9)


class RandomDataGenerator(random.Random):
    def pick(self, values, nulls: float = 0.1):
        return None if self.random() < nulls else self.choice(values)

    def flag(self):
        return self.pick([True, False])

    def text(self, max_length: int):
        return self.pick(
            [
                *("plain", "Plain", "другой", "") * 5,
                "x" * max_length,
                "x" * (max_length + 1),
            ]
        )

    def id(self, key: str, skew: float = 0.3):
        """Return a random id that usually exists but is occasionally null or unmatched."""
        return (
            1
            if self.random() < skew
            else self.pick(range(-1, SIZES[key] + 2), nulls=0.04)
        )

    def day(self):
        start_date = self.choice(
            [date(2025, 2, 25), date(2025, 3, 28), date(2023, 11, 20)]
        )
        return start_date + timedelta(
            self.randrange((date(2025, 5, 4) - start_date).days)
        )

    def moment(self):
        return FEEDS_START + timedelta(minutes=15 * self.randrange(300))

    def waste(self) -> dict:
        values = {"name": self.text(512), "fkko_num": self.text(30)}
        values["hazard_class"] = self.pick([0, 1, 3, 5, 9], nulls=0.4)
        return values | {flag: self.flag() for flag in WASTE_FLAGS}

    def feed(self, messages: list[dict]) -> list[dict]:
        """Assign independent sequence numbers and timestamps, add duplicates, and shuffle."""
        seq_numbers = self.sample(range(1, 100 * len(messages)), len(messages))
        events = [
            row | {"seq": n, "sent_at": self.moment()}
            for row, n in zip(messages, seq_numbers)
        ]
        events += self.choices(events, k=len(events) // 10)
        self.shuffle(events)
        return events


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    return {
        **_generate_master_tables(rng),
        "trash_cans_companies": [
            (rng.id("company_id"), rng.id("trash_can_id")) for _ in range(130)
        ],
        "company_links": [_generate_link(rng) for _ in range(300)],
        "coming_out": [
            (
                n,
                rng.pick([rng.day()]),
                rng.id("trash_can_id"),
                rng.pick(AMOUNTS),
                rng.flag(),
            )
            for n in _ids("coming_out_id")
        ],
        "pickup_feed": rng.feed([_generate_pickup_message(rng) for _ in range(700)]),
        "company_requests": rng.feed([_request(rng) for _ in range(150)]),
        "master_changes": rng.feed([_change(rng) for _ in range(900)]),
    }


def _ids(key: str) -> range:
    return range(-1, SIZES[key])


def _generate_master_tables(rng: RandomDataGenerator) -> dict[str, list]:
    emails = [
        f"{name}{n}@example.org"
        for name in ("rene", "René", " rene")
        for n in range(12)
    ]
    return {
        "companies": [_generate_company(rng, n) for n in _ids("company_id")],
        "contacts": [
            (n, rng.text(255), rng.pick(range(-2, 60)), rng.pick([*emails, "x" * 129]))
            for n in _ids("contact_id")
        ],
        "workshops": [
            (
                (n, rng.pick(range(-3, 60), 0.3), rng.text(255))
                if n != 1
                else (1, 100, "Main")
            )
            for n in _ids("workshop_id")
        ],
        "type_of_waste": [{"waste_id": n} | rng.waste() for n in _ids("waste_id")],
        "price_list": [
            (n, rng.text(128), rng.pick(PRICES)) if n != 1 else (1, "plain", "630.50")
            for n in _ids("category_id")
        ],
        "trash_cans": [
            (
                (
                    n,
                    rng.id("category_id"),
                    rng.pick(VOLUMES),
                    rng.id("workshop_id"),
                    rng.moment(),
                )
                if n != 1
                else (1, 1, "4.21", 1)
            )
            for n in _ids("trash_can_id")
        ],
    }


def _generate_company(rng: RandomDataGenerator, company_id: int) -> dict:
    return {
        "company_id": company_id,
        "control_method": rng.text(255),
        "full_name": rng.text(255),
        "short_name": rng.pick(NAMES, nulls=0.15),
        "inn": rng.pick([*range(-2, 200), *[7] * 30]),
        "is_subsidiary": rng.flag(),
        "created_at": rng.pick(
            [datetime(2025, 3, 9, 2, 30, 0, 123456), datetime(209, 1, 2)]
        ),
        "updated_at": rng.pick([rng.moment()]),
        "leader": rng.pick(
            [{"job_title": rng.text(128), "full_name": rng.text(255)}], 0.2
        ),
        "lease": rng.pick(
            [{"num": rng.text(255), "start_date": rng.pick([rng.day()])}], 0.2
        ),
    }


def _generate_link(rng: RandomDataGenerator) -> tuple:
    link_type = rng.choice([*("waste", "contact") * 6, *["workshop"] * 3, "other"])
    ids = [rng.id(key) for key in ("workshop_id", "waste_id", "contact_id")]
    return rng.id("company_id"), link_type, *ids, rng.text(128)


def _generate_pickup_message(rng: RandomDataGenerator) -> dict:
    op = rng.choice([*("insert", "update") * 9, "delete", "delete", "upsert"])
    container_id = rng.id("trash_can_id")
    return {
        "batch_id": rng.choice([0, rng.randrange(150), rng.randrange(150)]),
        "op": op,
        "coming_out_id": rng.pick(
            [*range(-3, 90), *[1] * (0 if op == "delete" else 40)], 0.04
        ),
        "dump_date": rng.pick(DATE_TEXTS, nulls=0.4),
        "trash_can_id": (
            container_id if op == "insert" else rng.pick([container_id], nulls=0.7)
        ),
        "total_amount": rng.pick(AMOUNT_TEXTS, nulls=0.5),
        "is_paid": rng.pick(FLAG_TEXTS, nulls=0.4),
    }


def _request(rng: RandomDataGenerator) -> dict:
    long_text_columns = ("control_method", "c_full_name", "l_full_name", "num")
    return {
        **{name: rng.text(255) for name in long_text_columns},
        "short_name": rng.pick(NAMES),
        "job_title": rng.text(128),
        "inn": rng.pick([*range(-5, 230), *[500] * 100], nulls=0.15),
        "is_subsidiary": rng.pick([*(0, 1) * 9, 2, -1]),
        "start_date": rng.pick(DATE_TEXTS, nulls=0.3),
    }


def _change(rng: RandomDataGenerator) -> dict:
    change_weights = {
        ("trash_cans", "update"): 40,
        ("trash_cans", "insert"): 16,
        ("trash_cans", "rekey"): 8,
        ("trash_cans", "delete"): 2,
        ("companies", "update"): 20,
        ("companies", "rekey"): 8,
        ("companies", "delete"): 2,
        ("type_of_waste", "insert"): 4,
        ("type_of_waste", "update"): 8,
        ("type_of_waste", "delete"): 4,
        ("price_list", "update"): 8,
        ("price_list", "delete"): 2,
        ("workshops", "delete"): 10,
        ("contacts", "delete"): 2,
        ("contacts", "archive"): 1,
    }
    ((target, op),) = rng.choices(list(change_weights), list(change_weights.values()))
    skew = 0.3 if op == "update" else 0.0
    values = {
        **rng.waste(),
        "control_method": rng.text(255),
        "short_name": rng.pick(NAMES),
        "is_subsidiary": rng.flag(),
        "category_id": rng.id("category_id"),
        "workshop_id": rng.id("workshop_id"),
        "value": rng.pick(VOLUMES),
        "price": rng.pick(PRICES),
        "updated_at": rng.pick([rng.moment()]),
    }
    return values | {
        **{key: rng.id(key, skew) for key in ("company_id", "contact_id", "waste_id")},
        "trash_can_id": (
            rng.pick(range(-3, 80), 0.5)
            if op == "insert"
            else rng.id("trash_can_id", skew)
        ),
        "new_company_id": rng.pick(range(-2, 55)),
        "new_trash_can_id": rng.pick(range(-2, 70)),
        "target": target,
        "op": op,
        "set_columns": rng.pick(
            [rng.sample([*values, None], 14 if op == "insert" else 6)]
        ),
    }
