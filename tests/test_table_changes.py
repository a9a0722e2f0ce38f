"""Test atomic insert, update, delete and rekey operations across tables."""

from datetime import datetime

import pytest

from binledger import read_tables, write_tables
from binledger.operators.cascades import delete_cascade, rekey_cascade
from binledger.operators.inserts import assign_ids, insert_rows
from binledger.operators.onboarding import add_companies
from binledger.operators.screening import RuleViolation
from binledger.operators.updates import update_rows
from binledger.plans.build import copy_dataset
from binledger.quality.constraints import (
    check_foreign_keys,
    check_not_null,
    check_unique,
)
from binledger.schema import LINK_TYPES, NORMALISED_TABLES, TABLES
from tests.sites import to_multiset, collect_rows, write_site

NOW = datetime(2025, 3, 9, 2, 30)
PARENT_TABLES = [
    "companies",
    "contacts",
    "workshops",
    "type_of_waste",
    "price_list",
    "trash_cans",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A normalised dataset where ids 1 and 2 of each parent table are referenced and 3 is not."""
    referenced_ids = (1, 2)
    site_dir = write_site(
        tmp_path_factory.mktemp("export"),
        companies=[
            {"company_id": n, "inn": n, "leader": {}, "lease": {}}
            for n in referenced_ids
        ]
        + [(3,)],
        contacts=[(n, None, n, f"rene{n}@example.org") for n in (1, 2, 3)],
        workshops=[(n, n) for n in (1, 2, 3)],
        type_of_waste=[(1, "Ink", None, 3), (2, "Dust"), (3, "Lint")],
        price_list=[(n, None, "10.00") for n in (1, 2, 3)],
        trash_cans=[(n, min(n, 2), "2.00", min(n, 2)) for n in (1, 2, 3)],
        trash_cans_companies=[(n, n) for n in referenced_ids],
        company_links=[
            (n, link_type, n, n, n)
            for n in referenced_ids
            for link_type in LINK_TYPES.values()
        ],
        coming_out=[(n, "2025-04-10", n, "7.00", False) for n in referenced_ids],
    )
    store_dir = str(tmp_path_factory.mktemp("normalised"))
    copy_dataset(spark, site_dir, store_dir)
    return read_tables(spark, store_dir)


@pytest.fixture
def values(spark):
    return lambda columns, *rows: spark.sql(f"VALUES {', '.join(rows)} AS t({columns})")


def test_insert_assigns_defaults_id_and_current_price(tables, values):
    inserts_df = values("seq, trash_can_id, total_amount", "(5, 1, 99.00)")
    pickups_df = insert_rows(tables, "coming_out", inserts_df, NOW)["coming_out"]
    assert collect_rows(pickups_df.filter("coming_out_id > 2")) == [
        (7, None, 1, "20.00", False)
    ]
    assert pickups_df.dtypes == tables["coming_out"].dtypes


def test_insert_preserves_explicit_nulls_except_hazard_class(tables, values):
    inserts_df = values("seq, category_id, workshop_id, value", "(1, 1, 1, NULL)")
    containers_df = insert_rows(tables, "trash_cans", inserts_df, NOW)["trash_cans"]
    added_df = containers_df.filter("trash_can_id = 4")
    assert collect_rows(added_df, "value", "created_at", "updated_at") == [
        (None, str(NOW), str(NOW))
    ]
    updated_tables = insert_rows(
        tables, "type_of_waste", values("seq, hazard_class", "(1, NULL)"), NOW
    )
    assert collect_rows(
        updated_tables["type_of_waste"].filter("waste_id = 4"), "hazard_class"
    ) == [(4,)]


def test_insert_by_position_preserves_supplied_ids(tables, values, out):
    inserts_df = values("a, b, c, d", "(1, NULL, 70, 'Annex')", "(2, 50, 71, 'Shed')")
    stored_tables = write_tables(
        insert_rows(tables, "workshops", inserts_df, NOW, by_position=True), out
    )
    assert sorted(collect_rows(stored_tables["workshops"]))[3:] == [
        (50, 71, "Shed"),
        (51, 70, "Annex"),
    ]
    assert stored_tables["coming_out"].inputFiles() == tables["coming_out"].inputFiles()


# The email addresses are synthetic, and every case is intentionally invalid.
@pytest.mark.parametrize(
    ("name", "columns", "rows", "reason"),
    [
        ("coming_out", "trash_can_id", ["1", "NULL"], "trash_can_id:missing"),
        ("coming_out", "trash_can_id", ["1", "9"], "trash_can_id:unknown"),
        ("coming_out", "trash_can_id, is_paid", ["1, 1", "1, 2"], "is_paid:bad_bit"),
        (
            "coming_out",
            "trash_can_id, dump_date",
            ["1, '209-01-02'"],
            "dump_date:bad_date",
        ),
        (
            "trash_cans",
            "category_id, workshop_id, value",
            ["1, 1, 1000.00"],
            "value:bad_amount",
        ),
        ("companies", "tax_id", ["8"], "unknown columns"),
        ("companies", "inn", ["-1"], "inn:negative"),
        ("companies", "inn", ["8", "NULL", "8"], "duplicate"),
        ("companies", "short_name", ["repeat('x', 129)"], "short_name:too_long"),
        ("contacts", "email", ["'RENÉ1@example.org'"], "duplicate"),
        ("lease_contract", "company_id", ["1"], "duplicate"),
        ("waste_companies", "company_id, waste_id", ["1, 2", "1, 1"], "duplicate"),
    ],
)
def test_one_invalid_row_fails_entire_insert(
    tables, values, name, columns, rows, reason
):
    numbered = [f"({seq}, {row})" for seq, row in enumerate(rows, 1)]
    with pytest.raises(RuleViolation, match=reason):
        insert_rows(tables, name, values(f"seq, {columns}", *numbered), NOW)


@pytest.mark.parametrize("rows", [["(1)", "(1)"], ["(0)"], ["(1)", "(NULL)"]])
def test_insert_rejects_rows_that_could_cause_id_collisions(tables, values, rows):
    with pytest.raises(RuleViolation):
        insert_rows(tables, "price_list", values("seq", *rows), NOW)


def test_company_leader_and_lease_are_inserted_atomically(tables, values):
    rows = [
        "(1, 1, '')",
        "(2, 7, repeat('x', 256))",
        "(3, 7, '')",
        "(4, 7, '')",
        "(5, NULL, '')",
    ]
    updated_tables, statuses_df = add_companies(
        tables, values("seq, inn, num", *rows), NOW
    )
    assert collect_rows(statuses_df.sort("seq"), "company_id", "code") == [
        (None, "23000"),
        (None, "22001"),
        (6, None),
        (None, "23000"),
        (8, None),
    ]
    for name in ("companies", "leaders_of_companies", "lease_contract"):
        added_df = updated_tables[name].exceptAll(tables[name])
        assert sorted(collect_rows(added_df, "company_id", "created_at")) == [
            (6, str(NOW)),
            (8, str(NOW)),
        ]


@pytest.mark.parametrize("partitions", [1, 8])
def test_ids_do_not_depend_on_partitioning(spark, tables, partitions):
    inserts_df = spark.range(1, 400, 2).selectExpr(
        "id AS seq", "bigint(NULL) AS company_id"
    )
    args = (tables["companies"], inserts_df.repartition(partitions), "company_id")
    assert sorted(assign_ids(*args).collect()) == [(n, n + 3) for n in range(1, 400, 2)]
    gapless_df = assign_ids(*args, gapless=True, start=10)
    assert sorted(gapless_df.collect()) == list(zip(range(1, 400, 2), range(10, 210)))


def test_marking_pickup_paid_reprices_only_that_pickup(tables, values):
    prices_df = values("category_id, price", "(1, 11.00)", "(2, 12.00)")
    repriced_tables = update_rows(tables, "price_list", prices_df, NOW)
    updated_tables = update_rows(
        repriced_tables,
        "coming_out",
        values("coming_out_id, is_paid", "(1, true)"),
        NOW,
    )
    pickups = collect_rows(
        updated_tables["coming_out"], "coming_out_id", "total_amount", "is_paid"
    )
    assert sorted(pickups) == [(1, "22.00", True), (2, "7.00", False)]


def test_update_cannot_set_hazard_class_to_null(tables, values):
    updates_df = values(
        "waste_id, name, hazard_class", "(1, NULL, NULL)", "(2, NULL, NULL)"
    )
    waste_types_df = update_rows(tables, "type_of_waste", updates_df, NOW)[
        "type_of_waste"
    ]
    actual = collect_rows(waste_types_df.sort("waste_id"), "name", "hazard_class")
    assert actual == [(None, 3), (None, 4), ("Lint", None)]


def test_updated_at_is_set_only_for_changed_rows(tables, values):
    updates_df = values(
        "company_id, num", "(1, NULL)", "(2, 'L-2')", "(9, 'no such lease')"
    )
    leases_df = update_rows(tables, "lease_contract", updates_df, NOW)["lease_contract"]
    actual = collect_rows(leases_df.sort("company_id"), "num", "updated_at")
    assert actual == [(None, None), ("L-2", str(NOW))]


def test_link_table_update_matches_on_composite_key(tables, values):
    updates_df = values(
        "company_id, contact_id, position", "(1, 1, 'Clerk')", "(1, 2, 'Nobody')"
    )
    links_df = update_rows(tables, "contacts_companies", updates_df, NOW)[
        "contacts_companies"
    ]
    assert sorted(collect_rows(links_df)) == [(1, 1, "Clerk"), (2, 2, None)]


@pytest.mark.parametrize(
    ("name", "columns", "rows", "reason"),
    [
        ("companies", "company_id, tax_id", ["(1, 7)"], "unknown columns"),
        ("companies", "company_id, inn", ["(1, 2)"], "duplicate"),
        ("companies", "company_id, inn", ["(1, 7)", "(1, 8)"], "duplicate"),
        ("trash_cans", "trash_can_id, workshop_id", ["(1, 9)"], "workshop_id:unknown"),
        (
            "trash_cans",
            "trash_can_id, workshop_id",
            ["(1, NULL)"],
            "workshop_id:missing",
        ),
    ],
)
def test_one_invalid_row_fails_entire_update(
    tables, values, name, columns, rows, reason
):
    with pytest.raises(RuleViolation, match=reason):
        update_rows(tables, name, values(columns, *rows), NOW)


@pytest.mark.parametrize(
    ("name", "dependants"), [("companies", 6), ("contacts", 1), ("trash_cans", 2)]
)
def test_delete_cascades_only_to_dependent_rows(tables, values, name, dependants):
    key = TABLES[name].serial
    updated_tables = delete_cascade(
        tables, name, values(key, "(1)", "(1)", "(9)", "(NULL)")
    )
    assert len(updated_tables.unsaved) == 1 + dependants
    for changed_table, df in updated_tables.unsaved.items():
        assert to_multiset(df) == to_multiset(
            tables[changed_table].filter(f"{key} != 1")
        )


@pytest.mark.parametrize("name", ["workshops", "type_of_waste", "price_list"])
def test_referenced_row_blocks_entire_delete(tables, values, name):
    key = TABLES[name].serial
    with pytest.raises(RuleViolation, match="in use"):
        delete_cascade(tables, name, values(key, "(1)", "(3)"))
    assert delete_cascade(tables, name, values(key, "(3)"))[name].count() == 2


def test_rekey_cascades_to_foreign_keys_and_preserves_other_columns(
    spark, tables, values
):
    rekeyed_tables = tables
    for name in PARENT_TABLES:
        key = TABLES[name].serial
        mapping_df = values(f"{key}, new_{key}", "(1, 8)", "(9, 7)")
        rekeyed_tables = rekey_cascade(rekeyed_tables, name, mapping_df)
    for table in NORMALISED_TABLES:
        key_columns = [
            f.name
            for f in table.fields
            if f.parent or f.serial and table.name in PARENT_TABLES
        ]
        expected_exprs = [
            f"if({c} = 1, 8, {c})" if c in key_columns else c for c in table.columns
        ]
        assert to_multiset(rekeyed_tables[table.name]) == to_multiset(
            tables[table.name].selectExpr(expected_exprs)
        )
    assert check_foreign_keys(spark, rekeyed_tables).collect() == []


@pytest.mark.parametrize(
    "rows", [["(1, 2)"], ["(1, 8)", "(2, 8)"], ["(1, 8)", "(1, 9)"]]
)
def test_colliding_ids_are_rejected(tables, values, rows):
    with pytest.raises(RuleViolation):
        rekey_cascade(tables, "companies", values("company_id, new_company_id", *rows))


def test_checks_cover_serial_ids_and_one_to_one_tables(spark, tables):
    workshops_df = tables["workshops"]
    leases_df = tables["lease_contract"]
    invalid_tables = tables.replace(
        {
            "workshops": workshops_df.replace({2: 1, 3: None}, subset="workshop_id"),
            "lease_contract": leases_df.replace({2: 1}, subset="company_id"),
        }
    )
    assert sorted(
        collect_rows(check_unique(spark, invalid_tables, serial_ids=True))
    ) == [
        ("lease_contract", "company_id", "1", 2),
        ("workshops", "workshop_id", "1", 2),
    ]
    assert collect_rows(check_not_null(spark, invalid_tables)) == [
        ("workshops", "workshop_id", None, None)
    ]
