"""Declarative table schemas: columns, length limits, defaults and keys.

Parquet enforces none of these constraints. Validation, inserts, updates and cascades all read them
from this module, so each constraint is declared once.

A dataset comes in one of two layouts. The *export* layout nests each company's leader and lease in
``companies`` and stores three link types in ``company_links``. The *normalised* layout has a
separate table for each of them, thirteen tables in total.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

# Business constants: the last day of the open billing month, the inclusive range of recyclable
# price categories, and the defaults for a missing hazard class or container volume.
BILLING_DAY = date(2025, 4, 30)
RECYCLABLE_CATEGORIES = (1, 4)
DEFAULT_HAZARD_CLASS = 4
DEFAULT_CONTAINER_VOLUME = Decimal("0.75")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        limit: maximum string length, in code points.
        serial: whether the column is the table's auto-generated id.
        parent: the table referenced by this foreign key.
        restricts: ``ON DELETE RESTRICT`` if true, otherwise ``ON DELETE CASCADE``.
        link_type: the column applies only to rows with this ``link_type``.
        sent_as: the raw type of the value in a feed, before casting.
        members: the nested fields of a struct column.
    """

    name: str
    type: str = "string"
    limit: int | None = None
    unsigned: bool = False
    unique: bool = False
    serial: bool = False
    default: object = None
    parent: str | None = None
    restricts: bool = False
    link_type: str | None = None
    sent_as: str | None = None
    members: tuple[Field, ...] = ()

    @property
    def is_id(self) -> bool:
        return self.serial or self.parent is not None

    @property
    def stored_type(self) -> str:
        return self.sent_as or self.type


@dataclass(frozen=True)
class Table:
    """A table schema. ``null_text`` is the sentinel string a feed uses for an explicit null."""

    name: str
    fields: tuple[Field, ...]
    null_text: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.stored_type}" for field in self.fields)

    @property
    def serial(self) -> str | None:
        return next((field.name for field in self.fields if field.serial), None)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def key(self) -> list[str]:
        """The primary key columns: the serial id if there is one, otherwise the foreign keys."""
        return (
            [self.serial]
            if self.serial
            else [field.name for field in self.foreign_keys]
        )

    def leaf_fields(self) -> Iterator[Field]:
        """Yield all non-struct fields, naming nested fields ``struct.member``."""
        for field in self.fields:
            if not field.members:
                yield field
            for member in field.members:
                yield replace(member, name=f"{field.name}.{member.name}")


def _serial(name: str) -> Field:
    return Field(name, "bigint", serial=True)


def _foreign_key(name: str, parent: str, restricts: bool = False) -> Field:
    return Field(name, "bigint", parent=parent, restricts=restricts)


def _struct(name: str, members: tuple[Field, ...]) -> Field:
    ddl = ",".join(f"{member.name}:{member.type}" for member in members)
    return Field(name, f"struct<{ddl}>", members=members)


def _table(name: str, *fields: Field, null_text: str | None = None) -> Table:
    return Table(name, fields, null_text)


AUDIT_COLUMNS = ("created_at", "updated_at")

_AUDIT_FIELDS = tuple(Field(name, "timestamp_ntz") for name in AUDIT_COLUMNS)
_LEADER_FIELDS = (
    Field("job_title", limit=128),
    Field("full_name", limit=255),
    *_AUDIT_FIELDS,
)
_LEASE_FIELDS = (Field("num", limit=255), Field("start_date", "date"), *_AUDIT_FIELDS)
_WASTE_FIELDS = (
    Field("name", limit=512),
    Field("fkko_num", limit=30),
    Field("hazard_class", "int"),
    Field("must_be_neutralized", "boolean"),
    Field("can_be_recycled", "boolean"),
    Field("can_be_recycled_with_profit", "boolean"),
    Field("can_be_buried", "boolean"),
)
_COMPANY_ID = _foreign_key("company_id", "companies")
_CONTACT_ID = _foreign_key("contact_id", "contacts")
_CONTAINER_ID = _foreign_key("trash_can_id", "trash_cans")
_WORKSHOP_ID = _foreign_key("workshop_id", "workshops", restricts=True)
_WASTE_ID = _foreign_key("waste_id", "type_of_waste", restricts=True)
_POSITION = Field("position", limit=128)
_SEQ = Field("seq", "bigint")
_SENT_AT = Field("sent_at", "timestamp_ntz")

COMPANIES = _table(
    "companies",
    _serial("company_id"),
    Field("control_method", limit=255),
    Field("full_name", limit=255),
    Field("short_name", limit=128),
    Field("inn", "bigint", unsigned=True, unique=True),
    Field("is_subsidiary", "boolean"),
    *_AUDIT_FIELDS,
)
CONTACTS = _table(
    "contacts",
    _serial("contact_id"),
    Field("full_name", limit=255),
    Field("tel_num", "bigint", unsigned=True, unique=True),
    Field("email", limit=128, unique=True),
)
WORKSHOPS = _table(
    "workshops",
    _serial("workshop_id"),
    Field("number", "bigint", unique=True),
    Field("name", limit=255),
)
WASTE_TYPES = _table("type_of_waste", _serial("waste_id"), *_WASTE_FIELDS)
PRICE_LIST = _table(
    "price_list",
    _serial("category_id"),
    Field("category_name", limit=128),
    Field("price", "decimal(7,2)"),
)
LEADERS = _table("leaders_of_companies", _COMPANY_ID, *_LEADER_FIELDS)
LEASES = _table("lease_contract", _COMPANY_ID, *_LEASE_FIELDS)
WORKSHOP_LINKS = _table("workshops_companies", _COMPANY_ID, _WORKSHOP_ID)
WASTE_LINKS = _table("waste_companies", _COMPANY_ID, _WASTE_ID)
CONTACT_LINKS = _table("contacts_companies", _COMPANY_ID, _CONTACT_ID, _POSITION)
CONTAINERS = _table(
    "trash_cans",
    _serial("trash_can_id"),
    _foreign_key("category_id", "price_list", restricts=True),
    Field("value", "decimal(5,2)", default=DEFAULT_CONTAINER_VOLUME),
    _WORKSHOP_ID,
    *_AUDIT_FIELDS,
)
CONTAINER_LINKS = _table("trash_cans_companies", _COMPANY_ID, _CONTAINER_ID)
PICKUPS = _table(
    "coming_out",
    _serial("coming_out_id"),
    Field("dump_date", "date"),
    _CONTAINER_ID,
    Field("total_amount", "decimal(10,2)"),
    Field("is_paid", "boolean", default=False),
)

NESTED_COMPANIES = _table(
    "companies",
    *COMPANIES.fields,
    _struct("leader", _LEADER_FIELDS),
    _struct("lease", _LEASE_FIELDS),
)
COMPANY_LINKS = _table(
    "company_links",
    _COMPANY_ID,
    Field("link_type"),
    replace(_WORKSHOP_ID, link_type="workshop"),
    replace(_WASTE_ID, link_type="waste"),
    replace(_CONTACT_ID, link_type="contact"),
    _POSITION,
)

PICKUP_FEED = _table(
    "pickup_feed",
    _SEQ,
    Field("batch_id", "bigint"),
    _SENT_AT,
    Field("op"),
    Field("coming_out_id", "bigint"),
    Field("dump_date", "date", sent_as="string"),
    Field("trash_can_id", "bigint"),
    Field("total_amount", "decimal(10,2)", sent_as="string"),
    Field("is_paid", "boolean", sent_as="string"),
    null_text="NULL",
)
COMPANY_REQUESTS = _table(
    "company_requests",
    _SEQ,
    _SENT_AT,
    Field("control_method", limit=255),
    Field("c_full_name", limit=255),
    Field("short_name", limit=128),
    Field("inn", "bigint", unsigned=True),
    Field("is_subsidiary", "boolean", sent_as="int"),
    Field("job_title", limit=128),
    Field("l_full_name", limit=255),
    Field("num", limit=255),
    Field("start_date", "date", sent_as="string"),
)
MASTER_CHANGES = _table(
    "master_changes",
    _SEQ,
    _SENT_AT,
    Field("target"),
    Field("op"),
    Field("company_id", "bigint"),
    Field("contact_id", "bigint"),
    Field("workshop_id", "bigint"),
    Field("waste_id", "bigint"),
    Field("category_id", "bigint"),
    Field("trash_can_id", "bigint"),
    Field("new_company_id", "bigint"),
    Field("new_trash_can_id", "bigint"),
    Field("set_columns", "array<string>"),
    Field("control_method"),
    Field("short_name"),
    Field("is_subsidiary", "boolean"),
    Field("value", "decimal(5,2)"),
    Field("price", "decimal(7,2)"),
    *_WASTE_FIELDS,
    Field("updated_at", "timestamp_ntz"),
)

# The thirteen normalised tables in dependency order. Each group references only earlier groups.
LOAD_ORDER = (
    (COMPANIES, CONTACTS, WORKSHOPS, WASTE_TYPES, PRICE_LIST),
    (LEADERS, LEASES, WORKSHOP_LINKS, WASTE_LINKS, CONTACT_LINKS, CONTAINERS),
    (CONTAINER_LINKS, PICKUPS),
)
NORMALISED_TABLES = tuple(table for group in LOAD_ORDER for table in group)
FEEDS = (PICKUP_FEED, COMPANY_REQUESTS, MASTER_CHANGES)

# A feed's journal records every processed message; ``reason`` is null if it was applied.
JOURNALS = {
    feed.name: replace(
        feed, name=f"{feed.name}_journal", fields=(*feed.fields, Field("reason"))
    )
    for feed in FEEDS
}

# Quarantine tables for rows rejected during a build.
REJECTED_TABLES = {table.name: f"refused_{table.name}" for table in NORMALISED_TABLES}

# Audit tables that accumulate across runs: merged company id mappings and what blocked each delete.
MERGED_COMPANIES = "merged_companies"
DELETE_BLOCKERS = "delete_blockers"

# The header fields of a text record that inserts a row, and the journal of all loaded records.
LOAD_HEADER = _table("load_header", _SEQ, Field("batch_id", "bigint"), _SENT_AT)
LOAD_JOURNAL = "load_journal"

# Tables that hold each row's original values from before the first update that targeted it.
ORIGINAL_TABLES = {table.name: f"original_{table.name}" for table in NORMALISED_TABLES}

# How five of the normalised tables map to struct columns and link types in the export layout.
NESTED_COLUMN_NAMES = {LEADERS.name: "leader", LEASES.name: "lease"}
LINK_TYPES = {
    WORKSHOP_LINKS.name: "workshop",
    WASTE_LINKS.name: "waste",
    CONTACT_LINKS.name: "contact",
}

TABLES = {
    table.name: table
    for table in (*NORMALISED_TABLES, COMPANY_LINKS, *FEEDS, *JOURNALS.values())
}

# All tables that make up the dataset's state, as opposed to results derived from it.
STATE_TABLES = {
    *TABLES,
    *REJECTED_TABLES.values(),
    *ORIGINAL_TABLES.values(),
    MERGED_COMPANIES,
    DELETE_BLOCKERS,
    LOAD_JOURNAL,
}
