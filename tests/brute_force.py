"""Plain Python joins over a site's tables, for expected results that have no reference SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

from binledger.schema import TABLES
from tests.sites import read_rows

_PARENTS = {"contact": "contacts", "waste": "type_of_waste", "trash_can": "trash_cans"}


def read_ids(site: str | Path, table_name: str) -> set[int]:
    return {row[TABLES[table_name].serial] for row in read_rows(site, table_name)}


def read_valid_links(site: str | Path, link_type: str) -> set[tuple[int, int]]:
    """Return the distinct links of the given type whose company and parent row both exist."""
    rows = read_rows(
        site, "trash_cans_companies" if link_type == "trash_can" else "company_links"
    )
    pairs = {
        (r["company_id"], r[f"{link_type}_id"])
        for r in rows
        if r.get("link_type", link_type) == link_type
    }
    company_ids = read_ids(site, "companies")
    parent_ids = read_ids(site, _PARENTS[link_type])
    return {pair for pair in pairs if pair[0] in company_ids and pair[1] in parent_ids}


def read_enriched_pickups(site: str | Path) -> list[dict]:
    """Inner join pickups to containers and add the linked company ids as ``users``."""
    containers = {row["trash_can_id"]: row for row in read_rows(site, "trash_cans")}
    users = group_by_key(
        (container_id, company_id)
        for company_id, container_id in read_valid_links(site, "trash_can")
    )
    return [
        pickup | containers[container_id] | {"users": users.get(container_id, [])}
        for pickup in read_rows(site, "coming_out")
        if (container_id := pickup["trash_can_id"]) in containers
    ]


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)
