"""Test graph reports against pure-Python traversals of the same data."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from binledger.operators import graph
from binledger.reports.networks import (
    debtor_affiliates,
    resolve_rekey_chains,
    shared_container_groups,
)
from tests.brute_force import read_enriched_pickups, read_valid_links
from tests.sites import to_multiset, read_rows, write_site


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    """Write a long shuffled path, a high-degree hub, a cycle, isolated nodes and dangling edges."""
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        (member, 1000 + n + offset)
        for n, member in enumerate(path)
        for offset in (0, 1)
    ]
    edges += [(member, 1) for member in range(200, 260)]
    edges += [(300 + n, 10 + (n + offset) % 5) for n in range(5) for offset in (0, 1)]
    edges += [(7, 999), (8, 999), (666, 1), (666, 10), (None, 1), (7, None), (200, 1)]
    groups = sorted({group for _, group in edges} - {None, 999})
    unpaid_containers = [1000, 1015, 1030, 1045, 1060, 12]
    rekey_edges = [
        *zip(path, path[1:]),
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 1),
        (5, 5),
        (6, None),
        (path[0], 5),
    ]
    rekey_edges += [(member, path[-2]) for member in range(200, 260)]
    company_rekeys = [
        {
            "seq": seq,
            "op": "rekey",
            "target": "companies",
            "company_id": old_id,
            "new_company_id": new_id,
        }
        for seq, (old_id, new_id) in enumerate(rekey_edges, 2)
    ]
    container_rekey = {
        "seq": 1,
        "op": "rekey",
        "target": "trash_cans",
        "trash_can_id": 1,
    }
    return write_site(
        tmp_path_factory.mktemp("tangled"),
        companies=[(n,) for n in {member for member, _ in edges} - {None, 666} | {9}],
        trash_cans=[(n,) for n in groups],
        contacts=[(n,) for n in groups],
        trash_cans_companies=edges,
        company_links=[
            (member, "contact", None, None, group) for member, group in edges
        ],
        coming_out=[
            (n, None, group, "50000.00", False)
            for n, group in enumerate(unpaid_containers)
        ],
        master_changes=[*company_rekeys, container_rekey | {"new_trash_can_id": 2}],
    )


@pytest.fixture(params=["tangled", "awkward", "empty"])
def case(request, spark, spark_at_scale, site):
    if request.param == "empty":
        return spark, site()
    session = spark_at_scale if request.param == "awkward" else spark
    return session, request.getfixturevalue(request.param)


def unpaid_pickups(site_dir):
    unpaid = [
        pickup
        for pickup in read_enriched_pickups(site_dir)
        if pickup["is_paid"] is False
    ]
    return [(set(pickup["users"]), pickup["total_amount"] or 0) for pickup in unpaid]


def compute_hop_distances(memberships, source):
    """Return the hop count from ``source`` to each reachable member by breadth-first search."""
    distances, hops = {source: 0}, 0
    while True:
        hops += 1
        groups = {group for member, group in memberships if member in distances}
        frontier = {
            member for member, group in memberships if group in groups
        } - distances.keys()
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)


def test_shared_container_groups(case):
    spark, site_dir = case
    memberships = read_valid_links(site_dir, "trash_can")
    unpaid = unpaid_pickups(site_dir)
    expected = []
    for company in read_rows(site_dir, "companies"):
        component = compute_hop_distances(memberships, company["company_id"])
        debt = sum(amount for debtors, amount in unpaid if debtors & component.keys())
        expected.append((company["company_id"], min(component), len(component), debt))
    assert to_multiset(shared_container_groups(spark, site_dir)) == to_multiset(
        expected
    )


def test_debtor_affiliates(case):
    spark, site_dir = case
    contacts = read_valid_links(site_dir, "contact")
    debts = defaultdict(Decimal)
    candidates = defaultdict(list)
    for debtors, amount in unpaid_pickups(site_dir):
        for member in debtors:
            debts[member] += amount
    for debtor in (member for member in debts if debts[member] >= 50000):
        for member, hops in compute_hop_distances(contacts, debtor).items():
            candidates[member].append((hops, debtor))
    expected = [
        (member, *min(reachable_debtors))
        for member, reachable_debtors in candidates.items()
    ]
    assert to_multiset(debtor_affiliates(spark, site_dir)) == to_multiset(expected)


def test_deep_search_prunes_visited_members_and_returns_single_scan_plan(
    spark, monkeypatch
):
    edges = [(member, member + offset) for member in range(5) for offset in (0, 1)]
    memberships_df = spark.createDataFrame(edges, "member bigint, group bigint")
    spread_inputs, original_spread = [], graph._spread

    def spy_spread(df, *args):
        spread_inputs.append(df)
        return original_spread(df, *args)

    monkeypatch.setattr(graph, "_spread", spy_spread)
    nearest_df = graph.find_nearest_sources(
        memberships_df, spark.range(1).toDF("member")
    )
    assert to_multiset(nearest_df) == to_multiset(
        [(member, member, 0) for member in range(5)]
    )
    assert {row.member for row in spread_inputs[-1].collect()} == {4}
    assert nearest_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_resolve_rekey_chains(case):
    spark, site_dir = case
    expected = []
    for target, key in (("companies", "company_id"), ("trash_cans", "trash_can_id")):
        id_mapping = {}
        for message in sorted(
            read_rows(site_dir, "master_changes"), key=lambda m: m["seq"]
        ):
            old_id = message[key]
            new_id = message[f"new_{key}"]
            if (message["op"], message["target"]) == ("rekey", target) and None not in (
                old_id,
                new_id,
            ):
                id_mapping.setdefault(old_id, new_id)
        for old_id in id_mapping:
            current_id, hops = old_id, 0
            while current_id in id_mapping and hops <= len(id_mapping):
                current_id = id_mapping[current_id]
                hops = hops + 1
            outcome = (
                (None, None, True)
                if current_id in id_mapping
                else (current_id, hops, False)
            )
            expected.append((target, old_id, *outcome))
    assert to_multiset(resolve_rekey_chains(spark, site_dir)) == to_multiset(expected)
