"""Test models against held-out data, and rule mining against a brute-force reference."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from binledger import read_tables
from binledger.models.declarations import suggest_undeclared_waste, waste_type_rules
from binledger.models.forecast import forecast_workshop_volumes
from binledger.models.payment_risk import predict_unpaid_pickups, score_pickups
from binledger.models.segments import FEATURES, segment_tenants
from binledger.models.shared_usage import estimate_shared_usage
from tests.awkward import generate_edge_case_rows
from tests.brute_force import (
    read_enriched_pickups,
    group_by_key,
    read_ids,
    read_valid_links,
)
from tests.sites import to_multiset, read_rows, collect_rows


@pytest.mark.parametrize(
    "model",
    [
        predict_unpaid_pickups,
        forecast_workshop_volumes,
        segment_tenants,
        suggest_undeclared_waste,
        waste_type_rules,
        estimate_shared_usage,
    ],
)
def test_empty_input_returns_no_rows(spark, site, model):
    assert model(spark, site()).collect() == []


def test_risk_model_meets_auc_threshold_on_holdout(spark, data_dir, out):
    site_dir = data_dir / "sf0.01"
    scores_pdf = predict_unpaid_pickups(spark, site_dir, out).toPandas()
    pickups_pdf = pd.DataFrame(read_rows(site_dir, "coming_out")).astype(
        {"dump_date": "datetime64[ns]"}
    )
    holdout_pdf = pickups_pdf[pickups_pdf.dump_date >= "2025-01-01"]
    assert sorted(scores_pdf.coming_out_id) == sorted(holdout_pdf.coming_out_id)
    assert scores_pdf.unpaid_risk.between(0, 1).all()
    labelled_pdf = holdout_pdf.dropna(subset="is_paid").merge(scores_pdf)
    monthly_aucs = []
    for _, month_pdf in labelled_pdf.groupby(labelled_pdf.dump_date.dt.month):
        if len(month_pdf) >= 1000:
            unpaid_ranks = month_pdf.unpaid_risk.rank()[~month_pdf.is_paid.astype(bool)]
            monthly_aucs.append(
                (unpaid_ranks.mean() - (len(unpaid_ranks) + 1) / 2)
                / (len(month_pdf) - len(unpaid_ranks))
            )
    assert np.mean(monthly_aucs) >= 0.65
    metrics_df = read_tables(spark, out)["unpaid_risk_quality"].where(
        "flagged_pickups >= 1000"
    )
    assert [row.auc for row in metrics_df.sort("month").collect()] == pytest.approx(
        monthly_aucs, abs=0.005
    )


def test_risk_scores_have_no_label_leakage_and_match_saved_model(
    spark, site, awkward, out
):
    tables = generate_edge_case_rows()
    tables["coming_out"] = [
        (*row[:4], not row[4]) if row[1] is None or row[1] >= date(2025, 1, 1) else row
        for row in tables["coming_out"]
    ]
    scores = dict(predict_unpaid_pickups(spark, awkward, out).collect())
    assert dict(
        predict_unpaid_pickups(spark, site(**tables)).collect()
    ) == pytest.approx(scores)
    holdout_df = read_tables(spark, awkward)["coming_out"].where(
        "year(dump_date) >= 2025"
    )
    rescored_df = score_pickups(spark, out, holdout_df).select(
        "coming_out_id", "unpaid_risk"
    )
    assert dict(rescored_df.collect()) == scores


@pytest.mark.parametrize("history", [[], [(1, "2024-12-01", 1, None, True)]])
def test_risk_is_defined_without_unpaid_history(spark, site, history):
    site_dir = site(
        coming_out=[*history, (2, "2025-02-01", None), (3, "2025-02-01", 1)]
    )
    risks = [
        row.unpaid_risk for row in predict_unpaid_pickups(spark, site_dir).collect()
    ]
    assert len(risks) == 2 and all(0 < risk < 1 for risk in risks)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.25), ("sf0.1", 1.0)])
def test_forecast_error_relative_to_naive_baseline(
    spark, data_dir, out, scale, allowed
):
    rows = forecast_workshop_volumes(spark, data_dir / scale, out).collect()
    forecast_error = sum(abs(row.forecast - float(row.actual_volume)) for row in rows)
    baseline_error = float(
        sum(abs(row.previous_volume - row.actual_volume) for row in rows)
    )
    assert forecast_error < allowed * baseline_error
    metrics = read_tables(spark, out)["forecast_errors"].first()
    assert tuple(metrics) == pytest.approx((forecast_error, baseline_error))


def test_forecast_has_no_leakage_from_target_month(spark, site, awkward):
    forecasts_df = forecast_workshop_volumes(spark, awkward)
    april = date(2025, 4, 1)
    workshop_ids = read_ids(awkward, "workshops")
    dated_pickups = [
        p
        for p in read_enriched_pickups(awkward)
        if p["dump_date"] and p["workshop_id"] in workshop_ids
    ]
    volumes = Counter()
    for pickup in dated_pickups:
        volumes[pickup["workshop_id"], pickup["dump_date"].replace(day=1)] += (
            pickup["value"] or 0
        )
    ids_with_history = {
        pickup["workshop_id"] for pickup in dated_pickups if pickup["dump_date"] < april
    }
    expected = [
        (id_, volumes[id_, date(2025, 3, 1)], volumes[id_, april])
        for id_ in ids_with_history
    ]
    assert to_multiset(forecasts_df.drop("forecast")) == to_multiset(expected)
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())
    tables = generate_edge_case_rows()
    tables["coming_out"] = [
        r for r in tables["coming_out"] if r[1] and r[1] < date(2025, 4, 1)
    ]
    history_only_df = forecast_workshop_volumes(spark, site(**tables))
    assert to_multiset(history_only_df.drop("actual_volume")) == to_multiset(
        forecasts_df.drop("actual_volume")
    )


def test_segments_are_compact_and_non_empty(spark, data_dir, out):
    tenants_pdf = segment_tenants(spark, data_dir / "sf0.01", out).toPandas()
    features = tenants_pdf[list(FEATURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(tenants_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[tenants_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == tenants_pdf.segment).mean() >= 0.95
    assert ((features - centroids[tenants_pdf.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 2
    sizes_df = read_tables(spark, out)["segment_centres"].select("segment", "tenants")
    assert dict(sizes_df.collect()) == Counter(tenants_pdf.segment)


def test_segment_features_on_edge_case_rows(spark, awkward):
    expected = []
    for id_, pickups in group_by_key(
        (user, p) for p in read_enriched_pickups(awkward) for user in p["users"]
    ).items():
        recycled_rate = np.mean(
            [pickup["category_id"] in (1, 2, 3, 4) for pickup in pickups]
        )
        unpaid_rate = np.mean([pickup["is_paid"] is False for pickup in pickups])
        expected.append(
            (id_, math.log(len(pickups)), float(recycled_rate), float(unpaid_rate))
        )
    assert to_multiset(segment_tenants(spark, awkward).drop("segment")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("pickups", [[(1, None, 1)], [(1, None, 1), (2, None, 2)]])
def test_fewer_distinct_tenants_than_segments(spark, site, pickups):
    links = [(1, 1), (2, 1), (3, 1), (3, 2)]
    site_dir = site(
        companies=[(1,), (2,), (3,)],
        trash_cans=[(1,), (2,)],
        trash_cans_companies=links,
        coming_out=pickups,
    )
    segments = dict(collect_rows(segment_tenants(spark, site_dir), "id", "segment"))
    assert segments[1] == segments[2] and len(set(segments.values())) == len(pickups)


def hold_out_one_type(site_dir):
    declared = group_by_key(sorted(read_valid_links(site_dir, "waste")))
    held_out = {
        id_: types[id_ % len(types)]
        for id_, types in declared.items()
        if len(types) >= 3
    }
    return {
        id_: set(types) - {held_out.get(id_)} for id_, types in declared.items()
    }, held_out


def collect_suggestions(df):
    suggestions = defaultdict(list)
    for id_, rank, waste_id in sorted(df.collect()):
        suggestions[id_].append(waste_id)
        assert rank == len(suggestions[id_])
    return suggestions


def test_suggestions_outperform_popularity_baseline(spark, data_dir, out):
    train_types, held_out = hold_out_one_type(data_dir / "sf0.01")
    suggestions = collect_suggestions(
        suggest_undeclared_waste(spark, data_dir / "sf0.01", out)
    )
    counts = Counter(waste_id for types in train_types.values() for waste_id in types)
    popular_types = sorted(counts, key=lambda waste_id: (-counts[waste_id], waste_id))
    baseline = {
        id_: [w for w in popular_types if w not in train_types[id_]][:5]
        for id_ in held_out
    }
    hit_rates = [
        np.mean([held_out[id_] in top_k[id_] for id_ in held_out])
        for top_k in (suggestions, baseline)
    ]
    assert hit_rates[0] >= 1.5 * hit_rates[1]
    metrics = read_tables(spark, out)["suggestion_hit_rate"].first()
    assert tuple(metrics) == pytest.approx((len(held_out), *hit_rates))


def test_suggestions_are_distinct_valid_and_undeclared(spark, awkward):
    train_types, _ = hold_out_one_type(awkward)
    all_types = read_ids(awkward, "type_of_waste")
    suggestions = collect_suggestions(suggest_undeclared_waste(spark, awkward))
    assert suggestions.keys() == train_types.keys()
    for id_, types in suggestions.items():
        candidates = all_types - train_types[id_]
        assert len(set(types) & candidates) == len(types) == min(5, len(candidates))


def test_association_rules_match_brute_force(spark, site):
    rng = random.Random(3)
    waste_ids = [None, 99, *range(8)]
    links = [
        (n, "waste", None, rng.choice(waste_ids)) for n in range(420) for _ in range(4)
    ]
    links += [
        (n, "waste", None, waste_id) for n in range(0, 420, 3) for waste_id in (1, 2)
    ]
    site_dir = site(
        companies=[(n,) for n in range(400)],
        type_of_waste=[(n,) for n in range(8)],
        company_links=[*links, (1, "contact", None, 5)],
    )
    baskets = group_by_key(sorted(read_valid_links(site_dir, "waste"))).values()
    itemset_counts = Counter(
        s for b in baskets for n in range(1, len(b) + 1) for s in combinations(b, n)
    )
    expected = []
    for itemset, support in itemset_counts.items():
        for waste_id in (
            itemset
            if len(itemset) > 1 and support >= max(3, len(baskets) / 100)
            else ()
        ):
            antecedent = tuple(item for item in itemset if item != waste_id)
            if (confidence := support / itemset_counts[antecedent]) >= 0.5:
                lift = confidence * len(baskets) / itemset_counts[waste_id,]
                expected.append((antecedent, waste_id, support, confidence, lift))
    assert any(len(rule[0]) > 2 for rule in expected)
    assert to_multiset(waste_type_rules(spark, site_dir)) == to_multiset(expected)


def test_shared_usage_falls_back_from_own_containers_to_peers_to_site_average(
    spark, site
):
    site_dir = site(
        companies=[(n,) for n in range(1, 5)],
        trash_cans=[(1, 1, "10.00"), (2, 1, "6.00"), (3, 1, "2.00")],
        trash_cans_companies=[(1, 1), (2, 1), (3, 1), (3, 1), (99, 1), (1, 2), (4, 3)],
        company_links=[(2, "waste", None, 7), (4, "waste", None, 7)],
        coming_out=[
            (1, "2025-04-02", 1, "110.00"),
            (2, "2025-01-02", 2),
            (3, "2025-01-02", 3),
        ],
    )
    # Expected usage: tenant 1 = (6 + site average 4) / 2, tenant 2 = 2 (peer), tenant 3 = 4 (site).
    assert sorted(
        collect_rows(
            estimate_shared_usage(spark, site_dir), "id", "basis", "fair_amount"
        )
    ) == [
        (1, "own_containers", "50.00"),
        (2, "waste_types", "20.00"),
        (3, "site_average", "40.00"),
    ]


def compute_expected_usage(site_dir, container_users):
    """Compute each tenant's expected monthly volume per container without Spark."""
    monthly_volumes = defaultdict(Counter)
    for pickup in read_enriched_pickups(site_dir):
        if (day := pickup["dump_date"]) and day <= date(2025, 4, 30):
            monthly_volumes[pickup["trash_can_id"]][day.replace(day=1)] += float(
                pickup["value"] or 0
            )
    avg_volumes = {
        container: volumes.total() / len(volumes)
        for container, volumes in monthly_volumes.items()
    }
    own_volumes = group_by_key(
        (ids[0], max(avg_volumes.get(c, 0), 0))
        for c, ids in container_users.items()
        if len(ids) == 1
    )
    site_average = np.mean(
        [volume for volumes in own_volumes.values() for volume in volumes]
    )
    links = [
        row
        for row in read_rows(site_dir, "company_links")
        if row["link_type"] == "waste"
    ]
    declared = {
        (r["company_id"], r["waste_id"]) for r in links if r["waste_id"] is not None
    }
    volumes_by_type = group_by_key(
        (waste_id, np.mean(own_volumes[id_]))
        for id_, waste_id in declared
        if id_ in own_volumes
    )
    peer_volumes = group_by_key(
        (id_, np.mean(volumes_by_type[w]))
        for id_, w in declared
        if w in volumes_by_type
    )
    return {
        id_: np.mean(
            [*own_volumes.get(id_, []), np.mean(peer_volumes.get(id_, site_average))]
        )
        for id_ in read_ids(site_dir, "companies")
    }


def test_shared_usage_matches_brute_force(spark_at_scale, awkward):
    container_users = group_by_key(
        (container, id_) for id_, container in read_valid_links(awkward, "trash_can")
    )
    usage = compute_expected_usage(awkward, container_users)
    expected = {
        (container, id_): usage[id_] / sum(usage[other] for other in ids)
        for container, ids in container_users.items()
        for id_ in ids
        if len(ids) > 1
    }
    shares = estimate_shared_usage(spark_at_scale, awkward).collect()
    assert len(shares) == len(expected)
    assert {(row.trash_can_id, row.id): row.share for row in shares} == pytest.approx(
        expected
    )
    allocations = group_by_key(
        ((row.trash_can_id, row.full_amount), row.fair_amount) for row in shares
    )
    assert all(sum(amounts) == total for (_, total), amounts in allocations.items())


def test_eighteen_month_old_pickup_affects_shared_usage_and_forecast(spark, site):
    def compute_estimates(*old_pickups):
        recent_pickups = [
            (1, "2025-04-02", 1, "100.00"),
            (2, "2025-01-02", 2),
            (3, "2025-03-02", 2),
        ]
        site_dir = site(
            companies=[(1,), (2,), (3,)],
            workshops=[(7,)],
            trash_cans=[(1, 1, "1.00"), (2, 1, "6.00", 7), (3, 1, "2.00", 7)],
            trash_cans_companies=[(1, 1), (2, 1), (3, 1), (1, 2), (2, 3)],
            coming_out=[*recent_pickups, *old_pickups],
        )
        amounts = [
            row.fair_amount
            for row in estimate_shared_usage(spark, site_dir).sort("id").collect()
        ]
        assert sum(amounts) == 100
        return amounts[1], forecast_workshop_volumes(spark, site_dir).first().forecast

    (amount, forecast), (new_amount, new_forecast) = (
        compute_estimates(),
        compute_estimates((4, "2023-10-02", 3)),
    )
    assert new_amount > amount and new_forecast != forecast
