"""Test fuzzy name matching (edit distance 1) against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

from binledger.quality import anomalies
from binledger.quality.anomalies import similar_company_names
from binledger.sources.scratch import stage
from tests.sites import to_multiset, read_rows


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def brute_force_similar_names(site_dir):
    raw_names = [company["short_name"] for company in read_rows(site_dir, "companies")]
    name_counts = Counter(name.lower() for name in raw_names if name)
    pairs = combinations(sorted(name_counts), 2)
    return to_multiset(
        (a, b, name_counts[a], name_counts[b])
        for a, b in pairs
        if is_one_edit_apart(a, b)
    )


def test_matches_brute_force_for_short_names_and_edits_at_ends_of_long_names(
    spark_at_scale, site
):
    rng = random.Random(1)
    names = ["".join(rng.choices("aAbéЁё 🏭", k=rng.randrange(5))) for _ in range(400)]
    long_name = "long name " * 40
    names += [
        None,
        long_name,
        long_name + "x",
        "x" + long_name,
        long_name[:-1] + "y",
        "olng" + long_name[4:],
    ]
    site_dir = site(
        companies=[
            {"company_id": n, "short_name": name} for n, name in enumerate(names)
        ]
    )
    assert to_multiset(
        similar_company_names(spark_at_scale, site_dir)
    ) == brute_force_similar_names(site_dir)


def test_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force_similar_names(data_dir / "sf0.01")
    assert (
        expected
        and to_multiset(similar_company_names(spark, data_dir / "sf0.01")) == expected
    )


def test_exploded_name_variants_are_never_broadcast(spark, site, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(anomalies, "stage", explain_and_stage)
    names = ["Mill", "mills", "Mall"]
    site_dir = site(
        companies=[
            {"company_id": n, "short_name": name} for n, name in enumerate(names)
        ]
    )
    assert to_multiset(
        similar_company_names(spark, site_dir)
    ) == brute_force_similar_names(site_dir)
    plans = capsys.readouterr().out
    assert "Generate explode" in plans and "Broadcast" not in plans
