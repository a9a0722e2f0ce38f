"""Per-task memory and shuffle volume stay small as the pickup log grows."""

import re

import pytest

from binledger import read_tables
from binledger.operators import attribution
from binledger.quality import anomalies
from binledger.reports.volumes import workshop_peak_load
from binledger.sources import sizes
from tests.sites import to_multiset, run_reference_sql, collect_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_partitions(plan, *keys):
    """Return the partition count of the plan's first shuffle on exactly these keys."""
    keys_pattern = ", ".join(rf"{key}#\w+" for key in keys)
    return int(re.search(rf"hashpartitioning\({keys_pattern}, (\d+)\)", plan)[1])


@pytest.fixture
def parts(spark, awkward, monkeypatch):
    """Lower the partition size so the ``awkward`` log needs more tasks than shuffle partitions."""
    log_bytes = sizes.estimate_input_bytes(read_tables(spark, awkward)["coming_out"])
    monkeypatch.setattr(sizes, "_PART_BYTES", log_bytes // 20, raising=False)
    return 20


def test_peak_load_partitions_scale_with_log_size(spark_at_scale, awkward, parts):
    peaks_df = workshop_peak_load(spark_at_scale, awkward)
    assert (
        count_shuffle_partitions(
            get_executed_plan(peaks_df), "workshop_id", "dump_date"
        )
        >= parts
    )
    assert count_shuffle_partitions(get_executed_plan(peaks_df), "workshop_id") >= parts
    assert to_multiset(peaks_df) == run_reference_sql(workshop_peak_load, awkward)


def test_unbilled_report_filters_out_linked_containers_before_aggregating(
    spark_at_scale, site, monkeypatch
):
    site_dir = site(
        companies=[(1,)],
        trash_cans=[(n, 1, "1.00", 7) for n in range(50)],
        trash_cans_companies=[(1, n) for n in range(1, 50)],
        coming_out=[(n, "2025-04-01", n % 50, "2.50") for n in range(100)],
    )
    input_counts = []
    pickup_totals = attribution.pickup_totals

    def spy_pickup_totals(pickups_df):
        input_counts.append(pickups_df.count())
        return pickup_totals(pickups_df)

    for module in (anomalies, attribution):
        monkeypatch.setattr(module, "pickup_totals", spy_pickup_totals)
    unbilled_df = anomalies.unbilled_containers(spark_at_scale, site_dir)
    assert collect_rows(unbilled_df) == [(0, 7, 2, "5.00", "2025-04-01", 1)]
    assert input_counts == [2]


def test_duplicate_detection_partitions_scale_with_log_size(
    spark_at_scale, awkward, parts
):
    duplicates_df = anomalies.double_entered_pickups(spark_at_scale, awkward)
    plan = get_executed_plan(duplicates_df)
    assert count_shuffle_partitions(plan, "trash_can_id", "dump_date") >= parts
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert to_multiset(duplicates_df) == run_reference_sql(
        anomalies.double_entered_pickups, awkward
    )
