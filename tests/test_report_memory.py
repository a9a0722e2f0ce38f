"""Tasks that build report rows from monthly totals use bounded memory as the pickup log grows."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from binledger import read_tables, write_tables
from binledger.operators.skew import skew_join
from binledger.plans.scheduled import keep_reports_current
from binledger.sources import sizes
from tests.executions import executed_plans, extract_operator_tree
from tests.sites import to_multiset, collect_rows


def test_totals_use_shuffled_hash_join_scaled_to_log_size(
    spark_at_scale, site, out, monkeypatch
):
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    rows_with_nulls = [
        (200, None, 1, "9.00", False),
        (201, days[0], None, "9.00", False),
        (202, days[0], 1),
    ]
    site_dir = site(
        companies=[(1,)],
        trash_cans=[(1, 1, "1.25")],
        trash_cans_companies=[(1, 1), (1, 1), (None, 1), (1, None)],
        coming_out=[(n, days[n % 3], 1, "2.50", True) for n in range(6)]
        + rows_with_nulls,
    )
    pickups_df = write_tables(read_tables(spark_at_scale, site_dir), out)["coming_out"]
    monkeypatch.setattr(
        sizes, "_PART_BYTES", sizes.estimate_input_bytes(pickups_df) // 20
    )
    with executed_plans(spark_at_scale) as plans:
        summary_df = keep_reports_current(
            spark_at_scale, out, f"{site_dir}/pickup_feed.parquet"
        )

    summary_rows = sorted(
        collect_rows(summary_df, "month", "report", "line_count", "total")
    )
    assert summary_rows == [(str(day), "bills", 1, "5.00") for day in days]
    assert to_multiset(read_tables(spark_at_scale, out)["coming_out"]) == to_multiset(
        pickups_df
    )
    (totals_plan,) = (plan for plan in plans if "partial_sum(" in plan)
    assert "ShuffledHashJoin" in extract_operator_tree(totals_plan)
    partition_counts = re.findall(
        r"hashpartitioning\(trash_can_id#\w+, (\d+)\), REPARTITION_BY_NUM", totals_plan
    )
    assert max(map(int, partition_counts)) >= 20


@pytest.mark.parametrize("hot_rows", [0, 500])
def test_hash_join_handles_null_duplicate_and_hot_keys(spark_at_scale, hot_rows):
    id_col = col("id")
    join_key = when(id_col < hot_rows, 7).when(id_col % 100 != 3, id_col % 300)
    fact_df = spark_at_scale.range(1000).select(join_key.alias("key"), id_col % 2)
    lookup_df = spark_at_scale.range(600).select(
        nullif(id_col % 200, lit(9)).alias("key"), "id"
    )
    assert to_multiset(
        skew_join(fact_df, lookup_df, "key", hashed=True)
    ) == to_multiset(fact_df.join(lookup_df, "key"))
