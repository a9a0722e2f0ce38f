"""A scheduled run avoids unnecessary shuffles of the pickup log and its aggregates."""

from datetime import date

from pyspark.sql import DataFrameWriter

from binledger import read_tables, write_tables
from binledger.plans.scheduled import keep_reports_current
from tests.sites import collect_rows


def test_reports_share_one_aggregation_pass_without_rebalancing(
    spark_at_scale, site, out, monkeypatch
):
    site_dir = site(
        companies=[(1,), (2,)],
        workshops=[(1,)],
        price_list=[(1, "Paper", "10.00")],
        trash_cans=[(1, 1, "1.25", 1), (2, 9, None, 1)],
        trash_cans_companies=[(1, 1), (1, 1), (2, 1), (2, 2), (2, 3), (8, 1)],
        coming_out=[
            (1, "2025-04-01", 1, "99999999.99", True),
            (2, "2025-04-02", 1, "-0.07", False),
            (3, "2025-03-02", 2, None, False),
            (4, "2025-03-02", 3, "5.00", False),
        ],
    )
    write_tables(read_tables(spark_at_scale, site_dir), out)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    feed_path = f"{site_dir}/pickup_feed.parquet"
    summary_df = keep_reports_current(spark_at_scale, out, feed_path, date(2025, 4, 30))
    assert sorted(
        collect_rows(summary_df, "month", "report", "line_count", "total")
    ) == [
        ("2025-03-01", "bills", 1, None),
        ("2025-03-01", "debt", 1, None),
        ("2025-03-01", "workshop_volumes", 1, None),
        ("2025-04-01", "bills", 2, "199999999.84"),
        ("2025-04-01", "debt", 2, "-0.14"),
        ("2025-04-01", "recycling", 1, "2.50"),
        ("2025-04-01", "workshop_volumes", 1, "2.50"),
    ]
    assert sum("sum(" in plan for plan in plans) == 1
    assert all("after#" in plan for plan in plans if "Rebalance" in plan)
