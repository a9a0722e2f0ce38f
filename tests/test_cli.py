"""Tests for running reports and jobs from the command line."""

from datetime import date

import pytest

from binledger.catalog import all_jobs
from binledger.cli import main
from binledger.reports.billing import cost_share_strict
from binledger.sources.store import Store


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_streaming_job_publishes_to_store_and_prints_result(
    spark, awkward, out, capsys
):
    main(["stream_monthly_bills", awkward, "--out-dir", out, "--files-per-batch", "1"])
    assert "live_bills" in Store(spark, out).latest().tables
    assert "|bill" in capsys.readouterr().out


def test_reports_default_to_current_date(spark, site, out):
    pickups = [(1, date.today(), 1, "7.00"), (2, "2025-04-02", 1, "1.00")]
    site_dir = site(
        companies=[(1,)],
        trash_cans=[(1,)],
        trash_cans_companies=[(1, 1)],
        coming_out=pickups,
    )
    main(["monthly_bills", site_dir, "--result-dir", out])
    assert spark.read.parquet(out).first().bill == 7
