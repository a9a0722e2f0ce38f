"""Job that processes pending tenant onboarding requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from binledger.operators.onboarding import (
    validate_requests,
    build_insert_rows,
    reject_duplicate_tax_ids,
    get_request_statuses,
    with_company_ids,
)
from binledger.sources.feeds import get_pending_messages, record
from binledger.sources.tables import Source, next_state, read_tables, run_concurrently


def onboard_companies(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Create each requested company with its leader and lease, and return each request's status.

    The three tables are published atomically, so readers never see a partially created company.
    """
    tables = read_tables(spark, source)
    validated_df = reject_duplicate_tax_ids(
        validate_requests(tables, get_pending_messages(tables, "company_requests"))
    )
    with next_state(tables.unnested(), out_dir, "onboard companies") as draft:
        requests_df = with_company_ids(
            tables, record(draft, "company_requests", validated_df)
        )
        run_concurrently(
            partial(draft.append, name, df)
            for name, df in build_insert_rows(requests_df).items()
        )
    return get_request_statuses(requests_df)
