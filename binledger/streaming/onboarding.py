"""Streaming job that onboards companies as their requests arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from binledger.operators.onboarding import (
    validate_requests,
    build_insert_rows,
    reject_duplicate_tax_ids,
    with_company_ids,
)
from binledger.operators.screening import accepted
from binledger.schema import JOURNALS
from binledger.sources.feeds import filter_unprocessed
from binledger.sources.scratch import stage
from binledger.sources.store import Division, Draft
from binledger.sources.tables import Source, read_tables, run_concurrently, union_all
from binledger.streaming.runner import (
    CATCH_UP,
    Pace,
    stream_table,
    read_matching_partitions,
)

_OUTCOMES = JOURNALS["company_requests"].name
_BY_TAX_ID_BUCKET = Division("bucket", "pmod(hash(coalesce(inn, seq)), 32)")
_BY_DAY_CREATED = Division("day", "to_date(created_at)")


def stream_onboard_companies(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Store each new company with its leader and lease, and return the accepted requests.

    Requests are deduplicated by tax id, keeping the lowest ``seq`` even if it arrives last. The
    superseded company is deleted from all three tables in the same release, and its outcome in the
    journal is updated. The journal is bucketed by tax id, and a micro-batch reads only the buckets
    it affects.
    """
    tables = read_tables(spark, source)

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        state = read_matching_partitions(draft, batch, _BY_TAX_ID_BUCKET, _OUTCOMES)
        new_df = stage(
            validate_requests(
                tables, filter_unprocessed("company_requests", batch, tables, state)
            )
        )
        existing_df = accepted(
            state[_OUTCOMES] if _OUTCOMES in state else new_df.limit(0)
        )
        conflicting_df = existing_df.join(
            accepted(new_df).select("inn").distinct(), "inn", "left_semi"
        )
        outcomes = stage(
            with_company_ids(
                tables, reject_duplicate_tax_ids(union_all([new_df, conflicting_df]))
            )
        )
        # Remove superseded companies by deleting the rows each request would insert if accepted.
        all_accepted_df = outcomes.withColumn("reason", lit(None).cast("string"))
        rows_to_delete = build_insert_rows(with_company_ids(tables, all_accepted_df))
        writes = [
            partial(
                draft.upsert,
                name,
                df,
                ["company_id"],
                _BY_DAY_CREATED,
                rows_to_delete[name],
            )
            for name, df in build_insert_rows(outcomes).items()
        ]
        writes.append(
            partial(draft.upsert, _OUTCOMES, outcomes, ["seq"], _BY_TAX_ID_BUCKET)
        )
        run_concurrently(writes)

    onboarded = stream_table(
        "onboarding", tables, "company_requests", out_dir, apply_batch, pace
    )
    requests = accepted(onboarded[_OUTCOMES]).select("seq", "company_id")
    return requests.join(onboarded.nested_companies, "company_id").select(
        "seq",
        "company_id",
        "inn",
        "short_name",
        col("leader.full_name").alias("leader"),
        col("lease.num").alias("contract"),
        "lease.start_date",
    )
