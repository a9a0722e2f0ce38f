"""Atomically create a company, its leader and its lease under one new id.

Requests are validated before anything is written, so no rollback is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    substring_index,
    when,
)

from binledger.functions.dates import TimestampLike, to_timestamp_column
from binledger.operators.inserts import apply_defaults
from binledger.operators.screening import (
    accepted,
    first_violation,
    reject,
    reject_duplicates,
    reject_existing,
    cast_to_schema,
    build_value_rules,
)
from binledger.schema import COMPANIES, COMPANY_REQUESTS, LEADERS, LEASES
from binledger.sources.scratch import stage
from binledger.sources.tables import Tables

# The standard SQLSTATE for each rule that a request can violate, in order of precedence.
ERROR_CODES = {
    "too_long": "22001",
    "negative": "22003",
    "bad_bit": "22003",
    "bad_date": "22007",
    "duplicate": "23000",
}
DUPLICATE_TAX_ID = "inn:duplicate"


def add_companies(
    tables: Tables, requests: DataFrame, now: TimestampLike
) -> tuple[Tables, DataFrame]:
    """Apply valid ``requests``; return the updated tables and :func:`get_request_statuses` for all.

    ``requests`` has a positive, unique ``seq`` and any other columns of ``company_requests``.
    """
    requests = apply_defaults(
        COMPANY_REQUESTS, requests.withColumn("sent_at", to_timestamp_column(now)), now
    )
    requests_with_ids = stage(
        with_company_ids(
            tables, reject_duplicate_tax_ids(validate_requests(tables, requests))
        )
    )
    flat_tables = tables.unnested()
    updated = {
        name: flat_tables[name].unionByName(df)
        for name, df in build_insert_rows(requests_with_ids).items()
    }
    return flat_tables.replace(updated), get_request_statuses(requests_with_ids)


def reject_malformed(requests: DataFrame) -> DataFrame:
    """Reject requests with a value that is invalid for its declared type."""
    rules = build_value_rules(COMPANY_REQUESTS, requests)
    return reject(
        requests,
        first_violation(sorted(rules, key=lambda r: ERROR_CODES.get(r.rule, ""))),
    )


def validate_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Reject requests that are malformed or use the tax id of an existing company."""
    tax_ids = tables["companies"].select("inn").distinct()
    return reject_existing(
        reject_malformed(requests), col("inn"), tax_ids, DUPLICATE_TAX_ID
    )


def reject_duplicate_tax_ids(validated: DataFrame) -> DataFrame:
    """Accept the valid request with the lowest ``seq`` per tax id and reject its duplicates."""
    return reject_duplicates(validated, [col("inn")], col("seq"), DUPLICATE_TAX_ID)


def with_company_ids(tables: Tables, validated: DataFrame) -> DataFrame:
    """Set each accepted request's ``company_id`` to the maximum existing id plus ``seq``."""
    company_id = col("seq").cast("bigint") + tables.highest_id("companies")
    return validated.withColumn("company_id", when(isnull("reason"), company_id))


def build_insert_rows(requests_with_ids: DataFrame) -> dict[str, DataFrame]:
    """Build company, leader and lease rows from accepted requests, timestamped with ``sent_at``."""
    requests = cast_to_schema(COMPANY_REQUESTS, accepted(requests_with_ids))
    sources = {
        COMPANIES: requests.withColumnRenamed("c_full_name", "full_name"),
        LEADERS: requests.withColumnRenamed("l_full_name", "full_name"),
        LEASES: requests,
    }
    return {
        table.name: apply_defaults(table, df, col("sent_at")).select(table.columns)
        for table, df in sources.items()
    }


def error_code() -> Column:
    """Return the SQLSTATE for a request's rejection ``reason``, or null if it was accepted."""
    rule = substring_index("reason", ":", -1)
    return coalesce(*(when(rule == name, code) for name, code in ERROR_CODES.items()))


def error_message() -> Column:
    """Return the error message for a rejected request, or null if it was accepted."""
    return concat(
        lit("Refused with code "), error_code(), lit(" ("), "reason", lit(")")
    )


def get_request_statuses(requests_with_ids: DataFrame) -> DataFrame:
    """Return each request's status, with its new ``company_id`` or its error ``code``."""
    status = coalesce(error_message(), lit("ok")).alias("tran_result")
    return requests_with_ids.select(
        "seq", "company_id", error_code().alias("code"), status
    )
