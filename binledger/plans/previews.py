"""Dry runs of the write rules on stored rows and pending messages. Nothing is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from binledger.operators.attribution import get_valid_links
from binledger.operators.inserts import (
    apply_defaults,
    assign_ids,
    fill_default_hazard_class,
    insert_rows,
)
from binledger.operators.onboarding import (
    error_message,
    validate_requests,
    reject_duplicate_tax_ids,
)
from binledger.operators.pickup_feed import (
    PAYLOAD_COLUMNS,
    is_op,
    validate_messages,
    parse_messages,
)
from binledger.operators.pricing import price_pickups
from binledger.operators.screening import accepted
from binledger.operators.skew import skew_join
from binledger.schema import CONTAINERS
from binledger.sources.feeds import get_pending_messages, get_pending_master_changes
from binledger.sources.scratch import stage
from binledger.sources.tables import Source, read_tables


def declared_hazards(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tenant's declared waste types, filling null hazard classes with the default."""
    tables = read_tables(spark, source)
    catalogue = fill_default_hazard_class(tables["type_of_waste"])
    declared = skew_join(
        get_valid_links(tables, "waste_companies", "companies"), catalogue, "waste_id"
    )
    return declared.select("company_id", "waste_id", "fkko_num", "hazard_class")


def repriced_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full pickup log repriced at the current tariffs."""
    tables = read_tables(spark, source)
    return price_pickups(tables, tables["coming_out"])


def completed_container_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending container inserts, unvalidated, with defaults for omitted columns."""
    inserts = get_pending_master_changes(
        read_tables(spark, source), "insert", "trash_cans"
    )
    with_defaults = apply_defaults(
        CONTAINERS, inserts.drop("updated_at"), col("sent_at")
    )
    return with_defaults.select("seq", *CONTAINERS.columns)


def provisional_container_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the id each pending container insert would get if all of them were accepted."""
    tables = read_tables(spark, source)
    inserts = stage(
        get_pending_master_changes(tables, "insert", "trash_cans").select(
            "seq", "trash_can_id"
        )
    )
    return assign_ids(tables["trash_cans"], inserts, "trash_can_id", gapless=True)


def log_with_new_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pickup log with all valid feed inserts appended as a single statement."""
    tables = read_tables(spark, source)
    valid = accepted(
        validate_messages(
            tables, get_pending_messages(tables, "pickup_feed", is_op("insert"))
        )
    )
    rows = parse_messages(valid).select("seq", "set_columns", *PAYLOAD_COLUMNS)
    return insert_rows(tables, "coming_out", rows, localtimestamp())["coming_out"]


def request_refusals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rejection ``message`` for each pending company request, or null if it is valid."""
    tables = read_tables(spark, source)
    validated = reject_duplicate_tax_ids(
        validate_requests(tables, get_pending_messages(tables, "company_requests"))
    )
    return validated.select("seq", error_message().alias("message"))
