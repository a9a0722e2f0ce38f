"""Streaming jobs that process inserts from the pickup feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    floor,
    isnotnull,
    lit,
    weekday,
)

from binledger.functions.dates import wall_clock_seconds
from binledger.functions.money import total_or_zero
from binledger.operators.attribution import containers, is_recyclable
from binledger.operators.pickup_feed import (
    is_op,
    validate_messages,
    extract_new_pickups,
)
from binledger.operators.pricing import price_pickups
from binledger.operators.screening import accepted, reject_not_found
from binledger.operators.skew import skew_join
from binledger.sources.feeds import record, filter_unprocessed
from binledger.sources.scratch import stage
from binledger.sources.store import Division, Draft, distinct_values
from binledger.sources.tables import Source, Tables, read_tables, get_release_tables
from binledger.streaming.runner import CATCH_UP, Pace, add_to_totals, stream_table

# A longer gap between two pickups at a workshop ends the session (one collection visit).
SESSION_GAP = timedelta(minutes=30)

_BY_WEEK = Division("week_start")
_BY_FIRST_DAY = Division("day", "to_date(first_at)")


def stream_ingest_pickups(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate, price and store each new pickup exactly once, and return all ingested pickups.

    Inserts are validated independently. Invalid ones are quarantined in the journal with their
    rejection reason.
    """
    tables = read_tables(spark, source)

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        priced_df = price_pickups(tables, _ingest_valid_pickups(draft, tables, batch))
        columns = ["seq", "dump_date", "trash_can_id", "total_amount", "is_paid"]
        draft.append("ingested_pickups", priced_df.select(columns))

    return stream_table("ingest", tables, "pickup_feed", out_dir, apply_batch, pace)[
        "ingested_pickups"
    ]


def stream_workshop_volumes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update each workshop's weekly pickup count, volume and recyclable volume."""
    tables = read_tables(spark, source)
    week_start = date_sub("dump_date", weekday("dump_date"))

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        dated_pickups = _ingest_valid_pickups(draft, tables, batch).filter(
            isnotnull("dump_date")
        )
        weekly_totals = (
            _join_workshops(tables, dated_pickups)
            .groupBy("workshop_id", week_start.alias("week_start"))
            .agg(
                count("*").alias("pickups"),
                total_or_zero("value").alias("volume"),
                total_or_zero("value", is_recyclable()).alias("recyclable_volume"),
            )
        )
        add_to_totals(
            draft,
            "weekly_volumes",
            weekly_totals,
            ["workshop_id", "week_start"],
            _BY_WEEK,
        )

    return stream_table("volumes", tables, "pickup_feed", out_dir, apply_batch, pace)[
        "weekly_volumes"
    ]


def stream_collection_rounds(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize the reported pickups into collection visits per workshop, based on ``sent_at``.

    A late message may extend a stored visit, or merge two visits into one. A micro-batch reads
    only the day partitions near its own event times.
    """
    tables = read_tables(spark, source)
    table_name = "collection_rounds"
    key = ["workshop_id", "first_at"]

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        validated_df = reject_not_found(
            tables, "trash_cans", _get_new_inserts(draft, tables, batch)
        )
        spans = _aggregate_time_slots(
            _join_workshops(
                tables, accepted(record(draft, "pickup_feed", validated_df))
            )
        )
        candidate_visits = None
        if table_name in draft.tables:
            spans = stage(spans)
            days = _get_candidate_start_days(spans, draft.notes["longest_visit_days"])
            candidate_visits = stage(
                _filter_candidate_visits(draft.read_divisions(table_name, days), spans)
            )
        visits = stage(
            _merge_spans(
                spans
                if candidate_visits is None
                else spans.unionByName(candidate_visits)
            )
        )
        draft.upsert(table_name, visits, key, _BY_FIRST_DAY, removed=candidate_visits)
        max_visit_days = (
            visits.agg(F.max(datediff("last_at", "first_at"))).first()[0] or 0
        )
        draft.notes["longest_visit_days"] = max(
            max_visit_days, draft.notes.get("longest_visit_days", 0)
        )

    return stream_table("visits", tables, "pickup_feed", out_dir, apply_batch, pace)[
        table_name
    ]


def _get_new_inserts(draft: Draft, tables: Tables, batch: DataFrame) -> DataFrame:
    return filter_unprocessed(
        "pickup_feed", batch.filter(is_op("insert")), tables, get_release_tables(draft)
    )


def _ingest_valid_pickups(draft: Draft, tables: Tables, batch: DataFrame) -> DataFrame:
    validated_df = validate_messages(tables, _get_new_inserts(draft, tables, batch))
    return extract_new_pickups(accepted(record(draft, "pickup_feed", validated_df)))


def _join_workshops(tables: Tables, pickups: DataFrame) -> DataFrame:
    return skew_join(
        pickups, containers(tables).filter(isnotnull("workshop_id")), "trash_can_id"
    )


def _aggregate_time_slots(pickups: DataFrame) -> DataFrame:
    """Aggregate pickups into spans per workshop and tumbling window of length ``SESSION_GAP``.

    Pickups in one window always belong to the same visit. This limits each workshop to a few dozen
    spans per day, regardless of its pickup count.
    """
    slot = floor(wall_clock_seconds(col("sent_at")) / SESSION_GAP.total_seconds())
    spans = pickups.groupBy("workshop_id", slot.alias("slot")).agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        count("*").alias("pickups"),
        total_or_zero("value").alias("volume"),
    )
    return spans.drop("slot")


def _get_candidate_start_days(spans: DataFrame, max_visit_days: int) -> set[date]:
    """Return the possible start days of stored visits that could merge with any of the spans."""
    days = distinct_values(_BY_FIRST_DAY.add_to(spans), _BY_FIRST_DAY.column)
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-max_visit_days - 1, 2)
    }


def _filter_candidate_visits(stored_visits: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the stored visits that could merge with new spans from the same workshop."""
    time_bounds = spans.groupBy("workshop_id").agg(
        (F.min("first_at") - lit(SESSION_GAP)).alias("reach_from"),
        (F.max("last_at") + lit(SESSION_GAP)).alias("reach_to"),
    )
    overlapping_df = stored_visits.join(time_bounds, "workshop_id").filter(
        (col("last_at") >= col("reach_from")) & (col("first_at") <= col("reach_to"))
    )
    return overlapping_df.select(spans.columns)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each workshop's spans that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy("workshop_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("first_at") > previous_end + lit(SESSION_GAP)
        )
        .withColumn("visit", count_if("after_pause").over(window))
        .groupBy("workshop_id", "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("pickups").alias("pickups"),
            total_or_zero("volume").alias("volume"),
        )
        .drop("visit")
    )
