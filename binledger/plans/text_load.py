"""Jobs that load or append to a table from text files with positional fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from binledger.operators.inserts import prepare_inserts, validate_inserts
from binledger.operators.pickup_feed import reject_failed_batches
from binledger.operators.screening import (
    accepted,
    reject,
    reject_duplicates,
    reject_uncastable,
    require_accepted,
    cast_to_schema,
)
from binledger.schema import LOAD_HEADER, LOAD_JOURNAL, TABLES
from binledger.sources.scratch import stage
from binledger.sources.store import Store
from binledger.sources.tables import (
    TableDelta,
    Tables,
    next_state,
    read_tables,
    union_all,
)
from binledger.sources.text import parse_lines, read_text


def load_from_text(
    spark: SparkSession, source: str, table: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the text files at ``source`` as a typed table, without altering any value.

    Any malformed line raises ``RuleViolation`` and nothing is published. Limits and key constraints
    are validated separately by ``build_site_dataset``.
    """
    table_def = TABLES[table]
    rows = cast_to_schema(
        table_def,
        reject_uncastable(table_def, read_text(spark, source, table_def.columns)),
    )
    destination = when(isnull("reason"), table).otherwise("malformed")
    with Store(spark, out_dir).publish() as draft:
        draft.split(
            rows, destination, {table: table_def.columns, "malformed": rows.columns}
        )
        require_accepted(draft.take("malformed"), f"load {table} from {source}")
        return draft.read(table)


def append_from_text(
    spark: SparkSession, source: str, table: str, files: str
) -> DataFrame:
    """Append records from text files to a stored table, enforcing all of its write rules.

    Each line holds ``seq``, ``batch_id``, ``sent_at`` and then the table's columns. Omitted values
    get their defaults, missing ids are assigned in ``seq`` order, and pickups are priced. Invalid
    records are ``refused``, and other records in this load with the same ``batch_id`` are
    ``rolled_back``. Every line is recorded in ``load_journal``, so reloading it is idempotent.

    Returns ``seq``, ``status``, ``reason`` and the stored ``row_id`` of each distinct line.
    """
    tables = read_tables(spark, source)
    table_def = tables.held_definition(table)
    is_target_table = col("table_name") == table
    new_lines = lines = spark.read.text(files).toDF("line").distinct()
    previous_entries = []
    if (
        LOAD_JOURNAL in tables
        and not (journal := tables[LOAD_JOURNAL].filter(is_target_table)).isEmpty()
    ):
        new_lines = lines.join(journal, "line", "left_anti")
        previous_entries.append(journal.join(lines, "line", "left_semi"))
    validated = stage(_validate_records(tables, table, new_lines))
    inserted = stage(prepare_inserts(tables, table, accepted(validated), gapless=True))
    row_id = col(table_def.serial) if table_def.serial else lit(None).cast("bigint")
    entries = union_all(
        [
            inserted.select("seq", "line", row_id.alias("row_id")),
            validated.filter(isnotnull("reason")).select("seq", "line", "reason"),
        ]
    )
    if not inserted.isEmpty():
        tables = tables.amend(TableDelta(table, inserted.select(table_def.columns)))
    with next_state(tables, source, f"append to {table}") as draft:
        new_entries = draft.append(
            LOAD_JOURNAL, entries.withColumn("table_name", lit(table))
        )
    reason = col("reason")
    status = when(reason.isNull(), "inserted").when(reason == "rolled_back", reason)
    outcomes = union_all([new_entries, *previous_entries])
    return outcomes.select(
        "seq", status.otherwise("refused").alias("status"), "reason", "row_id"
    )


def _validate_records(tables: Tables, table: str, lines: DataFrame) -> DataFrame:
    records = parse_lines(lines, [*LOAD_HEADER.columns, *TABLES[table].columns])
    # The supplied amount is never used, so it needs no validation.
    records = cast_to_schema(LOAD_HEADER, reject_uncastable(LOAD_HEADER, records)).drop(
        "total_amount"
    )
    seq_error = when(coalesce(col("seq") <= 0, lit(True)), "seq:not_positive")
    records = stage(reject(records, seq_error))
    serial_column = TABLES[table].serial
    if serial_column and records.filter(isnotnull(serial_column)).isEmpty():
        # Records without an id cannot collide, so skip the lookup against stored ids.
        records = records.drop(serial_column)
    records = reject_duplicates(records, [col("seq")], col("line"), "seq:duplicate")
    return reject_failed_batches(
        stage(validate_inserts(tables, table, records, col("sent_at")))
    )
