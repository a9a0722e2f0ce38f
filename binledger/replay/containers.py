"""Compute the history of containers and of the workshops and categories they reference."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from binledger.operators.inserts import reject_invalid_rows
from binledger.operators.ordered import OrderedScan
from binledger.operators.screening import accepted, reject
from binledger.operators.updates import is_sent, reject_invalid_values, trace_updates
from binledger.replay.closings import (
    get_delete_requests,
    reject_after_delete,
    resolve_deletes,
    get_container_references,
)
from binledger.replay.identity import (
    key_by_row_number,
    get_final_states,
    generate_row_number,
    resolve_moves,
    build_id_history,
    with_row_number,
)
from binledger.replay.timeline import is_change
from binledger.schema import CONTAINERS
from binledger.sources.scratch import stage
from binledger.sources.tables import Tables, union_all

_NAME, _KEY = CONTAINERS.name, CONTAINERS.serial
_TRACKED_COLUMNS = ["category_id", "value", "workshop_id"]


class ContainerHistory(NamedTuple):
    """Change history of the containers, keyed by row number.

    Attributes:
        writes: inserts and updates after value validation.
        moves: resolved deletes, rekeys and inserts with an explicit id.
        rows: the initial state of every stored or inserted container.
        updates: updates that passed validation, each with its ``row`` or a rejection ``reason``.
        versions: ``before`` and ``after`` states for each container insert, update or delete.
    """

    writes: DataFrame
    moves: DataFrame
    rows: DataFrame
    updates: DataFrame
    versions: DataFrame


def provisional_history(tables: Tables, changes: DataFrame) -> ContainerHistory:
    """Build the container history, assuming no workshop or category is deleted."""
    return _build_history(tables, changes, stage(_check_values(tables, changes)))


def resolve_history_and_deletes(
    tables: Tables,
    changes: DataFrame,
    history: ContainerHistory,
    other_references: DataFrame,
) -> tuple[ContainerHistory, DataFrame]:
    """Return the final container history and the resolved deletes for fixed-id tables.

    The two are interdependent: a workshop can be deleted only while no container references it, and
    cannot be referenced afterwards. They are recomputed alternately until write outcomes converge.
    """
    validated_writes = history.writes
    delete_requests = stage(get_delete_requests(tables, changes))
    while True:
        references = union_all(
            [get_container_references(history.versions), other_references]
        )
        deletes = stage(resolve_deletes(delete_requests, references))
        writes = stage(_reject_deleted_parents(validated_writes, deletes))
        previous_outcomes = history.writes.select("seq", col("reason").alias("assumed"))
        changed_writes = writes.join(previous_outcomes, "seq").filter(
            isnull("reason") != isnull("assumed")
        )
        changed_count, changed_id_count = changed_writes.agg(
            count("*"), count_if(_is_insert_with_id())
        ).first()
        if not changed_count:
            return history._replace(writes=writes), deletes
        history = _build_history(
            tables, changes, writes, None if changed_id_count else history.moves
        )


def _build_history(
    tables: Tables,
    changes: DataFrame,
    writes: DataFrame,
    moves: DataFrame | None = None,
) -> ContainerHistory:
    valid_writes = accepted(writes)
    if moves is None:
        move_requests = [
            valid_writes.filter(_is_insert_with_id()),
            changes.filter(is_change(_NAME, "delete", "rekey")),
        ]
        moves = resolve_moves(tables, _NAME, union_all(move_requests))
    containers = _union_stored_and_inserted(tables, valid_writes, moves)
    updates = with_row_number(
        valid_writes.filter(col("op") == "update"),
        build_id_history(tables, _NAME, moves),
        _KEY,
    )
    updates = stage(reject(updates, when(isnull("row"), "not_found")))
    versions = _build_versions(
        containers, key_by_row_number(updates, _KEY), get_final_states(moves)
    )
    return ContainerHistory(writes, moves, containers, updates, versions)


def _is_insert_with_id() -> Column:
    return (col("op") == "insert") & isnotnull(_KEY)


def _check_values(tables: Tables, changes: DataFrame) -> DataFrame:
    inserts = changes.filter(is_change(_NAME, "insert")).drop("updated_at")
    inserts = reject_invalid_rows(tables, _NAME, inserts, col("sent_at"))
    updates = reject_invalid_values(
        tables, _NAME, changes.filter(is_change(_NAME, "update"))
    )
    numbered_inserts = inserts.withColumn(
        "new_row", generate_row_number(tables, _NAME, changes)
    )
    return union_all([numbered_inserts, updates])


def _reject_deleted_parents(writes: DataFrame, deletes: DataFrame) -> DataFrame:
    for field in CONTAINERS.foreign_keys:
        referenced_id = when(is_sent(field.name), col(field.name))
        writes = reject_after_delete(
            writes, deletes, field.parent, referenced_id, f"{field.name}:unknown"
        )
    return writes


def _union_stored_and_inserted(
    tables: Tables, writes: DataFrame, moves: DataFrame
) -> DataFrame:
    rejected_moves = moves.filter(isnotnull("reason"))
    inserted = writes.filter(col("op") == "insert").join(
        rejected_moves, "seq", "left_anti"
    )
    numbered_inserts = inserted.withColumn(_KEY, col("new_row")).select(
        *CONTAINERS.columns, "turn"
    )
    return union_all([numbered_inserts, tables[_NAME]])


def _build_versions(
    containers: DataFrame, updates: DataFrame, final_states: DataFrame
) -> DataFrame:
    update_versions = trace_updates(
        OrderedScan(updates, [_KEY], ["seq"]),
        containers,
        updates,
        _KEY,
        _TRACKED_COLUMNS,
    )
    initial_versions = containers.select(
        _KEY, "turn", struct(_TRACKED_COLUMNS).alias("after")
    )
    versions = stage(
        union_all(
            [update_versions.select(_KEY, "turn", "before", "after"), initial_versions]
        )
    )
    deleted = final_states.select(
        col("row").alias(_KEY), col("deleted_at").alias("turn")
    ).dropna()
    latest_versions = versions.groupBy(_KEY).agg(
        max_by("after", struct("turn")).alias("before")
    )
    return union_all([versions, latest_versions.join(deleted, _KEY)])
