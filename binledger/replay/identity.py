"""Track the mapping from ids to row numbers over time.

A *move* changes a row's id from ``from_id`` to ``to_id``. A rekey has both ids, a delete only
``from_id``, and an insert with an explicit id only ``to_id``. A move succeeds if, at its turn,
``from_id`` is in use and ``to_id`` is available.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from binledger.operators.cascades import apply_rekeys, without_rows
from binledger.operators.graph import resolve_chains
from binledger.operators.inserts import get_max_id
from binledger.operators.ordered import OrderedScan, as_of_join, preceding_last
from binledger.operators.screening import accepted, reject
from binledger.operators.skew import skew_join
from binledger.replay.timeline import in_turn_order, is_change
from binledger.schema import TABLES
from binledger.sources.scratch import stage
from binledger.sources.tables import Tables, union_all

_MOVE_COLUMNS = [
    "seq",
    "turn",
    "from_id",
    "to_id",
    "new_row",
    "from_id_stored",
    "to_id_stored",
]
_PASSES_PER_POINTER_JUMP = 3


def generate_row_number(tables: Tables, name: str, changes: DataFrame) -> Column:
    """Generate a row number for an insert, greater than every stored or requested id."""
    key = TABLES[name].serial
    insert_ids = changes.filter(is_change(name, "insert")).select(key)
    rekey_ids = changes.filter(is_change(name, "rekey")).select(
        col(f"new_{key}").alias(key)
    )
    return col("seq") + get_max_id(key, tables[name], insert_ids, rekey_ids)


def resolve_moves(tables: Tables, name: str, messages: DataFrame) -> DataFrame:
    """Return the requested moves, each with the affected ``row`` or a rejection ``reason``.

    Moves that share no id with another move are validated directly against the stored ids. The rest
    are initially assumed to succeed. Each pass revalidates them against the assumed outcomes of
    earlier moves, correcting at least the earliest wrong outcome, until convergence. Resolving whole
    chains periodically avoids needing one pass per rekey to propagate a failure along a long chain.
    """
    requested = stage(_flag_dependent_moves(stage(_as_moves(tables, name, messages))))
    moves = requested.filter("entangled")
    scan = OrderedScan(_get_move_endpoints(moves), ["id"], ["turn"])
    for pass_number in count(1):
        moves = stage(_validate_dependent_moves(scan, moves))
        converged = moves.filter("outcome_changed").isEmpty()
        if converged or pass_number % _PASSES_PER_POINTER_JUMP == 0:
            moves = stage(_resolve_move_chains(moves))
        if converged:
            return union_all(
                [moves, _validate_independent_moves(requested.filter("NOT entangled"))]
            )


def build_id_history(tables: Tables, name: str, moves: DataFrame) -> DataFrame:
    """Return ``(id, turn, holder)`` per id assignment change; ``holder.row`` is null on release."""
    key = TABLES[name].serial
    stored_ids = tables[name].select(col(key).alias("id"), col(key).alias("row"))
    id_changes = _get_move_endpoints(accepted(moves)).withColumn(
        "row", when(col("arrives"), col("row"))
    )
    return union_all([id_changes, stored_ids]).select(
        "id", "turn", struct("row").alias("holder")
    )


def with_row_number(messages: DataFrame, id_history: DataFrame, key: str) -> DataFrame:
    """Add the ``row`` that each message's id maps to as of its turn, or null if unassigned."""
    keyed_history = id_history.withColumnRenamed("id", key)
    joined = as_of_join(
        messages.filter(isnotnull(key)), keyed_history, key, ["turn"], ["holder"]
    )
    resolved = joined.withColumn("row", col("holder.row")).drop("holder")
    return union_all([resolved, messages.filter(isnull(key))])


def key_by_row_number(updates: DataFrame, key: str) -> DataFrame:
    """Return the accepted updates, keyed by their resolved ``row`` and sequenced by ``turn``."""
    return in_turn_order(accepted(updates)).withColumn(key, col("row"))


def get_final_states(moves: DataFrame) -> DataFrame:
    """Return each moved row's ``final_id``, or its ``deleted_at`` turn if it was deleted."""
    final_id = max_by("to_id", "turn")
    deleted_at = when(final_id.isNull(), F.max("turn")).alias("deleted_at")
    return accepted(moves).groupBy("row").agg(final_id.alias("final_id"), deleted_at)


def apply_final_states(tables: Tables, name: str, final_states: DataFrame) -> Tables:
    """Apply deletes and replace row numbers with final ids, cascading both to dependent tables."""
    key = TABLES[name].serial
    id_mapping = final_states.select(
        col("row").alias(key), col("final_id").alias(f"new_{key}")
    )
    deleted = id_mapping.filter(isnull(f"new_{key}")).select(key)
    return apply_rekeys(without_rows(tables, name, deleted), name, id_mapping.dropna())


def _as_moves(tables: Tables, name: str, messages: DataFrame) -> DataFrame:
    key, op = TABLES[name].serial, col("op")
    row_id, new_id = col(key), col(f"new_{key}")
    is_invalid_rekey = (op == "rekey") & (
        new_id.isNull() | (new_id < 0) | (new_id == row_id)
    )
    moves = messages.select(
        "seq",
        "turn",
        when(op != "insert", row_id).alias("from_id"),
        when(op == "insert", row_id).when(op == "rekey", new_id).alias("to_id"),
        "new_row",
        when(row_id.isNull(), "not_found")
        .when(is_invalid_rekey, "bad_id")
        .alias("reason"),
    )
    for id_column in ("from_id", "to_id"):
        stored_ids = tables[name].select(
            col(key).alias(id_column), lit(True).alias(f"{id_column}_stored")
        )
        moves = skew_join(moves, stored_ids, id_column, "left")
    return moves


def _get_move_endpoints(moves: DataFrame) -> DataFrame:
    """Explode each move into one row per non-null id, with ``arrives`` true for ``to_id``."""
    endpoints = [
        struct(
            col(id_column).alias("id"),
            lit(id_column == "to_id").alias("arrives"),
            col(f"{id_column}_stored").alias("is_stored"),
        )
        for id_column in ("from_id", "to_id")
    ]
    return moves.select("*", inline(array(*endpoints))).filter(isnotnull("id"))


def _flag_dependent_moves(moves: DataFrame) -> DataFrame:
    """Flag well-formed moves that share an id with another well-formed move."""
    shared_ids = (
        _get_move_endpoints(accepted(moves)).groupBy("id").count().filter("count > 1")
    )
    for id_column in ("from_id", "to_id"):
        moves = skew_join(
            moves, shared_ids.toDF(id_column, f"{id_column}_uses"), id_column, "left"
        )
    is_dependent = isnull("reason") & isnotnull(coalesce("from_id_uses", "to_id_uses"))
    return moves.select(*_MOVE_COLUMNS, "reason", is_dependent.alias("entangled"))


def _validate_independent_moves(moves: DataFrame) -> DataFrame:
    is_missing = isnotnull("from_id") & isnull("from_id_stored")
    validated = reject(
        moves, when(is_missing, "not_found").when(col("to_id_stored"), "duplicate")
    )
    return validated.select(
        *_MOVE_COLUMNS, _initial_row_number().alias("row"), "reason"
    )


def _initial_row_number() -> Column:
    """Return the row number for a move with no predecessor, or null if it was rejected."""
    return when(isnull("reason"), coalesce("from_id", "new_row"))


def _validate_dependent_moves(scan: OrderedScan, moves: DataFrame) -> DataFrame:
    """Validate each move against the latest preceding successful move on each of its ids.

    ``brought_by`` is the ``seq`` of the predecessor move that assigned ``from_id`` to the row.
    """
    successful_move = when(isnull("reason"), struct("seq", "arrives"))
    is_assigned = coalesce("last.arrives", "is_stored", lit(False))
    is_destination = col("arrives")
    reason = when(bool_or(~is_destination & ~is_assigned), "not_found").when(
        bool_or(is_destination & is_assigned), "duplicate"
    )
    return (
        scan.preceding(_get_move_endpoints(moves), last=preceding_last(successful_move))
        .groupBy(_MOVE_COLUMNS)
        .agg(
            reason.alias("verdict"),
            F.max(when(~is_destination, col("last.seq"))).alias("brought_by"),
            (reason.isNull() != bool_or(isnull("reason"))).alias("outcome_changed"),
        )
        .withColumnRenamed("verdict", "reason")
    )


def _resolve_move_chains(moves: DataFrame) -> DataFrame:
    """Propagate each chain root's row number to its moves, or reject them if the root failed."""
    edges = accepted(moves).select(
        col("seq").alias("node"), col("brought_by").alias("next")
    )
    roots = resolve_chains(edges.dropna()).select(col("node").alias("seq"), "end")
    initial_rows = moves.select(
        col("seq").alias("first"), _initial_row_number().alias("row")
    )
    moves_with_root = moves.join(roots, "seq", "left").withColumn(
        "first", coalesce("end", "seq")
    )
    resolved = reject(
        skew_join(moves_with_root, initial_rows, "first"),
        when(isnull("row"), "not_found"),
    )
    return resolved.select(*_MOVE_COLUMNS, "row", "reason")
