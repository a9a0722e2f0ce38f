"""Replay ``master_changes`` and ``company_requests`` onto all tables except the pickup log."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, when

from binledger.operators import onboarding
from binledger.operators.inserts import prepare_inserts, validate_inserts
from binledger.operators.screening import accepted, reject
from binledger.operators.skew import skew_join
from binledger.operators.updates import (
    apply_updates,
    is_sent,
    validate_updates,
    reject_invalid_values,
)
from binledger.replay import closings
from binledger.replay.containers import (
    ContainerHistory,
    provisional_history,
    resolve_history_and_deletes,
)
from binledger.replay.identity import (
    apply_final_states,
    key_by_row_number,
    get_final_states,
    generate_row_number,
    resolve_moves,
    build_id_history,
    with_row_number,
)
from binledger.replay.timeline import in_turn_order, is_change, with_turns
from binledger.schema import TABLES, WASTE_TYPES
from binledger.sources.feeds import record
from binledger.sources.scratch import stage
from binledger.sources.store import Draft
from binledger.sources.tables import Tables, save, run_concurrently, union_all


class EditResult(NamedTuple):
    """A master table after inserts and updates, and the validation results for its messages."""

    rows: DataFrame
    verdicts: list[DataFrame]


def replay_registers(draft: Draft, tables: Tables) -> None:
    """Write the final master tables, both journals, and the history needed to replay pickups."""
    changes = stage(with_turns(tables, "master_changes"))
    company_moves, history = run_concurrently(
        partial(step, tables, changes)
        for step in (_resolve_company_moves, provisional_history)
    )
    company_final_states = stage(get_final_states(company_moves))
    link_references = closings.get_link_references(tables, company_final_states)
    history, deletes = resolve_history_and_deletes(
        tables, changes, history, link_references
    )

    edit_tasks = {
        "companies": partial(_edit_companies, tables, changes, company_moves),
        "trash_cans": partial(_edit_containers, tables, history),
        "type_of_waste": partial(_edit_waste_types, tables, changes, deletes),
        "price_list": partial(
            _edit_fixed_id_table, tables, changes, deletes, "price_list"
        ),
    }
    validation_task = partial(_validate_requests, tables, changes, company_final_states)
    requests, *edit_results = run_concurrently([validation_task, *edit_tasks.values()])
    results_by_table = dict(zip(edit_tasks, edit_results))

    state = tables.replace(
        {name: result.rows for name, result in results_by_table.items()}
    )
    onboarded = onboarding.build_insert_rows(requests)
    state = state.replace(
        {
            name: state[name].unionByName(new_rows)
            for name, new_rows in onboarded.items()
        }
    )
    state = apply_final_states(state, "companies", company_final_states)
    state = apply_final_states(
        state,
        "trash_cans",
        draft.replace("container_fates", get_final_states(history.moves)),
    )
    state = closings.apply_deletes(state, deletes)

    output_tables = {
        name: df for name, df in state.unsaved.items() if name != "coming_out"
    }
    output_tables["container_tenures"] = build_id_history(
        tables, "trash_cans", history.moves
    )
    output_tables["container_versions"] = history.versions
    output_tables["price_versions"] = _build_price_versions(
        tables, *results_by_table["price_list"].verdicts
    )
    validation_results = [
        deletes,
        *(df for result in edit_results for df in result.verdicts),
    ]
    run_concurrently(
        [
            partial(save, draft, output_tables),
            partial(
                record,
                draft,
                "master_changes",
                _with_rejection_reasons(changes, validation_results),
            ),
            partial(record, draft, "company_requests", requests),
        ]
    )


def _resolve_company_moves(tables: Tables, changes: DataFrame) -> DataFrame:
    move_requests = changes.filter(is_change("companies", "delete", "rekey"))
    null_row_number = lit(None).cast("bigint")
    return resolve_moves(
        tables, "companies", move_requests.withColumn("new_row", null_row_number)
    )


def _edit_companies(tables: Tables, changes: DataFrame, moves: DataFrame) -> EditResult:
    updates = changes.filter(is_change("companies", "update"))
    resolved = with_row_number(
        updates, build_id_history(tables, "companies", moves), "company_id"
    )
    resolved = reject(resolved, when(isnull("row"), "not_found"))
    validated = stage(reject_invalid_values(tables, "companies", resolved))
    return EditResult(
        apply_updates(tables, "companies", key_by_row_number(validated, "company_id")),
        [validated, moves],
    )


def _edit_containers(tables: Tables, history: ContainerHistory) -> EditResult:
    with_inserts = tables.replace({"trash_cans": history.rows.drop("turn")})
    updated = apply_updates(
        with_inserts, "trash_cans", key_by_row_number(history.updates, "trash_can_id")
    )
    return EditResult(updated, [history.writes, history.updates, history.moves])


def _edit_fixed_id_table(
    tables: Tables, changes: DataFrame, deletes: DataFrame, name: str
) -> EditResult:
    validated = validate_updates(
        tables, name, changes.filter(is_change(name, "update"))
    )
    row_id = col(TABLES[name].serial)
    validated = stage(
        closings.reject_after_delete(validated, deletes, name, row_id, "not_found")
    )
    return EditResult(
        apply_updates(tables, name, in_turn_order(accepted(validated))), [validated]
    )


def _edit_waste_types(
    tables: Tables, changes: DataFrame, deletes: DataFrame
) -> EditResult:
    name = WASTE_TYPES.name
    updated, validation_results = _edit_fixed_id_table(tables, changes, deletes, name)
    inserts = changes.filter(is_change(name, "insert")).drop(WASTE_TYPES.serial)
    validated = validate_inserts(tables, name, inserts, col("sent_at"))
    inserted = prepare_inserts(tables, name, accepted(validated)).select(
        WASTE_TYPES.columns
    )
    return EditResult(updated.unionByName(inserted), [*validation_results, validated])


def _validate_requests(
    tables: Tables, changes: DataFrame, company_fates: DataFrame
) -> DataFrame:
    """Return the company requests, each with a generated id or a rejection reason.

    A tax id can be reused once all companies that have it are deleted.
    """
    deletion_turns = company_fates.select(col("row").alias("company_id"), "deleted_at")
    tax_ids = (
        tables["companies"]
        .join(deletion_turns, "company_id", "left")
        .groupBy("inn")
        .agg(
            bool_or(isnull("deleted_at")).alias("kept"),
            F.max("deleted_at").alias("freed_at"),
        )
    )
    requests = onboarding.reject_malformed(with_turns(tables, "company_requests"))
    is_duplicate = col("kept") | (col("turn") < col("freed_at"))
    validated = reject(
        skew_join(requests, tax_ids, "inn", "left"),
        when(is_duplicate, onboarding.DUPLICATE_TAX_ID),
    )
    validated = onboarding.reject_duplicate_tax_ids(in_turn_order(stage(validated)))
    company_id = when(
        isnull("reason"), generate_row_number(tables, "companies", changes)
    )
    return stage(
        validated.withColumn("seq", col("turn.seq")).withColumn(
            "company_id", company_id
        )
    )


def _build_price_versions(tables: Tables, updates: DataFrame) -> DataFrame:
    price_updates = (
        accepted(updates)
        .filter(is_sent("price"))
        .select("category_id", "turn", "price")
    )
    versions = union_all([price_updates, tables["price_list"]])
    return versions.select("category_id", "turn", struct("price").alias("tariff"))


def _with_rejection_reasons(
    changes: DataFrame, validation_results: list[DataFrame]
) -> DataFrame:
    """Add each change's rejection reason, if any; reject unprocessed changes as unsupported."""
    reasons = union_all(df.select("seq", "reason") for df in validation_results)
    outcomes = reasons.groupBy("seq").agg(
        F.max("reason").alias("reason"), count("*").alias("steps")
    )
    return reject(
        changes.join(outcomes, "seq", "left"), when(isnull("steps"), "unsupported")
    )
