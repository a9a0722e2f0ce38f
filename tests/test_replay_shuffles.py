"""Test that replay joins only pickups affected by a message or a container rekey or delete."""

from binledger import read_tables
from binledger.replay import pickups
from binledger.sources.tables import next_state, get_release_tables
from tests.sites import collect_rows

NULL_TURN_SQL = "CAST(NULL AS struct<sent_at: timestamp_ntz, feed: int, seq: bigint>)"
HISTORY_QUERIES = {
    "container_tenures": f"SELECT id, {NULL_TURN_SQL} turn, struct(id AS row) holder FROM range(1, 3)",
    "container_versions": f"""SELECT id trash_can_id, {NULL_TURN_SQL} turn,
        struct(1L AS category_id, 2.00 AS value) after FROM range(1, 3)""",
    "container_fates": f"SELECT 2L AS row, 9L final_id, {NULL_TURN_SQL} deleted_at",
    "price_versions": f"SELECT 1L category_id, {NULL_TURN_SQL} turn, struct(10.00 AS price) tariff",
}


def test_unaffected_pickups_are_excluded_from_joins(
    spark_at_scale, site, out, monkeypatch
):
    unaffected_rows = [(n, "2025-04-01", 1, "5.00", False) for n in range(4, 200)]
    base_message = {"batch_id": 1, "sent_at": "2025-05-01T08:00:00"}
    site_dir = site(
        coming_out=[(1, None, 1), (2, None, 1), (3, None, 2), *unaffected_rows],
        pickup_feed=[
            base_message
            | {"seq": 1, "op": "update", "coming_out_id": 1, "is_paid": "1"},
            base_message | {"seq": 2, "op": "delete", "coming_out_id": 2},
        ],
    )
    input_counts = []
    original_skew_join = pickups.skew_join
    original_trace_updates = pickups.trace_updates

    def spy_skew_join(df, *args, **kwargs):
        input_counts.append(df.count())
        return original_skew_join(df, *args, **kwargs)

    def spy_trace_updates(scan, stored_df, *args):
        input_counts.append(stored_df.count())
        return original_trace_updates(scan, stored_df, *args)

    monkeypatch.setattr(pickups, "skew_join", spy_skew_join)
    monkeypatch.setattr(pickups, "trace_updates", spy_trace_updates)
    history = {
        name: spark_at_scale.sql(query) for name, query in HISTORY_QUERIES.items()
    }
    with next_state(
        read_tables(spark_at_scale, site_dir).replace(history), out
    ) as draft:
        pickups.replay_pickups(draft, get_release_tables(draft))
    expected = [(1, None, 1, "20.00", True), (3, None, 9, None, None), *unaffected_rows]
    assert sorted(collect_rows(draft.read("coming_out"))) == expected
    assert max(input_counts) == 2
