"""Check the replay job against a serial reference that applies one message at a time."""

from datetime import datetime
from pathlib import Path

import pytest

from binledger import read_tables
from binledger.plans.build import build_site_dataset
from binledger.replay.job import replay_all_writes
from binledger.schema import JOURNALS, NORMALISED_TABLES
from binledger.sources.store import Store
from tests.ahead import precompute_cases
from tests.awkward import generate_edge_case_rows
from tests.serial_replay import SerialReplay
from tests.sites import to_multiset, read_rows, collect_rows, write_site


def add_sequence_fields(*messages):
    return [
        m | {"seq": n, "sent_at": datetime(2025, 5, n)}
        for n, m in enumerate(messages, 1)
    ]


def make_container_message(op, container_id, **values):
    message = {"target": "trash_cans", "op": op, "trash_can_id": container_id}
    return message | values | {"set_columns": list(values)}


def rekey(old_id, new_id):
    return make_container_message("rekey", old_id, new_trash_can_id=new_id)


def assert_matches_serial_replay(spark, site_dir, built_dir, out):
    initial_tables = read_tables(spark, built_dir)
    replayed_tables = read_tables(spark, out)
    initial_rows = {
        table.name: initial_tables[table.name].toArrow().to_pylist()
        for table in NORMALISED_TABLES
    }
    expected = SerialReplay(
        initial_rows, {feed: read_rows(site_dir, feed) for feed in JOURNALS}
    )
    for feed, journal in JOURNALS.items():
        outcomes = collect_rows(replayed_tables[journal.name], "seq", "reason")
        input_seqs = {message["seq"] for message in read_rows(site_dir, feed)}
        assert sorted(seq for seq, _ in outcomes) == sorted(input_seqs)
        applied_seqs = {seq for seq, reason in outcomes if reason is None}
        assert applied_seqs == {
            seq for name, seq in expected.applied if name == feed
        }, feed
    for name, rows in expected.tables.items():
        assert to_multiset(replayed_tables[name].toArrow().to_pylist()) == to_multiset(
            rows
        ), name


def write_cascading_changes_site(site_dir):
    """Write a site where a delete causes an insert and its chain of dependent rekeys to fail."""
    workshop_delete = {"target": "workshops", "op": "delete"}
    return write_site(
        site_dir,
        price_list=[(1, "Mixed", "10.00")],
        workshops=[(1,), (2,), (3,)],
        trash_cans=[(1, 1, "1.00", 1), (2, 1, "2.00", 2), (3, 1, "3.00", 1)],
        coming_out=[(1, "2025-04-01", 1), (2, "2025-04-01", 2), (3, "2025-04-01", 3)],
        master_changes=add_sequence_fields(
            workshop_delete | {"workshop_id": 3},
            make_container_message("update", 2, workshop_id=3),
            workshop_delete | {"workshop_id": 2},
            make_container_message("insert", 50, category_id=1, workshop_id=3),
            *(rekey(n, n + 1) for n in range(50, 62)),
            rekey(1, 9),
            rekey(3, 1),
            rekey(9, 3),
            make_container_message("update", 2, workshop_id=1),
            workshop_delete | {"workshop_id": 2},
            make_container_message("delete", 1),
        ),
    )


def replay_with_failure_and_resume(spark, site_dir, built_dir, out):
    """Corrupt the pickup feed so the last replay phase fails, then restore it and resume."""
    feed_path = Path(site_dir, "pickup_feed.parquet")
    original_bytes = feed_path.read_bytes()
    feed_path.write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        replay_all_writes(spark, built_dir, out)
    assert Store(spark, out).latest().number == 0
    checkpointed_containers = (
        Store(spark, f"{out}/replay-1").latest().tables["trash_cans"]
    )
    feed_path.write_bytes(original_bytes)
    counts_df = replay_all_writes(spark, built_dir, out)
    assert Store(spark, out).latest().tables["trash_cans"] == checkpointed_containers
    return counts_df


@pytest.fixture(scope="module")
def replays(request, spark, spark_at_scale, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("replays")
    site_dirs = {
        "sample": data_dir / "sf0.001",
        "awkward": write_site(
            tmp_path_factory.mktemp("stopped"), **generate_edge_case_rows()
        ),
        "knotted": write_cascading_changes_site(tmp_path_factory.mktemp("knotted")),
    }

    def run(case):
        site_dir = site_dirs[case]
        built_dir = str(root / f"{case}-built")
        out = str(root / case)
        build_site_dataset(spark, site_dir, built_dir)
        if case == "awkward":
            counts_df = replay_with_failure_and_resume(
                spark_at_scale, site_dir, built_dir, out
            )
        else:
            counts_df = replay_all_writes(
                spark, site_dir if case == "sample" else built_dir, out
            )
        return site_dir, built_dir, out, counts_df

    yield from precompute_cases(request, test_replay_equals_one_message_at_a_time, run)


@pytest.mark.parametrize("case", ["knotted", "sample", "awkward"])
def test_replay_equals_one_message_at_a_time(spark, replays, case):
    site_dir, built_dir, out, counts_df = replays(case=case)
    assert_matches_serial_replay(spark, site_dir, built_dir, out)
    message_keys = {
        (feed, row["seq"]) for feed in JOURNALS for row in read_rows(site_dir, feed)
    }
    assert sum(row.messages for row in counts_df.collect()) == len(message_keys)
    if case == "knotted":
        replayed_tables = read_tables(spark, out)
        assert collect_rows(replayed_tables["workshops"], "workshop_id") == [(1,)]
        pickups = collect_rows(
            replayed_tables["coming_out"], "coming_out_id", "trash_can_id"
        )
        assert sorted(pickups) == [(1, 3), (2, 2)]
