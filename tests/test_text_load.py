"""All values round-trip through text files, and a malformed line fails the load."""

from itertools import product

import pytest

from binledger import read_tables, write_tables
from binledger.operators.screening import RuleViolation
from binledger.plans.text_load import append_from_text, load_from_text
from binledger.schema import TABLES
from binledger.sources.store import Store
from binledger.sources.text import write_text
from tests.executions import executed_plans
from tests.sites import to_multiset, collect_rows


def assert_round_trip(spark, site_dir, table_name, tmp_path):
    source_df = read_tables(spark, site_dir)[table_name].select(
        TABLES[table_name].columns
    )
    write_text(source_df, str(tmp_path / "text"))
    loaded_df = load_from_text(spark, str(tmp_path / "text"), table_name)
    assert loaded_df.dtypes == source_df.dtypes
    assert to_multiset(loaded_df.toArrow().to_pylist()) == to_multiset(
        source_df.toArrow().to_pylist()
    )


@pytest.mark.parametrize("name", ["companies", "coming_out", "type_of_waste"])
def test_edge_case_tables_round_trip(spark, awkward, tmp_path, name):
    assert_round_trip(spark, awkward, name, tmp_path)


def test_special_character_combinations_round_trip(spark, site, tmp_path):
    # Synthetic names, intentionally garbled to exercise escaping.
    names = [
        "".join(chars)
        for n in range(4)
        for chars in product('\\\t\n\rNnt", \0🏭', repeat=n)
    ]
    site_dir = site(
        workshops=[(n, None, name) for n, name in enumerate([None, *names])]
    )
    assert_round_trip(spark, site_dir, "workshops", tmp_path)


@pytest.mark.parametrize(
    "line", ["2\t7", "2\t7\tShed\textra", "two\t7\tShed", "2\t\tShed", ""]
)
def test_malformed_line_fails_entire_load(spark, tmp_path, out, line):
    text_file = tmp_path / "workshops.txt"
    text_file.write_text(f"1\t\\N\tAnnex\n{line}\n")
    with pytest.raises(RuleViolation):
        load_from_text(spark, str(text_file), "workshops", out)
    assert Store(spark, out).latest().number == 0


def test_append_enforces_write_rules_and_is_idempotent(spark, site, out, tmp_path):
    site_dir = site(
        price_list=[(1, None, "10.00")], trash_cans=[(1, 1, "2.00")], coming_out=[(40,)]
    )
    write_tables(read_tables(spark, site_dir), out)
    lines = [
        r"5 1 2025-05-01 \D 2025-05-01 1 about \D",
        r"5 1 2025-05-01 \D 2025-05-01 1 about \D",
        r"3 1 2025-05-01 \D \N 1 \D \N",
        r"6 2 2025-05-01 \D 2025-02-30 1 \D 0",
        r"7 2 2025-05-01 \D \D 1 \D 1",
        r"8 3 2025-05-01 \D \D 9 \D 1",
        r"9 4 2025-05-01 40 \D 1 \D 1",
        r"10 \N",
    ]
    (tmp_path / "new.txt").write_text("\n".join(lines).replace(" ", "\t"))
    for _ in range(2):
        outcomes_df = append_from_text(
            spark, out, "coming_out", str(tmp_path / "new.txt")
        )
        assert sorted(collect_rows(outcomes_df)) == [
            (3, "inserted", None, 41),
            (5, "inserted", None, 42),
            (6, "refused", "dump_date:bad_date", None),
            (7, "rolled_back", "rolled_back", None),
            (8, "refused", "trash_can_id:unknown", None),
            (9, "refused", "duplicate", None),
            (10, "refused", "wrong number of values", None),
        ]
        assert sorted(collect_rows(read_tables(spark, out)["coming_out"])) == [
            (40, None, None, None, None),
            (41, None, 1, "20.00", None),
            (42, "2025-05-01", 1, "20.00", False),
        ]


def test_new_records_are_scanned_once_without_joining_to_pickup_log(
    spark_at_scale, site, out, tmp_path
):
    def append_lines(filename, *lines):
        (tmp_path / filename).write_text("\n".join(lines).replace(" ", "\t"))
        outcomes_df = append_from_text(
            spark_at_scale, out, "coming_out", str(tmp_path / filename)
        )
        return to_multiset(outcomes_df.select("seq", "reason", "row_id"))

    write_tables(
        read_tables(spark_at_scale, site(trash_cans=[(1,)], coming_out=[(40,)])), out
    )
    # Synthetic records that intentionally include duplicates and invalid lines.
    valid_line = r"1 1 2025-05-01 \D \D 1 \D 0"
    null_id_line = r"2 2 2025-05-01 \N \D 1 \D 0"
    invalid_lines = [
        r"2 3 2025-05-01 \D \D 1 \D 0",
        r"\N 4 2025-05-01 \D \D 1 \D 0",
        "",
        "5 5",
    ]
    with executed_plans(spark_at_scale) as plans:
        first_outcomes = append_lines(
            "first.txt", valid_line, valid_line, null_id_line, *invalid_lines
        )
    assert first_outcomes == to_multiset(
        [
            (1, None, 41),
            (2, None, 42),
            (2, "seq:duplicate", None),
            (None, "seq:not_positive", None),
            (None, "wrong number of values", None),
            (5, "wrong number of values", None),
        ]
    )
    assert sum("Scan text" in plan for plan in plans) == 1
    assert not any("coming_out.parquet" in plan and "Join" in plan for plan in plans)

    second_outcomes = append_lines(
        "second.txt", valid_line, r"6 6 2025-05-01 42 \D 1 \D 0"
    )
    assert second_outcomes == to_multiset([(1, None, 41), (6, "duplicate", None)])
    assert not append_lines("empty.txt")
