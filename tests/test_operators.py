"""Test that skew-safe joins and scans match Spark built-ins and split hot keys across partitions."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    nullif,
    spark_partition_id,
    transform,
    when,
)

from binledger.functions.dates import parse_date
from binledger.functions.text import fold_case_and_accents
from binledger.operators.ordered import (
    OrderedScan,
    preceding_max,
    preceding_last,
    preceding,
    preceding_sum,
)
from binledger.operators.skew import two_sided_skew_join, skew_join
from tests.sites import to_multiset

NUM_ROWS = 6000


def create_skewed_df(spark, hot_key):
    """Create a 24-partition DataFrame with a third of its rows assigned to ``hot_key``."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("bigint")).otherwise(
        col("id") % 500
    )
    return spark.range(NUM_ROWS, numPartitions=24).withColumn("key", key)


@pytest.fixture
def unadaptive(spark):
    """Return a session without AQE or auto-broadcast, so only the operator can mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [7, 499, None])
def test_salted_join_matches_builtin_join(spark_at_scale, hot, how):
    df = create_skewed_df(spark_at_scale, hot)
    lookup_df = spark_at_scale.range(600).selectExpr(
        "int(id % 400) AS key", "id AS found"
    )
    assert to_multiset(skew_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_link", [7, 8])
def test_two_sided_salted_join_matches_builtin_join(spark_at_scale, hot_link):
    left_df = create_skewed_df(spark_at_scale, 7).filter("id % 10 = 7")
    right_df = (
        create_skewed_df(spark_at_scale, hot_link)
        .filter("id % 11 = 8")
        .withColumnRenamed("id", "link")
    )
    assert to_multiset(two_sided_skew_join(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_splits_hot_key_across_partitions(unadaptive, hot):
    joined_df = skew_join(
        create_skewed_df(unadaptive, hot),
        unadaptive.range(500).toDF("key"),
        "key",
        "left",
    )
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < NUM_ROWS / 8


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_splits_hot_key_across_window_partitions(unadaptive, keys):
    df = create_skewed_df(unadaptive, 7)
    scanned_df = OrderedScan(df, keys, ["id"]).preceding(
        df, before=preceding_sum(lit(1))
    )
    assert (
        scanned_df.groupBy(*keys, "_block").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 8
    )


@pytest.mark.parametrize(("keys", "hot"), [(["key"], 7), (["key"], None), ([], 7)])
def test_ordered_scan_matches_builtin_window(spark, keys, hot):
    sparse_col = when(col("id") % 701 == 0, F.hash("id"))
    tie_col = nullif(col("id") % 4, lit(2))
    df = create_skewed_df(spark, hot).withColumns({"tie": tie_col, "rare": sparse_col})
    ordered_window = Window.partitionBy(*keys).orderBy("tie", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        coalesce(F.sum("rare").over(preceding_window), lit(0)),
        F.max("rare").over(preceding_window),
        last("rare", ignorenulls=True).over(preceding_window),
    )
    aggregates = {
        "sum": preceding_sum("rare"),
        "max": preceding_max("rare"),
        "last": preceding_last("rare"),
    }
    assert to_multiset(preceding(df, keys, ["tie", "id"], **aggregates)) == to_multiset(
        expected_df
    )


def parse_date_strict(text):
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


DATE_LIKE_STRINGS = st.from_regex(
    r"[ +]?[0-9]{3,4}-[01]?[0-9]-[0-3]?[0-9][ \nT]?", fullmatch=True
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dates().map(str) | DATE_LIKE_STRINGS, min_size=30, max_size=40))
def test_parse_date_accepts_only_valid_strict_iso_dates(spark, date_strings):
    dates = spark.range(1).select(transform(lit(date_strings), parse_date)).first()[0]
    assert dates == [parse_date_strict(text) for text in date_strings]


def test_folding_normalises_case_accents_and_strokes_but_preserves_distinct_letters(
    spark,
):
    names = [
        ("Łódź", "lodz"),
        ("SØREN", "soren"),
        ("Ёлка", "елка"),
        ("Йод", "йод"),
        (None, None),
    ]
    df = spark.createDataFrame(names, "name string, plain string")
    assert to_multiset(df.select("name", fold_case_and_accents("name"))) == to_multiset(
        names
    )
