import math
from collections import Counter

import pytest

from binledger.llm import mixing
from tests.llm.texts import create_documents_df, make_edge_case_rows, split_words

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def compute_source_targets(spark, sources, **options):
    rates = mixing.with_repetition_rates(
        spark.createDataFrame(sources, SOURCES_SCHEMA), **options
    )
    return {row.source: row.target for row in rates.collect()}


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    sources = [
        ("tiny", 10, 1.0),
        ("small", 100, 1.0),
        ("big", 890, 1.0),
        ("none", 0, 1.0),
    ]
    assert compute_source_targets(spark, sources) == {
        "tiny": 30,
        "small": 300,
        "big": 670,
        "none": 0,
    }


def test_max_rate_caps_mix_size_and_zero_or_null_weights_get_zero_target(spark):
    sources = [("a", 10, 2.0), ("b", 20, 0.0), (None, 30, None)]
    assert compute_source_targets(spark, sources, scale=5, max_rate=2) == {
        "a": 20,
        "b": 0,
        None: 0,
    }


def test_cyclic_weights_follow_code_point_order_with_nulls_last_for_many_sources(spark):
    names = sorted([*(f"host{n}" for n in range(700)), "", "Z", "é", "￮", "🙂"]) + [
        None
    ]
    sizes = mixing.compute_source_sizes(
        create_documents_df(spark, [(1, "one word", name) for name in reversed(names)])
    )
    weights = {
        row.source: row.weight
        for row in mixing.with_cyclic_weights(sizes, (1, 2, 3)).collect()
    }
    assert weights == {name: 1 + rank % 3 for rank, name in enumerate(names)}


def test_copy_counts_match_rates_regardless_of_partitioning(spark_at_scale):
    sources = ["a"] * 7 + ["b", "b", None]
    rows = [
        (n, "word " * (20 + n % 9), sources[n % 10]) for n in range(8000)
    ] + make_edge_case_rows()
    docs = create_documents_df(spark_at_scale, rows, clashing=True)
    weighted = mixing.with_named_weights(
        mixing.compute_source_sizes(docs), {"a": 2, "b": 1, None: 2}
    )
    rates = mixing.with_repetition_rates(weighted)
    mixed_df = mixing.repeat_documents(docs, rates)
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert mixed_df.columns == docs.columns and mixed_df.first().rate == "theirs"
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    for source in rates.collect():
        source_docs = [(n, text) for n, text, name in rows if name == source.source]
        assert source.source_size == sum(
            len(split_words(text)) for _, text in source_docs
        )
        counts = [
            copy_counts[n]
            for n, _ in source_docs
            if n in range(8000) or source.source == "é"
        ]
        assert (
            set(counts) <= {math.floor(source.rate), math.ceil(source.rate)}
            and max(counts) <= 3
        )
        assert sum(counts) / len(counts) == pytest.approx(source.rate, abs=0.04)

    def count_copies_after_repartition(seed):
        remixed_df = mixing.repeat_documents(docs.repartition(5), rates, seed)
        return Counter(row.doc_id for row in remixed_df.select("doc_id").collect())

    assert (
        count_copies_after_repartition(0)
        == copy_counts
        != count_copies_after_repartition(1)
    )


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    rates = mixing.with_repetition_rates(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs), (1, 2))
    )
    assert mixing.repeat_documents(docs, rates).isEmpty()
