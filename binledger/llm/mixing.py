"""Mix sources to target weights by upsampling and downsampling, using only built-in functions.

Call :func:`compute_source_sizes`, one of the weighting functions, :func:`with_repetition_rates` and
:func:`repeat_documents`, in that order. A null ``source`` is treated as a regular source. The
sources table stays distributed, so it can scale to one source per web host.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from binledger.llm import corpus
from binledger.operators.ordered import preceding, preceding_sum
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``, defaulting to the word count of ``text``."""
    size = corpus.word_count(corpus.text()) if size is None else size
    total = coalesce(F.sum(size), lit(0)).alias("source_size")
    return stage(docs.groupBy(col("source").cast("string").alias("source")).agg(total))


def with_named_weights(
    sizes: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Add each source's ``weight`` from ``weights``, defaulting to 0 for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return sizes.withColumn("weight", coalesce(*cases, lit(0.0)))


def with_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle`` to sources sorted by code point, nulls last."""
    with_null_flag = sizes.withColumn("unnamed", isnull("source"))
    ranked = preceding(
        with_null_flag, [], ["unnamed", "source"], rank=preceding_sum(lit(1))
    )
    weight = lit([float(w) for w in cycle])[col("rank") % len(cycle)]
    return stage(ranked.select(*sizes.columns, weight.alias("weight")))


def with_repetition_rates(
    weighted: DataFrame, scale: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size in the mix and the sampling ``rate`` needed to reach it.

    A budget of ``scale`` times the total size is allocated in proportion to ``weight``. Each source
    is capped at ``max_rate`` times its own size, and the excess is redistributed until no source
    exceeds its cap. A source with no size or no weight gets 0. If every source is capped, the mix
    falls short of the budget.
    """
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_size = size * float(max_rate)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_size <= weight * size_per_weight
        num_capped, remaining_budget, uncapped_weight = weighted.agg(
            count_if(is_capped),
            F.sum(size) * float(scale)
            - F.sum(when(is_capped, size).otherwise(0)) * float(max_rate),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        size_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped
    target = least(max_size, weight * size_per_weight)
    rate = least(target / greatest(size, lit(1)), lit(float(max_rate)))
    return weighted.withColumns({"target": target, "rate": rate})


def with_source_columns(
    docs: DataFrame, sources: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from ``sources`` to each document, using a skew-aware join on ``source``."""
    joined = _join_sources(docs, sources, columns)
    return corpus.release(joined, docs.columns, **{name: col(name) for name in columns})


def document_hash() -> Column:
    return xxhash64(corpus.doc_id(), corpus.text())


def repeat_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, identity: Column | None = None
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling uses a hash of ``seed`` and ``identity``, which defaults to the row's id and text. The
    result is therefore deterministic regardless of partitioning, and duplicate rows are sampled
    identically. Rows whose source has no rate are dropped. No columns are added.
    """
    draw = corpus.deterministic_uniform(
        lit(seed), document_hash() if identity is None else identity
    )
    joined = _join_sources(docs, rates, ["rate"], draw.alias("draw"))
    base_copies = floor("rate")
    num_copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    exploded_copies = explode(array_repeat(lit(True), num_copies.cast("int")))
    return corpus.release(joined.select("*", exploded_copies), docs.columns)


def _join_sources(
    docs: DataFrame,
    sources: DataFrame,
    columns: Sequence[str],
    *working_columns: Column,
) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(col("source").cast("string").alias("name")).alias("key")
    keyed_docs = corpus.with_working_columns(docs, join_key, *working_columns)
    return skew_join(keyed_docs, sources.select(join_key, *columns), "key", "left")
