"""A Katz backoff language model, trained on a full corpus and stored in partitioned tables.

Tokens are ASCII-lowercased words plus one end token per text, which also serves as the context of
a text's first word. The probability of an observed n-gram is its Good-Turing discounted count
divided by its context count. The leftover probability mass is distributed over unseen words in
proportion to their lower-order probability, using a backoff weight that normalises each context
to exactly one. The leftover unigram mass is assigned to the unknown word.

N-grams are not pruned and model tables are not broadcast. During scoring, each chunk of text looks
up its distinct n-grams in the shards, then runs the backoff recursion for every token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from binledger.llm import corpus
from binledger.llm.batches import split_batches_by_bytes
from binledger.llm.ngram_blocks import (
    END_ID,
    partition_by_shard,
    distinct_ngrams,
    encode_id_stream,
    split_and_hash_words,
    extract_ngrams,
    pack,
    unpack,
    word_ids,
)
from binledger.operators.skew import skew_join
from binledger.sources.tables import union_all

_CHUNK_BYTES = 7 << 20
_ENTRIES_PER_BLOCK = 1 << 18
_FALLBACK_DISCOUNT = 0.5

_BLOCK_DDL = "order int, shard int, chunk bigint, block binary"
_BLOCK_SCHEMA = pa.schema(
    {
        "order": pa.int32(),
        "shard": pa.int32(),
        "chunk": pa.int64(),
        "block": pa.binary(),
    }
)
_ENTRY_COLUMNS = ["count", "reserve", "log_backoff"]


@dataclass(frozen=True)
class ModelSummary:
    """Summary statistics of a model, needed by every scoring task.

    ``discounted[k - 1][r]`` is the discounted value of a small count r at order k. ``denominator``
    normalises unigram counts, and ``log_unknown`` is the log10 probability of an unknown word.
    """

    tokens: int
    distinct_tokens: int
    discounted: list[list[float]]
    denominator: int
    log_unknown: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    ``tables[k - 1]`` holds the ids ``w1`` to ``wk`` and the ``count`` of every k-gram. Below the
    highest order it also describes the k-gram as a context. ``log_backoff`` is its log10 backoff
    weight. ``reserve`` is a pseudocount of 1, added to the context count when discounting leaves no
    mass for unseen words, so that no word has probability 0. ``frequent`` lists the hashes of the
    words whose id is their frequency rank.
    """

    tables: list[DataFrame]
    frequent: np.ndarray
    summary: ModelSummary


def good_turing_discount(
    counts_of_counts: Mapping[int, int], reliable_above: int
) -> list[float]:
    """Return Katz's Good-Turing discounted values for the counts 0 to ``reliable_above``.

    If sparse or irregular counts give an estimate outside (0, r), fall back to subtracting 0.5.
    """
    n = [counts_of_counts.get(r, 0) for r in range(reliable_above + 2)]
    cutoff_ratio = (reliable_above + 1) * n[-1] / n[1] if n[1] else 1
    discounted = [0.0]
    for r in range(1, reliable_above + 1):
        estimate = 0.0
        if n[r] and cutoff_ratio < 1:
            estimate = ((r + 1) * n[r + 1] / n[r] - r * cutoff_ratio) / (
                1 - cutoff_ratio
            )
        discounted.append(estimate if 0 < estimate < r else r - _FALLBACK_DISCOUNT)
    return discounted


def fit_katz_model(
    docs: DataFrame,
    order: int = 2,
    reliable_above: int = 5,
    shard_tokens: int = 1 << 20,
    max_frequent: int = 1 << 19,
) -> KatzModel:
    """Count all n-grams up to ``order`` in the ``text`` column and compute the backoff weights.

    Duplicate rows are counted each time, and a null text contributes only an end token. A model fit
    on empty input gives every token probability 1. ``shard_tokens`` controls the task size, and
    ``max_frequent`` caps the broadcast lists of frequent words; neither affects the results. Words
    are identified by a 62-bit hash.
    """
    texts = docs.select(corpus.text())
    word_counts = texts.mapInArrow(_count_words, "hash bigint, count bigint")
    word_counts = corpus.stage_large_table(
        word_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    histogram = _CountHistogram(word_counts, reliable_above)
    top_words = word_counts.where(
        histogram.is_frequent(max_frequent) & (col("hash") != END_ID)
    ).toArrow()
    frequent = top_words.sort_by([("count", "descending"), ("hash", "ascending")])[
        "hash"
    ].to_numpy()
    unigrams = corpus.stage_large_table(
        word_counts.mapInArrow(
            partial(_assign_word_ids, frequent), _ngram_count_schema(1)
        )
    )

    tables, histograms = [unigrams], [histogram]
    shards = histogram.total // shard_tokens + 1
    for ngram_order in range(2, order + 1):
        blocks = texts.mapInArrow(
            partial(_build_count_blocks, frequent, ngram_order, shards), _BLOCK_DDL
        )
        ngrams = corpus.stage_large_table(
            blocks.groupBy("shard").applyInArrow(
                _sum_count_blocks, _ngram_count_schema(ngram_order)
            )
        )
        histograms.append(_CountHistogram(ngrams, reliable_above))
        tables[-1] = corpus.stage_large_table(
            _with_backoff_weights(ngrams, tables, histograms, max_frequent)
        )
        tables.append(ngrams)
    log_unknown = math.log10((histogram.freed or 1) / histogram.denominator)
    discounted = [hist.discounted for hist in histograms]
    summary = ModelSummary(
        histogram.total,
        histogram.distinct,
        discounted,
        histogram.denominator,
        log_unknown,
    )
    return KatzModel(tables, frequent, summary)


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    smoothing: float = 0.1,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text including its end token, and is always finite.
    ``base_score`` is the same quantity under a unigram baseline with additive ``smoothing``.
    ``n_known`` counts the tokens seen in training. A null or empty text has only the end token.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    chunk_schema = "doc_ids array<bigint>, tokens bigint, ids binary"
    chunks = texts.mapInArrow(partial(_encode_chunks, model.frequent), chunk_schema)
    chunks = corpus.stage_large_table(
        chunks.withColumn("chunk", monotonically_increasing_id())
    )
    summary = model.summary
    shards = (
        max(summary.tokens, chunks.agg(F.sum("tokens")).first()[0] or 0) // shard_tokens
        + 1
    )

    responses = []
    for order, table in enumerate(model.tables, 1):
        entries = table.mapInArrow(
            partial(_build_entry_blocks, order, shards), _BLOCK_DDL
        )
        requests = chunks.mapInArrow(
            partial(_build_request_blocks, order, shards), _BLOCK_DDL
        )
        cogrouped = entries.groupBy("shard").cogroup(requests.groupBy("shard"))
        lookup = _make_shard_lookup(order, len(table.columns))
        responses.append(
            corpus.stage_large_table(cogrouped.applyInArrow(lookup, _BLOCK_DDL))
        )
    return (
        chunks.groupBy("chunk")
        .cogroup(union_all(responses).groupBy("chunk"))
        .applyInArrow(
            lambda chunk, chunk_responses: _score_chunk(
                summary, smoothing, shards, chunk, chunk_responses
            ),
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
        )
    )


class _CountHistogram:
    """Histogram of n-gram counts, with exact bins for small counts and power-of-two bins above."""

    def __init__(self, table: DataFrame, reliable_above: int):
        count = col("count")
        log_bin_start = greatest(F.pow(2, floor(log2(count))), lit(reliable_above + 2))
        bin_start = when(count <= reliable_above + 1, count).otherwise(
            log_bin_start.cast("bigint")
        )
        bins = table.groupBy(bin_start).agg(F.count("*"), F.sum(count)).collect()
        self._sizes = {start: size for start, size, _ in bins}
        self.distinct = sum(self._sizes.values())
        self.total = sum(total for _, _, total in bins)
        self.discounted = good_turing_discount(self._sizes, reliable_above)
        self.freed = sum(
            self._sizes.get(r, 0) * (r - x) for r, x in enumerate(self.discounted)
        )
        self.denominator = self.total + (self.freed == 0)

    def is_frequent(self, max_rows: int) -> Column:
        """Return a ``count`` predicate matching at most ``max_rows`` of the most frequent rows."""
        cumulative_rows, threshold = 0, self.total + 1
        for bin_start in sorted(self._sizes, reverse=True):
            cumulative_rows += self._sizes[bin_start]
            threshold = bin_start if cumulative_rows <= max_rows else threshold
        return col("count") >= threshold

    def left_of(self, count: Column) -> Column:
        is_small = count < len(self.discounted)
        return when(is_small, lit(self.discounted)[count]).otherwise(count)


def _ids(first: int, last: int) -> list[str]:
    return [f"w{position}" for position in range(first, last + 1)]


def _ngram_count_schema(order: int) -> str:
    return ", ".join(f"{name} bigint" for name in [*_ids(1, order), "count"])


def _with_backoff_weights(
    ngrams: DataFrame,
    lower_tables: list[DataFrame],
    histograms: list[_CountHistogram],
    max_frequent: int,
) -> DataFrame:
    """Add backoff weights to the last of ``lower_tables``, which holds the contexts of ``ngrams``.

    A weight is the context's leftover probability mass divided by the lower-order mass of the words
    unseen in that context. This requires the count of each n-gram's suffix. Frequent suffixes are
    broadcast, so only the few n-grams with a rare suffix are shuffled, which avoids hot keys.
    """
    order = len(lower_tables) + 1
    count = col("count")
    context_cols = _ids(1, order - 1)
    suffix_cols = _ids(2, order)
    histogram = histograms[-1]
    lower_histogram = histograms[-2]
    is_frequent = lower_histogram.is_frequent(max_frequent)
    frequent, rare = (
        lower_tables[-1]
        .where(predicate)
        .select(*context_cols, lower_histogram.left_of(count))
        .toDF(*suffix_cols, "covered")
        for predicate in (is_frequent, ~is_frequent)
    )
    rare_joined = ngrams.join(
        broadcast(frequent.drop("covered")), suffix_cols, "anti"
    ).join(rare, suffix_cols)
    joined = ngrams.join(broadcast(frequent), suffix_cols).unionByName(rare_joined)
    context_sums = joined.groupBy(context_cols).agg(
        F.sum(count - histogram.left_of(count)).alias("freed"),
        F.sum("covered").alias("covered"),
    )
    if order == 2:
        context_sums = context_sums.withColumn(
            "whole", lit(lower_histogram.denominator)
        )
    else:
        denominators = lower_tables[-2].select(
            *context_cols[:-1], count + col("reserve")
        )
        context_sums = skew_join(
            corpus.stage_large_table(context_sums),
            denominators.toDF(*context_cols[1:], "whole"),
            context_cols[1:],
        )
    reserve = coalesce(col("freed") == 0, lit(False)).cast("bigint")
    leftover_mass = (col("freed") + reserve) / (count + reserve)
    weight = leftover_mass * col("whole") / (col("whole") - col("covered"))
    log_backoff = coalesce(log10(weight), lit(0.0))
    weighted = (
        lower_tables[-1]
        .join(context_sums, context_cols, "left")
        .select(*context_cols, count, reserve, log_backoff)
    )
    return weighted.toDF(*context_cols, *_ENTRY_COLUMNS)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", 2 * _CHUNK_BYTES):
        words, hashes = split_and_hash_words(batch["text"])
        yield pa.record_batch({"hash": hashes, "count": np.bincount(words.codes)})
        yield pa.record_batch({"hash": [END_ID], "count": [len(batch)]})


def _assign_word_ids(
    frequent: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(frequent)
    for batch in batches:
        ids = word_ids(batch["hash"].to_numpy(), index)
        yield pa.record_batch({"w1": ids, "count": batch["count"]})


def _pack_shard_blocks(
    order: int, matrix: np.ndarray, shards: int, chunk_id: int = 0
) -> pa.RecordBatch:
    """Pack a matrix into one block per shard, keyed by the word ids in its first ``order`` rows."""
    rows = [
        {
            "order": order,
            "shard": shard,
            "chunk": chunk_id,
            "block": pack(matrix.take(indices, axis=1)),
        }
        for shard, indices in partition_by_shard(matrix[:order], shards)
    ]
    return pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _build_count_blocks(
    frequent: np.ndarray, order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(frequent)
    for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        ngrams, inverse = distinct_ngrams(
            extract_ngrams(encode_id_stream(batch["text"], index), order)[0]
        )
        yield _pack_shard_blocks(
            order, np.vstack([ngrams, np.bincount(inverse)]), shards
        )


def _sum_count_blocks(blocks: pa.Table) -> pa.Table:
    order = blocks["order"][0].as_py()
    partial_counts = unpack(blocks["block"], order + 1)
    ngrams, inverse = distinct_ngrams(partial_counts[:-1])
    counts = np.bincount(inverse, partial_counts[-1]).astype(np.int64)
    return pa.table([*ngrams, counts], names=[*_ids(1, order), "count"])


def _encode_chunks(
    frequent: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(frequent)
    for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        stream = encode_id_stream(batch["text"], index)
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        columns = {
            "doc_ids": doc_ids,
            "tokens": [len(stream) - 1],
            "ids": [pack(stream[None])],
        }
        yield pa.record_batch(columns)


def _build_entry_blocks(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a model table into blocks, reinterpreting the bits of float64 weights as int64."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(
            np.stack([column.to_numpy().view(np.int64) for column in batch.columns])
        )
        buffered_rows += len(batch)
        if buffered_rows >= _ENTRIES_PER_BLOCK:
            yield _pack_shard_blocks(order, np.hstack(buffer), shards)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _pack_shard_blocks(order, np.hstack(buffer), shards)


def _build_request_blocks(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, ids in zip(batch["chunk"].to_pylist(), batch["ids"]):
            ngrams, _ = distinct_ngrams(extract_ngrams(unpack([ids], 1)[0], order)[0])
            yield _pack_shard_blocks(order, ngrams, shards, chunk_id)


def _make_shard_lookup(
    order: int, num_fields: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def lookup_entries(entries: pa.Table, requests: pa.Table) -> pa.Table:
        """Replace each requested n-gram with its model entry, or zeros if it is missing."""
        known = unpack(entries["block"], num_fields)
        requested = [unpack([block], order) for block in requests["block"]]
        ngrams, inverse = distinct_ngrams(np.hstack([known[:order], *requested]))
        known_indices, *request_indices = np.split(
            inverse, np.cumsum([part.shape[1] for part in [known, *requested]])[:-1]
        )
        values = np.zeros((num_fields - order, ngrams.shape[1]), np.int64)
        values[:, known_indices] = known[order:]
        blocks = pa.array(
            [pack(values.take(indices, axis=1)) for indices in request_indices],
            pa.binary(),
        )
        return requests.drop_columns("block").append_column("block", blocks)

    return lookup_entries


def _gather_stream_entries(
    stream: np.ndarray, order: int, shards: int, responses: pa.Table, num_fields: int
) -> np.ndarray:
    """Return the model entry for the n-gram ending at each stream position, or zeros if missing."""
    ngrams, end_positions = extract_ngrams(stream, order)
    ngrams, inverse = distinct_ngrams(ngrams)
    request_indices = np.concatenate(
        [inverse[:0], *(indices for _, indices in partition_by_shard(ngrams, shards))]
    )
    response_blocks = responses.filter(responses["order"].to_numpy() == order).sort_by(
        "shard"
    )["block"]
    values = np.empty((num_fields, len(request_indices)), np.int64)
    values[:, request_indices] = unpack(response_blocks, num_fields)
    stream_entries = np.zeros((num_fields, len(stream)), np.int64)
    stream_entries[:, end_positions] = values.take(inverse, axis=1)
    return stream_entries


def _log_probabilities(
    summary: ModelSummary, entries: list[np.ndarray], order: int, positions: np.ndarray
) -> np.ndarray:
    """Return log10 probabilities of the tokens at ``positions``, backing off from ``order``."""
    if order == 0:
        return np.full(len(positions), summary.log_unknown)
    counts = entries[order - 1][0, positions]
    seen, unseen = counts > 0, counts == 0
    denominators = summary.denominator
    log_backoffs = 0.0
    if order > 1:
        context_counts, reserves, weight_bits = entries[order - 2]
        denominators = (context_counts + reserves)[positions[seen] - 1]
        log_backoffs = weight_bits.view(np.float64)[positions[unseen] - 1]
    discounted = np.array(summary.discounted[order - 1])
    adjusted_counts = np.where(
        counts < len(discounted), discounted.take(counts, mode="clip"), counts
    )
    log_probs = np.empty(len(positions))
    log_probs[seen] = np.log10(adjusted_counts[seen] / denominators)
    log_probs[unseen] = log_backoffs + _log_probabilities(
        summary, entries, order - 1, positions[unseen]
    )
    return log_probs


def _score_chunk(
    summary: ModelSummary,
    smoothing: float,
    shards: int,
    chunk: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    stream = unpack(chunk["ids"], 1)[0]
    max_order = len(summary.discounted)
    entries = [
        _gather_stream_entries(
            stream,
            order,
            shards,
            responses,
            len(_ENTRY_COLUMNS) if order < max_order else 1,
        )
        for order in range(1, max_order + 1)
    ]
    counts = entries[0][0, 1:]
    smoothed_total = summary.tokens + smoothing * (summary.distinct_tokens + 1)
    per_token = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + smoothing) / smoothed_total),
        "score": _log_probabilities(
            summary, entries, max_order, np.arange(1, len(stream))
        ),
    }
    boundaries = np.flatnonzero(stream == END_ID)
    sums = {
        name: np.add.reduceat(values, boundaries[:-1])
        for name, values in per_token.items()
    }
    return pa.table(
        {"doc_id": chunk["doc_ids"][0].values, "n_tokens": np.diff(boundaries), **sums}
    )
