"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic texts.

A text's margin is its per-token log-likelihood ratio between the two models. Most words are too
rare for their class counts to differ significantly, and over a full text that noise would outweigh
the signal from a few insults. The models therefore pool counts in two ways:

- A word gets its own symbol only if its usage differs significantly between the classes. Otherwise
  it falls back to its stem's symbol, and then to the out-of-vocabulary symbol. The distribution of
  words within a shared symbol and the end-of-text probability are modelled identically in both
  classes, so both cancel out of the margin.
- Each model backs off from bigrams to its own continuation counts, and then to the continuation
  counts pooled across both classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    log,
    median,
    tanh,
    when,
)

from binledger.llm import corpus
from binledger.llm.batches import (
    TokenizedTexts,
    split_batches_by_bytes,
    hash_columns,
    hash_strings,
    slice_by_bytes,
    split_words,
    start_offsets,
)
from binledger.sources.scratch import stage

# Symbol 0 is end-of-text, 1 is out-of-vocabulary, and the marker forms start at 2.
_OTHER_SYMBOL = 1
_FIRST_MARKER_SYMBOL = 2

_STEM_LENGTH = 5
_DISCOUNT = 0.75
_MIN_RATIO = 8.0

# Added to every token count so that very short texts do not get extreme per-token margins.
_NEUTRAL_TOKENS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted bigram toxicity classifier.

    ``log_ratios[a, b]`` is log P(b | a, toxic) - log P(b | a, non-toxic) for symbols a and b.
    ``forms`` holds the marker words and stems, the latter with a trailing hyphen.
    ``typical_tokens`` is the median training text length, including the end and neutral tokens.
    """

    forms: list[str]
    log_ratios: np.ndarray
    prior_log_odds: float
    typical_tokens: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        stream, lengths = _encode_symbol_stream(texts, self.forms)
        bigram_scores = self.log_ratios[stream[:-1], stream[1:]].astype(float)
        return np.add.reduceat(bigram_scores, start_offsets(lengths)) / (
            lengths + _NEUTRAL_TOKENS
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_forms: int = 2000
) -> ToxicityModel:
    """Fit a toxicity model on the full texts of at most ``max_rows`` labelled documents.

    ``labels`` has columns ``(doc_id, label)``, where 1 means toxic. ``max_forms`` caps the
    vocabulary of words and stems, which bounds the model size. Null, non-binary and conflicting
    labels are ignored, and texts are deduplicated. If either class has no examples, the vocabulary
    is empty and every score is the smoothed fraction of toxic texts.
    """
    sampled_labels = corpus.bounded_sample(
        corpus.get_consistent_labels(labels, "label"), max_rows
    )
    labelled = docs.select(corpus.doc_id(), corpus.text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = stage(labelled.select("text", "label").distinct())
    toxic_count, total_count, median_words = sample.agg(
        count_if(col("label") == 1),
        F.count("*"),
        median(corpus.word_count(col("text"))),
    ).first()
    prior = math.log((toxic_count + 1) / (total_count - toxic_count + 1))
    if toxic_count in (0, total_count):
        return ToxicityModel(
            [], np.zeros((_FIRST_MARKER_SYMBOL, _FIRST_MARKER_SYMBOL)), prior, 1.0
        )

    forms = _select_marker_forms(sample, max_forms)
    partial_counts = sample.mapInArrow(
        partial(_count_bigrams, forms), "cell bigint, count bigint"
    )
    flat_indices, bigram_totals = (
        partial_counts.groupBy("cell").sum("count").toArrow().columns
    )
    counts = np.zeros(
        (2, _FIRST_MARKER_SYMBOL + len(forms), _FIRST_MARKER_SYMBOL + len(forms))
    )
    counts.flat[flat_indices.to_numpy()] = bigram_totals.to_numpy()
    non_toxic_probs, toxic_probs = kneser_ney_probabilities(
        counts[:, :, _OTHER_SYMBOL:]
    )
    log_ratios = np.zeros(counts.shape[1:], np.float32)
    log_ratios[:, _OTHER_SYMBOL:] = np.log(toxic_probs / non_toxic_probs)
    return ToxicityModel(forms, log_ratios, prior, median_words + 1 + _NEUTRAL_TOKENS)


def kneser_ney_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return interpolated P(symbol | previous, class) from ``counts[class, previous, symbol]``."""
    seen = counts > 0
    pooled_probs = _interpolate(seen.any(axis=0).sum(axis=0), 1 / counts.shape[-1])
    continuation_probs = _interpolate(seen.sum(axis=1, keepdims=True), pooled_probs)
    return _interpolate(counts, continuation_probs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the full-text ``margin`` and a toxicity ``score`` from 0 to 1 to every row of ``docs``.

    The score is the probability that a text of typical length with that margin is toxic, so it does
    not grow with text length. A null or empty text has a margin of 0, so its score is the smoothed
    fraction of toxic training texts.
    """
    with_margin = corpus.with_working_columns(
        docs, _margin_column(model).alias("margin")
    )
    margin = col("margin")
    return corpus.release(
        with_margin, docs.columns, margin=margin, score=_score_column(model, margin)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score_column(model, _margin_column(model)) < threshold)


def _margin_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def margin(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(model.margins(texts[s]) for s in slice_by_bytes(texts))]
            )
        )

    return margin(corpus.text())


def _score_column(model: ToxicityModel, margin: Column) -> Column:
    return (1 + tanh((model.prior_log_odds + model.typical_tokens * margin) / 2)) / 2


def _interpolate(
    counts: np.ndarray, lower_order_probs: np.ndarray | float
) -> np.ndarray:
    """Discount counts on the last axis and redistribute the freed mass by ``lower_order_probs``."""
    discounted = np.maximum(counts - _DISCOUNT, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order_probs


def _select_marker_forms(sample: DataFrame, max_forms: int) -> list[str]:
    """Select the words and stems strongly and significantly overrepresented in toxic texts.

    As in Kneser-Ney smoothing, a form counts once per distinct pair of neighbours, so
    near-duplicates of a toxic text do not make its harmless words look toxic. Significance is a
    likelihood-ratio test of the form's toxic rate against the overall rate; the ratio must exceed
    the number of words that are frequent enough to be tested.
    """
    contexts = sample.mapInArrow(
        _uses, "word string, neighbours int, label int"
    ).distinct()
    word_counts = contexts.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("uses")
    )
    word_counts = corpus.stage_large_table(word_counts)
    total_toxic, total_uses, num_tests = word_counts.agg(
        F.sum("toxic"), F.sum("uses"), count_if(col("toxic") > 2)
    ).first()
    if not num_tests or total_toxic == total_uses:
        return []
    stem = when(
        length("word") > _STEM_LENGTH, expr(f"left(word, {_STEM_LENGTH}) || '-'")
    )
    forms = word_counts.withColumn("form", explode(array_compact(array("word", stem))))
    toxic = F.sum("toxic")
    non_toxic = F.sum("uses") - F.sum("toxic")
    base_rate = total_toxic / total_uses

    def llr_term(count: Column, expected_rate: float) -> Column:
        return coalesce(count * log(count / F.sum("uses") / expected_rate), lit(0.0))

    form_stats = forms.groupBy("form").agg(
        (llr_term(toxic, base_rate) + llr_term(non_toxic, 1 - base_rate)).alias(
            "evidence"
        ),
        (toxic / base_rate >= _MIN_RATIO * non_toxic / (1 - base_rate)).alias(
            "far_more"
        ),
    )
    markers = form_stats.filter(
        col("far_more") & (col("evidence") > math.log(num_tests))
    )
    return [
        row.form for row in markers.orderBy(desc("evidence"), "form").take(max_forms)
    ]


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize, lowercase and strip non-alphanumerics, undoing obfuscation like ``i.d.i.o.t``."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pN]+", ""
    )
    return words._replace(distinct=normalized)


def _encode_symbol_stream(
    texts: pa.Array, forms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts encoded as one symbol stream, and the token count of each text.

    The stream starts with an end-of-text symbol, and each count includes the text's own end symbol.
    """
    words = _normalize_words(texts)
    markers = pa.array(forms, words.distinct.type)
    stems = pc.utf8_replace_slice(words.distinct, _STEM_LENGTH, 1 << 30, "-")
    stems = pc.if_else(
        pc.greater(pc.utf8_length(words.distinct), _STEM_LENGTH), stems, None
    )
    marker_indices = pc.coalesce(
        pc.index_in(words.distinct, markers), pc.index_in(stems, markers)
    )
    symbols = (
        pc.add(marker_indices, _FIRST_MARKER_SYMBOL).fill_null(_OTHER_SYMBOL).to_numpy()
    )
    return words.stream(symbols), words.counts + 1


def _uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words = _normalize_words(batch["text"])
        stream = words.stream(hash_strings(words.distinct))
        prev_indices = np.arange(len(words.codes)) + words.owners
        neighbours = hash_columns(
            [stream[prev_indices], stream[prev_indices + 2]]
        ).astype(np.int32)
        columns = [
            words.distinct.take(words.codes),
            neighbours,
            batch["label"].take(words.owners),
        ]
        yield pa.record_batch(columns, names=["word", "neighbours", "label"])


def _count_bigrams(
    forms: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_size = _FIRST_MARKER_SYMBOL + len(forms)
    for batch in split_batches_by_bytes(batches, "text"):
        stream, lengths = _encode_symbol_stream(batch["text"], forms)
        labels = np.repeat(batch["label"].to_numpy(), lengths)
        flat_indices = np.ravel_multi_index(
            (labels, stream[:-1], stream[1:]), (2, vocab_size, vocab_size)
        )
        yield pa.record_batch(
            list(np.unique(flat_indices, return_counts=True)), names=["cell", "count"]
        )
