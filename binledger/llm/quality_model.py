"""Document quality scoring with an additive model trained on text statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from binledger.llm import corpus
from binledger.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from binledger.llm.batches import (
    TokenizedTexts,
    split_batches_by_bytes,
    hash_columns,
    split_words,
)
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage

# Each pattern defines one feature: the fraction of a text's words or lines that match it.
_WORD_PATTERNS = {
    "short_words": r"^\pL{1,3}\pP?$",
    "long_words": r"^.{12}",
    "plain_words": r"^\pL+\pP?$",
    "capitalised_words": r"^\p{Lu}",
    "shouted_words": r"\p{Lu}{2}",
    "numeric_words": r"\pN",
    "symbol_words": r"[#*$%&|<>@^~=+]",
    "letterless_words": r"^\PL+$",
    "sentence_ends": r"[.!?]$",
    "exclamations": r"!",
    "commas": r",",
}
_LINE_PATTERNS = {
    "finished_lines": r"[.!?]\pP?\s*$",
    "short_lines": r"^\s*(?:\S+\s+){0,3}\S+\s*$",
}

FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_windows",
    *_WORD_PATTERNS,
    "words_per_line",
    "distinct_lines",
    *_LINE_PATTERNS,
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return a staged table of ``doc_id`` and ``features`` (in ``FEATURES`` order) for every row.

    Features are language-agnostic and use only the full text. Null or empty text yields all zeros.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    return stage(
        texts.mapInArrow(
            _extract_batch_features, "doc_id bigint, features array<float>"
        )
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the model to ``(doc_id, label)`` on a sample of at most ``max_rows`` labelled rows.

    Null, conflicting and non-0/1 labels are ignored, and rows are deduplicated. If there are no
    labels, the model scores every document 0.5.
    """
    labelled = skew_join(
        features, corpus.get_consistent_labels(labels, "label"), "doc_id"
    ).distinct()
    sample = corpus.bounded_sample(labelled, max_rows).toArrow()
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_additive_model(
        feature_matrix, sample["label"].to_numpy(), boosting_params
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``features``."""

    @arrow_udf("double")
    def predict_probability(feature_vectors: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(feature_vectors)))

    return features.select("doc_id", predict_probability("features").alias("score"))


def _to_feature_matrix(feature_vectors: pa.Array) -> np.ndarray:
    return feature_vectors.flatten().to_numpy().astype(float).reshape(-1, len(FEATURES))


def _extract_batch_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words = split_words(batch["text"])
        lines = split_words(batch["text"], "\n")
        features_by_name = {
            "words": words.counts,
            "word_length": _mean_per_text(words, pc.utf8_length(words.distinct)),
            "words_per_line": words.counts / np.maximum(lines.counts, 1),
            "distinct_lines": _diversity_features(lines)[0],
            **dict(
                zip(("distinct_words", "commonest_word"), _diversity_features(words))
            ),
            **_repetition_features(words),
            **_pattern_fractions(words, _WORD_PATTERNS),
            **_pattern_fractions(lines, _LINE_PATTERNS),
        }
        feature_matrix = np.column_stack(
            [features_by_name[name] for name in FEATURES]
        ).astype(np.float32)
        feature_vectors = pa.FixedSizeListArray.from_arrays(
            feature_matrix.ravel(), len(FEATURES)
        )
        features = feature_vectors.cast(pa.list_(pa.float32()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def _fraction_per_text(
    tokens: TokenizedTexts, text_indices: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(text_indices, weights, len(tokens.counts)) / np.maximum(
        tokens.counts, 1
    )


def _mean_per_text(tokens: TokenizedTexts, values_by_code: pa.Array) -> np.ndarray:
    return _fraction_per_text(
        tokens,
        tokens.owners,
        values_by_code.cast(pa.float64()).to_numpy()[tokens.codes],
    )


def _pattern_fractions(
    tokens: TokenizedTexts, patterns: dict[str, str]
) -> dict[str, np.ndarray]:
    return {
        name: _mean_per_text(tokens, pc.match_substring_regex(tokens.distinct, pattern))
        for name, pattern in patterns.items()
    }


def _diversity_features(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-token ratio and its most common token's relative frequency."""
    keys, counts = np.unique(tokens.owners << 32 | tokens.codes, return_counts=True)
    max_counts = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return _fraction_per_text(tokens, keys >> 32), max_counts / np.maximum(
        tokens.counts, 1
    )


def _repetition_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_indices, codes = words.owners, words.codes
    repeats_previous = (text_indices[1:] == text_indices[:-1]) & (
        codes[1:] == codes[:-1]
    )
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    trigram_hashes = hash_columns(
        [text_indices[starts], codes[starts], codes[starts + 1], codes[starts + 2]]
    )
    order = np.argsort(trigram_hashes)
    duplicate_indices = order[1:][
        trigram_hashes[order[1:]] == trigram_hashes[order[:-1]]
    ]
    return {
        "doubled_words": _fraction_per_text(words, text_indices[1:][repeats_previous]),
        "repeated_windows": _fraction_per_text(
            words, text_indices[starts[duplicate_indices]]
        ),
    }
