import numpy as np
import pytest

from binledger.llm.additive_model import BoostingParams, fit_additive_model
from binledger.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.texts import create_documents_df, junk, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id bigint, label int"


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingParams(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert accuracy > 0.95 and (1, 3) in model.tables
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_text_features_match_hand_computed_values(spark):
    rows = [
        (1, "BUY BUY BUY BUY 4$\nBUY BUY BUY BUY 4$\n\nThe end.", "a"),
        (2, None, "a"),
    ]
    text_features, null_text_features = (
        row.features
        for row in extract_text_features(create_documents_df(spark, rows))
        .sort("doc_id")
        .collect()
    )
    expected = {
        "words": 12,
        "distinct_words": 4 / 12,
        "commonest_word": 8 / 12,
        "doubled_words": 6 / 12,
        "repeated_windows": 4 / 12,
        "shouted_words": 8 / 12,
        "symbol_words": 2 / 12,
        "words_per_line": 4,
        "distinct_lines": 2 / 3,
        "finished_lines": 1 / 3,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not any(null_text_features)


def test_held_out_accuracy_with_bounded_sample_noisy_labels_and_edge_cases(
    spark_at_scale,
):
    rows = [(n, prose(n) if n % 3 else junk(n), "a") for n in range(600)]
    labels = [(n, int((n % 3 > 0) != (n % 31 == 0))) for n in range(450)]
    labels += [(None, 1), (1, None), (2, 7), (4, 0), (5, 1)]
    features = extract_text_features(
        create_documents_df(spark_at_scale, rows + make_edge_case_rows(), clashing=True)
    )
    model = fit_quality_model(
        features, spark_at_scale.createDataFrame(labels, LABELS_SCHEMA), max_rows=300
    )
    scores = score_quality(features, model).collect()
    assert len(scores) == 600 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    is_correct = [
        (score > 0.5) == (n % 3 > 0) for n, score in scores if n in range(450, 600)
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize("rows", [[], [(1, "Some text.", "a")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    features = extract_text_features(create_documents_df(spark, rows))
    model = fit_quality_model(features, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in score_quality(features, model).collect()] == [
        0.5
    ] * len(rows)
