import numpy as np
import pytest

from binledger.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    kneser_ney_probabilities,
    score_toxicity,
)
from tests.llm.texts import INSULTS, create_documents_df, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id bigint, label int"


def document(number):
    length = 40 + 37 * number % 300
    return (
        number,
        prose(number, length, insults=0 if number % 6 else 1 + length // 50),
        "a",
    )


@pytest.fixture(scope="module")
def model(spark):
    words = f"A harmless rarity here. {document(6)[1]}".split()
    near_duplicates = [
        (1000 + n, " ".join(words[:n] + words[n + 1 :]), "a") for n in range(60)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (n, 1) for n, _, _ in near_duplicates
    ]
    labels += [(None, 1), (1, None), (2, 1), (3, 0), (9001, 0), (9002, 0)]
    docs_df = create_documents_df(
        spark,
        [*map(document, range(400)), *near_duplicates, *make_edge_case_rows()],
        clashing=True,
    )
    return fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=420
    )


def test_kneser_ney_matches_hand_computed_values():
    probabilities = kneser_ney_probabilities(
        np.array([[[3.0, 0], [1, 0]], [[0, 2], [0, 0]]])
    )
    backoff_prob = 0.25 / 3 + (1.5 / 3) / 2
    assert probabilities[0, 0, 1] == pytest.approx(
        (0.75 / 3) * (0.75 / 2) * backoff_prob
    )
    assert probabilities[1, 1, 1] == pytest.approx(0.25 + 0.75 * backoff_prob)
    assert probabilities.sum(axis=-1) == pytest.approx(1)


def test_flags_only_insults_despite_near_duplicates(model):
    assert {form for form in model.forms if not form.endswith("-")} == set(INSULTS)


def test_classifies_held_out_documents(spark, model):
    docs_df = create_documents_df(
        spark, [*map(document, range(400, 700))], clashing=True
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(400, 700) if n % 6
    ]


def test_scores_long_documents_spelling_variants_and_edge_cases(spark, model):
    toxic_texts = [
        prose(1, 40_000, insults=800),
        "You Z.O.R.B.L.A.T!",
        "Such zorblatting quixnogs.",
    ]
    single_insult_row = (0, prose(1, 40_000, insults=1), "a")
    rows = [
        *make_edge_case_rows(),
        single_insult_row,
        *((1, text, "a") for text in toxic_texts),
    ]
    scores = score_toxicity(
        create_documents_df(spark, rows, clashing=True), model
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all((row.score >= 0.5) == (row.doc_id == 1) for row in scores)


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 0)], 1 / 3)])
def test_score_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, [document(1)])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).first().score == pytest.approx(score)
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
