import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from binledger.llm.katz import fit_katz_model, good_turing_discount, score_texts
from tests.llm.texts import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)

END_TOKEN = " "


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.left = {
            length: good_turing_discount(counts_of_counts[length], 5)
            for length in range(order)
        }
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i]

    def seen(self, context):
        counts = self.followers[context]
        discounted = {
            token: n if n > 5 else self.left[len(context)][n]
            for token, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {token: n / total for token, n in discounted.items()}

    def weight(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], token) for token in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, token):
        if token in self.seen(context):
            return self.seen(context)[token]
        if not context:
            return 1 - sum(self.seen(context).values())
        return self.weight(context) * self.probability(context[1:], token)

    def scores(self, text):
        counts = self.followers[()]
        tokens = tokenize(text)
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))
        return len(tokens), sum(token in counts for token in tokens), base_score, score


def make_training_rows():
    rng = random.Random(2)
    long_tail_text = " ".join(f"w{int(rng.paretovariate(0.2))}" for _ in range(3000))
    texts = [*map(prose, range(60)), long_tail_text, *["always the same"] * 40]
    return [(n, text, "a") for n, text in enumerate(texts)]


def test_good_turing_discount_matches_hand_computed_values():
    assert good_turing_discount({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [0, 0.3 / 0.7, 0.4 / 0.7]
    )
    assert (
        good_turing_discount({2: 4}, 2)
        == good_turing_discount({1: 1, 2: 9, 3: 9}, 2)
        == [0, 0.5, 1.5]
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark_at_scale, order):
    training_rows = make_training_rows() + make_edge_case_rows()[:6]
    rows = (
        training_rows
        + make_edge_case_rows()[6:]
        + [(500, "always new words, always", "a")]
    )
    docs = create_documents_df(spark_at_scale, training_rows, clashing=True)
    model = fit_katz_model(docs, order, shard_tokens=2000, max_frequent=40)
    scores_df = score_texts(
        create_documents_df(spark_at_scale, rows, clashing=True),
        model,
        shard_tokens=9000,
    )
    reference = ReferenceKatzModel([text for _, text, _ in training_rows], order)
    expected = sorted(
        (doc_id or 0, *reference.scores(text)) for doc_id, text, _ in rows
    )
    assert scores_df.count() == len(rows)
    for row, expected_row in zip(
        sorted(map(tuple, scores_df.fillna(0).collect())), expected
    ):
        assert row == pytest.approx(expected_row, rel=1e-9)


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel([text for _, text, _ in make_training_rows()], 3)
    vocabulary = [*reference.followers[()], "unknown"]
    for context in [
        (),
        (END_TOKEN,),
        ("ka",),
        ("always",),
        ("always", "the"),
        ("lo", "ka"),
        ("no", "no"),
    ]:
        assert sum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_katz_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
    assert score_texts(
        create_documents_df(spark, [(1, "a b", "a")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
