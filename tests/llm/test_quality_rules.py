import random
from collections import Counter

from binledger.llm.quality_rules import QualityRules, clean_documents, drop_low_quality
from tests.llm.texts import (
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def apply_quality_rules(spark, texts, rules=QualityRules()):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    return (
        clean_documents(create_documents_df(spark, rows), rules)
        .orderBy("doc_id")
        .collect()
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("ab#é \n\t\r", k=rng.randrange(400))) for _ in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *(
            (n, text, "a")
            for n, text in enumerate([*random_texts, *map(junk, range(4))])
        ),
    ]
    actual = (
        clean_documents(create_documents_df(spark, rows, clashing=True))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (n, *compute_expected_metrics(text)) for n, text, _ in rows
    )


def test_each_failed_line_is_removed_and_counted_once(spark):
    valid_lines = [
        prose(1),
        "",
        "She wrote “Home.” and left",
        "A long line on the privacy policy. " * 6,
    ]
    invalid_lines = [
        "Home | News | Shop",
        "» Read more",
        "All Rights Reserved.",
        "no end",
        "Buy!! Now!! Ok.",
    ]
    (row,) = apply_quality_rules(
        spark, ["\n".join([*invalid_lines[:2], *valid_lines, *invalid_lines[2:]])]
    )
    assert row.clean_text == "\n".join(valid_lines) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{n:03}" for n in range(60)]
    half_repeated = [*unique_words[:15], *unique_words[:15], *unique_words[30:]]
    word_lists = [
        unique_words[:50],
        unique_words[:49],
        half_repeated,
        half_repeated[:-1],
    ]
    passed = [
        row.kept
        for row in apply_quality_rules(
            spark, [" ".join(words) + "." for words in word_lists]
        )
    ]
    assert passed == [True, False, True, False]
    at_limit, over_limit = apply_quality_rules(
        spark, ["abcde.\nfghi", "abcde.\nfghij"], QualityRules(min_words=1)
    )
    assert (at_limit.lost_share, at_limit.kept, over_limit.kept) == (0.4, True, False)


def test_drop_low_quality_preserves_prose_and_columns_in_one_native_pass(spark):
    rows = [(n, junk(n), "a") for n in range(4)]
    rows += [(7, prose(7) + "\nSign in", "a"), (8, None, "a")]
    docs = create_documents_df(spark, rows, clashing=True)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text, row.kept) for row in filtered_df.collect()] == [
        (7, prose(7), "theirs")
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert (plan.count("xxhash64"), plan.count("sort_array")) == (1, 2)


def test_handles_empty_input(spark):
    assert clean_documents(create_documents_df(spark, [])).isEmpty()
