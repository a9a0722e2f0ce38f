"""Line-first cleaning, in built-in functions only and without a shuffle.

Each line is held against rules for navigation, boilerplate and punctuation. Lines that fail are
removed, and a document is rejected if that costs it too much of its text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from binledger.llm import corpus
from binledger.llm.corpus import WORD_PATTERN

LINE_DROP_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
_SYMBOL_RUN = r"[!?#*$%&@^~=+<>|]{2,}"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits of :func:`clean_documents`. Phrases are matched in lower case.

    A line is *navigation* if over ``max_separator_share`` of its words are menu separators, or if
    it is nothing but one of ``navigation``. It is *boilerplate* if it has at most ``notice_chars``
    characters and holds one of ``boilerplate``. It fails on *punctuation* if no sentence ends in
    it, or if over ``max_marked_share`` of its words carry a run of marks such as ``!!`` or ``$$$``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_separator_share: float = 0.2
    max_marked_share: float = 0.25
    notice_chars: int = 160
    navigation: tuple[str, ...] = (
        "back to top",
        "click here",
        "contact us",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
    )
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "released under the",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Every row of ``docs`` with its measures, its cleaned text and the verdict.

    Measured on the whole original text are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words`` (words in a
    three-word window that occurs more than once). ``base_failed`` marks too few words, or too many
    of them repeated.

    ``clean_text`` lacks the failed lines, which ``n_<fault>_lines`` count under their first fault.
    Blank lines stay. ``lost_share`` is the part of ``word_chars`` that went with them, and ``kept``
    is true if that is within the limit and the base did not fail. A value right at a limit passes.
    A null or empty text has zero of everything, so it fails the base.
    """
    rows, results = _evaluate_rules(docs, rules)
    return corpus.release(rows, docs.columns, **results)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`clean_documents` keeps, with ``text`` cleaned and no column added."""
    rows, results = _evaluate_rules(docs, rules)
    return corpus.release(
        rows.filter(results["kept"]), docs.columns, text=results["clean_text"]
    )


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, dict[str, Column]]:
    """The rows with working columns, and each result as an expression on those."""
    rows = corpus.with_working_columns(docs, corpus.text())
    text, words, lines, faults = map(col, ("text", "words", "lines", "faults"))
    rows = _once(
        rows,
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=split(text, "\n"),
    )
    rows = _once(
        rows,
        windows=_hash_trigrams(words),
        faults=transform(lines, lambda line: _line_drop_reason(line, rules)),
    )
    rows = _once(rows, suspects=_find_candidate_repeats(words, col("windows")))
    failed = F.filter(lines, lambda _, at: isnotnull(faults[at]))
    rows = _once(
        rows,
        n_words=size(words).cast("bigint"),
        word_chars=length(concat_ws("", words)),
        n_repeat_words=_count_words_in_repeats(col("suspects")).cast("bigint"),
        lost_chars=length(regexp_replace(concat_ws("", failed), r"\s+", "")),
    )
    worded_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        **{name: col(name) for name in ("n_words", "word_chars", "n_repeat_words")},
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(worded_lines) - size(array_distinct(worded_lines)),
        **{
            f"n_{name}_lines": _count_occurrences(faults, name)
            for name in LINE_DROP_REASONS
        },
    }
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    lost_share = col("lost_chars") / greatest("word_chars", lit(1))
    return rows, {
        **{name: count.cast("bigint") for name, count in counts.items()},
        "base_failed": base_failed,
        "lost_share": lost_share,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "clean_text": concat_ws(
            "\n", F.filter(lines, lambda _, at: isnull(faults[at]))
        ),
    }


def _once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimiser may copy a projected expression into a later filter or lambda, where it would run
    for every array element. It never does so with the output of a generator.
    """
    named = struct(*(value.alias(name) for name, value in values.items()))
    return rows.select("*", inline(array(named)))


def _line_drop_reason(line: Column, rules: QualityRules) -> Column:
    """The first rule that a line fails; null if it passes or is blank."""

    def crowded_with(pattern: str, share: float) -> Column:
        matches = regexp_count(line, lit(pattern))
        return line.rlike(pattern) & (matches > share * corpus.word_count(line))

    def notice(pattern: str, phrases: tuple[str, ...]) -> Column:
        choices = "|".join(rf"\Q{phrase.lower()}\E" for phrase in phrases) or "(?!)"
        return (length(line) <= rules.notice_chars) & lower(line).rlike(
            pattern % choices
        )

    menu = crowded_with(_MENU_SEPARATOR, rules.max_separator_share)
    noisy = crowded_with(_SYMBOL_RUN, rules.max_marked_share)
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(menu | notice(r"^\P{L}*(?:%s)\P{L}*$", rules.navigation), "navigation")
        .when(notice("%s", rules.boilerplate), "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | noisy, "punctuation")
    )


def _count_occurrences(values: Column, wanted: str) -> Column:
    return size(F.filter(values, lambda value: value == wanted))


def _hash_trigrams(words: Column) -> Column:
    """Every three-word window as one number, its hash above its place, in sorted order."""

    def hashed(first: Column, at: Column) -> Column:
        return (
            shiftleft(xxhash64(first, words[at + 1], words[at + 2]), _POSITION_BITS)
            + at
        )

    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(firsts, hashed))


def _find_candidate_repeats(words: Column, windows: Column) -> Column:
    """The few windows that share their hash, spelt out and sorted, so that their words decide."""

    def spelt_out(window: Column) -> Column:
        at = window.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        phrase = concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return struct(phrase.alias("phrase"), at.alias("at"))

    suspects = _keep_adjacent_duplicates(
        windows, lambda window: shiftright(window, _POSITION_BITS)
    )
    return sort_array(transform(suspects, spelt_out))


def _count_words_in_repeats(suspects: Column) -> Column:
    starts = _keep_adjacent_duplicates(suspects, lambda suspect: suspect["phrase"])[
        "at"
    ]
    covered = flatten(transform(starts, lambda at: array(at, at + 1, at + 2)))
    return size(array_distinct(covered))


def _keep_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    def is_alike(element: Column, rank: Column) -> Column:
        before, after = (key(get(ordered, rank + step)) for step in (-1, 1))
        return (key(element) == before) | (key(element) == after)

    return F.filter(ordered, is_alike)
