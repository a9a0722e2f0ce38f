"""Text normalization for case- and accent-insensitive comparison of names and addresses."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import translate

# Unicode blocks for Latin, Greek and Cyrillic letters, and for combining diacritical marks.
_LETTER_BLOCKS = (range(0x41, 0x250), range(0x370, 0x530), range(0x1E00, 0x1F00))
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))

# These decompose into a base letter and a mark, but are distinct letters in their alphabet.
_PRESERVED_LETTERS = {"й"}

# Stroked letters have no Unicode decomposition, so map them to their base letters explicitly.
_STROKED_LETTER_MAP = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}


def _normalize_letter(letter: str) -> str:
    lower = _STROKED_LETTER_MAP.get(letter.lower(), letter.lower())
    return (
        lower if lower in _PRESERVED_LETTERS else unicodedata.normalize("NFD", lower)[0]
    )


@cache
def _build_translation_table() -> tuple[str, str]:
    letters = filter(str.isalpha, map(chr, chain(*_LETTER_BLOCKS)))
    to_replace = [letter for letter in letters if _normalize_letter(letter) != letter]
    return "".join(to_replace) + _COMBINING_MARKS, "".join(
        map(_normalize_letter, to_replace)
    )


def fold_case_and_accents(text: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key, preserving whitespace.

    The key is a plain string, so unlike a collated string it is hashed and sorted as bytes.
    """
    return translate(text, *_build_translation_table())
