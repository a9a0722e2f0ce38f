"""Synthetic test documents: generated prose, low-quality text and edge-case rows."""

import random
import re
from itertools import product

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ro"]
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)
]

# Invented words that stand in for insults.
INSULTS = ["zorblat", "quixnog", "vexgrub", "snarfle"]

# Names that collide with the operators' intermediate and output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row key rate draw identity copy document words lines faults kept clean_text original score "
    "margin fingerprint leader count size label ids lap position _slice _block _given_0 a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(seed, length=120, insults=0):
    rng = random.Random(seed)
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, len(VOCABULARY) + 1)], k=length
    )
    for index in rng.sample(range(length), insults):
        words[index] = rng.choice(INSULTS)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, length, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed):
    words = split_words(prose(seed))
    variants = [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 120,
    ]
    return variants[seed % len(variants)]


def make_edge_case_rows():
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c ", "a"),
        (9004, "One", "b"),
        (9005, "  two\tWORDS\n", "b"),
        (9006, "É no break em \x1cfile \x00nul 🙂 İß it's\r\n\r\nit's\r\n", "é"),
        (9007, prose(9007, 60_000), "a"),
        (9008, "x" * 20_000, "a"),
        (9009, prose(9009), "b"),
        (9009, prose(9009), "b"),
        (9009, prose(9010), "b"),
        (None, prose(9011), None),
        (None, None, None),
        (-7, prose(9009), "a"),
    ]


def create_documents_df(spark, rows, clashing=False):
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)
    return (
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))
        if clashing
        else docs_df
    )
