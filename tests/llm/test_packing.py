from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from binledger.llm.hilbert import hilbert_keys
from binledger.llm.packing import assemble_sequences, compute_curve_keys, pack_documents
from binledger.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.texts import create_documents_df, make_edge_case_rows, prose

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 　aZé'sdt1.!«€🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def both_encoders(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return BatchEncoder(tokenizer_json, np.dtype("<u2")), Tokenizer.from_str(
        tokenizer_json
    )


def encode_with_reference(text, name=BYTE_BPE_FILE):
    return both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoder_matches_reference_tokenizer(name, texts):
    encoded = both_encoders(name)[0].encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        encode_with_reference(text, name) for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    rng = np.random.default_rng(0)
    topics = rng.integers(0, 4, 400)
    keys = compute_curve_keys(
        [200 * topic + rng.zipf(1.5, 400) % 200 for topic in topics]
    )
    assert np.mean(np.diff(topics[np.argsort(keys)]) == 0) > 0.8


def test_packing_is_lossless_and_follows_hilbert_order(spark):
    rows = [
        (n, prose(n % 70, 20 + n % 70), "a") for n in range(100)
    ] + make_edge_case_rows()
    segments = pack_documents(
        create_documents_df(spark, rows, clashing=True),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        96,
    )
    unpacked, position = [], 0
    for segment in sorted(
        segments.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        doc_id, _, ids = unpacked[-1]
        assert (segment.doc_id, segment.start, 4 * segment.length) == (
            doc_id,
            len(ids),
            len(segment.ids),
        )
        assert (segment.sequence_id, segment.offset) == divmod(position, 96)
        assert 0 < segment.length <= 96 - segment.offset
        ids += np.frombuffer(segment.ids, "<u4").tolist()
        position += segment.length
    expected = [(doc_id, [*encode_with_reference(text), 0]) for doc_id, text, _ in rows]
    actual = Counter((doc_id, size, *ids) for doc_id, size, ids in unpacked)
    assert actual == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)
    keys = compute_curve_keys([np.array(ids)[:-1] for _, _, ids in unpacked])
    assert all(a <= b for a, b in pairwise(keys))

    sequences = assemble_sequences(segments, 96, pad_id=7).sort("sequence_id").collect()
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    padding = 0 if (position % 96).bit_count() == 1 else -position % 96
    assert (
        token_stream
        == [token for _, _, ids in unpacked for token in ids] + [7] * padding
    )


def test_document_copies_are_packed_in_separate_epochs(spark):
    docs = create_documents_df(
        spark, [(n, prose(n, 20), str(epoch)) for n in range(30) for epoch in range(2)]
    )
    segments = pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), lap=col("source")
    )
    doc_order = [
        row.doc_id
        for row in segments.filter("start = 0").sort("sequence_id", "offset").collect()
    ]
    assert doc_order[:30] == doc_order[30:] and sorted(doc_order[:30]) == list(
        range(30)
    )


def test_handles_empty_input(spark):
    assert pack_documents(
        create_documents_df(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)
    ).isEmpty()
