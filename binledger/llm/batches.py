"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

BATCH_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def stream(self, symbols: np.ndarray) -> np.ndarray:
        """Map words to ``symbols``, with a 0 delimiter at the start and after each text."""
        stream = np.zeros(len(self.codes) + len(self.counts) + 1, symbols.dtype)
        stream[np.arange(len(self.codes)) + self.owners + 1] = symbols[self.codes]
        return stream


def split_words(texts: pa.Array, separator: str | None = None) -> TokenizedTexts:
    """Tokenize on ASCII whitespace or ``separator`` and dictionary-encode the words."""
    tokens = (
        pc.split_pattern(texts, separator)
        if separator
        else pc.ascii_split_whitespace(texts)
    )
    words = tokens.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    encoded = words.filter(is_nonempty).dictionary_encode()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, word_counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a well-mixed unsigned 64-bit hash for each row of equal-length integer columns."""
    state = np.uint64(0)
    for column in columns:
        state = (state + column.astype(np.uint64) + np.uint64(1)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        state ^= state >> np.uint64(32)
    return state


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield balanced row slices of up to roughly ``max_bytes``. Larger values are not split."""
    if len(values) == 0:
        return
    end_offsets = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    target_offsets = np.linspace(0, end_offsets[-1], end_offsets[-1] // max_bytes + 2)[
        1:-1
    ]
    boundaries = np.unique(
        [0, *np.searchsorted(end_offsets, target_offsets), len(values)]
    )
    yield from (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound memory use per batch."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch[column], max_bytes)
        )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and value ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``."""
    return np.cumsum(lengths) - lengths
