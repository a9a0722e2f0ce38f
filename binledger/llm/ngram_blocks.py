"""Extract n-grams of word ids and pack them into compressed blocks for shuffling.

A corpus has about as many n-grams as words, so one Spark row per n-gram would shuffle several times
the size of the text. Instead, a task emits one row per shard, containing its distinct n-grams for
that shard, sorted and compressed. Matrices in this module hold one n-gram per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from binledger.llm.batches import (
    TokenizedTexts,
    hash_columns,
    hash_strings,
    split_words,
)

END_ID = 0

_SLICES_PER_SHARD = 8


def split_and_hash_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into ASCII-lowercased words and hash each distinct word.

    Hashes are larger than any frequency rank, so the two cannot collide as word ids.
    """
    words = split_words(pc.ascii_lower(texts))
    return (
        words,
        (hash_strings(words.distinct) >> np.uint64(1)).astype(np.int64) | 1 << 62,
    )


def word_ids(hashes: np.ndarray, frequent: pd.Index) -> np.ndarray:
    """Map word hashes to ids, using ranks for ``frequent`` words because they compress well.

    Other words use their hash, so the vocabulary is unbounded and tasks do not need a copy of it.
    """
    ranks = frequent.get_indexer(hashes) + 1
    return np.where(ranks > 0, ranks, hashes)


def encode_id_stream(texts: pa.Array, frequent: pd.Index) -> np.ndarray:
    """Encode texts as a stream of word ids, with ``END_ID`` at the start and after each text."""
    words, hashes = split_and_hash_words(texts)
    return words.stream(word_ids(hashes, frequent))


def extract_ngrams(stream: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams within each text, including boundary tokens, and their end positions."""
    end_positions = np.arange(order - 1, len(stream))
    for lag in range(1, order - 1):
        end_positions = end_positions[stream[end_positions - lag] != END_ID]
    return (
        np.stack([stream[end_positions - lag] for lag in reversed(range(order))]),
        end_positions,
    )


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that reconstruct the input."""
    inverse, unique_keys = pd.factorize(ngrams[0], sort=True)
    for ids in ngrams[1:]:
        codes, unique_ids = pd.factorize(ids, sort=True)
        unique_keys, inverse = np.unique(
            inverse * len(unique_ids) + codes, return_inverse=True
        )
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def partition_by_shard(
    ngrams: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and n-gram indices of each non-empty shard, in ascending shard order.

    N-grams with the same context are co-located, unless the context could be frequent enough to
    cause skew. A word of rank r makes up at most 1/r of the corpus, so its contexts are salted into
    ``8 * shards / r`` slices by the next word.
    """
    shard_ids = hash_columns(ngrams[-1:])
    if len(ngrams) > 1:
        num_slices = 1 + _SLICES_PER_SHARD * shards // np.maximum(
            ngrams[:-1].max(axis=0), 1
        )
        shard_ids = (
            hash_columns(ngrams[:-1]) >> np.uint64(1)
        ) + shard_ids % num_slices.astype(np.uint64)
    shard_ids = (shard_ids % np.uint64(shards)).astype(np.min_scalar_type(shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    for indices in np.split(
        sort_indices, np.flatnonzero(np.diff(shard_ids[sort_indices])) + 1
    ):
        if len(indices):
            yield int(shard_ids[indices[0]]), indices


def pack(matrix: np.ndarray) -> bytes:
    """Compress an int64 matrix, splitting each row into byte planes by significance."""
    planes = (
        np.ascontiguousarray(matrix, "<i8").view(np.uint8).reshape(len(matrix), -1, 8)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    # Flush a block after each byte plane so that each plane gets its own entropy coding.
    blocks = (
        compressor.compress(row[:, plane].tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in planes
        for plane in range(8)
    )
    return b"".join([*blocks, compressor.flush()])


def unpack(blocks: Iterable[pa.Scalar], num_rows: int) -> np.ndarray:
    """Decompress packed matrices of ``num_rows`` rows each and concatenate them horizontally."""
    planes = [np.empty((num_rows, 8, 0), np.uint8)]
    for block in blocks:
        data = np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
        planes.append(data.reshape(num_rows, 8, -1))
    concatenated = np.concatenate(planes, axis=2).transpose(0, 2, 1)
    return np.ascontiguousarray(concatenated).view("<i8")[:, :, 0]
