"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are hashed into a feature vector, which is projected to four dimensions.
Documents are sorted by their position on the Hilbert curve through that space, concatenated, and
split at sequence boundaries. Only the last sequence can be partially filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from binledger.llm import corpus
from binledger.llm.batches import (
    split_batches_by_bytes,
    to_binary_array,
    hash_columns,
    to_bytes_and_offsets,
    start_offsets,
)
from binledger.llm.hilbert import hilbert_keys
from binledger.llm.tokenizing import BatchEncoder, select_id_dtype
from binledger.operators.ordered import OrderedScan, preceding_sum
from binledger.sources.scratch import stage

_BUCKETS = 1024
_DIMENSIONS = 4
_GRID_BITS = 15
_TOKENIZE_BYTES = 12 << 20

_CURVE_ORDER = ["lap", "curve_key", "doc_id", "row"]
_TOKENIZED_SCHEMA = (
    "doc_id bigint, lap bigint, curve_key bigint, doc_tokens bigint, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    lap: Column | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces at sequence boundaries.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``, a
    ``sequence_id``, an ``offset`` within that sequence, and ``ids`` as little-endian uint32 values.
    A null or empty text yields only ``end_id``. A long text spans as many sequences as needed.

    Ties on the Hilbert key are broken by document id, so the layout is independent of partitioning.
    Duplicate rows are packed each time. Documents are sorted by ``lap`` first, so setting it to a
    copy index keeps copies of the same document apart.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = select_id_dtype(definition, end_id)
    lap = (lit(0) if lap is None else lap).cast("bigint").alias("lap")
    texts = docs.select(corpus.doc_id(), lap, corpus.text())
    tokenized = texts.mapInArrow(
        partial(_tokenize_batches, definition, dtype, end_id), _TOKENIZED_SCHEMA
    )
    tokenized = corpus.stage_large_table(
        tokenized.withColumn("row", monotonically_increasing_id())
    )
    curve_scan = OrderedScan(stage(tokenized.select(_CURVE_ORDER)), [], _CURVE_ORDER)
    with_positions = curve_scan.preceding(
        tokenized, position=preceding_sum("doc_tokens")
    )
    split_documents = partial(_split_into_pieces, dtype, sequence_tokens)
    return with_positions.select("doc_id", "position", "ids").mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``.

    ``ids`` uses the same encoding as the pieces. A sequence is padded with ``pad_id`` unless its
    length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    pad_length = (
        when(bit_count("n") == 1, 0).otherwise(sequence_tokens - col("n")).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def compute_curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Compute a Hilbert key from each document's token ids.

    Counts are square-root scaled so that frequent tokens do not dominate, then rounded so that the
    projection is exact and keys do not depend on batching. Projections of a unit vector are roughly
    normally distributed, and ``tanh`` spreads them evenly over the grid.
    """
    signs = hash_columns([np.arange(_BUCKETS * _DIMENSIONS)] * 2) >> np.uint64(63)
    projection = signs.reshape(_BUCKETS, _DIMENSIONS) * 2.0 - 1
    points = np.empty((len(documents), _DIMENSIONS))
    for point, ids in zip(points, documents):
        vector = np.rint(
            16 * np.sqrt(np.bincount(ids & _BUCKETS - 1, minlength=_BUCKETS))
        )
        point[:] = vector @ projection / max(np.sqrt(vector @ vector), 1)
    cells = (1 + np.tanh(0.8 * points)) / 2 * ((1 << _GRID_BITS) - 1)
    return hilbert_keys(cells, _GRID_BITS)


def _tokenize_batches(
    definition: str, dtype: np.dtype, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(definition, dtype)
    end_token = np.array([end_id], dtype)
    for batch in split_batches_by_bytes(batches, "text", _TOKENIZE_BYTES):
        documents = encoder.encode(batch["text"])
        lengths = np.array([len(ids) + 1 for ids in documents])
        flat_ids = np.concatenate(
            [part for ids in documents for part in (ids, end_token)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lap": batch["lap"],
                "curve_key": compute_curve_keys(documents),
                "doc_tokens": lengths,
                "ids": to_binary_array(
                    flat_ids, np.cumsum([0, *lengths]) * dtype.itemsize
                ),
            }
        )


def _split_into_pieces(
    dtype: np.dtype, sequence_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "ids"):
        data, offsets = to_bytes_and_offsets(batch["ids"])
        positions = batch["position"].to_numpy()
        doc_lengths = np.diff(offsets) // dtype.itemsize
        first_sequence_ids = positions // sequence_tokens
        piece_counts = (
            (positions + doc_lengths - 1) // sequence_tokens - first_sequence_ids + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = (first_sequence_ids - start_offsets(piece_counts))[
            doc_indices
        ] + np.arange(len(doc_indices))
        starts = np.maximum(sequence_ids * sequence_tokens, positions[doc_indices])
        ends = np.minimum(
            (sequence_ids + 1) * sequence_tokens, (positions + doc_lengths)[doc_indices]
        )
        lengths = ends - starts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - positions[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": starts % sequence_tokens,
                "ids": to_binary_array(
                    data.view(dtype).astype("<u4"), np.cumsum([0, *lengths]) * 4
                ),
            }
        )
