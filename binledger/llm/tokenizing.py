"""Fast batch tokenization that produces exactly the same token ids as ``tokenizers``.

A byte-level BPE tokenizer never merges across word boundaries. Each batch is therefore split at
those boundaries, each distinct piece is encoded once, and the ids are reassembled by array lookups.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from binledger.llm.batches import to_binary_array, to_bytes_and_offsets

# Split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# tiktoken's running time is quadratic in word length.
_MAX_FAST_PATH_PIECE_LENGTH = 256
_PIECE_BATCH_SIZE = 1 << 15


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def select_id_dtype(tokenizer_json: str, *extra_ids: int) -> np.dtype:
    """Return uint16 if all vocabulary ids and ``extra_ids`` fit in it, otherwise uint32."""
    max_id = max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), *extra_ids)
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


class BatchEncoder:
    """Encodes texts using ``tokenizer_json``, with no padding, truncation or inserted tokens."""

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids = pa.list_(pa.from_numpy_dtype(dtype))
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._quick = (
            _to_tiktoken_encoding(config) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._quick is None:
            encoded_texts = pa.array(
                [self._encode_whole(text.as_py()) for text in texts], self._ids
            )
            return [ids.values.to_numpy() for ids in encoded_texts]
        data, offsets = to_bytes_and_offsets(texts)
        split_offsets = self._cuts(data, offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        encoded_pieces = self._encode_pieces(pieces.dictionary.cast(pa.string())).take(
            pieces.indices
        )
        text_ends = encoded_pieces.offsets.to_numpy()[
            np.searchsorted(split_offsets, offsets[1:-1])
        ]
        return np.split(encoded_pieces.values.to_numpy(), text_ends)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, before a word's leading space and at a word's end.

        Texts containing an added token are not split, since the token may span these boundaries.
        """
        can_start_word = np.arange(256) > ord(" ")
        can_start_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & can_start_word[data[1:]]
        for text_index in np.flatnonzero(
            self._holds_added_token(to_binary_array(data, offsets))
        ):
            is_boundary[offsets[text_index] : offsets[text_index + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        pattern = "|".join(rf"\Q{token}\E" for token in self._added) or r"\z."
        return pc.match_substring_regex(texts.cast(pa.string()), pattern).to_numpy(
            False
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        fallback_mask = (
            pc.binary_length(pieces).to_numpy() > _MAX_FAST_PATH_PIECE_LENGTH
        )
        fallback_mask |= self._holds_added_token(pieces)
        encoders = self._quick.encode_ordinary, self._encode_whole
        encoded_batches = [pa.array([], self._ids)]
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch_slice = slice(start, start + _PIECE_BATCH_SIZE)
            pairs = zip(
                pieces[batch_slice].to_numpy(False), fallback_mask[batch_slice].tolist()
            )
            encoded_batches.append(
                pa.array(
                    [encoders[use_fallback](piece) for piece, use_fallback in pairs],
                    self._ids,
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether this is byte-level BPE with only the default split and ids in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return pre_tokenizer.get("use_regex", True) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    """Build an equivalent ``tiktoken`` encoding, which is three times as fast on a single word.

    The tokenizer file stores printable bytes as their Latin-1 characters and maps the remaining
    bytes to code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if rank < 256 + len(config["model"]["merges"])
    }
    return tiktoken.Encoding(
        "", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
