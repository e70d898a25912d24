"""Encode text with a ``tokenizers`` definition, many times faster than the library itself.

Byte-level BPE never merges across certain boundaries, such as the end of a word. Texts are split at
those boundaries, each distinct piece is encoded once, and results are stored in a bounded cache.
Cache misses are encoded by tiktoken with the same vocabulary. Long or unusual pieces, and all other
tokenizer types, fall back to ``tokenizers``. Both paths produce identical token IDs.
"""

from __future__ import annotations

import json
import os
import re
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from daybook.llm.arrays import flatten_strings, to_binary_array

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short pieces without "<", in scripts whose letter classes are stable across Unicode versions.
_ORDINARY_BYTES_PATTERN = re.compile(rb"[^<\xd4-\xff]{0,128}")
_PLAIN_SPECIAL_TOKEN = re.compile(r"<\|[a-z]+\|>")
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON at ``path``, by default the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts as little-endian uint32 token IDs, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._quick = _to_tiktoken(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Null texts yield no tokens."""
        data, text_offsets = flatten_strings(texts)
        split_mask = (
            _find_safe_split_points(data)
            if self._quick
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._remembered.get
        encoded = [
            get_cached(piece) or self._encode_piece(piece) for piece in unique_pieces
        ]
        ids, token_offsets = flatten_strings(
            pa.array(encoded, pa.large_binary()).take(pieces.indices), "<u4"
        )
        return ids, token_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._quick and _ORDINARY_BYTES_PATTERN.fullmatch(piece):
            ids = self._quick.encode_ordinary(text)
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(piece) <= _MAX_CACHED_PIECE_LENGTH
            and len(self._remembered) < _MAX_CACHED_PIECES
        ):
            self._remembered[piece] = encoded
        return encoded


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where the pre-tokenizer must split."""
    current_bytes, next_bytes = data[:-1], data[1:]
    is_letter = ((current_bytes | 0x20) >= ord("a")) & (
        (current_bytes | 0x20) <= ord("z")
    )
    is_word_end = is_letter & (next_bytes <= ord("@"))
    # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
    is_visible = ((next_bytes > 0x20) & (next_bytes < 0x7F)) | (
        (next_bytes > 0xC2) & (next_bytes < 0xE1)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_word_end
    split_mask[:-2] |= (current_bytes == 0x20) & (is_visible | (next_bytes > 0xE3))
    return split_mask


def _to_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with IDs in merge order to tiktoken; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (definition.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            _PLAIN_SPECIAL_TOKEN.fullmatch(added_token["content"])
            and not any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
            for added_token in definition.get("added_tokens", [])
        )
    )
    if not is_supported:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merge_ids)):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(non_printable, 0x100))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): i
        for token, i in model["vocab"].items()
    }
    return tiktoken.Encoding(
        "pieces",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
