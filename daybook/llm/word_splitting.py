"""Pre-tokenize text into words for byte-level BPE. Merges never cross word boundaries.

A word is a run of letters, digits or other symbols with an optional leading space; an English
contraction; or a run of whitespace, excluding its last character if more text follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Contraction suffixes that are split off when a word starts with an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}


class _CharClassifier(dict):
    """Cache each code point's character class, using ``tokenizers`` as Unicode versions differ."""

    def __missing__(self, point: int) -> int:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        matching_classes = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + chr(point))) == 1
        )
        self[point] = char_class = next(matching_classes, _SPACE)
        return char_class


class WordSplitter:
    """Split batches of text into words, treating each of ``special_tokens`` as a single word."""

    def __init__(self, special_tokens: Iterable[bytes] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = longest_first and re.compile(
            b"|".join(map(re.escape, longest_first))
        )
        self._kinds = _CharClassifier()
        self._ascii_kinds = np.array(
            [self._kinds[point] for point in range(128)], np.uint8
        )

    def bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's starting byte offset in the UTF-8 texts, plus the final end offset."""
        spans = self._reserved_spans(data, text_offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            [offset for span in spans for offset in span]
        ] = True
        char_classes = self._kind_of_each_byte(data)
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_trailing_whitespace(
            split_mask, data, char_classes == _SPACE, hard_boundaries
        )
        _split_off_contractions(split_mask, data, hard_boundaries)
        for start, end in spans:
            split_mask[start + 1 : end] = False
        return np.flatnonzero(split_mask)

    def _reserved_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._reserved:
            return []
        content = data.tobytes()
        text_spans = pairwise(text_offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._reserved.finditer(content, *span)
        ]

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._ascii_kinds[data & 0x7F]
        is_multibyte = data >= 0x80
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        point_classes = np.array(
            [self._kinds[point] for point in unique_points.tolist()], np.uint8
        )
        char_classes[is_multibyte] = np.repeat(
            point_classes[inverse],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def _split_trailing_whitespace(
    split_mask: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
    hard_boundaries: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. A space is attached to that word."""
    last_offsets = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
    )
    split_mask[last_offsets[data[last_offsets] == 0x20] + 1] = False
    while (is_continuation_byte := data[last_offsets] & 0xC0 == 0x80).any():
        last_offsets -= is_continuation_byte
    split_mask[last_offsets] = True


def _split_off_contractions(
    split_mask: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(split_mask[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        split_mask[starts + 1] = False
        split_mask[starts + 1 + len(suffix)] = True
