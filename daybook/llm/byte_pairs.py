"""Byte-level BPE encoding and decoding using a depth-first traversal of a trie of distinct words.

Removing the last token from an encoding leaves the encoding of the remaining prefix. Storing the
last token of each prefix at its trie node is therefore enough to recover the encoding of every
word. A node's token is computed from its byte and its ancestors' tokens, so a prefix shared by many
words is encoded only once.

Each task builds one trie per few megabytes of text. There is no shuffle, so frequent words and
duplicate texts cannot cause skew, and a failed task can simply be retried.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    concat_ranges,
    to_binary_array,
)
from daybook.llm.kernels import Columns, with_computed_columns
from daybook.llm.tokenizing import read_tokenizer
from daybook.llm.word_splitting import WordSplitter

TRIE_BYTES = 2 << 20

_NUM_BYTE_TOKENS = 256
_MERGE_CACHE_SIZE = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Tokens are indexed by rank: bytes first, then one per merge."""

    merges: list[tuple[int, int]]
    spellings: list[bytes]
    ids: list[int]
    spelling_of_id: dict[int, bytes]
    added: dict[bytes, int]
    special_ids: frozenset[int]

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` file. Raises ``ValueError`` unless it is a plain byte-level BPE."""
        config = json.loads(read_tokenizer(path))
        if not _is_byte_level(config):
            raise ValueError(
                "this is not a byte-level BPE without normalizer and word markers"
            )
        model = config["model"]
        added = config.get("added_tokens") or []
        alphabet = _byte_alphabet()
        ranks = {char: byte for byte, char in enumerate(alphabet)}
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge {merge} does not make a new token of two older ones"
                )
            merges.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        vocab = model["vocab"]
        if missing := ranks.keys() - vocab.keys():
            raise ValueError(f"the vocabulary has no id for {min(missing)!r}")

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: text.translate(byte_decoder).encode("latin-1")
            for text, i in vocab.items()
        }
        ids = [vocab[text] for text in ranks]
        return cls(
            merges=merges,
            spellings=[id_to_bytes[i] for i in ids],
            ids=ids,
            spelling_of_id=id_to_bytes
            | {token["id"]: token["content"].encode() for token in added},
            added={token["content"].encode(): token["id"] for token in added},
            special_ids=frozenset(token["id"] for token in added if token["special"]),
        )


def encode_texts(
    df: DataFrame,
    tokenizer: str | Vocabulary | None = None,
    special_as_text: bool = False,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Encode ``text`` into ``ids``, matching ``tokenizers`` with no truncation or extra tokens.

    ``tokenizer`` is a file path or a loaded vocabulary. Special token strings are encoded as
    special tokens unless ``special_as_text`` is set. Null or empty text produces no ids, and invalid
    UTF-8 is read as the replacement character. Time and memory are linear in the text length, even
    for a single long word. Each input row produces one output row, including duplicates. An existing
    ``ids`` column is replaced, and all other columns except those in ``drop`` are preserved.
    """
    encoder = TrieEncoder(_resolve_vocabulary(tokenizer), special_as_text)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"ids": encoder.encode(batch["text"])}

    return with_computed_columns(
        df, {"text": "text"}, encode_batch, "ids array<int>", drop, TRIE_BYTES
    )


def decode_ids(
    df: DataFrame, tokenizer: str | Vocabulary | None = None, skip_special: bool = False
) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing it if it exists.

    A null array decodes to an empty string. Null and unknown ids are skipped, as are special tokens
    if ``skip_special`` is set. Invalid UTF-8 is decoded as the replacement character.
    """
    vocabulary = _resolve_vocabulary(tokenizer)
    skipped_tokens = dict.fromkeys(vocabulary.special_ids if skip_special else (), b"")
    id_to_bytes = vocabulary.spelling_of_id | skipped_tokens
    unk_id = max(id_to_bytes) + 1
    token_bytes = pa.array(
        [id_to_bytes.get(i, b"") for i in range(unk_id + 1)], pa.large_binary()
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].flatten().fill_null(unk_id).to_numpy()
        counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        lookup_ids = np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        data, offsets = flatten_strings(token_bytes.take(lookup_ids))
        return {
            "decoded": _decode_utf8(
                to_binary_array(data, offsets[lengths_to_offsets(counts)])
            )
        }

    return with_computed_columns(df, {"ids": "ids"}, decode_batch, "decoded string")


class TrieEncoder:
    """Encodes a task's texts, building one trie per batch."""

    def __init__(self, vocabulary: Vocabulary, special_as_text: bool = False) -> None:
        ignored_ids = vocabulary.special_ids if special_as_text else ()
        self._added = {
            text: i for text, i in vocabulary.added.items() if i not in ignored_ids
        }
        self._ids = np.array(vocabulary.ids, "<i4")
        self._lengths = list(map(len, vocabulary.spellings))
        self._merges = vocabulary.merges

    @cached_property
    def _splitter(self) -> WordSplitter:
        return WordSplitter(self._added)

    @cached_property
    def _joins(self) -> _MergeCache:
        return _MergeCache(self._merges)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        data, text_offsets = flatten_strings(
            _decode_utf8(texts.cast(pa.large_binary()))
        )
        word_offsets = self._splitter.bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed = [i.to_bytes(4, "little") for i in self._added.values()]
        added, added_ids = (
            pa.array(values, pa.large_binary()) for values in (self._added, packed)
        )
        matched_added_ids = added_ids.take(pc.index_in(words.dictionary, added))
        encoded = pc.coalesce(matched_added_ids, self.encode_words(words.dictionary))
        ids, offsets = flatten_strings(encoded.take(words.indices), "<i4")
        return pa.LargeListArray.from_arrays(
            offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into a single binary value."""
        order = pc.sort_indices(words).to_numpy()
        reversed_tokens, counts = self._walk(*build_trie(words.take(order)))
        encoded = to_binary_array(
            self._ids[reversed_tokens[::-1]], lengths_to_offsets(counts[::-1])
        )
        return encoded.take(np.argsort(order[::-1]))

    def _walk(
        self, depths: list[int], suffixes: list[bytes]
    ) -> tuple[list[int], list[int]]:
        """Visit each node once. Return each word's tokens in reverse order and its token count."""
        merge_cache = self._joins
        lengths = self._lengths
        vocab_size = len(self._lengths)
        reversed_tokens, counts = [], []
        # Last token at each depth of the current path. The root's entry is a placeholder.
        path = [0]
        for depth, suffix in zip(depths, suffixes):
            del path[depth + 1 :]
            for token in suffix:
                start = depth
                depth += 1
                while start and (
                    merged := merge_cache[path[start] * vocab_size + token]
                ):
                    token, start = merged, depth - lengths[merged]
                path.append(token)
            word_start = len(reversed_tokens)
            while depth:
                token = path[depth]
                reversed_tokens.append(token)
                depth -= lengths[token]
            counts.append(len(reversed_tokens) - word_start)
        return reversed_tokens, counts


def build_trie(sorted_words: pa.Array) -> tuple[list[int], list[bytes]]:
    """Build a trie in depth-first order, returning each word's branch depth and remaining suffix.

    Since the words are sorted, the branch depth is the length of the longest common prefix with
    the previous word.
    """
    data, offsets = flatten_strings(sorted_words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    overlaps = np.minimum(lengths[1:], lengths[:-1])
    pair_offsets = lengths_to_offsets(overlaps)
    differs = (
        data[concat_ranges(starts[1:], overlaps)]
        != data[concat_ranges(starts[:-1], overlaps)]
    )
    mismatches = np.append(np.flatnonzero(differs), pair_offsets[-1])
    first_mismatch = mismatches[np.searchsorted(mismatches, pair_offsets[:-1])]
    depths = np.zeros(len(lengths), np.int64)
    depths[1:] = np.minimum(first_mismatch - pair_offsets[:-1], overlaps)
    content = data.tobytes()
    spans = zip((starts + depths).tolist(), offsets[1:].tolist())
    return depths.tolist(), [content[start:end] for start, end in spans]


class _MergeCache(dict):
    """Maps a prefix's last token and the next token to the merged token, or 0 if no merge applies.

    As merges are applied in rank order, a prefix ends in successively longer right descendants of
    its last token. The next token merges with the first such descendant for which that merge ranks
    before the one that would consume the descendant. Equal-rank merges are applied left to right.
    """

    def __init__(self, merges: list[tuple[int, int]]) -> None:
        self._parts = merges
        self._size = _NUM_BYTE_TOKENS + len(merges)
        self._merged = {
            pair: token for token, pair in enumerate(merges, _NUM_BYTE_TOKENS)
        }

    def __missing__(self, key: int) -> int:
        left, right = divmod(key, self._size)
        merged, rank_limit = 0, self._size
        while True:
            if (candidate := self._merged.get((left, right), rank_limit)) < rank_limit:
                merged = candidate
            if left < _NUM_BYTE_TOKENS:
                break
            rank_limit = left
            left = self._parts[left - _NUM_BYTE_TOKENS][1]
        if len(self) >= _MERGE_CACHE_SIZE:
            self.clear()
        self[key] = merged
        return merged


def _resolve_vocabulary(tokenizer: str | Vocabulary | None) -> Vocabulary:
    return (
        tokenizer if isinstance(tokenizer, Vocabulary) else Vocabulary.read(tokenizer)
    )


def _is_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported))
        and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and len({token["normalized"] for token in added}) <= 1
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise one from U+0100 up."""
    invisible = [
        byte
        for byte in range(_NUM_BYTE_TOKENS)
        if byte == 0x20 or not chr(byte).isprintable()
    ]
    replacements = {
        byte: chr(code_point) for code_point, byte in enumerate(invisible, 0x100)
    }
    return [replacements.get(byte, chr(byte)) for byte in range(_NUM_BYTE_TOKENS)]


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        decoded = [
            (value or b"").decode(errors="replace") for value in values.to_pylist()
        ]
        return pa.array(decoded, pa.large_string())
