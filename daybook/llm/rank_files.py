"""Read byte-level BPE vocabularies stored as token-rank pairs, such as ``.tiktoken`` files.

These files do not list merge rules, but the rules can be recovered: applying all lower-ranked
merges to a token's bytes leaves the pair of tokens that it was merged from.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise

from daybook.llm.byte_pairs import Vocabulary
from daybook.llm.tokenizing import read_tokenizer


def read_ranks(
    path: str, special_tokens: Mapping[str, int] | None = None
) -> Vocabulary:
    """Read a rank file for use with ``encode_texts`` and ``decode_ids``. A token's id is its rank.

    The file has no special tokens, so pass their strings and ids in ``special_tokens``. It has no
    pre-tokenization pattern either, and must have been built for the standard byte-level one. Raises
    ``ValueError`` for a missing byte, a duplicate id or a token not merged from two earlier tokens.
    """
    lines = (line.split() for line in read_tokenizer(path).splitlines() if line.strip())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    added_tokens = {text.encode(): i for text, i in (special_tokens or {}).items()}
    id_to_token = {i: token for token, i in [*ranks.items(), *added_tokens.items()]}
    if len(id_to_token) < len(ranks) + len(added_tokens):
        raise ValueError("two tokens have the same id")
    byte_tokens = [bytes([byte]) for byte in range(256)]
    if missing := set(byte_tokens) - ranks.keys():
        raise ValueError(f"the vocabulary has no id for {min(missing)!r}")

    merged_tokens = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
    tokens = byte_tokens + merged_tokens
    token_to_index = {token: index for index, token in enumerate(tokens)}
    return Vocabulary(
        merges=[
            tuple(map(token_to_index.get, _parts(token, ranks)))
            for token in merged_tokens
        ],
        spellings=tokens,
        ids=[ranks[token] for token in tokens],
        spelling_of_id=id_to_token,
        added=added_tokens,
        special_ids=frozenset(added_tokens.values()),
    )


def _parts(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"no two older tokens make {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
