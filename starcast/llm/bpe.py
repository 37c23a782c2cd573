"""Byte-pair encoding (BPE) with a pair occurrence index, and the matching decoder.

The distinct words of a partition are stored contiguously as linked lists of symbols, in batches of bounded size, and
every mergeable pair is mapped to its positions. Merges are applied in ascending rank order, each at all its positions
at once, and only the index entries of adjacent pairs are updated. This avoids scanning each word for its best pair.
"""

import heapq
import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm.batches import concatenate_lists, build_list_array, map_slices
from starcast.llm.tokenizing import (
    encode_slices,
    supports_per_word_encoding,
    has_plain_added_tokens,
    get_preprocessing_steps,
)

# Byte-level tokenizers map printable bytes to themselves and all other bytes to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + n): byte for n, byte in enumerate(_UNPRINTABLE)
}

_NONE = -1
# Each index covers up to _INDEX_WORDS new words of a slice. Larger indexes need more memory but fewer merge steps.
_SLICE_BYTES, _INDEX_WORDS = 8 << 20, 150_000


class MergeTable:
    """Lookup table of BPE merge rules, built from (left, right, merged) symbol rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self.merged = merges.T
        creation_rank = np.full(merges.max(initial=0) + 1, _NONE)
        np.maximum.at(creation_rank, self.merged, np.arange(len(merges)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "A merge needs a symbol that a later merge makes, so ranks cannot be applied in order."
            )
        keys = np.append(self._keys(left, right), np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._sorted_keys = keys[self._ranks]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        indices = self._sorted_keys.searchsorted(keys)
        return np.where(self._sorted_keys[indices] == keys, self._ranks[indices], _NONE)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class PairIndex:
    """Words as doubly linked lists of symbols, with the positions of mergeable pairs indexed by rank.

    A pair's position is that of its left symbol. Stale positions stay in the index and are detected via ``_rank_at``.
    A sentinel slot at the end represents "no neighbour".
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, word_offsets: np.ndarray
    ):
        self._table = table
        self._word_offsets = word_offsets
        self._symbols = np.append(symbols, np.int32(_NONE))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[word_offsets[:-1]] = self._after[word_offsets[1:] - 1] = _NONE
        self._rank_at = np.full_like(positions, _NONE)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply merges until no mergeable pair remains, and return each word's symbols."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        remaining = np.flatnonzero(self._symbols != _NONE)
        return build_list_array(
            self._symbols[remaining], np.searchsorted(remaining, self._word_offsets)
        )

    def _merge(self, rank: int) -> None:
        left = np.concatenate(self._positions.pop(rank))
        left = left[self._rank_at[left] == rank]
        if not len(left):
            return
        if self._symbols[left[0]] == self._symbols[self._after[left[0]]]:
            left = self._without_overlaps(np.sort(left))
        right = self._after[left]
        self._symbols[left] = self._table.merged[rank]
        self._symbols[right] = self._rank_at[right] = _NONE
        self._after[left] = self._after[right]
        self._before[self._after[right]] = left
        # Skip left neighbours that were just merged themselves, since they are already in ``left``.
        neighbours = self._before[left]
        self._file(
            np.concatenate(
                [
                    left,
                    neighbours[
                        (neighbours != _NONE) & (self._rank_at[neighbours] != rank)
                    ],
                ]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair, from the left, in each run of identical symbols."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._after[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(continues_run, 0, indices))) % 2
            == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks_of(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(ranks != np.concatenate([[_NONE], ranks])[:-1]).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])


class BytePairCodec:
    """Byte-level BPE encoder and decoder that matches the output of the ``tokenizers`` library.

    The tokenizer's own normalizer and pre-tokenizer split the text into words; this class applies the merges. Encoding
    and decoding are column expressions, so they preserve all rows (including duplicates), leave other columns
    unchanged, and produce empty output for empty input.
    """

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        merges = [
            [vocabulary[part] for part in (*pair, "".join(pair))]
            for pair in config["model"]["merges"]
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        chars = [chr(code) for code in range(ord(max(_CHAR_TO_BYTE)) + 1)]
        self._inner_symbols, self._last_symbols = (
            np.array(
                [
                    vocabulary[char + suffix] if char in _CHAR_TO_BYTE else _NONE
                    for char in chars
                ],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = supports_per_word_encoding(tokenizer)
        self._decodes_bytes = config["decoder"] is not None
        self._tokens = [
            tokenizer.id_to_token(n)
            for n in range(max(tokenizer.get_vocab().values()) + 1)
        ]

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs (empty for null). Special tokens are recognized but never added."""
        return map_slices(
            text,
            partial(encode_slices, self.encode_array, self._by_word),
            "array<int>",
            _SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, including special tokens. Unknown and null IDs are skipped; null input yields null."""
        format_token = _token_to_hex if self._decodes_bytes else str
        token_strings = [
            None if token is None else format_token(token) for token in self._tokens
        ]
        id_to_token = F.parse_json(F.lit(json.dumps(token_strings))).cast(
            "array<string>"
        )
        parts = F.transform(ids, lambda token_id: F.get(id_to_token, token_id))
        if self._decodes_bytes:
            return F.make_valid_utf8(F.unhex(F.array_join(parts, "")).cast("string"))
        return F.array_join(parts, " ")

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in an Arrow array as a list of token IDs."""
        parts = [
            self._encode(texts[start : start + _INDEX_WORDS])
            for start in range(0, len(texts) or 1, _INDEX_WORDS)
        ]
        return pa.concat_arrays(parts)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets, special_ids = [], [0], {}
        for text in texts.to_pylist():
            for part in self._special.split(text):
                if part in self._special_ids:
                    # Represent a special token as a single-symbol placeholder word.
                    special_ids[len(words)] = self._special_ids[part]
                    words.append("?")
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words += [
                        word
                        for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            text_offsets.append(len(words))
        offsets = np.cumsum([0, *map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._last_symbols[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        return concatenate_lists(
            PairIndex(self._table, symbols, offsets).merge_all(), text_offsets
        )


def _token_to_hex(token: str) -> str:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    ).hex()


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    component_types = [
        model["type"],
        decoder["type"],
        *[step["type"] for step in get_preprocessing_steps(config)[-1:]],
    ]
    has_options = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        component_types != ["BPE", "ByteLevel", "ByteLevel"]
        or has_options
        or not has_plain_added_tokens(config)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers, with or without a word-end suffix, are supported."
        )
