"""Tokenizer loading and text encoding, with a per-task cache so that repeated words are tokenized only once."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starcast.llm.batches import (
    build_byte_mask,
    concatenate_lists,
    build_list_array,
    split_texts,
    get_utf8_buffers,
)

# Standard split pattern for tokenizers with end-of-word markers: contractions, letters, single digits, other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer steps that never look across the boundaries from ``_find_word_boundaries``.
_SPLIT_KEEPING_SPACE = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPLIT_DROPPING_SPACE = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Collapsing whitespace is safe only if the pre-tokenizer drops whitespace anyway.
_SQUEEZE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

_BLANK = build_byte_mask(b" \n")
_STOP = build_byte_mask(b".,;:!?")
_LETTER = build_byte_mask(ascii_letters.encode())
# UTF-8 leading bytes of characters that cannot be whitespace.
_WORD_START = build_byte_mask(
    [*(ascii_letters + digits).encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_WORDS_PER_RUN = 256
# The per-task word cache stops growing at this size. Frequent words are already cached by then.
_MEMORY_BYTES = 32 << 20


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``. The file is not needed on executors."""
    tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_preprocessing_steps(description: dict) -> list[dict]:
    """Return the normalizer and pre-tokenizer steps from a tokenizer's JSON description."""
    stages = [
        (description["normalizer"], "normalizers"),
        (description["pre_tokenizer"], "pretokenizers"),
    ]
    return [step for stage, key in stages if stage for step in stage.get(key, [stage])]


def has_plain_added_tokens(description: dict) -> bool:
    """Return whether all added tokens are matched against the raw text, regardless of surrounding context."""
    flags = ("lstrip", "rstrip", "single_word", "normalized")
    return not any(
        token[flag] for token in description["added_tokens"] for flag in flags
    )


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word is known to produce the same token ids as encoding the full text."""
    description = json.loads(tokenizer.to_str())

    def match_steps(*specs: dict) -> list[bool]:
        return [
            any(spec.items() <= step.items() for spec in specs)
            for step in get_preprocessing_steps(description)
        ]

    split_steps = [_SPLIT_KEEPING_SPACE, _SPLIT_DROPPING_SPACE]
    squeeze_steps = [_SQUEEZE_SPACE] if any(match_steps(_SPLIT_DROPPING_SPACE)) else []
    steps_supported = any(match_steps(*split_steps)) and all(
        match_steps(*split_steps, *squeeze_steps, *_LOCAL_STEPS)
    )
    added_tokens = pa.array(
        [f" {token['content']}." for token in description["added_tokens"]], pa.string()
    )
    added_tokens_intact = len(
        split_texts(added_tokens, _find_word_boundaries).values
    ) == len(added_tokens)
    return (
        steps_supported and added_tokens_intact and has_plain_added_tokens(description)
    )


def encode_slices(
    encode: Callable[[pa.Array], pa.ListArray],
    by_word: bool,
    slices: Iterable[pa.Array],
) -> Iterator[pa.ListArray]:
    """Yield token ids for each slice of texts. With ``by_word``, ``encode`` receives only distinct, uncached words."""
    if not by_word:
        yield from map(encode, slices)
        return
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for texts in slices:
        words = _split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        cache_hits = pc.index_in(cached_words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[cache_hits.drop_null()] = np.flatnonzero(cache_hits.is_valid())
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(cached_words)
        ids = pa.concat_arrays([cached_ids, encode(new_words)])
        if cached_words.nbytes + cached_ids.nbytes < _MEMORY_BYTES:
            cached_words = pa.concat_arrays([cached_words, new_words])
            cached_ids = ids
        yield concatenate_lists(
            ids.take(cache_indices[dict_encoded.indices]), words.offsets.to_numpy()
        )


def make_library_encoder(
    tokenizer: Tokenizer,
) -> Callable[[Iterable[pa.Array]], Iterator[pa.ListArray]]:
    """Return an ``encode_slices`` function backed by the ``tokenizers`` library, without adding special tokens."""
    steps = get_preprocessing_steps(json.loads(tokenizer.to_str()))
    if [step["type"] for step in steps] != [
        "ByteLevel"
    ] or not supports_per_word_encoding(tokenizer):
        return partial(
            encode_slices, partial(_encode_texts_with_library, tokenizer), False
        )
    # Byte-level tokens have one character per byte, but added tokens are stored as plain text.
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )
    return partial(
        encode_slices, partial(_encode_words_with_library, tokenizer, token_bytes), True
    )


def _encode_texts_with_library(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids_per_text = (
        tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[0].ids
        for text in texts
    )
    return pa.array(
        [np.array(ids, np.int32) for ids in ids_per_text], pa.list_(pa.int32())
    )


def _encode_words_with_library(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode words in concatenated runs, since the library is slow on single words.

    Word boundaries are recovered from the byte lengths of the tokens.
    """
    data, offsets = get_utf8_buffers(words)
    is_run_start = np.arange(len(offsets)) % _WORDS_PER_RUN == 0
    is_run_start[1:-1] |= ~_find_word_boundaries(data)[offsets[1:-1] - 1] | (
        np.diff(offsets[1:]) == 1
    )
    is_run_start[-1] = True
    runs = pa.StringArray.from_buffers(
        is_run_start.sum() - 1, pa.py_buffer(offsets[is_run_start]), pa.py_buffer(data)
    )
    ids = _encode_texts_with_library(tokenizer, runs).values.to_numpy()
    return build_list_array(
        ids, np.searchsorted(np.cumsum(token_bytes[ids]), offsets, "right")
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = get_utf8_buffers(texts)
    boundaries = _find_word_boundaries(data)
    # Trailing whitespace never starts a word, regardless of how the next text in the buffer begins.
    boundaries[offsets[offsets > 1] - 2] = False
    return split_texts(texts, lambda _: boundaries)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of boundaries: before a word's leading space or newline, and between a letter and punctuation."""
    boundaries = _LETTER[data[:-1]] & _STOP[data[1:]]
    boundaries[:-1] |= _BLANK[data[1:-1]] & _WORD_START[data[2:]]
    return boundaries
