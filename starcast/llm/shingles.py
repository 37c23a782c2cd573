"""Word shingle hashing for a single text. Spark's interpreted higher-order functions take about three times as long."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

# Same seed as Spark's ``xxhash64``, so the hashes match.
SEED = 42
# Per-word objects use many times the memory of the raw text, so long texts are split into words one chunk at a time.
PART_BYTES = 1 << 18

_WORD_END = re.compile(rb"\s|\Z")


def iter_shingle_hashes(
    text: bytes, width: int, chunk_bytes: int = PART_BYTES
) -> Iterator[np.ndarray]:
    """Yield batches of signed XXH64 hashes of space-joined ``width``-word shingles, in order and including duplicates.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words is one shingle; one without words has none.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WORD_END.search(text, start + chunk_bytes).end()
        words = words + text[start:end].split()
        start = end
        if len(words) >= width:
            yield _hash_shingles(words, width)
            words = words[len(words) - width + 1 :]
            is_short = False
    if is_short and words:
        yield _hash_shingles(words, len(words))


def _hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    shingles = map(b" ".join, zip(*[words[start:] for start in range(width)]))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
    ).view(np.int64)
