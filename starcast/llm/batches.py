"""Helpers for running NumPy and Arrow code over a text column with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.udf import UserDefinedFunction

from starcast.llm.expressions import text_or_empty

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20


def map_texts(
    text: Column | str, func: Callable[[str], object], result_type: pa.DataType
) -> Column:
    """Apply ``func`` to each text. Nulls are passed as empty strings, and malformed UTF-8 as replacement characters."""
    return map_text_rows([text], func, result_type)


def map_text_rows(
    texts: Sequence[Column | str], func: Callable[..., object], result_type: pa.DataType
) -> Column:
    """Like ``map_texts``, but for multiple text columns."""

    @F.arrow_udf(from_arrow_type(result_type))
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*[text.as_py() for text in row])
                for row in zip(*columns, strict=True)
            ],
            result_type,
        )

    return _apply_text_udf(apply, *texts)


def map_slices(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_texts``, but ``func`` iterates over a partition's slices and yields one result array per slice."""

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in func(
            part
            for texts in batches
            for part in _slice_by_bytes(texts.cast(pa.string()), slice_bytes)
        ):
            yield results
            # The Arrow and NumPy allocators would otherwise each retain their peak memory, even after the task ends.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return _apply_text_udf(apply, text)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text into a list of parts without copying. ``find_boundaries(bytes)[i]`` marks a split after byte i."""
    data, offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return build_list_array(parts, np.searchsorted(boundaries, offsets))


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return build_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def _apply_text_udf(udf: UserDefinedFunction, *texts: Column | str) -> Column:
    # Mark the UDF nondeterministic so that the optimizer never duplicates the call into a filter or another projection.
    return udf.asNondeterministic()(
        *[F.make_valid_utf8(text_or_empty(text)) for text in texts]
    )


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[pa.Array]:
    _, slice_starts = np.unique(
        get_utf8_buffers(texts)[1][:-1] // slice_bytes, return_index=True
    )
    return [texts[start:end] for start, end in pairwise([*slice_starts, len(texts)])]
