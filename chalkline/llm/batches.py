"""NumPy and Arrow helpers for the batches that Spark passes to Python workers."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_SIZE = 1 << 20


class WordIndex(NamedTuple):
    """Dictionary-encoded words in text order, with each word's index into ``spellings`` and source row."""

    spellings: pa.Array
    spelling: np.ndarray
    row: np.ndarray


def iter_slices(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield contiguous row slices whose total size exceeds ``limit`` by at most one row.

    Releases unused Arrow memory after the last slice, since an idle worker would otherwise retain it.
    """
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(sizes)]):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, limit: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``limit`` bytes, keeping each text intact."""
    return (
        texts[row_slice]
        for row_slice in iter_slices(pc.binary_length(texts).to_numpy(), limit)
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous data buffer and zero-based offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy string array from a data buffer and 64-bit offsets."""
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def index_words(word_lists: pa.Array) -> WordIndex:
    """Dictionary-encode word lists so that each distinct word is processed once. Empty words are dropped."""
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    row_indices = np.repeat(np.arange(len(word_lists)), list_sizes(word_lists))[
        is_nonempty
    ]
    return WordIndex(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def chain(state: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Combine each 64-bit hash with another value. The result is order-dependent."""
    # The multipliers come from the SplitMix64 generator.
    mixed = state * np.uint64(0x9E3779B97F4A7C15) + np.asarray(value, np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))
