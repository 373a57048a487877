"""NumPy views of Arrow string arrays for vectorized processing of whole buffers."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text i."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeBinaryArray


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices covering at most ``chunk_bytes`` plus one text, to bound a task's memory usage.

    Workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    )
    bounds = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    yield from (slice(start, stop) for start, stop in pairwise(bounds.tolist()))
    pa.default_memory_pool().release_unused()


def chunk_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of ``column``, using ``iter_chunk_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[column], chunk_bytes)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return EncodedWords(
        encoded.indices.to_numpy()[is_word],
        offsets,
        encoded.dictionary.cast(pa.large_binary()),
    )
