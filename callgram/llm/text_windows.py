"""Split texts into windows for compression: single words, or overlapping byte ranges that ignore word boundaries."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callgram.llm import buffers

WINDOW_BYTES = 60
STRIDE_BYTES = 30

# Texts are processed in batches of roughly this size.
BATCH_BYTES = 4 << 20

_SPACE = ord(" ")
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)],
    np.uint8,
)


class Windows(NamedTuple):
    """Dictionary-encoded windows: text i has ``codes[offsets[i]:offsets[i + 1]]``, which index into ``contents``."""

    codes: np.ndarray
    offsets: np.ndarray
    contents: Sequence[bytes]


def normalize_texts(texts: pa.Array) -> pa.LargeBinaryArray:
    """Lowercase texts, collapse each run of ASCII punctuation and whitespace to one space, and strip leading spaces."""
    data, offsets = buffers.flatten_bytes(pc.utf8_lower(texts))
    data = _PUNCTUATION_TO_SPACE[data]
    follows_space = np.concatenate([[True], data == _SPACE])
    follows_space[offsets] = True
    is_extra_space = follows_space[:-1] & (data == _SPACE)
    return buffers.cut(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def split_words(texts: pa.LargeBinaryArray) -> buffers.EncodedWords:
    """Split normalised texts into words, breaking any word longer than ``WINDOW_BYTES`` into chunks."""
    words = buffers.split_words(texts.view(pa.large_string()))
    data, vocab_offsets = buffers.flatten_bytes(words.vocabulary)
    n_chunks = np.maximum(-(-np.diff(vocab_offsets) // WINDOW_BYTES), 1)
    if n_chunks.max(initial=1) == 1:
        return words
    starts = np.repeat(
        vocab_offsets[:-1], n_chunks
    ) + WINDOW_BYTES * buffers.concat_ranges(0 * n_chunks, n_chunks)
    chunks = buffers.cut(data, np.append(starts, len(data))).dictionary_encode()
    codes = chunks.indices.to_numpy()[
        buffers.concat_ranges(
            buffers.lengths_to_offsets(n_chunks)[words.codes], n_chunks[words.codes]
        )
    ]
    return buffers.EncodedWords(
        codes,
        buffers.lengths_to_offsets(n_chunks[words.codes])[words.offsets],
        chunks.dictionary,
    )


def word_windows(texts: pa.LargeBinaryArray) -> Windows:
    """Return one window per word of normalised texts. Contents are deduplicated, so each word is compressed once."""
    words = split_words(texts)
    return Windows(words.codes, words.offsets, words.vocabulary.to_pylist())


def byte_windows(texts: pa.LargeBinaryArray) -> Windows:
    """Slide a window over each normalised text in steps of ``STRIDE_BYTES`` until it reaches the end of the text."""
    data, offsets = buffers.flatten_bytes(texts)
    lengths = np.diff(offsets)
    n_windows = np.maximum(-((WINDOW_BYTES - lengths) // STRIDE_BYTES), 0) + (
        lengths > 0
    )
    starts = np.repeat(offsets[:-1], n_windows) + STRIDE_BYTES * buffers.concat_ranges(
        0 * n_windows, n_windows
    )
    stops = np.minimum(starts + WINDOW_BYTES, np.repeat(offsets[1:], n_windows))
    raw_bytes = data.tobytes()
    contents = [
        raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return Windows(
        np.arange(len(contents)), buffers.lengths_to_offsets(n_windows), contents
    )
