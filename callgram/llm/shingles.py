"""Build word shingle sets for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from callgram.llm import buffers

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """Shingles over the dictionary-encoded words in ``codes``. Those of text i begin at ``starts[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Lowercase A-Z and extract all ``width``-word shingles. A shorter text gives one shingle, or none if it has no words."""
        words = buffers.split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        padded_offsets = buffers.lengths_to_offsets(np.maximum(n_words, width))
        codes = np.full(padded_offsets[-1], len(words.vocabulary), np.int64)
        codes[buffers.concat_ranges(padded_offsets[:-1], n_words)] = words.codes
        n_shingles = np.where(n_words > 0, np.diff(padded_offsets) - width + 1, 0)
        starts = buffers.concat_ranges(padded_offsets[:-1], n_shingles)
        return cls(
            codes,
            starts,
            buffers.lengths_to_offsets(n_shingles),
            words.vocabulary,
            width,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per shingle that is stable across batches."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*self.vocabulary.to_pylist(), b""]),
            np.uint64,
        )
        word_hashes = vocab_hashes[self.codes]
        hashes = np.zeros(len(self.starts), np.uint64)
        for position in range(self.width):
            hashes = (
                hashes ^ (hashes >> np.uint64(32)) ^ word_hashes[position:][self.starts]
            ) * _HASH_MULTIPLIER
        return hashes

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free integer ids, comparable only within this batch."""
        base = len(self.vocabulary) + 1
        shingle_ids, id_bound = np.zeros(len(self.starts), np.int64), 1
        for position in range(self.width):
            if id_bound * base >= 2**63:
                shingle_ids = (
                    pa.array(shingle_ids)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
                id_bound = len(shingle_ids)
            shingle_ids, id_bound = (
                shingle_ids * base + self.codes[position:][self.starts],
                id_bound * base,
            )
        sorted_ids = (
            np.sort(shingle_ids[start:stop]) for start, stop in pairwise(self.offsets)
        )
        return [
            np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]])
            for ids in sorted_ids
        ]


def build_shared_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitset per set over elements found in two or more sets. The popcount of an AND is the intersection size."""
    _, element_ids, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    shared_mask = is_shared[element_ids]
    row = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
        shared_mask
    ]
    column = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row * bitsets.shape[1] + column // 64,
        np.uint64(1) << (column % 64).astype(np.uint64),
    )
    return bitsets
