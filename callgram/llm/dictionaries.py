"""Train pairs of zstandard dictionaries, each on the entries that distinguish its class of texts from the other.

Labels apply to whole documents and do not locate the toxic spans. Each toxic document therefore nominates only its few
most discriminative words and phrases, which also keeps the benign parts of a heavily duplicated toxic text out of the
dictionaries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, map_batches
from callgram.llm import buffers
from callgram.llm.tables import stored
from callgram.llm.text_windows import (
    BATCH_BYTES,
    WINDOW_BYTES,
    normalize_texts,
    split_words,
)

# Phrases are built from byte n-grams of this length: about two words, or four Chinese characters.
GRAM_BYTES = 12

# An entry is discriminative if its odds of occurring in a toxic text are about this multiple of the baseline odds.
_TOXIC_LIFT = 80

# Log-likelihood ratio thresholds for candidates. Far more n-grams than words could pass by chance.
_LEAST_FOR_WORDS, _LEAST_FOR_GRAMS = 3, 9

# zstandard stores very short inputs uncompressed. This padding costs the same under both dictionaries.
_PADDING = b"\0" * 32

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNTS_SCHEMA = "entry BINARY, n_toxic BIGINT, n_ordinary BIGINT"


@dataclass(frozen=True)
class DictionaryLimits:
    """Model size limits. A dictionary holds at most ``entries`` entries, selected from at most ``candidates``.

    A toxic document nominates ``nominations`` entries, plus one for every ``words_per_nomination`` words it contains.
    """

    entries: int = 4_096
    candidates: int = 262_144
    nominations: int = 2
    words_per_nomination: int = 100

    def quotas(self, words: buffers.EncodedWords) -> np.ndarray:
        """Return the number of entries each text may nominate."""
        return self.nominations + np.diff(words.offsets) // self.words_per_nomination


@dataclass(frozen=True)
class Dictionaries:
    """The raw contents of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of(cls, toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> "Dictionaries":
        """Build from entries sorted by descending score. The best go last, where a match is cheapest to encode."""
        return cls(
            *(
                b" %b%b" % (b" ".join(reversed(entries)), b" " * 9)
                for entries in (toxic, ordinary)
            )
        )

    def gains(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the ordinary one."""
        padded = [b" %b %b" % (window, _PADDING) for window in windows]
        return _compressed_lengths(padded, self.ordinary) - _compressed_lengths(
            padded, self.toxic
        )


def train_word_dictionaries(
    examples: DataFrame, sizes: DictionaryLimits
) -> Dictionaries:
    """Train word dictionaries from a stored table with ``text`` and ``toxic`` columns."""
    counts = _aggregate_counts(map_batches(examples, _count_words, _COUNTS_SCHEMA))
    llr = _log_likelihood_ratio(
        *counts.agg(F.sum("n_toxic"), F.sum("n_ordinary")).first()
    )
    candidates = _collect_top_entries(counts, llr, _LEAST_FOR_WORDS, sizes.candidates)
    nominated = map_batches(
        examples.filter("toxic"),
        partial(_nominate_words, candidates, sizes),
        "rank INT",
    )
    toxic = [
        candidates[row.rank].as_py()
        for row in nominated.distinct().orderBy("rank").take(sizes.entries)
    ]
    return Dictionaries.of(
        toxic, _collect_top_entries(counts, -llr, 0, sizes.entries).to_pylist()
    )


def train_phrase_dictionaries(
    examples: DataFrame, sizes: DictionaryLimits
) -> Dictionaries:
    """Train dictionaries like ``train_word_dictionaries``, but on phrases: byte spans of discriminative n-grams.

    Only n-grams shared by multiple toxic texts are counted in the ordinary texts. Those that are common there form
    the ordinary dictionary, so that boilerplate phrases yield no compression gain.
    """
    toxic_texts = examples.filter("toxic")
    toxic_counts = _aggregate_counts(
        map_batches(toxic_texts, _count_grams, _COUNTS_SCHEMA), "n_toxic > 1"
    )
    shared_grams = _collect_top_entries(
        toxic_counts, F.col("n_toxic"), 1, sizes.candidates
    )
    counts = _aggregate_counts(
        map_batches(examples, partial(_count_known_grams, shared_grams), _COUNTS_SCHEMA)
    )
    class_bytes = (
        F.sum(F.when(in_class, F.octet_length("text")))
        for in_class in (F.col("toxic"), ~F.col("toxic"))
    )
    llr = _log_likelihood_ratio(*examples.agg(*class_bytes).first())

    candidates = _collect_top_entries(counts, llr, _LEAST_FOR_GRAMS, sizes.candidates)
    nominated = map_batches(
        toxic_texts,
        partial(_nominate_phrases, candidates, sizes),
        "rank INT, entry BINARY",
    )
    most_frequent = nominated.groupBy("rank").agg(
        F.mode(F.hex("entry"), deterministic=True).alias("entry")
    )
    toxic = [
        bytes.fromhex(row.entry)
        for row in most_frequent.orderBy("rank").take(sizes.entries)
    ]
    return Dictionaries.of(
        toxic, _collect_top_entries(counts, -llr, 0, max(len(toxic), 1)).to_pylist()
    )


def _compressed_lengths(inputs: Sequence[bytes], dict_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=5,
        search_log=4,
        hash_log=15,
        chain_log=15,
        window_log=19,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, inputs)), np.int32, len(inputs))


def _aggregate_counts(counts: DataFrame, condition: str = "true") -> DataFrame:
    totals = counts.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_ordinary"))
    )
    return stored(totals.filter(condition), "entry-counts")


def _log_likelihood_ratio(
    toxic_total: int | None, ordinary_total: int | None
) -> Column:
    """Return the log-likelihood ratio of an entry having ``_TOXIC_LIFT`` times the baseline toxic odds vs. no lift."""
    odds = ((toxic_total or 0) + 1) / ((ordinary_total or 0) + 1)
    log_normalizer = math.log((1 + odds) / (1 + _TOXIC_LIFT * odds))
    return (
        F.col("n_toxic") * (math.log(_TOXIC_LIFT) + log_normalizer)
        + F.col("n_ordinary") * log_normalizer
    )


def _collect_top_entries(
    counts: DataFrame, score: Column, threshold: float, limit: int
) -> pa.LargeBinaryArray:
    top_entries = (
        counts.filter(score > threshold)
        .orderBy(-score, "entry")
        .limit(limit)
        .select("entry")
    )
    return top_entries.toArrow()["entry"].cast(pa.large_binary()).combine_chunks()


def _count_document_frequencies(
    batch: pa.RecordBatch, rows: np.ndarray, codes: np.ndarray, entries: pa.Array
) -> dict:
    """Count the toxic and ordinary texts containing each entry, given the row index and code of every occurrence."""
    pair_keys = np.sort(rows * len(entries) + codes)
    rows, codes = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(len(entries), 1)
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    n_toxic, n_ordinary = (
        np.bincount(codes[mask], minlength=len(entries))
        for mask in (is_toxic, ~is_toxic)
    )
    observed = np.flatnonzero(n_toxic + n_ordinary)
    return {
        "entry": entries.take(observed),
        "n_toxic": n_toxic[observed],
        "n_ordinary": n_ordinary[observed],
    }


def _count_words(batches: Batches) -> Iterator[dict]:
    for batch in buffers.chunk_batches(batches, "text", BATCH_BYTES):
        words = split_words(normalize_texts(batch["text"]))
        rows = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        yield _count_document_frequencies(batch, rows, words.codes, words.vocabulary)


def _nominate_words(
    candidates: pa.Array, sizes: DictionaryLimits, batches: Batches
) -> Iterator[dict]:
    for batch in buffers.chunk_batches(batches, "text", BATCH_BYTES):
        words = split_words(normalize_texts(batch["text"]))
        word_ranks = (
            pc.index_in(words.vocabulary, candidates)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        ranks_by_text = (
            word_ranks[start:stop] for start, stop in pairwise(words.offsets)
        )
        top_ranks = [
            np.unique(ranks[ranks >= 0])[:quota]
            for ranks, quota in zip(ranks_by_text, sizes.quotas(words))
        ]
        yield {"rank": np.unique(np.concatenate(top_ranks))}


class _Grams:
    """All byte n-grams of normalised texts, each with a ``row``, a ``start`` in ``data`` and a 64-bit hash ``key``."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = buffers.flatten_bytes(texts)
        n_grams = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
        self.data = np.pad(data, (0, 8))
        self.offsets = buffers.lengths_to_offsets(n_grams)
        self.row = np.repeat(np.arange(len(texts)), n_grams)
        self.start = buffers.concat_ranges(offsets[:-1], n_grams)
        uint64_view = np.ndarray(len(data), np.uint64, self.data, strides=(1,))
        head = uint64_view[self.start] * _HASH_MULTIPLIER
        self.key = (
            head ^ head >> np.uint64(32) ^ uint64_view[self.start + GRAM_BYTES - 8]
        ) * _HASH_MULTIPLIER

    def places_among(self, vocabulary: "_Grams") -> np.ndarray:
        """Return the index of each n-gram in ``vocabulary``, or -1 if it is absent."""
        return pc.index_in(self.key, pa.array(vocabulary.key)).fill_null(-1).to_numpy()


def _count_grams(batches: Batches) -> Iterator[dict]:
    for batch in buffers.chunk_batches(batches, "text", BATCH_BYTES // 8):
        grams = _Grams(normalize_texts(batch["text"]))
        _, first_indices, codes = np.unique(
            grams.key, return_index=True, return_inverse=True
        )
        content = np.stack(
            [grams.data[grams.start[first_indices] + i] for i in range(GRAM_BYTES)],
            axis=1,
        )
        entries = buffers.cut(
            content.ravel(), GRAM_BYTES * np.arange(len(first_indices) + 1)
        )
        yield _count_document_frequencies(batch, grams.row, codes, entries)


def _count_known_grams(entries: pa.Array, batches: Batches) -> Iterator[dict]:
    vocabulary = _Grams(entries)
    for batch in buffers.chunk_batches(batches, "text", BATCH_BYTES // 4):
        grams = _Grams(normalize_texts(batch["text"]))
        codes = grams.places_among(vocabulary)
        yield _count_document_frequencies(
            batch, grams.row[codes >= 0], codes[codes >= 0], entries
        )


def _nominate_phrases(
    candidates: pa.Array, sizes: DictionaryLimits, batches: Batches
) -> Iterator[dict]:
    """Yield each text's top-ranked spans of consecutive candidate n-grams.

    A span takes the rank of its best n-gram and is clipped to ``WINDOW_BYTES`` on either side of it.
    """
    vocabulary = _Grams(candidates)
    for batch in buffers.chunk_batches(batches, "text", BATCH_BYTES // 4):
        texts, nominated = normalize_texts(batch["text"]), []
        grams = _Grams(texts)
        ranks = grams.places_among(vocabulary)
        for (first, stop), quota in zip(
            pairwise(grams.offsets), sizes.quotas(split_words(texts))
        ):
            boundaries = first + np.flatnonzero(
                np.diff(ranks[first:stop] >= 0, prepend=False, append=False)
            )
            spans = (
                (low + ranks[low:high].argmin(), low, high)
                for low, high in boundaries.reshape(-1, 2)
            )
            for best, low, high in sorted(spans, key=lambda span: ranks[span[0]])[
                :quota
            ]:
                start, last = grams.start[
                    [max(low, best - WINDOW_BYTES), min(high - 1, best + WINDOW_BYTES)]
                ]
                nominated.append(
                    (ranks[best], grams.data[start : last + GRAM_BYTES].tobytes())
                )
        yield {
            "rank": [rank for rank, _ in nominated],
            "entry": [entry for _, entry in nominated],
        }
