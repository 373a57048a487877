"""Exact substring deduplication of a corpus using a depth-limited suffix sort.

A *window* is the first ``min_bytes`` bytes of a suffix. Suffixes are radix-sorted only to that depth, so the
groups that remain tied are exactly the repeated windows.

To distribute the sort, windows are bucketed by minimizer. Identical windows share a bucket, and consecutive windows
in the same bucket are shuffled as one text segment. A segment that is alone in its bucket and cannot repeat
internally has no duplicates, so its bytes are not sent to a sort. A bucket too large for one sort is split into
slices; each slice forwards one representative per group to the next level, where a longer minimizer repartitions
them. Hashes are used only for partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, map_batches, map_groups
from callgram.functions.expressions import let
from callgram.llm import buffers
from callgram.llm.columns import DOCUMENT_KEY_DDL, blocks, document_key, text_or_empty
from callgram.llm.joins import skew_aware_join
from callgram.llm.suffix_sort import (
    WORD_HASH_DTYPE,
    hash_words,
    minimizer_runs,
    sort_suffixes,
)
from callgram.llm.tables import stored

MIN_BYTES = 400
MIN_WORDS = 51
SORT_BYTES = 1 << 19

_SCAN_CHUNK_BYTES = 1 << 15
_ENCODE_CHUNK_BYTES = 1 << 18
_RUNS_SCHEMA = f"{DOCUMENT_KEY_DDL}, origin BIGINT, start INT, n_windows INT, bucket BIGINT, recurs BOOLEAN"
_SORT_RESULT_SCHEMA = (
    f"{DOCUMENT_KEY_DDL}, origin BIGINT, n_bytes BIGINT, repeated BOOLEAN, data BINARY"
)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Return the key ``doc`` and the maximal ``spans`` covered by repeated windows for each document that has any.

    Spans are half-open byte ranges ``[start, end)``. ``sort_bytes`` is the approximate amount of text that one
    sort holds in memory; it does not affect the result.
    """
    texts = docs.select(
        document_key().alias("doc"), F.col("text").cast("binary").alias("whole")
    )
    return _find_repeats(texts, min_bytes, sort_bytes)


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Word-level ``find_repeated_spans``, which also matches passages with short words or different whitespace.

    Spans are zero-based word offsets. Words are split on ASCII whitespace and compared by a 32-bit hash, so two
    windows that differ in one word collide with a probability of about one in four billion.
    """
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    encoded = map_batches(texts, _encode_words, f"{DOCUMENT_KEY_DDL}, whole BINARY")
    itemsize = WORD_HASH_DTYPE.itemsize
    word_span_sql = f"named_struct('start', (span.start + {itemsize - 1}) DIV {itemsize}, 'end', span.end DIV {itemsize})"
    byte_spans = _find_repeats(encoded, min_words * itemsize, sort_bytes)
    return byte_spans.selectExpr(
        "doc", f"transform(spans, span -> {word_span_sql}) AS spans"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, the removed ``spans`` and ``kept_bytes`` per row.

    Texts are treated as UTF-8 bytes, so a span boundary may fall inside a character. Every occurrence of a repeated
    window is removed, including overlapping ones and those within a single document; windows never cross documents.
    Null is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are scanned in overlapping
    chunks. Duplicate rows count as repeats of each other, null ids get no special handling, extra columns are
    ignored, and empty input produces an empty result.
    """
    return remove_spans(docs, find_repeated_spans(docs, min_bytes, sort_bytes)).drop(
        "doc"
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans computed by ``find_repeated_spans``, returning the ``remove_repeats`` columns and the key ``doc``."""
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("data")
    )
    return (
        texts.join(spans, "doc", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc",
            "doc.doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "spans",
            let(
                F.col("data"), lambda data: _bytes_outside_spans(data, F.col("spans"))
            ).alias("kept_bytes"),
        )
    )


def _encode_words(batches: Batches) -> Iterator[dict]:
    for batch in buffers.chunk_batches(batches, "text", _ENCODE_CHUNK_BYTES):
        hashes, offsets = hash_words(*buffers.flatten_bytes(batch["text"]))
        yield {
            "doc": batch["doc"],
            "whole": buffers.cut(
                hashes.view(np.uint8), WORD_HASH_DTYPE.itemsize * offsets
            ),
        }


def _find_repeats(texts: DataFrame, min_bytes: int, sort_bytes: int) -> DataFrame:
    stride = sort_bytes // 16
    if not 1 <= min_bytes <= stride:
        raise ValueError(
            "A window must have at least one byte, and at most a sixteenth of sort_bytes."
        )
    chunks = (
        texts.filter(F.length("whole") >= min_bytes)
        .select(
            "doc",
            F.posexplode(blocks(F.col("whole"), stride, min_bytes - 1)).alias(
                "number", "data"
            ),
        )
        .select("doc", (F.col("number").cast("long") * stride).alias("origin"), "data")
    )
    repeats_by_level = []
    for level in count():
        anchor = min_bytes - (2 * min_bytes // 3 >> 2 * level)
        scan = partial(
            _scan_minimizer_runs, window=min_bytes, anchor=anchor, seed=level
        )
        runs = stored(map_batches(chunks, scan, _RUNS_SCHEMA), "window-runs")
        segments = _extract_candidate_segments(chunks, runs, min_bytes, sort_bytes)
        sort_results = stored(
            map_groups(
                segments,
                ["sort"],
                partial(_suffix_sort_segments, window=min_bytes),
                _SORT_RESULT_SCHEMA,
            ),
            "repeats",
        )
        repeats_by_level.append(sort_results.filter("repeated"))
        chunks = sort_results.filter("NOT repeated").select("doc", "origin", "data")
        if chunks.isEmpty():
            return _merge_spans(reduce(DataFrame.union, repeats_by_level))


def _scan_minimizer_runs(
    batches: Batches, window: int, anchor: int, seed: int
) -> Iterator[dict]:
    for batch in batches:
        chunk_runs = []
        for row_slice in buffers.iter_chunk_slices(batch["data"], _SCAN_CHUNK_BYTES):
            runs = minimizer_runs(
                *buffers.flatten_bytes(batch["data"][row_slice]), window, anchor, seed
            )
            chunk_runs.append(runs._replace(text=runs.text + row_slice.start))
        if chunk_runs:
            columns = dict(
                zip(chunk_runs[0]._fields, map(np.concatenate, zip(*chunk_runs)))
            )
            row_indices = columns.pop("text")
            yield {
                "doc": batch["doc"].take(row_indices),
                "origin": batch["origin"].take(row_indices),
                **columns,
            }


def _extract_candidate_segments(
    chunks: DataFrame, runs: DataFrame, window: int, sort_bytes: int
) -> DataFrame:
    """Extract the bytes of each run that may contain a repeated window, and assign it a ``sort`` group id."""
    bucket_size = F.sum(F.col("n_windows") + window - 1)
    is_shared = F.expr("count(*) > 1 OR any(recurs)")
    buckets = runs.groupBy("bucket").agg(
        bucket_size.alias("size"), is_shared.alias("shared")
    )
    buckets = stored(buckets.filter("shared").drop("shared"), "window-buckets")
    n_bytes = buckets.agg(F.sum("size")).first()[0] or 0
    n_sort_groups = max(
        n_bytes // sort_bytes,
        4 * int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    n_slices = F.ceil(F.col("size") / sort_bytes)
    salt = F.pmod(F.xxhash64("doc", "origin", "start", "bucket"), n_slices)
    sort_group = F.pmod(F.xxhash64("bucket", salt), F.lit(n_sort_groups))
    run_struct = F.struct(
        "start", "n_windows", sort_group.alias("sort"), (n_slices > 1).alias("sliced")
    )
    candidate_runs = (
        skew_aware_join(runs.drop("recurs"), buckets, "bucket", "size")
        .groupBy("doc", "origin")
        .agg(F.collect_set(run_struct).alias("runs"))
    )

    def extract_segment(data: Column, run: Column) -> Column:
        run_bytes = F.substring(data, run.start + 1, run.n_windows + window - 1)
        return F.struct(
            run.sort.alias("sort"),
            run.sliced.alias("sliced"),
            run.start.alias("start"),
            run_bytes.alias("data"),
        )

    segment_array = let(
        F.col("data"),
        lambda data: F.transform("runs", lambda run: extract_segment(data, run)),
    )
    segments = chunks.join(candidate_runs, ["doc", "origin"]).select(
        "doc", "origin", F.inline(segment_array)
    )
    return segments.selectExpr(
        "sort", "sliced", "doc", "origin + start AS origin", "data"
    )


def _suffix_sort_segments(stretches: pa.Table, window: int) -> dict:
    """Return the repeated ranges in a group of segments, plus the ranges and bytes to forward to the next level."""
    data, offsets = buffers.flatten_bytes(stretches["data"])
    n_windows = np.diff(offsets) - window + 1
    order, tied = sort_suffixes(
        data, buffers.concat_ranges(offsets[:-1], n_windows), window
    )

    repeat_mask, forward_mask = np.zeros((2, len(data)), bool)
    repeat_mask[order[tied | np.append(tied[1:], False)]] = True
    forward_mask[order[~tied]] = True
    forward_mask &= np.repeat(stretches["sliced"].to_numpy(), np.diff(offsets))

    run_bounds = [
        _find_consecutive_runs(mask, offsets) for mask in (repeat_mask, forward_mask)
    ]
    first, last = np.concatenate(run_bounds, axis=1)
    is_repeat = np.arange(len(first)) < run_bounds[0].shape[1]
    row_indices = np.searchsorted(offsets, first, "right") - 1
    n_bytes = last - first + window
    n_forwarded_bytes = np.where(is_repeat, 0, n_bytes)
    return {
        "doc": stretches["doc"].take(row_indices),
        "origin": stretches["origin"].to_numpy()[row_indices]
        + first
        - offsets[row_indices],
        "n_bytes": n_bytes,
        "repeated": is_repeat,
        "data": buffers.cut(
            data[buffers.concat_ranges(first, n_forwarded_bytes)],
            buffers.lengths_to_offsets(n_forwarded_bytes),
        ),
    }


def _find_consecutive_runs(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the first and last index of each run of true values in ``mask``, splitting runs at ``offsets``."""
    continues_run = np.concatenate([[False], mask[1:] & mask[:-1], [False]])
    continues_run[offsets] = False
    return np.stack(
        [
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]),
        ]
    )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    bounds = repeats.groupBy("doc").agg(
        F.expr("sort_array(collect_list(origin)) AS starts"),
        F.expr("sort_array(collect_list(origin + n_bytes)) AS ends"),
    )
    return bounds.selectExpr(
        "doc",
        """zip_with(
            filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true)),
            filter(ends, (at, i) -> coalesce(at < get(starts, i + 1), true)),
            (first, last) -> named_struct('start', first, 'end', last)
        ) AS spans""",
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")
