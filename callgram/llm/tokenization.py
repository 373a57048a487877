"""SentencePiece encoding and decoding of document tables, with token ids identical to the sentencepiece library's.

No shuffle is needed. Each task splits its texts at boundaries that no piece can span, which for most vocabularies
are word boundaries, and runs the backtracking encoder once per distinct segment.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, map_batches
from callgram.llm import buffers
from callgram.llm.columns import text_or_empty
from callgram.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    BacktrackingEncoder,
    PieceModel,
)

_BATCH_BYTES = 1 << 19
_DECODE_ROWS = 1_024
_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_OVERHEAD = 140

# This byte never occurs in UTF-8. The decoder uses it as a sentinel for control pieces, which end a run of byte pieces.
_CONTROL_MARK = b"\xff"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


def encode(
    docs: DataFrame, model: PieceModel, add_eos: bool = True, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids`` and, with ``round_trip``, the ``decoded`` text.

    Null is treated as empty text, which has no tokens other than EOS. Invalid UTF-8 is first replaced with U+FFFD.
    Texts are never truncated, so memory use is proportional to text length. Null ids and duplicate rows get no
    special handling, extra columns are ignored, and empty input produces an empty result.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(_SharedCodec(model))

    def encode_batches(batches: Batches) -> Iterator[dict]:
        codec = broadcast_codec.value.codec
        for batch in buffers.chunk_batches(batches, "text", _BATCH_BYTES):
            ids = codec.encode(batch["text"], add_eos)
            yield {"doc_id": batch["doc_id"], "ids": ids} | (
                {"decoded": codec.decode(ids)} if round_trip else {}
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts,
        encode_batches,
        "doc_id BIGINT, ids ARRAY<INT>" + (", decoded STRING" if round_trip else ""),
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null arrays and control tokens produce no text, null token ids are skipped, and each byte piece that is not part
    of a valid character decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(_SharedCodec(model))

    def decode_batches(batches: Batches) -> Iterator[dict]:
        codec = broadcast_codec.value.codec
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                chunk = batch.slice(start, _DECODE_ROWS)
                yield {"doc_id": chunk["doc_id"], "text": codec.decode(chunk["ids"])}

    id_lists = encoded.selectExpr(
        "bigint(doc_id)",
        "CAST(coalesce(array_compact(ids), array()) AS ARRAY<INT>) AS ids",
    )
    return map_batches(id_lists, decode_batches, "doc_id BIGINT, text STRING")


class _Codec:
    """Encodes and decodes Arrow arrays, caching the token ids of recent segments."""

    def __init__(self, model: PieceModel):
        self._end_id = model.end_id
        self._encoder = BacktrackingEncoder(model)
        self._known, self._known_bytes = {}, 0

        # Lookup table of the byte pairs that can be adjacent within a single piece or character.
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        data, offsets = buffers.flatten_bytes(pa.array(list(model.ids_of(NORMAL))))
        pair_starts = buffers.concat_ranges(offsets[:-1], np.diff(offsets) - 1)
        joinable[data[pair_starts], data[pair_starts + 1]] = True
        self._separable = ~joinable.ravel()

        self._surfaces = pa.array(
            [
                _get_token_surface(model, token_id)
                for token_id in range(len(model.pieces))
            ],
            pa.large_binary(),
        )
        self._is_control = np.array(model.kinds) == CONTROL
        self._opens_with_space = np.array(
            [piece.startswith(" ") for piece in model.pieces]
        )

    def encode(self, texts: pa.Array, add_eos: bool) -> pa.ListArray:
        data, offsets = buffers.flatten_bytes(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + buffers.lengths_to_offsets(has_text)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = buffers.cut(data, boundaries).dictionary_encode()

        packed, id_offsets = buffers.flatten_bytes(
            self._packed_ids(segments.dictionary.to_pylist()).take(segments.indices)
        )
        ids = packed.view(np.int32)
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        if add_eos:
            ids = np.insert(ids, id_offsets[1:], self._end_id)
            id_offsets = id_offsets + np.arange(len(id_offsets))
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        id_offsets = buffers.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        data, offsets = buffers.flatten_bytes(self._surfaces.take(ids))
        starts = offsets[id_offsets[:-1]]
        stops = offsets[id_offsets[1:]]

        # Strip the dummy prefix space added by the encoder, which is part of each text's first non-control piece.
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first = non_control_indices[
            np.searchsorted(non_control_indices, id_offsets[:-1])
        ]
        has_text = first < id_offsets[1:]
        starts[has_text] = (
            offsets[first[has_text]] + self._opens_with_space[ids[first[has_text]]]
        )
        return pa.array(
            [
                _decode_surfaces(data[start:stop].tobytes())
                for start, stop in zip(starts, stops)
            ],
            pa.string(),
        )

    def _packed_ids(self, segments: list[bytes]) -> pa.Array:
        """Return each segment's token ids as packed 32-bit integers."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed = list(map(self._known.get, segments))
        for i, segment in enumerate(segments):
            if packed[i] is None:
                packed[i] = self._known[segment] = array(
                    "i", self._encoder.encode(segment.decode())
                ).tobytes()
                self._known_bytes += (
                    len(segment) + len(packed[i]) + _CACHE_ENTRY_OVERHEAD
                )
        return pa.array(packed, pa.large_binary())


@dataclass(frozen=True)
class _SharedCodec:
    """Broadcast wrapper that builds one codec per worker, reused across a job's tasks and released for the next job."""

    model: PieceModel

    @cached_property
    def codec(self) -> _Codec:
        return _Codec(self.model)


def _get_token_surface(model: PieceModel, token_id: int) -> bytes:
    piece = model.pieces[token_id]
    kind = model.kinds[token_id]
    if kind == BYTE:
        return bytes.fromhex(piece[3:-1]).replace(_CONTROL_MARK, "�".encode())
    return {CONTROL: _CONTROL_MARK, UNKNOWN: model.unknown_surface.encode()}.get(
        kind, piece.encode()
    )


def _decode_surfaces(surfaces: bytes) -> str:
    try:
        return surfaces.rstrip(_CONTROL_MARK).decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "�", surfaces.decode(errors="surrogateescape")
        ).replace("\udcff", "")
