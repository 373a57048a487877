"""Tests for lossless WARC round trips and format conformance. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from pathlib import Path

import pytest

from callgram.errors import DataQualityError, OutputExistsError
from callgram.execution import create_local_df
from callgram.llm import queries, warc
from callgram.llm.warc_format import read_chunks, write_record
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.texts import generate_text, add_conflicting_columns

PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/ x\r\nWARC-Type: forged", "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (1, "http://c.example/", None),
    (2, "", ""),
    (None, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\0"),
    *[(7, "http://é.example/", generate_text(1, 20_000))] * 2,
]

EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n line\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(set(pages), key=lambda page: page[0] or 0):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest(payload), *type_and_reference


def test_round_trip_query_returns_record_for_every_page(spark, small_dir):
    pages = [tuple(row.values()) for row in plain.read(small_dir, "pages")]
    records_df = queries.warc_round_trip(spark, small_dir)
    assert_same_rows(
        records_df.filter("intact").select(records_df.columns[:5]),
        list(expected_records(pages)),
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("min_revisit_bytes", [0, 9])
def test_chunked_round_trip_preserves_edge_case_pages(
    spark, work_dir, min_revisit_bytes
):
    chunks_df = warc.build_page_chunks(
        make_pages_df(spark, PAGES), min_revisit_bytes, chunk_bytes=1_001
    )
    files = warc.write_archives(chunks_df, work_dir, file_bytes=600).collect()
    assert sorted(row.file for row in files) == sorted(
        path.name for path in Path(work_dir).glob("*.warc.gz")
    )
    reloaded_df = warc.read_archives(spark, work_dir, chunk_bytes=30_000)
    records_df = warc.extract_page_records(reloaded_df)
    assert_same_rows(
        records_df.filter("intact").select(records_df.columns[:5]),
        list(expected_records(PAGES, min_revisit_bytes)),
    )

    payloads = {}
    for chunk in reloaded_df.orderBy("chunk_no").collect():
        accumulated = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 30_000 and (chunk.n_bytes, chunk.digest) == (
            len(accumulated),
            digest(accumulated),
        )
    assert set(payloads.values()) == {(html or "").encode() for *_, html in PAGES}
    with pytest.raises(OutputExistsError):
        warc.write_archives(chunks_df, work_dir)


def test_each_record_is_gzip_member_with_correct_content_length(spark, work_dir):
    warc.write_archives(warc.build_page_chunks(make_pages_df(spark, PAGES)), work_dir)
    remaining = b"".join(path.read_bytes() for path in Path(work_dir).glob("*.warc.gz"))
    n_records = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        raw_header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and len(headers) == len(lines)
            and headers["WARC-Target-URI"]
        )
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        remaining = decompressor.unused_data
        n_records = n_records + 1
    assert n_records == len(set(PAGES))


def test_large_record_is_streamed_with_bounded_memory():
    buffer, part = io.BytesIO(), bytes(1 << 16)
    tracemalloc.start()
    write_record(
        buffer,
        {"WARC-Record-ID": "<urn:x:1>"},
        (part for _ in range(1_024)),
        1 << 26,
        level=1,
    )
    buffer.seek(0)
    cumulative_sizes = [chunk.n_bytes for chunk in read_chunks(buffer, 1 << 16)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cumulative_sizes[-1] == 1 << 26 and peak_bytes < 1 << 22


@pytest.mark.parametrize("content", [EXTERNAL_WARC, gzip.compress(EXTERNAL_WARC)])
def test_reads_external_archives(content):
    first, last = read_chunks(io.BytesIO(content), 3)
    assert (first.data, last.data, last.is_last, last.headers["note"]) == (
        b"hel",
        b"lo",
        True,
        "folded line",
    )


@pytest.mark.parametrize(
    "content",
    [
        EXTERNAL_WARC[:-6],
        b"HTTP/1.1 200 OK\r\n\r\n",
        EXTERNAL_WARC.replace(b": 5", b": -5"),
    ],
)
def test_rejects_corrupt_archives(content):
    with pytest.raises(DataQualityError):
        list(read_chunks(io.BytesIO(content), 3))


def test_empty_input(spark, work_dir):
    assert warc.write_archives(
        warc.build_page_chunks(make_pages_df(spark, [])), work_dir
    ).isEmpty()
    assert warc.extract_page_records(warc.read_archives(spark, work_dir)).isEmpty()
