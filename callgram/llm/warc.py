"""WARC archives as a chunked record table: one row per ``record_id`` and ``chunk_no``.

Payloads are streamed between Spark and the files in chunks, with a running SHA-1, so neither the writer nor the
reader buffers a whole record. Executors open the files directly through Arrow, which supports local and mounted
file systems, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.errors import DataQualityError, OutputExistsError
from callgram.execution import Batches, map_batches, materialize
from callgram.llm.buffers import chunk_batches
from callgram.llm.columns import blocks, text_or_empty
from callgram.llm.joins import skew_aware_join
from callgram.llm.warc_format import (
    Chunk,
    encode_base32,
    format_header_block,
    read_chunks,
    write_record,
)
from callgram.sources import filesystem

CHUNK_BYTES = 1 << 16
FILE_BYTES = 1 << 30

CHUNK_SCHEMA = """
    file STRING, record_id STRING, chunk_no BIGINT, is_last BOOLEAN, data BINARY, n_bytes BIGINT, digest STRING,
    headers MAP<STRING, STRING>, http_headers MAP<STRING, STRING>"""

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20


def build_page_chunks(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build one chunked record per page, with its UTF-8 ``html`` as the payload. Chunk 0 holds the ``head`` metadata.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` (nulls first) is
    the response, and the others become revisit records with no data. A null ``html`` is treated as empty. Record ids
    derive from the page id, URL and payload, so duplicate rows map to one record. Extra columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_id)

    dedup_candidates = materialize(
        records.filter(F.length("payload") >= min_revisit_bytes).drop("payload", "url")
    )
    originals = dedup_candidates.groupBy("content").agg(
        F.min(F.struct("page_id", "record_id")).alias("original"),
        F.count("*").alias("n_copies"),
    )
    revisits = skew_aware_join(
        dedup_candidates, originals.filter("n_copies > 1"), "content", "n_copies"
    )
    revisits = materialize(
        revisits.filter("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )

    metadata = F.expr(
        "struct(page_id, url, original, length(payload) AS n_bytes, unhex(sha1(payload)) AS sha1)"
    )
    data = F.expr("if(original IS NULL, payload, X'')")
    return (
        records.join(revisits, "record_id", "left")
        .select("record_id", metadata.alias("head"), data.alias("whole"))
        .select(
            "record_id",
            "head",
            F.posexplode(blocks(F.col("whole"), chunk_bytes)).alias("chunk_no", "data"),
        )
        .withColumn("head", F.expr("if(chunk_no = 0, head, NULL)"))
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write the output of ``build_page_chunks`` to a new folder as ``.warc.gz`` files of up to about ``file_bytes``.

    Returns ``file``, ``n_records`` and ``n_bytes`` for each file. Files are written under a hidden temporary name
    and renamed when complete; a retried task rewrites the same files. A ``_SUCCESS`` marker is written last, and is
    the only output for an empty table. A null URL is replaced by the record id.
    """
    spark = chunks.sparkSession
    if filesystem.children(spark, folder):
        raise OutputExistsError(f"'{folder}' is not empty.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, filesystem.qualify_path(spark, folder), date, file_bytes, level
    )
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    files = materialize(
        map_batches(
            sorted_chunks,
            write_partition,
            "file STRING, n_records BIGINT, n_bytes BIGINT",
        )
    )
    filesystem.write_bytes(spark, f"{folder}/_SUCCESS")
    return files


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder into a DataFrame with ``CHUNK_SCHEMA``.

    ``n_bytes`` and ``digest`` (base32 SHA-1) cover the payload up to and including the chunk. The last chunk of a
    record holds its headers, with lowercase names. A malformed or truncated file raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    n_partitions = max(len(files.inputFiles()), 1)
    return map_batches(
        files.repartitionByRange(n_partitions, "path"),
        partial(_read_files, chunk_bytes),
        CHUNK_SCHEMA,
    )


def extract_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit in a ``CHUNK_SCHEMA`` table, using its last chunk to avoid a shuffle.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from the data read, and ``intact`` is true
    if the digest matches the header. For a revisit, they describe the original payload, and ``refers_to`` is the
    original's page id.
    """
    header_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    is_response = "headers['warc-type'] = 'response'"
    return chunks.filter(
        "is_last AND headers['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "try_cast(headers['page-id'] AS BIGINT) AS page_id",
        f"if({is_response}, n_bytes, try_cast(http_headers['content-length'] AS BIGINT)) AS payload_bytes",
        f"if({is_response}, digest, {header_digest}) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['refers-to-page-id'] AS BIGINT) AS refers_to",
        "record_id",
        "headers['warc-target-uri'] AS url",
        "chunk_no + 1 AS n_chunks",
        f"NOT {is_response} OR digest = {header_digest} AS intact",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@%")))


def _write_files(
    uri: str, date: str, file_bytes: int, level: int, batches: Batches
) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(uri)
    rows = (
        row
        for batch in chunk_batches(batches, "data", _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    records = (record_rows for _, record_rows in groupby(rows, itemgetter("record_id")))
    for file_index, first_record in enumerate(records):
        filename = f"part-{TaskContext.get().partitionId():05}-{file_index:04}.warc.gz"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(folder)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            n_records = 0
            for record in chain([first_record], records):
                _write_page(file, record, date, level)
                n_records += 1
                if file.tell() >= file_bytes:
                    break
            n_bytes = file.tell()
        fs.move(temp_path, f"{folder}/{filename}")
        yield {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}


def _write_page(file: BinaryIO, rows: Iterator[dict], date: str, level: int) -> None:
    chunks = (
        next(duplicates) for _, duplicates in groupby(rows, itemgetter("chunk_no"))
    )
    first_chunk = next(chunks)
    metadata = first_chunk["head"]
    record_id = first_chunk["record_id"]
    original = metadata["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), metadata["url"] or record_id[1:-1]
        ),
        "WARC-Payload-Digest": f"sha1:{encode_base32(metadata['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": metadata["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original["record_id"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": metadata["n_bytes"],
    }
    http_header_block = format_header_block("HTTP/1.1 200 OK", http_headers)

    def iter_content() -> Iterator[bytes]:
        yield http_header_block
        digest = hashlib.sha1()
        for chunk in chain([first_chunk], chunks):
            digest.update(chunk["data"])
            yield chunk["data"]
        if not original and digest.digest() != metadata["sha1"]:
            raise DataQualityError(
                f"The chunks of record {record_id} don't match its digest."
            )

    write_record(
        file,
        headers,
        iter_content(),
        len(http_header_block) + (0 if original else metadata["n_bytes"]),
        level,
    )


def _read_files(chunk_bytes: int, batches: Batches) -> Iterator[dict]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(quote(path, safe="/:@"))
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            buffer, n_bytes = [], 0
            for chunk in read_chunks(file, chunk_bytes):
                buffer.append(chunk)
                n_bytes += len(chunk.data) + 1_024
                if n_bytes >= _BATCH_BYTES:
                    yield _chunks_to_columns(path, buffer)
                    buffer, n_bytes = [], 0
            yield _chunks_to_columns(path, buffer)


def _chunks_to_columns(path: str, chunks: list[Chunk]) -> dict:
    return {
        "file": [path] * len(chunks),
        "record_id": [chunk.headers.get("warc-record-id") for chunk in chunks],
        "chunk_no": [chunk.number for chunk in chunks],
        **{
            name: [getattr(chunk, name) for chunk in chunks]
            for name in ("is_last", "data", "n_bytes", "digest")
        },
        "headers": [chunk.headers if chunk.is_last else None for chunk in chunks],
        "http_headers": [
            chunk.http_headers if chunk.is_last else None for chunk in chunks
        ],
    }
