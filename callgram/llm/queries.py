"""Predefined queries that take ``(spark, data_dir)``. Each applies one operator to its full input table."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.functions.expressions import typed_literal
from callgram.llm import (
    exact_dedup,
    quality_rules,
    substring_dedup,
    tokenization,
    url_filter,
    warc,
)
from callgram.llm.clustering import KMeans
from callgram.llm.columns import document_key, text_or_empty
from callgram.llm.mixing import MixtureSampler
from callgram.llm.near_dedup import NearDuplicateDetector
from callgram.llm.neighbours import PartitionIndex
from callgram.llm.piece_model import PieceModel
from callgram.llm.quality_classifier import fit_quality
from callgram.llm.tables import read_documents, read_embeddings, read_labels, read_pages
from callgram.llm.toxicity import ToxicityModel, fit_toxicity
from callgram.llm.url_filter import UrlRule
from callgram.session import new_scratch_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are used for evaluation and never for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` that have a label in ``data_dir`` and are not held out."""
    return fit_toxicity(docs, read_labels(spark, data_dir).filter(~is_held_out()))


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = toxicity_model(spark, docs, data_dir).classify(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and failure bitmask, with the results of the base and current policies."""
    ledger = quality_rules.write_ledger(
        read_documents(spark, data_dir), new_scratch_path(spark, "quality-ledger")
    )
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's content quality if no rule matches."""
    pages = read_pages(spark, data_dir)
    return url_filter.classify_urls(
        pages, url_filter.label_pages_by_content(pages), URL_RULES
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its SentencePiece ids and of the decoded text."""
    return tokenization.encode(
        read_documents(spark, data_dir), piece_model(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return (
        NearDuplicateDetector(shingle_words=3, percent=85)
        .groups(read_documents(spark, data_dir))
        .drop("doc")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes covered by repeated 400-byte substrings in each document, and a digest of the rest.

    A repeated passage of over 50 words can be shorter than 400 bytes. It is not removed, but ``n_passage_words`` counts
    the words in all repeated passages, and ``has_repeats`` flags documents with either kind of repeat.
    """
    docs = read_documents(spark, data_dir)
    span_length_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    removal_stats = substring_dedup.remove_spans(
        docs, substring_dedup.find_repeated_spans(docs)
    ).selectExpr(
        "doc",
        "doc_id",
        "n_bytes",
        f"{span_length_sql} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    passage_stats = substring_dedup.find_repeated_passages(docs).selectExpr(
        "doc", f"{span_length_sql} AS n_passage_words"
    )
    joined = (
        removal_stats.join(passage_stats, "doc", "left")
        .drop("doc")
        .fillna(0, "n_passage_words")
    )
    return joined.selectExpr("*", "n_removed > 0 OR n_passage_words > 0 AS has_repeats")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw in a mixture balancing sources, languages and learnt topics."""
    return MixtureSampler().decide(read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and summarise the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(read_pages(spark, data_dir)), archive_dir
    )
    return warc.extract_page_records(warc.read_archives(spark, archive_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text digest. The largest id in each group is marked as kept."""
    docs = read_documents(spark, data_dir)
    digests = docs.select(
        document_key().alias("doc"), F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return exact_dedup.find_exact_duplicates(docs).join(digests, "doc").drop("doc")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score from the weakly supervised quality classifier, and whether it is kept."""
    docs = read_documents(spark, data_dir)
    return fit_quality(docs).classify(docs)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth id, with the measured recall."""
    embeddings = read_embeddings(spark, data_dir)
    return PartitionIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=16, three iterations), with its distance, the inertia and the centroid digest."""
    clustering = KMeans().fit(read_embeddings(spark, data_dir))
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids.tolist()
    ]
    return clustering.assignments().withColumn(
        "centroid_sha256", F.get(typed_literal(digests, "ARRAY<STRING>"), "cluster")
    )
