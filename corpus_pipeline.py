"""Pipeline from raw documents to token ids: toxicity filtering, deduplication, data mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables. All but the last
filter rows and preserve all columns. Null texts are treated as empty, long texts are never truncated, and every
stage returns an empty table for empty input. Each stage is materialized before the next starts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callgram.functions.fingerprints import fingerprint, aggregate_fingerprint
from callgram.llm import tokenization
from callgram.llm.exact_dedup import drop_exact_duplicates
from callgram.llm.mixing import MixtureSampler
from callgram.llm.near_dedup import NearDuplicateDetector
from callgram.llm.queries import piece_model, toxicity_model
from callgram.llm.tables import read_documents, read_labels, load_or_materialize
from callgram.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows. Empty texts and duplicates are kept."""
    return toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the smallest id per cluster, nulls last."""
    return NearDuplicateDetector(shingle_words=5, percent=80).drop(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that no source, language or learned topic dominates, and warn if a target cannot be met.

    Null is treated as its own category. Duplicate rows are counted individually, but kept or dropped together.
    """
    return MixtureSampler().sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids`` including EOS, token count and SHA-256 of the decoded text.

    Duplicate rows are each encoded, and an empty text yields only the EOS id.
    """
    encoded = tokenization.encode(docs, piece_model(), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the final stage's output.

    With a ``work_dir``, a restarted run skips completed stages. Stage outputs are keyed by a fingerprint of the
    documents and labels, so different input is processed from scratch.
    """
    docs, output_dir = read_documents(spark, sf_dir), new_scratch_path(spark, "corpus")
    if work_dir:
        input_fingerprints = (
            df.select(aggregate_fingerprint("*")).first()[0]
            for df in (docs, read_labels(spark, sf_dir))
        )
        output_dir = f"{work_dir}/{fingerprint(*input_fingerprints)[:16]}"
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
