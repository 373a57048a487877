"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from callgram.operators.vocabulary import Vocabulary, with_counts
from callgram.session import BATCH_SETTING


@pytest.fixture
def sequences(spark):
    """Yield 24 MB of synthetic sequences in a single partition, with the session's batch size limit unset."""
    spark.conf.unset(BATCH_SETTING)
    yield spark.range(3_000, numPartitions=1).selectExpr(
        "repeat('somecallname,', 500) || id AS api"
    )
    spark.conf.unset(BATCH_SETTING)


def test_token_counting_uses_small_batches(sequences):
    class BatchSizeProbe(Vocabulary):
        def _count_tokens(self, token_lists):
            batch_sizes = [{"features": [0], "counts": [token_lists.nbytes]}] * len(
                token_lists
            )
            return pa.array(
                batch_sizes,
                pa.struct(
                    {"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
                ),
            )

    assert (
        with_counts(sequences, BatchSizeProbe(("a",)))
        .selectExpr("max(counts[0])")
        .first()[0]
        < 3 << 20
    )


def test_preserves_session_batch_size_limit(spark, sequences):
    spark.conf.set(BATCH_SETTING, "9999999")
    with_counts(sequences, Vocabulary(("a",)))
    assert spark.conf.get(BATCH_SETTING) == "9999999"
