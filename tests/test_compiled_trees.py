"""Tests for trees compiled to SQL expressions. Queries that use them are also checked against their reference SQL."""

import pytest

from callgram.errors import TooLargeError
from callgram.models.compiled_trees import score_compiled
from callgram.models.scoring import score_sequences
from callgram.plans.inputs import sequences, load_model
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_compiled_scoring_matches_arrow_without_python_udfs(spark, tiny_dir, kind):
    samples_df = sequences(spark, tiny_dir)
    model = load_model(spark, tiny_dir, kind)
    actual_df = score_compiled(samples_df, model)
    expected_df = score_sequences(samples_df, model)
    assert not any(
        keyword in actual_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        score_compiled(
            expected_df.drop("outputs", "probabilities", "predicted"), model
        ),
        expected_df,
    )


def test_scores_streaming_input(spark, odd_dir, tmp_path):
    samples_df = sequences(spark, odd_dir)
    model = load_model(spark, odd_dir, "boosted")
    samples_df.write.parquet(f"{tmp_path}/arrived")
    scored_df = score_compiled(
        spark.readStream.schema(samples_df.schema).parquet(f"{tmp_path}/arrived"), model
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/scored").awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scored"), score_sequences(samples_df, model)
    )


def test_rejects_networks_and_oversized_ensembles(spark, odd_dir, monkeypatch):
    with pytest.raises(ValueError, match="Only tree models"):
        score_compiled(sequences(spark, odd_dir), load_model(spark, odd_dir, "net"))
    monkeypatch.setattr("callgram.models.compiled_trees.MAX_COMPILED_NODES", 5)
    with pytest.raises(TooLargeError, match="score_counts"):
        score_compiled(sequences(spark, odd_dir), load_model(spark, odd_dir, "forest"))
