"""Tests for Spark ML pipelines that classify raw sequences, and for persisting tokenizers with their models."""

import json
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import MaxAbsScaler
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from callgram.errors import DataQualityError, MissingInputError, TokenizerError
from callgram.execution import create_local_df
from callgram.functions import tokenizers
from callgram.functions.text import WHITE_SPACE
from callgram.functions.tokenizers import SqlTokenizer
from callgram.jobs.pipelines import fit_pipeline, train_pipeline
from callgram.ml.bundle import load_pipeline
from callgram.ml.stages import SequenceVectorizer
from callgram.operators.features import Featurizer
from callgram.plans import features, training
from callgram.plans.inputs import sequences
from callgram.sources.outputs import Existing
from tests import plain
from tests.comparison import assert_same_rows

REVERSING_TOKENIZER = SqlTokenizer("transform(split(api, ','), call -> reverse(call))")

STANDALONE_CLASSIFY_SCRIPT = """
import json, sys
from callgram.ml.bundle import PipelineBundle
from callgram.plans.inputs import sequences
from callgram.session import build_session
spark = build_session("local[1]")
classified = PipelineBundle.read(spark, sys.argv[1]).classify(sequences(spark, sys.argv[2]))
print(json.dumps(classified.collect()))
"""


def first_letters(api):
    return F.transform(F.split(api, ","), lambda call: F.substring(call, 1, 2))


def count_base_terms(api):
    calls = [
        re.sub(r"(ex|a|w)\Z", "", call.strip(WHITE_SPACE), count=1)
        for call in api.lower().split(",")
    ]
    calls = [call for call in calls if call]
    return Counter(
        " ".join(calls[i : i + n]) for n in (1, 2, 3) for i in range(len(calls) - n + 1)
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_loaded_pipeline_vectorizes_and_classifies_all_sequences(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions = training.train_custom_tokenizer(spark, data_dir).collect()
    corpus = {
        row["sample_id"]: row
        for row in plain.read(data_dir, "corpus")
        if row["api"] is not None
    }
    corpus_counts = Counter()
    for row in corpus.values():
        corpus_counts.update(
            count_base_terms(row["api"]) if row["class"] is not None else ()
        )
    terms = sorted(
        sorted(corpus_counts, key=lambda term: (-corpus_counts[term], term))[:1_000]
    )
    is_test_by_id = dict(
        features.stratified_holdout(spark, data_dir)
        .select("sample_id", "is_test")
        .collect()
    )
    classes = sorted({row["class"] for row in corpus.values()} - {None})

    assert sorted(row.sample_id for row in predictions) == sorted(corpus)
    for row in predictions:
        counts = count_base_terms(corpus[row.sample_id]["api"])
        assert list(zip(row.features, row.counts)) == [
            (i, counts[t]) for i, t in enumerate(terms) if t in counts
        ]
        assert (
            row.is_test == is_test_by_id.get(row.sample_id)
            and row.predicted == classes[np.argmax(row.probabilities)]
        )
        assert len(row.probabilities) == len(classes) and sum(
            row.probabilities
        ) == pytest.approx(1)
    if tables == "small_dir":
        assert (
            plain.macro_f1(
                [(row["class"], row.predicted) for row in predictions if row.is_test]
            )
            >= 0.65
        )


def test_saved_pipeline_gives_same_predictions_in_new_session(
    spark, tiny_dir, work_dir
):
    scaler = MaxAbsScaler(inputCol="vector", outputCol="scaled")
    estimator = Pipeline(
        stages=[scaler, LogisticRegression(featuresCol="scaled", maxIter=5)]
    )
    bundle = fit_pipeline(
        sequences(spark, tiny_dir),
        Featurizer(200, (2, 3), REVERSING_TOKENIZER),
        estimator,
    )
    bundle.write(work_dir)
    command = [sys.executable, "-c", STANDALONE_CLASSIFY_SCRIPT, work_dir, tiny_dir]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    expected_df = bundle.classify(sequences(spark, tiny_dir))
    assert_same_rows(json.loads(result.stdout.splitlines()[-1]), expected_df)

    rescored_df = bundle.scorer().classify(
        expected_df.select("sample_id", "features", "counts")
    )
    assert_same_rows(
        *(
            df.select("sample_id", "probabilities", "predicted")
            for df in (rescored_df, expected_df)
        )
    )


def test_bundle_respects_save_mode_and_requires_original_tokenizer(
    spark, odd_dir, work_dir, monkeypatch
):
    def train_and_count_terms(size, if_exists):
        samples_df = sequences(spark, odd_dir)
        featurizer = Featurizer(size, tokenizer=first_letters)
        return len(
            train_pipeline(
                samples_df, work_dir, featurizer, NaiveBayes(), existing=if_exists
            ).vocabulary
        )

    with pytest.raises(MissingInputError, match="pipeline bundle"):
        load_pipeline(spark, work_dir)
    assert [
        train_and_count_terms(4, Existing.KEEP),
        train_and_count_terms(5, Existing.KEEP),
        train_and_count_terms(6, Existing.OVERWRITE),
    ] == [4, 4, 6]
    monkeypatch.setattr(
        sys.modules[__name__], "first_letters", lambda api: F.split(api, ";")
    )
    with pytest.raises(TokenizerError, match="has changed"):
        load_pipeline(spark, work_dir)
    monkeypatch.delattr(sys.modules[__name__], "first_letters")
    with pytest.raises(TokenizerError, match="cannot be imported"):
        load_pipeline(spark, work_dir)


def test_unfitted_vectorizer_round_trips_and_produces_sparse_vectors(spark, work_dir):
    SequenceVectorizer(Featurizer(3, (1, 2), tokenizers.split_base_calls)).save(
        work_dir
    )
    df = create_local_df(
        spark, [("OpenA,\u3000openEx\n,,w,ReadAW",), (None,)], "api STRING"
    )
    model = SequenceVectorizer.load(work_dir).fit(df)
    assert model.vocabulary.terms == ("open", "open open", "open reada")
    vectors = {row.api is None: row.vector for row in model.transform(df).collect()}
    assert vectors == {
        False: SparseVector(3, [0, 1, 2], [2, 1, 1]),
        True: SparseVector(3, [], []),
    }


def test_rejects_unimportable_tokenizer_and_empty_training_data(spark, empty_dir):
    with pytest.raises(TokenizerError, match="cannot be imported"):
        SequenceVectorizer(Featurizer(tokenizer=lambda api: F.split(api, ";")))
    with pytest.raises(DataQualityError, match="no labelled samples"):
        training.train_custom_tokenizer(spark, empty_dir)
