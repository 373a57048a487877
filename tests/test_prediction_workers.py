"""Tests for the number of Python workers a task needs to vectorize and classify sequences."""

import re

import numpy as np

from callgram.execution import create_local_df
from callgram.models.classifier import Classifier
from callgram.models.network import Layer, Network, MinMaxScaler
from callgram.models.scoring import Predictions
from callgram.operators.vocabulary import Vocabulary


def make_term_count_model(kind, terms):
    """Build a classifier that predicts the more frequent of two terms."""
    network = Network(
        MinMaxScaler(np.zeros(2), np.ones(2)), (Layer(np.eye(2), np.zeros(2)),)
    )
    return Classifier(kind, terms, Vocabulary(terms), network)


def find_python_operators(df, capsys):
    df.explain()
    return re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out)


def test_models_with_same_vocabulary_share_python_worker(spark, capsys):
    samples_df = create_local_df(
        spark, [(1, "a,B,b"), (2, "c")], "sample_id BIGINT, api STRING"
    )
    models = [
        make_term_count_model("net", ("a", "b")),
        make_term_count_model("boosted", ("b", "c")),
        make_term_count_model("forest", ("a", "b")),
    ]
    predictions = Predictions.of_sequences(samples_df, models)
    assert len(find_python_operators(predictions.wide, capsys)) == 2
    assert sorted(map(tuple, predictions.wide.collect())) == [
        (1, [0, 1], [1, 2], [0], [2], "b", "b", "b"),
        (2, [], [], [1], [1], "a", "c", "a"),
    ]
