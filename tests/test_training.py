"""Test the three learners against reference definitions, across training and cross-validation, and for accuracy."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from callgram.errors import DataQualityError
from callgram.jobs.training import build_cv_folds, build_holdout_split, load_evaluation
from callgram.models.counts import CountMatrix
from callgram.models.network import ACTIVATIONS, softmax
from callgram.operators.features import Featurizer, filter_labelled
from callgram.operators.splits import Bagging
from callgram.plans import training as queries
from callgram.plans.inputs import sequences
from callgram.training.boosting import BoostedTrees
from callgram.training.perceptron import Perceptron
from tests import plain


@pytest.fixture(scope="module")
def data(spark, tiny_dir):
    samples = filter_labelled(sequences(spark, tiny_dir))
    return build_holdout_split(samples, 0.2, Featurizer(size=40).fit(samples))


@pytest.fixture(scope="module")
def training_rows(data):
    rows = data.rows.filter("fold <> 0").toArrow().sort_by("sample_id")
    return CountMatrix.of(rows, data.width).dense(), rows["label"].to_numpy()


@pytest.fixture(scope="module")
def many_rows(spark, medium_dir):
    samples = filter_labelled(sequences(spark, medium_dir))
    return build_cv_folds(samples, 3, Featurizer(size=40).fit(samples))


def check_optimal_splits(nodes, values, score_fn, can_split):
    """Assert that each split maximizes gain and no splittable leaf can improve. Yield each leaf and its row mask."""
    stack = [(0, np.ones(len(values), bool))]
    while stack:
        node_id, mask = stack.pop()
        node = nodes[node_id]

        def gain(left_mask, mask=mask):
            return (
                score_fn(mask & left_mask)
                + score_fn(mask & ~left_mask)
                - score_fn(mask)
            )

        best_gain = max(
            gain(column < count) for column in values.T for count in np.unique(column)
        )
        if node.feature is None:
            assert not can_split(node_id) or best_gain < 1e-4
            yield node, mask
        else:
            left_mask = values[:, node.feature] <= node.threshold
            assert gain(left_mask) == pytest.approx(best_gain, abs=1e-3)
            stack += [(node.low, mask & left_mask), (node.high, mask & ~left_mask)]


def test_boosted_trees_take_newton_steps_on_softmax_loss(data, training_rows):
    values, labels = training_rows
    learner = BoostedTrees(
        2, 2, subsample=1, colsample_bytree=1, min_child_weight=0, patience=None
    )
    nodes = learner.fit(data, 0).model.nodes.collect()
    margins = np.zeros((len(labels), data.n_classes))
    for step in range(2):
        probabilities = softmax(margins)
        for class_index, p in enumerate(probabilities.T):
            gradient, hessian = p - (labels == class_index), 2 * p * (1 - p)

            def score_node(mask, gradient=gradient, hessian=hessian):
                return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

            tree = {
                node.node: node
                for node in nodes
                if node.tree == step * data.n_classes + class_index
            }
            for leaf, mask in check_optimal_splits(
                tree, values, score_node, lambda node_id: node_id < 3
            ):
                expected = -0.11 * gradient[mask].sum() / (hessian[mask].sum() + 1)
                assert leaf.scores == pytest.approx(
                    expected * (np.arange(data.n_classes) == class_index), abs=1e-5
                )
                margins[mask] += leaf.scores


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_one_adam_step_moves_each_weight_against_its_numeric_gradient(
    data, training_rows, activation
):
    values, labels = training_rows
    frozen = Perceptron(
        2, 5, activation, dropout_rate=0, batch_size=1_000, learning_rate=0, epochs=1
    )
    before, after = (
        mlp.fit(data, 0).model.classifier.estimator
        for mlp in (frozen, replace(frozen, learning_rate=0.01))
    )
    assert (before.scaler.lowest == values.min(axis=0)).all() and (
        before.scaler.highest == values.max(axis=0)
    ).all()

    def loss(layer, index, delta):
        layers = list(before.layers)
        layers[layer] = layers[layer]._replace(weights=layers[layer].weights.copy())
        layers[layer].weights[index] += delta
        return -np.log(
            softmax(replace(before, layers=layers).outputs(values))[
                np.arange(len(labels)), labels
            ]
        ).mean()

    for layer, (old, new) in enumerate(zip(before.layers, after.layers)):
        for index in np.ndindex(old.weights.shape):
            gradient = (loss(layer, index, 1e-7) - loss(layer, index, -1e-7)) / 2e-7
            if abs(gradient) > 1e-5:
                assert new.weights[index] - old.weights[index] == pytest.approx(
                    -0.01 * np.sign(gradient), rel=0.01
                )


def test_training_on_empty_input_raises_data_quality_error(spark, empty_dir):
    with pytest.raises(DataQualityError, match="no labelled samples"):
        queries.train_forest(spark, empty_dir)


@pytest.mark.parametrize(
    "query", [queries.train_forest, queries.train_boosted, queries.train_net]
)
def test_default_hyperparameters_reach_minimum_macro_f1(spark, small_dir, query):
    test_rows = query(spark, small_dir).filter("is_test").collect()
    assert plain.macro_f1([(row["class"], row.predicted) for row in test_rows]) > 0.6
    assert all(
        min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(1)
        for row in test_rows
    )
