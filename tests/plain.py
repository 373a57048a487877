"""Naive row-at-a-time reference implementations that share no code with the library."""

from collections import Counter
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow.parquet as pq


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def terms(api: str) -> Counter:
    calls = api.lower().split(",")
    return Counter(calls + [f"{first} {second}" for first, second in pairwise(calls)])


def counts(api: str, vocabulary: list[str]) -> np.ndarray:
    term_counts = terms(api)
    return np.array([term_counts[term] for term in vocabulary], float)


def scale(model: dict, features: np.ndarray) -> np.ndarray:
    ranges = [
        high - low or 1 for low, high in zip(model["scale_min"], model["scale_max"])
    ]
    return (features - np.array(model["scale_min"])) / ranges


def tree_coalition_value(
    model: dict, features: np.ndarray, coalition=None
) -> np.ndarray:
    """Return a tree model's expected output given only the features in ``coalition`` (all by default)."""
    if "index" not in model:
        model["index"] = {(node["tree"], node["node"]): node for node in model["nodes"]}
        model["roots"] = [node for node in model["nodes"] if node["node"] == 0]

    def evaluate_node(node: dict) -> np.ndarray:
        if node["feature"] is None:
            return np.array(node["scores"])
        low, high = (
            model["index"][node["tree"], node[side]] for side in ("low", "high")
        )
        if coalition is None or node["feature"] in coalition:
            return evaluate_node(
                low if features[node["feature"]] <= node["threshold"] else high
            )
        return (
            low["cover"] * evaluate_node(low) + high["cover"] * evaluate_node(high)
        ) / node["cover"]

    return sum(map(evaluate_node, model["roots"])) / (
        len(model["roots"]) if model["model"] == "forest" else 1
    )


def outputs(model: dict, features: np.ndarray) -> np.ndarray:
    if model["model"] != "net":
        return tree_coalition_value(model, features)
    if "arrays" not in model:
        model["arrays"] = [
            np.array(layer[key])
            for layer in model["layers"]
            for key in ("weights", "bias")
        ]
    hidden_weights, hidden_bias, output_weights, output_bias = model["arrays"]
    return (
        np.maximum(scale(model, features) @ hidden_weights + hidden_bias, 0)
        @ output_weights
        + output_bias
    )


def probabilities(model: dict, features: np.ndarray) -> np.ndarray:
    scores = outputs(model, features)
    return (
        scores
        if model["model"] == "forest"
        else np.exp(scores - np.logaddexp.reduce(scores))
    )


def predict(model: dict, features: np.ndarray) -> str:
    return model["classes"][probabilities(model, features).argmax()]


def shapley_values(value_fn, n_players: int) -> np.ndarray:
    """Compute exact Shapley values by enumerating all coalitions. The result has shape (players, outputs)."""
    players = range(n_players)
    values = {
        frozenset(coalition): value_fn(set(coalition))
        for size in range(n_players + 1)
        for coalition in combinations(players, size)
    }
    return np.array(
        [
            sum(
                (values[coalition | {player}] - values[coalition])
                / (n_players * comb(n_players - 1, len(coalition)))
                for coalition in values
                if player not in coalition
            )
            for player in players
        ]
    )


def macro_f1(pairs: list[tuple]) -> float:
    """Compute macro-averaged F1 from (true class, predicted class) pairs."""
    label_counts = Counter(label for pair in pairs for label in pair)
    return float(
        np.mean(
            [2 * pairs.count((label, label)) / n for label, n in label_counts.items()]
        )
    )


class ScoredCorpus:
    """A stored model with term counts and predictions for all corpus rows that have a non-null sequence."""

    def __init__(
        self,
        data_dir: str,
        kind: str,
        model: dict | None = None,
        corpus: list[dict] | None = None,
    ):
        self.model = model or next(
            model for model in read(data_dir, "model_bundles") if model["model"] == kind
        )
        rows = [
            row for row in corpus or read(data_dir, "corpus") if row["api"] is not None
        ]
        rows.sort(key=lambda row: row["sample_id"])
        self.ids, self.classes, self.held_out = (
            np.array([row[column] for row in rows])
            for column in ("sample_id", "class", "held_out")
        )
        self.counts = np.array(
            [counts(row["api"], self.model["terms"]) for row in rows]
        )
        self.predicted = np.array(
            [predict(self.model, features) for features in self.counts]
        )
        self.training, self.training_predicted = (
            self.counts[~self.held_out],
            self.predicted[~self.held_out],
        )

    def row(self, sample_id: int) -> np.ndarray:
        return self.counts[self.ids == sample_id][0]
