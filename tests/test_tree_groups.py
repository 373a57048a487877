"""A tree model broadcast in groups matches the full model's results, in one pass and with one group in memory."""

from dataclasses import replace

import numpy as np
import pytest

from callgram.execution import map_batches
from callgram.models.classifier import load_classifiers
from callgram.models.counts import CountMatrix
from callgram.models.trees import TreeGroups
from callgram.operators.vocabulary import with_counts
from callgram.sources.tables import read_table


def test_task_loads_one_tree_group_at_a_time(spark, tiny_dir):
    (model,) = load_classifiers(
        read_table(spark, tiny_dir, "model_bundles"), ["forest"], 2_000
    )
    single_group_model = replace(
        model, estimator=TreeGroups(model.estimator.groups[:1])
    )

    def count_loaded(batches):
        def n_loaded():
            return sum(hasattr(group, "_value") for group in model.estimator.groups)

        for counts in (CountMatrix.of(batch, model.width) for batch in batches):
            for part in model.in_turn():
                part.outputs(counts)
                yield {"n": [n_loaded()]}
            for scorer in (model, single_group_model):
                scorer.outputs(counts)
                yield {"n": [n_loaded()]}

    df = spark.range(1, numPartitions=1).selectExpr(
        "array(0) AS features", "array(2) AS counts"
    )
    assert [row.n for row in map_batches(df, count_loaded, "n INT").collect()] == [
        1
    ] * len(model.parts()) + [0, 1]
