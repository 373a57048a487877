"""Tests for incremental refresh, which uses input fingerprints to recompute only stale results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from callgram.functions.fingerprints import aggregate_fingerprint
from callgram.jobs.refreshing import refresh_explanations, read_sample_totals
from callgram.models.classifier import load_classifiers
from callgram.models.scoring import score_sequences
from callgram.sources.tables import read_table


def test_fingerprints_depend_on_content_and_ignore_order(spark, odd_dir):
    corpus_df = read_table(spark, odd_dir, "corpus")
    models_df = read_table(spark, odd_dir, "model_bundles")
    variants = (
        corpus_df,
        corpus_df.repartition(3),
        corpus_df.union(corpus_df),
        corpus_df.fillna("", "api"),
        corpus_df.limit(0),
    )
    baseline, reordered, *other_fingerprints = (
        df.select(aggregate_fingerprint("*")).first()[0] for df in variants
    )
    assert baseline == reordered and len({baseline, *other_fingerprints}) == 4

    reordered_df = models_df.withColumn("nodes", F.reverse("nodes"))
    modified_df = models_df.withColumns(
        {
            "nodes": F.transform(
                "nodes", lambda node: node.withField("cover", node.cover * 2)
            ),
            "scale_max": F.transform("scale_max", lambda value: value + 1),
        }
    )
    baseline, reordered, modified = (
        {model.fingerprint for model in load_classifiers(df)}
        for df in (models_df, reordered_df, modified_df)
    )
    assert baseline == reordered and len(baseline | modified) == 6
