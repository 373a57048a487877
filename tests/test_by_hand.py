"""Tests against hand-computed results on synthetic data."""

import json
import math

import pytest
from pyspark.sql import functions as F

from callgram.execution import create_local_df
from callgram.explain.stored_counterfactuals import validate_counterfactuals
from callgram.jobs import reports
from callgram.models.classifier import load_classifiers
from callgram.operators.lengths import estimate_length_density
from callgram.operators.stopping import simulate_early_stopping
from callgram.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows


@pytest.fixture
def model_table(spark):
    """Return a decision stump that predicts worm when ``open`` > 1, and a network used only for its scaling ranges."""
    stump = [(0, 0, 0, 1.5, 1, 2, 4.0, None)]
    stump += [
        (0, node, None, None, None, None, 2.0, probabilities)
        for node, probabilities in ((1, [0.75, 0.25]), (2, [0.0, 1.0]))
    ]
    classes = ["virus", "worm"]
    terms = ["open", "read"]
    layer = ([[1.0, 0.0], [0.0, 1.0]], [0.0, 0.0])
    rows = [
        ("forest", classes, terms, [], [], stump, []),
        ("net", classes, terms, [0, 2], [100, 2], [], [layer] * 2),
    ]
    return create_local_df(spark, rows, SCHEMAS["model_bundles"])


def make_explanation_files_df(spark, rows):
    file_rows = [
        (*row[:3], "worm", row[3], None, json.dumps({"data": row[4]})) for row in rows
    ]
    return create_local_df(spark, file_rows, SCHEMAS["explanation_files"])


def test_length_density(spark):
    rows = [("worm", "a"), ("worm", "," * 99), ("virus", "a,b"), ("virus", "c,d")]
    # The log10 lengths are 0 and 2, so the standard deviation is sqrt(2) and the bandwidth is 2 ** 0.3 = 1.231144.
    curve = (
        estimate_length_density(
            create_local_df(spark, rows, "class STRING, api STRING"), points=3
        )
        .orderBy("point")
        .collect()
    )
    assert [row["class"] for row in curve] == ["worm"] * 3
    assert [math.log10(row.length) for row in curve] == pytest.approx(
        [-3.693433, 1, 5.693433]
    )
    assert [row.density for row in curve] == pytest.approx(
        [0.0018036, 0.23299, 0.0018036], rel=1e-4
    )


def test_early_stopping(spark):
    scores = [(1, 0.2), (2, 0.5), (3, 0.5), (3, 0.5), (7, None), (8, 0.9), (9, 0.1)]
    rows = [(1, *epoch_score) for epoch_score in scores] + [
        (2, 1, 0.0),
        (2, 2, math.nan),
    ]
    expected = [
        (1, 2, True, 7, 2, 0.5, 2),
        (1, 3, False, 9, 8, 0.9, 0),
        (2, 2, True, 2, None, None, 0),
        (2, 3, False, 2, None, None, 0),
    ]
    epoch_log_df = create_local_df(
        spark, rows, "fit_id BIGINT, epoch INT, val_f1 DOUBLE"
    )
    assert_same_rows(simulate_early_stopping(epoch_log_df, (2, 3)), expected)


def test_counterfactual_validation(spark, model_table):
    cases = [
        (1, ([2.4, 1.0000001], 1, [0, 1]), "ok", [(0, "open", 1, 2)], "worm"),
        (
            1,
            ([2.5, 0.5], 1, [0, 1]),
            "ok",
            [(0, "open", 1, 2), (1, "read", 1, 0)],
            "worm",
        ),
        (1, ([1.4, 3], 1, [0, 1]), "class_mismatch", [(1, "read", 1, 3)], "virus"),
        (1, ([2, 1], 1, [0.001, 0.999]), "proba_mismatch", [(0, "open", 1, 2)], "worm"),
        (1, ([1.4, 1], 0, [0.75, 0.25]), "no_change", [], "virus"),
        (1, ([2], 1, [0, 1]), "bad_shape", None, None),
        (9, ([2, 1], 1, [0, 1]), "no_input", None, None),
        (1, None, "not_found", None, None),
    ]
    counterfactuals = (
        cf and {"X": [cf[0]], "class": cf[1], "proba": [cf[2]]} for _, cf, *_ in cases
    )
    files = [
        (i, "forest", "counterfactual", cases[i][0], {"cf": cf})
        for i, cf in enumerate(counterfactuals)
    ]
    samples_df = create_local_df(
        spark, [(1, "Open,read")], "sample_id BIGINT, api STRING"
    )
    validated_df = validate_counterfactuals(
        make_explanation_files_df(spark, files),
        samples_df,
        load_classifiers(model_table),
    )
    expected = [(i, *case[2:]) for i, case in enumerate(cases)]
    assert_same_rows(
        validated_df.select("file_id", "status", "changes", "cf_class"), expected
    )


def test_anchor_report_rendering_and_invalidation(spark, model_table, work_dir):
    def make_anchor(*predicates):
        return {"anchor": predicates, "precision": 0.923456, "coverage": 0.125}

    files = [
        (1, "net", "strict", 7, make_anchor("open>0.29", "read  <= 1.99")),
        (2, "forest", "strict", 7, make_anchor("open>0.29")),
        (3, "forest", "general", 7, make_anchor("send > 0")),
        (4, "net", "general", 7, make_anchor()),
    ]
    rendered_df = reports.render_anchor_reports(
        make_explanation_files_df(spark, files), model_table, work_dir
    )
    net_rule = "IF open > 29\nAND read <= 3\nTHEN PREDICT worm"
    expected = [(1, "ok", net_rule), (2, "ok", "IF open>0.29\nTHEN PREDICT worm")]
    expected += [(3, "unknown_term", None), (4, "not_found", None)]
    assert_same_rows(rendered_df.select("file_id", "status", "rule"), expected)
    assert reports.load_anchor_reports(spark, work_dir).filter(
        "model = 'net'"
    ).first().report == (
        "Anchors explanation for instance of class 'worm' (index 7):\n"
        f"Precision: 0.9235\nCoverage: 0.125\nAnchor:\n{net_rule}\n"
    )

    def format_single_line(predicates, class_name):
        return F.concat_ws(" => ", F.array_join(predicates, " & "), class_name)

    updated_files_df = make_explanation_files_df(
        spark, [*files, (5, "forest", "strict", 7, make_anchor("open"))]
    )
    reports.render_anchor_reports(
        updated_files_df, model_table, work_dir, format_single_line
    )
    current_reports_df = reports.load_anchor_reports(spark, work_dir)
    assert_same_rows(
        current_reports_df.select("file_id", "rule"),
        [(1, "open > 29 & read <= 3 => worm")],
    )
