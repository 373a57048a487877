"""Validate raw counterfactual files from previous solver runs without rerunning the search."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import (
    Batches,
    arrow_schema,
    map_batches,
    repartition_across_cores,
)
from callgram.explain.counterfactuals import CHANGES_TYPE, list_changes
from callgram.explain.picks import filter_by_model
from callgram.functions import scores
from callgram.functions.documents import parse_document
from callgram.functions.expressions import typed_literal, eval_once
from callgram.models.classifier import Classifier
from callgram.models.counts import from_lists, to_lists
from callgram.operators.joins import salted_join
from callgram.operators.ranking import latest_per_key
from callgram.session import limit_arrow_batch_size

COUNTERFACTUAL_DOCUMENT_SCHEMA = "data STRUCT<cf STRUCT<X ARRAY<ARRAY<DOUBLE>>, class BIGINT, proba ARRAY<ARRAY<DOUBLE>>>>"

# Differences between proposed and original values within this tolerance are treated as solver noise.
NOISE_TOLERANCE = 1e-6

# Tolerances for reported probabilities. Rounding the network's input changes its output noticeably.
RELATIVE_TOLERANCE = 1e-5
ABSOLUTE_TOLERANCE = {"forest": 1e-8, "boosted": 1e-8, "net": 0.1}

_MAX_COUNT = 2.0**62

_PASSTHROUGH_COLUMNS = """
    file_id BIGINT, model STRING, kind STRING, class STRING, sample_id BIGINT, flaw STRING, has_vector BOOLEAN,
    claimed_label BIGINT, claimed_scores ARRAY<DOUBLE>"""
_RESCORED_COLUMNS = f"""
    changes {CHANGES_TYPE}, original_class STRING, original_probabilities ARRAY<DOUBLE>,
    cf_class STRING, cf_probabilities ARRAY<DOUBLE>"""


def get_latest_counterfactuals(files: DataFrame) -> DataFrame:
    """Return the latest counterfactual file for each model and sample."""
    cf_files = files.filter("kind = 'counterfactual'").drop("written_at")
    return latest_per_key(cf_files, ["model", "kind", "sample_id"], "file_id")


def _per_model(values: dict, value_type: str) -> Column:
    return typed_literal(values, f"MAP<STRING, {value_type}>")[F.col("model")]


def _parse_proposals(
    files: DataFrame, samples: DataFrame, models: Sequence[Classifier]
) -> DataFrame:
    """Parse each file's ``vector`` and reported prediction, join its sample's ``api``, and flag the first ``flaw``."""

    def is_single_valid_vector(field: str, sizes: dict[str, int]) -> Column:
        vector = F.expr(f"if(size(cf.{field}) = 1, get(cf.{field}, 0), NULL)")
        return F.coalesce(
            F.size(vector) == _per_model(sizes, "INT"), F.lit(False)
        ) & scores.all_finite(vector)

    # Parsing ``cf`` as a string tells a missing field from a schema mismatch. Few files need this second parse.
    lenient_data = parse_document("content", "data STRUCT<cf STRING>")["data"]
    has_input = F.col("api").isNotNull() & F.col("model").isin(
        [model.kind for model in models]
    )
    has_prediction = (
        is_single_valid_vector(
            "proba", {model.kind: len(model.classes) for model in models}
        )
        & F.col("cf.class").isNotNull()
    )
    validation_error = (
        F.when(F.isnull("cf") & lenient_data.isNull(), "malformed")
        .when(F.isnull("cf") & lenient_data["cf"].isNull(), "not_found")
        .when(~has_input, "no_input")
        .when(~(F.col("has_vector") & has_prediction), "bad_shape")
    )
    cf_files = files.filter("kind = 'counterfactual'")
    return (
        repartition_across_cores(
            salted_join(
                cf_files,
                samples.select("sample_id", "api"),
                ["sample_id"],
                "file_id",
                "left",
            ),
            "file_id",
        )
        .select(
            "*",
            eval_once(
                parse_document("content", COUNTERFACTUAL_DOCUMENT_SCHEMA)["data"]["cf"]
            ).alias("cf"),
        )
        .withColumn(
            "has_vector",
            has_input
            & is_single_valid_vector(
                "X", {model.kind: model.width for model in models}
            ),
        )
        .withColumn("flaw", validation_error)
        .selectExpr(
            "* EXCEPT (content, cf)",
            "cf.class AS claimed_label",
            "if(flaw IS NULL, get(cf.proba, 0), NULL) AS claimed_scores",
            "if(has_vector, get(cf.X, 0), NULL) AS vector",
        )
    )


def _to_integer_counts(
    model: Classifier, old_counts: np.ndarray, proposed: np.ndarray
) -> np.ndarray:
    """Convert proposed vectors to counts. Network inputs need unscaling; boosted trees only reproduce if truncated."""
    if model.kind == "net":
        original = model.estimator.scaler.scale(old_counts)
        rounded = np.rint(model.estimator.scaler.unscale(proposed))
    else:
        original = old_counts
        rounded = np.trunc(proposed) if model.kind == "boosted" else np.rint(proposed)
    return np.where(
        np.abs(proposed - original) > NOISE_TOLERANCE,
        rounded.clip(-_MAX_COUNT, _MAX_COUNT),
        old_counts,
    )


def _rescore_proposals(proposals: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Apply each valid vector to its sample, and score both the original and the modified sample."""
    passthrough_columns = arrow_schema(_PASSTHROUGH_COLUMNS).names
    rescored_schema = arrow_schema(_RESCORED_COLUMNS)

    def rescore_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            invalid_rows = batch.filter(pc.invert(batch["has_vector"]))
            null_columns = {
                field.name: pa.nulls(invalid_rows.num_rows, field.type)
                for field in rescored_schema
            }
            yield {
                name: invalid_rows[name] for name in passthrough_columns
            } | null_columns
            for model in models:
                model_rows, classes = filter_by_model(
                    batch.filter(batch["has_vector"]), model.kind
                ), pa.array(model.classes)
                for indices, old_counts in model.vocabulary.matrix(
                    model_rows["tokens"]
                ).blocks():
                    new_counts = _to_integer_counts(
                        model,
                        old_counts,
                        from_lists(model_rows["vector"].take(indices)),
                    )
                    original_probs = model.probabilities(old_counts)
                    cf_probs = model.probabilities(new_counts)
                    yield {
                        name: model_rows[name].take(indices)
                        for name in passthrough_columns
                    } | {
                        "changes": list_changes(model, old_counts, new_counts),
                        "original_class": classes.take(original_probs.argmax(axis=1)),
                        "original_probabilities": to_lists(original_probs),
                        "cf_class": classes.take(cf_probs.argmax(axis=1)),
                        "cf_probabilities": to_lists(cf_probs),
                    }

    limit_arrow_batch_size(proposals.sparkSession)
    model_tokens = F.coalesce(
        *(
            F.when(F.col("model") == model.kind, model.vocabulary.tokens("api"))
            for model in models
        )
    )
    tokenized = proposals.select(
        *passthrough_columns,
        "vector",
        F.when(F.col("has_vector"), model_tokens).alias("tokens"),
    )
    return map_batches(
        tokenized, rescore_batches, f"{_PASSTHROUGH_COLUMNS}, {_RESCORED_COLUMNS}"
    )


def validate_counterfactuals(
    files: DataFrame, samples: DataFrame, models: Sequence[Classifier]
) -> DataFrame:
    """Round each stored counterfactual to integer counts, rescore it, and assign a ``status``.

    Files with a valid vector get ``changes`` and the original and counterfactual class and probabilities, regardless
    of their reported prediction. ``well_formed`` indicates whether that prediction could also be validated.
    """
    reported_probs = F.when(
        F.col("model") == "net", scores.softmax("claimed_scores")
    ).otherwise(F.col("claimed_scores"))
    atol = _per_model(ABSOLUTE_TOLERANCE, "DOUBLE")
    mismatches = F.zip_with(
        reported_probs,
        "cf_probabilities",
        lambda reported, p: F.abs(reported - p) > atol + RELATIVE_TOLERANCE * p,
    )
    status = F.coalesce(
        "flaw",
        F.when(
            scores.argmax("cf_probabilities") != F.col("claimed_label"),
            "class_mismatch",
        )
        .when(F.array_contains(mismatches, True), "proba_mismatch")
        .when(F.size("changes") == 0, "no_change")
        .otherwise("ok"),
    )
    validated = _rescore_proposals(
        _parse_proposals(files, samples, models), models
    ).withColumns({"status": status, "well_formed": F.isnull("flaw")})
    return validated.drop("flaw", "has_vector", "claimed_label", "claimed_scores")


def summarize_class_transitions(validated: DataFrame) -> DataFrame:
    """Count valid counterfactuals per model and class transition, with statistics on the number of changes."""
    return (
        validated.filter("status = 'ok'")
        .groupBy(
            "model",
            F.expr("original_class AS from_class"),
            F.expr("cf_class AS to_class"),
        )
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("min(size(changes)) AS min_changes"),
            F.expr("avg(size(changes)) AS mean_changes"),
            F.expr("max(size(changes)) AS max_changes"),
        )
        .selectExpr(
            "*", "n_files / sum(n_files) OVER (PARTITION BY model, from_class) AS share"
        )
    )
