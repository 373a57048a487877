"""Incremental model explanation jobs. Results are persisted, and reruns compute only what is missing or stale."""

from collections.abc import Mapping
from dataclasses import astuple
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.execution import (
    broadcast_if_small,
    materialize,
    repartition_across_cores,
    run_concurrently,
)
from callgram.explain import attribution_reports as reports
from callgram.explain import picks as picking
from callgram.explain import shapley
from callgram.explain.anchors import ANCHOR_COLUMNS, mine_anchors
from callgram.explain.attribution_store import AttributionStore, Snapshot
from callgram.explain.coalitions import Coalitions
from callgram.explain.counterfactuals import (
    COUNTERFACTUAL_COLUMNS,
    ValidityCriterion,
    Margin,
    build_counterfactual_search,
    revalidate_counterfactuals,
)
from callgram.explain.failures import attempt_each
from callgram.explain.perturbed_anchors import (
    PERTURBED_ANCHOR_COLUMNS,
    mine_perturbed_anchors,
)
from callgram.explain.picks import Selection
from callgram.explain.rules import THRESHOLDS, Formatter, anchor_report, rule_text
from callgram.explain.scorer_anchors import mine_scorer_anchors
from callgram.functions.fingerprints import (
    expression_fingerprint,
    fingerprint,
    aggregate_fingerprint,
)
from callgram.jobs.stores import SearchResultStore, log_failures, with_input_fingerprint
from callgram.models.classifier import Classifier
from callgram.models.counts import CountMatrix
from callgram.models.scorers import Model, TableScorer, as_scorer, is_black_box
from callgram.models.scoring import Predictions, score_counts
from callgram.operators.splits import stratified_sample
from callgram.operators.vocabulary import ensure_counts
from callgram.sources.keyed_table import KeyedTable
from callgram.sources.outputs import Existing, append_log, publish, write_tables

BACKGROUND_ROWS = 1_000

# Counterfactuals are saved after each page of this many samples, so an interrupted run loses at most one page.
COUNTERFACTUALS_PER_PAGE = 1_000_000


def select_samples_to_explain(
    predictions: Predictions, work_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the samples to explain, with their counts and ``slot``.

    Sampled rows are cached in ``picks``, so a rerun with the same models and held-out samples does not need to score
    them again. Classes with too few samples are appended to the ``shortages`` log.
    """
    if selection.sample_ids is not None:
        return picking.select_instances_by_id(predictions.rows(), selection.sample_ids)
    spark = predictions.samples.sparkSession
    per_class = selection.per_class

    def write(folder: str) -> None:
        write_tables(
            folder, rows=picking.sample_instances(predictions.held_out, per_class)
        )
        shortfalls = picking.find_class_shortfalls(
            spark.read.parquet(f"{folder}/rows"), predictions.models, per_class or 1
        )
        append_log(shortfalls, f"{work_dir}/shortages")

    input_fingerprint = fingerprint(
        [model.fingerprint for model in predictions.models],
        predictions.fingerprints.get(True),
    )
    cache_key = "-".join(
        [
            *(model.kind for model in predictions.models),
            str(per_class or "all"),
            input_fingerprint[:16],
        ]
    )
    return spark.read.parquet(
        f"{publish(spark, f'{work_dir}/picks/{cache_key}', write)}/rows"
    )


def _sample_background(
    training: DataFrame, model: Classifier, folder: str
) -> CountMatrix:
    """Sample a network's background rows, write their ids, and compute term counts for those rows only."""
    sampled = broadcast_if_small(
        stratified_sample(training.filter("class IS NOT NULL"), BACKGROUND_ROWS)
    )
    sample_ids = [row.sample_id for row in sampled.collect()]
    if not sample_ids:
        raise DataQualityError(
            "A network's attributions need labelled training rows as background."
        )
    rows = training.filter(f"sample_id IN ({', '.join(map(str, sample_ids))})")
    counts = ensure_counts(rows, model.vocabulary).select("features", "counts")
    table, _ = run_concurrently(
        sampled.sparkSession,
        counts.toArrow,
        lambda: write_tables(folder, background=sampled),
    )
    return CountMatrix.of(table, model.width)


def refresh_attributions(
    samples: DataFrame,
    model: Model,
    model_dir: str,
    if_exists: Existing = Existing.KEEP,
    coalitions: Coalitions = Coalitions(),
    all_classes: bool = True,
) -> Snapshot:
    """Refresh the ``attributions`` store in ``model_dir`` for the given model and held-out ``samples``.

    Tree models get exact values for every class. Networks get rescaled values against a ``background`` sample whose
    ids are also stored. Black-box models get estimates from ``coalitions`` for the predicted class, and failed samples
    are logged to ``attribution_errors``.

    If ``all_classes`` is false, that store is reused if it exists. If it does not, only the values for the
    predicted class are stored, in a separate ``predicted_attributions`` store.
    """
    store = AttributionStore(samples.sparkSession, f"{model_dir}/attributions")
    predicted_only = not (all_classes or is_black_box(model) or store.current())
    if predicted_only:
        store = AttributionStore(
            samples.sparkSession, f"{model_dir}/predicted_attributions"
        )
    training = samples.filter("NOT held_out")
    is_estimated = is_black_box(model)
    get_background = cache(partial(_sample_background, training, model))
    get_baselines = cache(
        lambda: coalitions.prepare(
            ensure_counts(training, model.vocabulary), as_scorer(model)
        )
    )

    def compute_attributions(page: DataFrame, folder: str) -> DataFrame:
        rows = score_counts(
            ensure_counts(
                repartition_across_cores(page, "sample_id"), model.vocabulary
            ),
            model,
        )
        return shapley.attribute(
            rows,
            model,
            get_background(folder) if model.kind == "net" else None,
            predicted_only,
        )

    def estimate_attributions(page: DataFrame, folder: str) -> DataFrame:
        rows = ensure_counts(
            repartition_across_cores(page, "sample_id"), model.vocabulary
        )
        baselines = get_baselines()

        def estimate_batch(batch: DataFrame) -> DataFrame:
            inputs = batch.selectExpr(
                "sample_id", "class AS true_class", "features", "counts"
            )
            return coalitions.attribute(inputs, as_scorer(model), baselines).withColumn(
                "class", F.col("predicted")
            )

        attributions, failures = attempt_each(
            rows, estimate_batch, f"{shapley.ATTRIBUTION_COLUMNS}, error DOUBLE"
        )
        log_failures(failures, model.kind, f"{model_dir}/attribution_errors")
        return attributions

    has_background = coalitions.background if is_estimated else model.kind == "net"
    training_fingerprint = (
        training.select(aggregate_fingerprint(*sorted(training.columns))).first()[0]
        if has_background
        else None
    )
    method_fingerprint = fingerprint(
        model.fingerprint,
        training_fingerprint,
        astuple(coalitions) if is_estimated else None,
    )
    compute = estimate_attributions if is_estimated else compute_attributions
    return store.refresh(
        samples.filter("held_out"),
        method_fingerprint,
        compute,
        if_exists,
        may_skip=is_estimated,
    )


def get_cached_attributions(
    predictions: Predictions,
    model: Model,
    work_dir: str,
    if_exists: Existing = Existing.KEEP,
    coalitions: Coalitions = Coalitions(),
) -> DataFrame:
    """Refresh a model's store in ``<kind>`` and return the attributions and counts for every held-out sample."""
    return refresh_attributions(
        predictions.samples, model, f"{work_dir}/{model.kind}", if_exists, coalitions
    ).values()


def _publish_tables(path: str, **tables: DataFrame) -> DataFrame:
    """Publish a new version of the given tables and return the first one, read back from storage."""
    name, first_table = next(iter(tables.items()))
    folder = publish(
        first_table.sparkSession,
        path,
        lambda folder: write_tables(folder, **tables),
        Existing.OVERWRITE,
    )
    return first_table.sparkSession.read.schema(first_table.schema).parquet(
        f"{folder}/{name}"
    )


def explain_shapley(
    predictions: Predictions,
    model: Model,
    work_dir: str,
    if_exists: Existing = Existing.KEEP,
    selection: Selection = Selection(),
    coalitions: Coalitions = Coalitions(),
) -> DataFrame:
    """Compute attributions for a model's held-out predictions and return a summary per class and term.

    Every run rebuilds ``attribution_reports`` from ``get_cached_attributions``. It contains ``summary``,
    ``top_terms``, their ``swarm_points``, and the ``decision_paths`` of the selected samples.
    """
    attributions = get_cached_attributions(
        predictions, model, work_dir, if_exists, coalitions
    )
    selected = select_samples_to_explain(predictions, work_dir, selection).filter(
        F.col("model") == model.kind
    )
    sample_ids = broadcast_if_small(selected.select("sample_id"))
    summary_input = attributions
    candidates = attributions
    # Extract a small selection in the same pass as the aggregation. A large one justifies a separate scan.
    if (
        len(id_rows := sample_ids.take(picking.PICKS_PER_PAGE + 1))
        <= picking.PICKS_PER_PAGE
    ):
        is_selected = F.col("sample_id").isin(
            [row.sample_id for row in id_rows]
        ) & F.expr("class = predicted")
        summary_input, candidates = reports.tally_and_select(
            attributions, model.vocabulary, is_selected
        )
    summary = materialize(reports.summarize(summary_input, model.vocabulary))
    top_terms = reports.leading_terms(summary)
    selected_attributions = candidates.join(sample_ids, "sample_id")
    return _publish_tables(
        f"{work_dir}/{model.kind}/attribution_reports",
        summary=summary.drop("feature"),
        top_terms=top_terms,
        swarm_points=reports.swarm_points(attributions, top_terms),
        decision_paths=reports.prediction_paths(
            selected_attributions, model.vocabulary
        ),
    )


def explain_predictions(
    predictions: Predictions,
    model: Model,
    work_dir: str,
    if_exists: Existing = Existing.KEEP,
) -> DataFrame:
    """Write a model's held-out decision paths to ``prediction_paths``, partitioned by class, and return them."""
    snapshot = refresh_attributions(
        predictions.samples,
        model,
        f"{work_dir}/{model.kind}",
        if_exists,
        all_classes=False,
    )
    paths = reports.prediction_paths(snapshot.values(), model.vocabulary)

    def write(folder: str) -> None:
        paths.write.parquet(f"{folder}/paths", partitionBy="predicted")

    folder = publish(
        paths.sparkSession,
        f"{work_dir}/{model.kind}/prediction_paths",
        write,
        Existing.OVERWRITE,
    )
    return (
        paths.sparkSession.read.schema(paths.schema)
        .parquet(f"{folder}/paths")
        .select(paths.columns)
    )


def explain_count_effects(
    predictions: Predictions,
    model: Model,
    work_dir: str,
    if_exists: Existing = Existing.KEEP,
) -> DataFrame:
    """Compute each term count's effect on each class of a model; write it with ``swarm_points`` to ``count_effects``."""
    attributions = get_cached_attributions(predictions, model, work_dir, if_exists)
    aggregates = materialize(reports.tally(attributions, model.vocabulary))
    return _publish_tables(
        f"{work_dir}/{model.kind}/count_effects",
        effects=reports.count_effects(aggregates, model.vocabulary),
        swarm_points=reports.swarm_points(
            attributions,
            reports.leading_terms(reports.summarize(aggregates, model.vocabulary)),
        ),
    )


def explain_anchors(
    predictions: Predictions,
    work_dir: str,
    selection: Selection = Selection(),
    perturbed: bool = False,
    formatter: Formatter = rule_text,
) -> DataFrame:
    """Mine a strict and a general rule for each selected sample, using real or perturbed rows.

    Rules are stored in ``anchors`` or ``perturbed_anchors``, even if they miss their threshold, along with the text
    from ``formatter`` and a full ``report``. Empty rules and failures are logged to ``anchor_errors``.
    """
    table_name, columns, miner = ("anchors", ANCHOR_COLUMNS, mine_anchors)
    if perturbed:
        table_name, columns, miner = (
            "perturbed_anchors",
            PERTURBED_ANCHOR_COLUMNS,
            mine_perturbed_anchors,
        )
        if isinstance(predictions.models[0], TableScorer):
            miner = mine_scorer_anchors
    table = KeyedTable(
        predictions.samples.sparkSession,
        f"{work_dir}/{table_name}",
        f"{columns}, rule STRING, report STRING, inputs STRING",
        ["model", "sample_id", "mode"],
        ["model", "class"],
    )

    def explain_page(page: DataFrame) -> DataFrame:
        anchors = miner(
            page.drop("mode").distinct(), predictions.training, predictions.models
        )
        rule = F.when(
            F.size("predicates") > 0, formatter(F.col("predicates"), F.col("class"))
        )
        return anchors.withColumn("rule", rule).withColumn("report", anchor_report())

    formatter_fingerprint = expression_fingerprint(
        formatter(F.col("predicates"), F.col("class"))
    )
    settings = {model.kind: formatter_fingerprint for model in predictions.models}
    selected = with_input_fingerprint(
        select_samples_to_explain(predictions, work_dir, selection),
        predictions,
        settings,
    )
    requests = selected.select("*", F.explode(F.lit(list(THRESHOLDS))).alias("mode"))
    return SearchResultStore(table, f"{work_dir}/anchor_errors").complete(
        requests, explain_page, picking.PICKS_PER_PAGE
    )


def explain_counterfactuals(
    predictions: Predictions,
    work_dir: str,
    selection: Selection = Selection(),
    margins: Mapping[str, Margin] | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Find a validated counterfactual for each selected sample, using its model's entry in ``margins`` if present.

    Results and their text reports are stored in ``counterfactuals``, and samples with no counterfactual are logged to
    ``counterfactual_errors``. A result is recomputed if its margin, model, sample or training data has changed. With
    ``rerun``, stored results are instead revalidated and their reports rebuilt without a search, and any that are no
    longer valid are marked ``failed``. To use a different predictor, pass models created by ``with_predictor``.
    """
    table = KeyedTable(
        predictions.samples.sparkSession,
        f"{work_dir}/counterfactuals",
        f"{COUNTERFACTUAL_COLUMNS}, inputs STRING",
        ["model", "sample_id"],
        ["model", "class"],
    )
    store = SearchResultStore(table, f"{work_dir}/counterfactual_errors")
    criteria = [
        ValidityCriterion(model, (margins or {}).get(model.kind))
        for model in predictions.models
    ]
    settings = {criterion.model.kind: criterion.margin for criterion in criteria}
    selected = with_input_fingerprint(
        select_samples_to_explain(predictions, work_dir, selection),
        predictions,
        settings,
    )
    previous_results = selected.join(
        table.read().filter("status = 'found'").select(*table.keys, "changes"),
        list(table.keys),
    )
    get_search = cache(
        lambda: build_counterfactual_search(predictions.training, criteria)
    )

    reuse_condition = F.expr("status = 'found'") if rerun else None
    results = store.complete(
        selected,
        lambda page: get_search()(page),
        COUNTERFACTUALS_PER_PAGE,
        reuse_condition,
    )
    if not rerun:
        return results
    store.save(revalidate_counterfactuals(previous_results, criteria), selected)
    return store.results(selected)
