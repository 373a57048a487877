"""Prepare data, train, tune, explain and apply models, or run a ready-made query."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from callgram.errors import (
    DataQualityError,
    MissingInputError,
    OutputExistsError,
    TokenizerError,
    TooLargeError,
)
from callgram.explain.counterfactuals import Margin
from callgram.explain.picks import PICKS_PER_CLASS, Selection
from callgram.functions.text import split_calls
from callgram.functions.tokenizers import SqlTokenizer
from callgram.jobs import pipelines, preparation, refreshing, runs, training, tuning
from callgram.ml.bundle import load_pipeline
from callgram.models.bundle import load_bundle
from callgram.operators.features import Featurizer
from callgram.plans import (
    attributions,
    evaluation,
    explanations,
    features,
    scoring,
    stored_files,
    streams,
)
from callgram.plans import preparation as preparation_queries
from callgram.plans import training as training_queries
from callgram.session import build_session
from callgram.sources.csv_files import load_dataset
from callgram.sources.outputs import Existing
from callgram.sources.raw_files import read_import_feeds, read_trace_delivery
from callgram.sources.tables import read_parallel, read_table
from callgram.training.distributed import DISTRIBUTED_LEARNERS
from callgram.training.learner import Learner
from callgram.training.search import LEARNERS, SEARCHES

log = logging.getLogger(__package__)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``callgram.plans``, keyed by name."""
    modules = (
        preparation_queries,
        features,
        training_queries,
        scoring,
        evaluation,
        attributions,
        explanations,
        stored_files,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_samples(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.data:
        return read_parallel(spark, options.data, "corpus")
    return runs.dataset_samples(
        load_dataset(spark, f"{options.work}/dataset", preparation.DATASET_SCHEMA)
    )


def _configure_learner(learner: Learner, settings: dict) -> Learner:
    field_names = [field.name for field in fields(learner)]
    if unknown_settings := set(settings).difference(field_names):
        raise SystemExit(
            f"Unknown settings {sorted(unknown_settings)}; choose from {', '.join(field_names)}."
        )
    return replace(learner, **settings)


def _build_featurizer(options: argparse.Namespace) -> Featurizer:
    return Featurizer(
        options.terms, tuple(options.ngrams), options.tokenizer or split_calls
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return preparation.ingest_feeds(
        spark, *options.files, f"{options.work}/delivered_imports", options.existing
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.data:
        feeds = [
            read_table(spark, options.data, name)
            for name in ("import_lists", "trace_lines", "trace_labels")
        ]
    else:
        feeds = [
            read_import_feeds(spark, *options.files[:2]),
            *read_trace_delivery(spark, *options.files[2:]),
        ]
    return preparation.prepare_dataset(
        *feeds, options.work, strict=options.strict, existing=options.existing
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    learners = DISTRIBUTED_LEARNERS if options.distributed else LEARNERS
    learner = _configure_learner(learners[options.model](), options.settings)
    samples = (
        None if set(options.stages) == {"explain"} else _load_samples(spark, options)
    )
    margin = (
        None
        if options.margin is None
        else Margin(options.margin, raw=options.model == "net")
    )
    explain_config = runs.Explaining(
        Selection(options.ids, options.picks or None), margin, options.rerun
    )
    run_args = (
        options.stages,
        options.method,
        explain_config,
        _build_featurizer(options),
        options.existing,
    )
    results = runs.run_classifier(spark, samples, learner, options.work, *run_args)
    if results.explanation is not None:
        return results.explanation
    if results.predictions is not None:
        return training.load_evaluation(
            spark, f"{options.work}/{options.model}", "report"
        )
    return results.cross_validation.select("fold", "fold_f1").distinct().orderBy("fold")


def _tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    search = SEARCHES[options.model]
    search = replace(
        search,
        learner=_configure_learner(search.learner, options.settings),
        n_trials=options.trials or search.n_trials,
    )
    return tuning.tune(
        _load_samples(spark, options), search, f"{options.work}/{options.model}"
    ).orderBy("trial")


def _pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    samples = _load_samples(spark, options)
    path = f"{options.work}/pipeline/bundle"
    pipelines.train_pipeline(
        samples, path, _build_featurizer(options), existing=options.existing
    )
    return training.load_evaluation(spark, f"{options.work}/pipeline", "report")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    path = f"{options.work}/{options.model}/bundle"
    is_pipeline = options.model == "pipeline"
    score = (
        load_pipeline(spark, path).classify
        if is_pipeline
        else load_bundle(spark, path).model.score_sequences
    )
    return score(_load_samples(spark, options).filter("api IS NOT NULL")).select(
        "sample_id", "predicted", "probabilities"
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    path = f"{options.work}/{options.model}/bundle"
    is_pipeline = options.model == "pipeline"
    model = (
        load_pipeline(spark, path).scorer()
        if is_pipeline
        else load_bundle(spark, path).model.classifier
    )
    samples = _load_samples(spark, options).filter("api IS NOT NULL")
    output_dir = f"{options.work}/current_explanations"
    refreshed = refreshing.refresh_explanations(
        samples, model, output_dir, options.model, options.searches
    )
    return refreshing.read_sample_totals(refreshed.attributions)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return available_queries()[options.name](spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callgram", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise its first rows are shown",
        )
        subparser.set_defaults(action=action)
        return subparser

    ingest = add_command(
        "ingest",
        _ingest,
        "number the records of the delivered feeds and mark first submissions",
    )
    prepare = add_command(
        "prepare", _prepare, "build the training data set from the raw feeds"
    )
    run = add_command("run", _run, "cross-validate, train and explain a model")
    tune = add_command(
        "tune", _tune, "search for a model's best settings, continuing any stored study"
    )
    pipeline = add_command(
        "pipeline",
        _pipeline,
        "train and save a Spark ML pipeline from raw sequences to classes",
    )
    score = add_command("score", _score, "classify samples with a trained model")
    refresh = add_command(
        "refresh",
        _refresh,
        "update stored explanations to the current corpus and model",
    )
    query = add_command("query", _query, "run a ready-made query")

    inputs = prepare.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--data", help="folder with the standard tables")
    inputs.add_argument(
        "--files",
        nargs=4,
        metavar=("SHARE_CSV", "SAMPLE_CSV", "TRACE_TEXT", "LABEL_CSV"),
    )
    ingest.add_argument(
        "--files", nargs=2, required=True, metavar=("SHARE_CSV", "SAMPLE_CSV")
    )
    for subparser in (ingest, prepare, run, tune, pipeline, score, refresh):
        subparser.add_argument(
            "--work", required=True, help="folder for outputs and logs"
        )
    for subparser in (run, tune, pipeline, score):
        subparser.add_argument(
            "--data",
            help="folder with a corpus table; otherwise the prepared data set is used",
        )
    for subparser in (score, refresh):
        subparser.add_argument(
            "--model", required=True, choices=[*LEARNERS, "pipeline"]
        )
    for subparser in (ingest, prepare, run, pipeline):
        subparser.add_argument(
            "--existing",
            choices=list(Existing),
            default=Existing.KEEP,
            help="if the output is there",
        )
    for subparser in (run, pipeline):
        subparser.add_argument(
            "--tokenizer",
            type=SqlTokenizer,
            help="SQL from the lower-cased text api to its calls",
        )
        subparser.add_argument(
            "--ngrams",
            nargs=2,
            type=int,
            default=Featurizer.ngram_range,
            help="range of term lengths",
        )
        subparser.add_argument(
            "--terms", type=int, default=Featurizer.size, help="size of the vocabulary"
        )
    for subparser in (run, tune):
        subparser.add_argument("--model", required=True, choices=LEARNERS)
        subparser.add_argument(
            "--settings",
            type=json.loads,
            default={},
            help="JSON object of learner settings",
        )
    prepare.add_argument(
        "--strict", action="store_true", help="stop if a check on the data fails"
    )
    run.add_argument(
        "--distributed",
        action="store_true",
        help="fit with Spark ML on all rows instead of a sample",
    )
    run.add_argument("--stages", nargs="+", choices=runs.STAGES, default=runs.STAGES)
    run.add_argument("--method", choices=runs.METHODS, default="shapley")
    run.add_argument(
        "--ids",
        nargs="+",
        type=int,
        help="samples to find rules or counterfactuals for",
    )
    run.add_argument(
        "--picks",
        type=int,
        default=PICKS_PER_CLASS,
        help="samples per class to explain; 0 for all",
    )
    run.add_argument(
        "--margin",
        type=float,
        help="lead that a counterfactual's class needs; in logits for the net",
    )
    run.add_argument(
        "--rerun",
        action="store_true",
        help="validate and report stored counterfactuals again",
    )
    tune.add_argument("--trials", type=int)
    refresh.add_argument("--data", required=True, help="folder with a corpus table")
    refresh.add_argument(
        "--searches",
        action="store_true",
        help="also refresh picks, rules and counterfactuals",
    )
    query.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="folder with the standard tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.action(build_session(), options)
    except (
        DataQualityError,
        MissingInputError,
        OutputExistsError,
        TokenizerError,
        TooLargeError,
    ) as error:
        log.error("%s", error)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0
