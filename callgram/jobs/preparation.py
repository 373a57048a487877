"""Jobs that turn raw feeds into cleaned sources, and cleaned sources into the training dataset.

Each job publishes one output and returns its result, which is stored as the Parquet ``table`` for downstream
stages. The ``rows`` CSV export and the accompanying reports are derived from that table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.execution import create_local_df, materialize, run_concurrently
from callgram.operators import call_counts as wide
from callgram.operators import imports, traces
from callgram.operators.cleaning import CleaningRules, DatasetCleaning, union_sources
from callgram.operators.source_stats import build_source_report
from callgram.sources.csv_files import write_csv
from callgram.sources.outputs import Existing, publish, write_tables
from callgram.sources.raw_files import read_feed_records

IMPORT_SOURCE_SCHEMA = "row_id BIGINT, api STRING, class STRING"
FEED_RECORDS_SCHEMA = "feed STRING, position BIGINT, file STRING, api STRING, class STRING, is_first BOOLEAN"
TRACE_SOURCE_SCHEMA = "line_id BIGINT, api STRING, class STRING"
COUNT_SOURCE_SCHEMA = "sha256 STRING, api STRING, class STRING"
DATASET_SCHEMA = (
    "source STRING, source_id BIGINT, api STRING, class STRING, api_count INT"
)

log = logging.getLogger(__name__)


def _read_table(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{output_dir}/table")


def _write_table(df: DataFrame, output_dir: str) -> DataFrame:
    write_tables(output_dir, table=df)
    return _read_table(df.sparkSession, output_dir, df.schema.toDDL())


def _write_source(
    name: str, df: DataFrame, output_dir: str, **reports: DataFrame
) -> None:
    """Write a cleaned source, its CSV export, its summary report and any extra ``reports`` to ``output_dir``."""
    spark = df.sparkSession

    def write_and_summarize() -> None:
        table = _write_table(df, output_dir)
        run_concurrently(
            spark,
            lambda: write_csv(table, f"{output_dir}/rows"),
            lambda: write_tables(output_dir, report=build_source_report({name: table})),
        )

    run_concurrently(
        spark, write_and_summarize, lambda: write_tables(output_dir, **reports)
    )


def check_containment(import_lists: DataFrame, strict: bool = False) -> DataFrame:
    """Log how many sample-feed rows appear in the main feed and return the per-row results."""
    containment = materialize(imports.check_subset_containment(import_lists))
    summary = imports.summarize_containment(containment).first()
    message = (
        f"The sample feed is {'' if summary.all_contained else 'not '}contained in the main feed: "
        f"{summary.n_contained} of its {summary.n_sample_rows} rows overlap."
    )
    if strict and not summary.all_contained:
        raise DataQualityError(message)
    log.log(logging.INFO if summary.all_contained else logging.WARNING, message)
    return containment


def prepare_import_source(
    import_lists: DataFrame,
    path: str,
    strict: bool = False,
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Deduplicate the main feed, keeping the first submission of each file.

    Sample-feed rows missing from the main feed are written to ``missing_files``, or fail the job if ``strict`` is set.
    """
    spark = import_lists.sparkSession

    def write(output_dir: str) -> None:
        containment = check_containment(import_lists, strict)
        first_submissions = materialize(imports.get_first_submissions(import_lists))
        _write_source(
            "imports",
            first_submissions.select("row_id", "api", "class"),
            output_dir,
            missing_files=containment.filter("NOT contained").select(
                "row_id", "file_key"
            ),
            row_counts=first_submissions.selectExpr(
                "count(*) AS rows_kept",
                "coalesce(sum(n_submissions - 1), 0) AS repeats_removed",
            ),
        )

    return _read_table(
        spark, publish(spark, path, write, existing), IMPORT_SOURCE_SCHEMA
    )


def ingest_feeds(
    spark: SparkSession,
    share_path: str,
    sample_path: str,
    path: str,
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Ingest the two raw CSV feeds into the cleaned import source, using the position in the file as ``row_id``.

    Also writes all ``records`` from both feeds and the per-feed ``resubmissions`` counts. Returns ``records``.
    """

    def read_records(output_dir: str) -> DataFrame:
        return spark.read.schema(FEED_RECORDS_SCHEMA).parquet(f"{output_dir}/records")

    def write(output_dir: str) -> None:
        write_tables(
            output_dir,
            records=imports.flag_first_submissions(
                read_feed_records(spark, share_path, sample_path)
            ),
        )
        records = read_records(output_dir)
        source = records.filter("feed = 'share' AND is_first").selectExpr(
            "position AS row_id", "api", "class"
        )
        count_exprs = F.expr("count(*) AS n_records"), F.expr(
            "count_if(NOT is_first) AS n_resubmitted"
        )
        _write_source(
            "imports",
            source,
            output_dir,
            resubmissions=records.groupBy("feed").agg(*count_exprs),
        )

    return read_records(publish(spark, path, write, existing))


def prepare_trace_source(
    trace_lines: DataFrame,
    trace_labels: DataFrame,
    path: str,
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Label trace lines by position. Deliveries with mismatched line and label counts are listed in ``quarantine``."""
    spark = trace_lines.sparkSession

    def write(output_dir: str) -> None:
        rejected = (
            traces.delivery_alignment(trace_lines, trace_labels)
            .filter("NOT aligned")
            .drop("aligned")
        )
        _write_source(
            "traces",
            traces.labelled_traces(trace_lines, trace_labels),
            output_dir,
            quarantine=rejected,
        )

    return _read_table(
        spark, publish(spark, path, write, existing), TRACE_SOURCE_SCHEMA
    )


def prepare_count_source(
    call_counts: DataFrame,
    count_labels: DataFrame,
    path: str,
    strict: bool = False,
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Expand call counts into labelled sequences.

    Duplicate hashes are written to ``quarantine``, or fail the job if ``strict`` is set.
    """
    spark = call_counts.sparkSession

    def write(output_dir: str) -> None:
        violations = wide.find_duplicate_hashes(call_counts, count_labels)
        if strict and (violation := violations.first()):
            raise DataQualityError(
                f"Hash '{violation.sha256}' is repeated among the {violation.side}."
            )
        _write_source(
            "counts",
            wide.build_labelled_sequences(call_counts, count_labels),
            output_dir,
            quarantine=violations,
            row_counts=wide.summarize_row_counts(call_counts),
        )

    return _read_table(
        spark, publish(spark, path, write, existing), COUNT_SOURCE_SCHEMA
    )


def prepare_dataset(
    import_lists: DataFrame,
    trace_lines: DataFrame,
    trace_labels: DataFrame,
    work_dir: str,
    rules: CleaningRules = CleaningRules(),
    strict: bool = False,
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Build the training dataset from the raw feeds.

    Publishes ``imports``, ``traces`` and ``dataset`` (including its ``audit_log``) under ``work_dir``.
    Reruns reuse completed outputs. An unexpected number of classes is logged and recorded in
    ``class_check``, or fails the job if ``strict`` is set.
    """
    spark = import_lists.sparkSession
    source_write_mode = (
        Existing.OVERWRITE if existing == Existing.OVERWRITE else Existing.KEEP
    )

    def write(output_dir: str) -> None:
        import_rows, trace_rows = run_concurrently(
            spark,
            lambda: prepare_import_source(
                import_lists, f"{work_dir}/imports", strict, source_write_mode
            ),
            lambda: prepare_trace_source(
                trace_lines, trace_labels, f"{work_dir}/traces", source_write_mode
            ),
        )
        cleaning = DatasetCleaning(
            union_sources({"imports": import_rows, "traces": trace_rows}), rules
        )
        n_classes = cleaning.class_count()
        if n_classes != rules.expected_classes:
            message = f"{n_classes} classes remain, but {rules.expected_classes} are expected."
            if strict:
                raise DataQualityError(message)
            log.warning(message)
        class_check = create_local_df(
            spark,
            [(rules.expected_classes, n_classes)],
            "expected BIGINT, found BIGINT",
        )
        run_concurrently(
            spark,
            lambda: write_csv(
                _write_table(cleaning.rows(), output_dir), f"{output_dir}/rows"
            ),
            lambda: write_tables(
                output_dir, audit_log=cleaning.audit_log(), class_check=class_check
            ),
        )

    return _read_table(
        spark, publish(spark, f"{work_dir}/dataset", write, existing), DATASET_SCHEMA
    )
