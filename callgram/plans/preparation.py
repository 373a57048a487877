"""Queries that validate and clean the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from callgram.execution import materialize
from callgram.jobs import preparation as jobs
from callgram.operators import call_counts, cleaning, imports, source_stats, traces
from callgram.session import new_scratch_path
from callgram.sources.csv_files import load_dataset, save_dataset
from callgram.sources.tables import SCHEMAS, read_parallel, read_table


def _read_trace_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trace_lines"), read_table(
        spark, data_dir, "trace_labels"
    )


def _read_count_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "call_counts"), read_table(
        spark, data_dir, "count_labels"
    )


def _read_training_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "imports": imports.get_first_submissions(
            read_table(spark, data_dir, "import_lists")
        ),
        "traces": traces.labelled_traces(*_read_trace_tables(spark, data_dir)),
    }


def prepare_import_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the two import feeds against each other and write the main feed, deduplicated by file."""
    return jobs.prepare_import_source(
        read_table(spark, data_dir, "import_lists"), new_scratch_path(spark, "imports")
    )


def prepare_trace_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sandbox trace lines into sequences, join their labels by position and write the result."""
    return jobs.prepare_trace_source(
        *_read_trace_tables(spark, data_dir), new_scratch_path(spark, "traces")
    )


def prepare_count_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the wide count table into labelled sequences and write them, excluding hashes with duplicates."""
    return jobs.prepare_count_source(
        *_read_count_tables(spark, data_dir), new_scratch_path(spark, "counts")
    )


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training dataset, dropping rare classes, mangled names and length outliers."""
    import_lists_df = read_table(spark, data_dir, "import_lists")
    return jobs.prepare_dataset(
        import_lists_df,
        *_read_trace_tables(spark, data_dir),
        new_scratch_path(spark, "dataset")
    )


def prepare_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of row counts, call counts, class sizes and length limits by preparation stage."""
    combined_df = materialize(
        cleaning.union_sources(_read_training_sources(spark, data_dir))
    )
    audit_log_df = cleaning.DatasetCleaning(combined_df).audit_log()
    path = new_scratch_path(spark, "audit-log")
    audit_log_df.write.parquet(path)
    return spark.read.schema(audit_log_df.schema).parquet(path)


def source_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, class distribution and sorted calls of each of the three cleaned sources."""
    count_source_df = call_counts.build_labelled_sequences(
        *_read_count_tables(spark, data_dir)
    )
    return source_stats.build_source_report(
        {**_read_training_sources(spark, data_dir), "counts": count_source_df}
    )


def dataset_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the import feeds as CSV with a header and read them back, as is done between pipeline stages."""
    path = new_scratch_path(spark, "import-lists")
    save_dataset(read_parallel(spark, data_dir, "import_lists"), path)
    return load_dataset(spark, path, SCHEMAS["import_lists"])


def subset_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the sample feed is already in the main feed."""
    return jobs.check_containment(read_table(spark, data_dir, "import_lists"))


def duplicate_hash_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes with more than one count row or more than one label row."""
    return call_counts.find_duplicate_hashes(*_read_count_tables(spark, data_dir))


def trace_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery has the same number of labels and sample lines."""
    return traces.delivery_alignment(*_read_trace_tables(spark, data_dir))


def count_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count and label tables by hash, reporting matches and the rows dropped from each side."""
    return call_counts.compute_label_coverage(*_read_count_tables(spark, data_dir))


def call_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide count table to one row per sample and call."""
    return call_counts.unpivot_call_counts(read_table(spark, data_dir, "call_counts"))


def mangled_call_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each import list, remove its mangled names and count how many were removed."""
    return cleaning.clean_sequences(
        read_parallel(spark, data_dir, "import_lists").select("row_id", "api")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combined samples by class and source, and flag classes that are too small to keep."""
    return cleaning.compute_class_distribution(_read_training_sources(spark, data_dir))


def approx_distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct calls in each raw source and in their union."""
    traces_df = traces.trace_sequences(read_parallel(spark, data_dir, "trace_lines"))
    return source_stats.approx_distinct_calls(
        {"imports": read_parallel(spark, data_dir, "import_lists"), "traces": traces_df}
    )
