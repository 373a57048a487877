"""Parse sandbox traces and join them to their labels, which arrive in a separate file and match only by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import repartition_across_cores, run_concurrently
from callgram.functions import text
from callgram.operators.ranking import with_position


def trace_sequences(trace_lines: DataFrame) -> DataFrame:
    """Parse the lines that contain a sample into ``(line_id, delivery_id, api)``. Supports streaming."""
    samples = trace_lines.filter(text.has_content("line"))
    return samples.select(
        "line_id", "delivery_id", text.trace_to_sequence("line").alias("api")
    )


def delivery_alignment(trace_lines: DataFrame, trace_labels: DataFrame) -> DataFrame:
    """Count the sample lines and labels in each delivery and flag whether the counts match."""
    lines = trace_lines.select(
        "delivery_id", text.has_content("line").alias("is_sample")
    )
    labels = trace_labels.selectExpr("delivery_id", "class IS NULL AS lacks_class")
    return (
        lines.unionByName(labels, allowMissingColumns=True)
        .groupBy("delivery_id")
        .agg(
            F.expr("count_if(NOT is_sample) AS n_skipped"),
            F.expr("count_if(is_sample) AS n_lines"),
            F.expr("count(lacks_class) AS n_labels"),
            F.expr("count_if(lacks_class) AS n_null_labels"),
        )
        .selectExpr("*", "n_lines = n_labels AS aligned")
    )


def labelled_traces(trace_lines: DataFrame, trace_labels: DataFrame) -> DataFrame:
    """Join samples to labels by position within each delivery and return ``(line_id, api, class)``.

    The delivery size is part of the join key, so deliveries with mismatched sample and label counts are
    dropped. Only ids are sorted; the long trace lines are joined back on their unique id.
    """
    sequences = trace_sequences(trace_lines)
    lines, labels = run_concurrently(
        trace_lines.sparkSession,
        lambda: with_position(sequences.drop("api"), ["delivery_id"], ["line_id"]),
        lambda: with_position(trace_labels, ["delivery_id"], ["label_id"]),
    )
    line_labels = lines.join(labels, ["delivery_id", "position", "group_size"]).select(
        "line_id", "class"
    )
    # Use a shuffle hash join: traces compress so well that Spark would underestimate their size and broadcast them.
    return (
        repartition_across_cores(sequences, "line_id")
        .join(line_labels.hint("shuffle_hash"), "line_id")
        .select("line_id", "api", "class")
    )
