"""Read and write CSV with a header, preserving strings exactly and distinguishing nulls from empty strings."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgram.errors import MissingInputError
from callgram.sources import filesystem
from callgram.sources.outputs import Existing, publish, require_version

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marks a directory whose files have one record per line and can therefore be split across tasks.
SPLITTABLE_MARKER = "_ONE_RECORD_PER_LINE"


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory, marked splittable if no record is multiline or blank."""
    row_text = F.concat_ws(",", *(df[name].cast("string") for name in df.columns))
    # A line-based read would split values that contain line breaks and skip blank records.
    observation = Observation()
    needs_multiline = (
        row_text.contains("\n")
        | row_text.contains("\r")
        | ~row_text.rlike(r"[^\x00-\x20]")
    )
    df.observe(observation, F.count_if(needs_multiline).alias("n")).write.options(
        **_CSV_OPTIONS, lineSep="\n"
    ).csv(path)
    if not observation.get["n"]:
        filesystem.write_bytes(df.sparkSession, f"{path}/{SPLITTABLE_MARKER}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None,
    line_end: str | None = "\n",
    splittable: bool = False,
) -> DataFrame:
    """Read CSV and validate its header against ``schema``. Without a schema, all columns are strings.

    ``line_end=None`` auto-detects the line ending, for external files. Values may contain line breaks, so each file
    is read by a single task unless its directory is marked as splittable or the caller sets ``splittable``.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No CSV data was found at '{path}'.")
    splittable = splittable or SPLITTABLE_MARKER in filesystem.children(spark, path)
    # Spark applies nullValue to quoted values too, so use a sentinel that cannot match real data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=not splittable,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path, schema=schema, lineSep=line_end)


def save_dataset(df: DataFrame, path: str, if_exists: Existing = Existing.KEEP) -> None:
    """Publish a DataFrame as a versioned CSV dataset."""
    publish(
        df.sparkSession,
        path,
        lambda version_dir: write_csv(df, f"{version_dir}/rows"),
        if_exists,
    )


def load_dataset(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the current version of a CSV dataset written by ``save_dataset`` or a preparation job."""
    return read_csv(spark, f"{require_version(spark, path, 'data set')}/rows", schema)
