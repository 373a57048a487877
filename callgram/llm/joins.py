"""Skew-resistant joins between documents and their metadata, for data where one key may hold most of the rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgram.functions.draws import sort_key_cutoff, random_sort_keys
from callgram.llm.columns import document_key

HOT_KEYS = 4_096


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one fixed-width row per ``key``; ``how`` is inner or left.

    The lookup column ``count_col`` holds each key's row count. The ``HOT_KEYS`` most frequent keys are broadcast,
    and their rows are salted with a hash of the whole row. The remaining keys use a shuffle join, where no key can
    then hold more than ``1 / HOT_KEYS`` of the rows.
    """
    value_cols = [name for name in lookup.columns if name != key]
    hot = (
        lookup.orderBy(F.desc(count_col), key)
        .limit(HOT_KEYS)
        .select(key, F.struct(*value_cols).alias("_hot"))
    )
    cold = lookup.select(
        key, F.xxhash64(key).alias("_route"), F.struct(*value_cols).alias("_cold")
    )
    salt = F.when(F.isnull("_hot"), F.xxhash64(key)).otherwise(F.xxhash64(*df.columns))
    salted = df.join(F.broadcast(hot), key, "left").withColumn("_route", salt)
    joined = salted.join(cold, [key, "_route"], "left").withColumn(
        "_facts", F.coalesce("_hot", "_cold")
    )
    return (joined.filter("_facts IS NOT NULL") if how == "inner" else joined).select(
        *df.columns, "_facts.*"
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document_key`` is in the ``doc`` column of ``keys``.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first as JSON. Each input
    partition is deduplicated before the shuffle, so a heavily duplicated row does not cause skew.
    """
    keyed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    with_sort_key = keyed.withColumn("rest", F.to_json(F.col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("rest"))
    # A semi join would be pushed below the window and shuffle all the duplicates to one task.
    distinct_keys = keys.select("doc").distinct()
    return (
        with_sort_key.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(distinct_keys, "doc")
        .select("row.*")
    )


def sample_training_documents(
    docs: DataFrame, eligible: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return a seeded sample of at most ``limit`` rows from ``eligible``, each with its document's ``text``.

    ``eligible`` is a narrow table with one row per ``doc_id``. Only the sample is broadcast, and only its texts are
    shuffled.
    """
    sort_keys = random_sort_keys("training", seed, "doc_id")
    sampled = (
        eligible.filter(sort_keys[0] <= sort_key_cutoff(limit, eligible.count()))
        .orderBy(*sort_keys)
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy(*eligible.columns).agg(F.max("text").alias("text"))
