"""Many-to-one joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 4_096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting by ``id_col`` to spread each key over up to ``SALT_BUCKETS`` tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add little overhead.
    This does not rely on AQE skew handling, which cannot split a join when one side is an aggregate.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(SALT_BUCKETS)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
