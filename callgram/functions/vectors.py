"""Convert between ``features``/``counts`` arrays and Spark ML sparse vectors without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def to_vector(
    width: int, features_col: str = "features", counts_col: str = "counts"
) -> Column:
    """Convert sparse counts to a ``SparseVector``. Parsing JSON is the only way to build one in Spark SQL."""
    indices, values = (
        F.col(name).cast("string") for name in (features_col, counts_col)
    )
    json_prefix = F.lit(f'[{{"type":0,"size":{width},"indices":')
    # With ``concat``, the optimizer would render each part of a concatenated array in its own brackets.
    vector_json = F.concat_ws(
        "", json_prefix, indices, F.lit(',"values":'), values, F.lit("}]")
    )
    return F.get(F.from_json(vector_json, ArrayType(VectorUDT())), 0)


def sparse_counts(vector: Column | str) -> list[Column]:
    """Extract the ``features`` and ``counts`` columns from an integer-valued ``SparseVector``."""
    fields = F.unwrap_udt(vector)
    return [
        fields["indices"].cast("array<int>").alias("features"),
        fields["values"].cast("array<int>").alias("counts"),
    ]
