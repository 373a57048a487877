"""Column expressions for numbers and per-class score arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgram.functions.expressions import let


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def all_finite(values: Column | str) -> Column:
    """Return true for a non-null array of finite numbers."""
    return F.coalesce(F.forall(values, is_finite), F.lit(False))


def total(values: Column | str) -> Column:
    """Sum an array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def argmax(values: Column | str) -> Column:
    """Return the 0-based index of the maximum value, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def softmax(logits: Column | str) -> Column:
    """Convert logits to probabilities, subtracting the maximum logit to avoid overflow."""
    exp_logits = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )
    return let(
        exp_logits,
        lambda exps: let(
            total(exps), lambda exp_sum: F.transform(exps, lambda x: x / exp_sum)
        ),
    )


def other_class_scores(scores: Column | str, label: Column) -> Column:
    """Return the scores of all classes except ``label``."""
    return F.filter(scores, lambda _, index: index != label)


def log_odds(logits: str, label: Column) -> Column:
    """Return ``ln(p / (1 - p))`` for class ``label``. The result stays finite even if ``p`` rounds to 0 or 1."""

    def logsumexp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: max_logit
            + F.ln(total(F.transform(values, lambda x: F.exp(x - max_logit)))),
        )

    return F.col(logits)[label] - let(other_class_scores(logits, label), logsumexp)


def format_fixed(value: Column | str, decimals: int = 4) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding half to even."""
    return F.replace(F.format_number(value, decimals), F.lit(","))


def format_scores(values: Column | str, decimals: int = 4) -> Column:
    """Format an array of numbers as a string, such as ``0.2500, 0.7500``."""
    return F.array_join(
        F.transform(values, lambda value: format_fixed(value, decimals)), ", "
    )
