"""Simulate early stopping from an epoch log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH_EPOCHS = 65_536


def clean_epoch_scores(epoch_log: DataFrame) -> DataFrame:
    """Return ``(fit_id, epoch, val_f1)`` with null and NaN scores set to 0 (never an improvement). Supports streaming."""
    return epoch_log.selectExpr(
        "fit_id", "epoch", "coalesce(nanvl(val_f1, 0D), 0D) AS val_f1"
    )


def simulate_early_stopping(
    epoch_log: DataFrame, patiences: Sequence[int] = (20, 50)
) -> DataFrame:
    """Return the stopping epoch and best epoch for each fit and patience value.

    An epoch is an improvement if its score exceeds 0 and all earlier scores. A fit stops as soon as it
    reaches ``patience`` consecutive logged epochs without improvement.
    """
    epoch_state = "struct(line, epoch, best_epoch, best_f1)"
    return (
        _compute_running_best_epochs(epoch_log)
        .select("*", F.explode(F.lit(list(patiences))).alias("patience"))
        .groupBy("fit_id", "patience")
        .agg(
            F.expr(
                f"min({epoch_state}) FILTER (WHERE line - best_line >= patience) AS stop"
            ),
            F.expr(f"max({epoch_state}) AS final"),
        )
        .selectExpr("*", "coalesce(stop, final) AS last")
        .selectExpr(
            "fit_id",
            "patience",
            "stop IS NOT NULL AS stopped",
            "last.epoch AS last_epoch",
            "last.best_epoch",
            "last.best_f1",
            "int(final.line - last.line) AS epochs_saved",
        )
    )


def _compute_running_best_epochs(epoch_log: DataFrame) -> DataFrame:
    """Return each distinct epoch with its row number within the fit (``line``) and the best epoch so far.

    Windows are partitioned by epoch range (``stretch``) so that no single task processes all of a long fit. A
    second, small window propagates each range's row count and best epoch to later ranges. Epochs are negated
    in ``best`` so that ties resolve to the earliest epoch.
    """
    range_window = (
        "OVER (PARTITION BY fit_id, stretch ORDER BY epoch ROWS UNBOUNDED PRECEDING)"
    )
    prior_ranges_window = "OVER (PARTITION BY fit_id ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    best_with_offset = (
        "struct(best.val_f1, best.negated_epoch, best.line + lines_before AS line)"
    )
    epochs = (
        clean_epoch_scores(epoch_log.filter("fit_id IS NOT NULL AND epoch IS NOT NULL"))
        .distinct()
        .selectExpr("*", f"epoch DIV {STRETCH_EPOCHS} AS stretch")
        .selectExpr("*", f"row_number() {range_window} AS line")
        .selectExpr(
            "*",
            f"max(struct(val_f1, -epoch AS negated_epoch, line)) {range_window} AS best",
        )
    )
    prior_range_stats = (
        epochs.groupBy("fit_id", "stretch")
        .agg(F.expr("count(*) AS n"), F.expr("max(best) AS best"))
        .selectExpr("*", f"coalesce(sum(n) {prior_ranges_window}, 0) AS lines_before")
        .selectExpr(
            "fit_id",
            "stretch",
            "lines_before",
            f"max({best_with_offset}) {prior_ranges_window} AS best_before",
        )
    )
    return (
        epochs.join(prior_range_stats, ["fit_id", "stretch"])
        .selectExpr(
            "fit_id",
            "epoch",
            "line + lines_before AS line",
            f"greatest({best_with_offset}, best_before) AS best",
        )
        .selectExpr(
            "* EXCEPT (best)",
            "if(best.val_f1 > 0, best.line, 0) AS best_line",
            "if(best.val_f1 > 0, -best.negated_epoch, NULL) AS best_epoch",
            "if(best.val_f1 > 0, best.val_f1, NULL) AS best_f1",
        )
    )
