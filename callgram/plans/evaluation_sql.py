"""DuckDB reference SQL for the queries on evaluation, epoch and trial logs."""

from callgram.plans.common_sql import (
    average_scores_sql,
    class_scores_sql,
    format_number_list_sql,
)

_CLASSES = "['adware', 'backdoor', 'downloader', 'dropper', 'spyware', 'trojan', 'virus', 'worm']"

_OUTCOMES_CTE = """
outcomes AS (
    SELECT DISTINCT *, (list_position(logits, list_max(logits)) - 1)::INT AS predicted FROM fold_logits
    WHERE label BETWEEN 0 AND 7 AND len(logits) = 8 AND len(list_filter(logits, lambda x: isfinite(x))) = 8
)"""

DECODED_PREDICTIONS = f"""
WITH {_OUTCOMES_CTE},
raised AS (SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS powers FROM outcomes),
shared AS (SELECT *, list_transform(powers, lambda x: x / list_sum(powers)) AS probabilities FROM raised)
SELECT run_id, instance_id, {_CLASSES}[label + 1] AS true_class, {_CLASSES}[predicted + 1] AS predicted_class,
       probabilities, {format_number_list_sql("probabilities")} AS probability_text
FROM shared
"""

CONFUSION_MATRICES = f"""
WITH {_OUTCOMES_CTE},
grid AS (
    SELECT run_id, (pair // 8)::INT AS label, (pair % 8)::INT AS predicted
    FROM (SELECT DISTINCT run_id, unnest(range(64)) AS pair FROM outcomes)
),
counted AS (
    SELECT grid.*, count(instance_id) AS n FROM grid LEFT JOIN outcomes USING (run_id, label, predicted) GROUP BY ALL
)
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY run_id, label), 0), 0) AS share_of_true,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY run_id, predicted), 0), 0) AS share_of_predicted
FROM counted
"""

FOLD_SCORES = f"WITH {_OUTCOMES_CTE} {average_scores_sql('outcomes', 'run_id, fold')}"

RUN_SCORES = f"""
WITH {_OUTCOMES_CTE}
SELECT run_id, n_rows, accuracy, f1_macro, last_scored_at FROM ({average_scores_sql("outcomes", "run_id")})
JOIN (SELECT run_id, max(scored_at) AT TIME ZONE 'UTC' AS last_scored_at FROM outcomes GROUP BY ALL) USING (run_id)
"""

CLASSIFICATION_REPORT = f"""
WITH {_OUTCOMES_CTE}, averages AS ({average_scores_sql("outcomes", "run_id")})
SELECT run_id, {_CLASSES}[name + 1] AS line, precision, recall, f1, support FROM ({class_scores_sql("outcomes", "run_id")})
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, n_rows FROM averages
UNION ALL SELECT run_id, 'macro avg', precision_macro, recall_macro, f1_macro, n_rows FROM averages
UNION ALL SELECT run_id, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, n_rows FROM averages
"""

FOLD_SUMMARY = f"""
SELECT run_id, metric, count(*)::INT AS n_folds, avg(score) AS mean, stddev_samp(score) AS sd
FROM ({FOLD_SCORES}) UNPIVOT (score FOR metric IN (accuracy, precision_macro, recall_macro, f1_macro))
GROUP BY ALL
"""

SUMMARY_TEXTS = rf"""
SELECT run_id,
       string_agg(concat(printf('%-25s%.4f', metric, mean), printf('    %.4f', sd)), chr(10) ORDER BY place) AS text,
       string_agg(concat(printf('%.3f', mean), printf('\pm%.3f', sd)), ' & ' ORDER BY place) || ' \\' AS latex_row
FROM (SELECT *, list_position(['accuracy', 'precision_macro', 'recall_macro', 'f1_macro'], metric) AS place
      FROM ({FOLD_SUMMARY}))
GROUP BY run_id
"""

EARLY_STOPPING = """
WITH RECURSIVE
lines AS (
    SELECT *, row_number() OVER (PARTITION BY fit_id ORDER BY epoch) AS line, count(*) OVER (PARTITION BY fit_id) AS n
    FROM (SELECT DISTINCT fit_id, epoch, CASE WHEN NOT isnan(val_f1) THEN val_f1 ELSE 0 END AS score FROM epoch_log)
),
replay AS (
    SELECT DISTINCT fit_id, unnest([20, 50]) AS patience, 0::BIGINT AS done, 0 AS waited, NULL::INT AS last_epoch,
           NULL::INT AS best_epoch, 0::DOUBLE AS best, n AS remaining
    FROM lines
    UNION ALL
    SELECT replay.fit_id, patience, line, if(score > best, 0, waited + 1), epoch,
           if(score > best, epoch, best_epoch), greatest(score, best), n - line
    FROM replay JOIN lines ON replay.fit_id = lines.fit_id AND line = done + 1 WHERE waited < patience
)
SELECT fit_id, patience, waited = patience AS stopped, last_epoch, best_epoch, nullif(best, 0) AS best_f1,
       remaining::INT AS epochs_saved
FROM replay WHERE waited = patience OR remaining = 0
"""

MEDIAN_PRUNING = """
WITH entries AS (
    SELECT trial_id, study_id, state, (generate_subscripts(fold_f1, 1) - 1)::INT AS step, unnest(fold_f1) AS score
    FROM trials
),
usable AS (
    SELECT * FROM entries QUALIFY bool_and(coalesce(isfinite(score), false)) OVER (PARTITION BY trial_id ORDER BY step)
),
reports AS (SELECT *, avg(score) OVER (PARTITION BY trial_id ORDER BY step) AS reported FROM usable),
judged AS (
    SELECT trial_id, step, reported, max(reported) OVER (PARTITION BY trial_id ORDER BY step) AS best,
           (SELECT count(*) FROM trials p
            WHERE p.study_id = r.study_id AND p.trial_id < r.trial_id AND p.state = 'COMPLETE') AS n_peers,
           (SELECT median(p.reported) FROM reports p
            WHERE p.study_id = r.study_id AND p.trial_id < r.trial_id AND p.state = 'COMPLETE'
              AND p.step = r.step) AS median
    FROM reports r
)
SELECT *, coalesce(step >= 3 AND n_peers >= 5 AND median - best > 1e-12, false) AS prune FROM judged
"""

BEST_TRIALS = """
WITH valued AS (
    SELECT *, CASE WHEN state = 'COMPLETE' AND len(list_filter(fold_f1, lambda x: isfinite(x))) = len(fold_f1)
                   THEN list_avg(fold_f1) END AS value
    FROM trials
),
tied AS (SELECT * FROM valued QUALIFY max(value) OVER (PARTITION BY study_id) - value <= 1e-12),
best AS (SELECT * FROM tied QUALIFY trial_id = min(trial_id) OVER (PARTITION BY study_id))
SELECT study_id, n_trials, n_scored, trial_id AS best_trial_id, value AS best_value, params AS best_params
FROM (SELECT study_id, count(*) AS n_trials, count(value) AS n_scored FROM valued GROUP BY ALL)
LEFT JOIN best USING (study_id)
"""
