"""DuckDB reference SQL for the scoring queries."""

from callgram.plans.common_sql import (
    average_scores_sql,
    corpus_rows_sql,
    display_name_sql,
    predictions,
    clean_sequences_sql,
)
from callgram.plans.preparation_sql import IMPORT_SOURCE

FOREST_SCORES = f"""
WITH {predictions(corpus_rows_sql(), "forest")} SELECT sample_id, probabilities, predicted FROM predictions
"""

BOOSTED_SCORES = f"""
WITH {predictions(corpus_rows_sql(), "boosted")}
SELECT sample_id, outputs AS logits, probabilities, predicted FROM predictions
"""

NET_SCORES = f"""
WITH {predictions(corpus_rows_sql(), "net")}
SELECT sample_id, outputs AS logits, probabilities, predicted FROM predictions
"""

IMPORT_PREDICTIONS = f"""
WITH cleaned AS ({clean_sequences_sql(f"({IMPORT_SOURCE})")}),
{predictions("SELECT row_id AS id, api, lower(class) AS class FROM cleaned WHERE api IS NOT NULL")}
SELECT id AS row_id, class, max(predicted) FILTER (model = 'forest') AS forest_class,
       max(predicted) FILTER (model = 'boosted') AS boosted_class,
       max(predicted) FILTER (model = 'net') AS net_class, count(DISTINCT predicted) = 1 AS agree
FROM predictions GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH {predictions(corpus_rows_sql("held_out AND class IS NOT NULL"))},
outcomes AS (
    SELECT model, class AS label, predicted, count(*) FILTER (class = predicted) OVER (PARTITION BY id) AS n_right
    FROM predictions
)
SELECT * FROM ({average_scores_sql("outcomes", "model")})
JOIN (SELECT model, count(*) FILTER (label = predicted AND n_right = 1) AS n_only_correct FROM outcomes GROUP BY ALL)
USING (model)
"""

MODEL_CONFUSION = f"""
WITH {predictions(corpus_rows_sql("held_out"))},
grid AS (
    SELECT model, true_class, unnest(classes) AS predicted_class
    FROM (SELECT model, classes, unnest(classes) AS true_class FROM model_bundles)
),
counted AS (
    SELECT grid.*, count(id) AS n
    FROM grid LEFT JOIN predictions p ON p.model = grid.model AND class = true_class AND predicted = predicted_class
    GROUP BY ALL
)
SELECT model, true_class, predicted_class, {display_name_sql("true_class")} AS true_name,
       {display_name_sql("predicted_class")} AS predicted_name, n,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY model, true_class), 0), 0) AS share_of_true,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY model, predicted_class), 0), 0) AS share_of_predicted
FROM counted QUALIFY sum(n) OVER (PARTITION BY model) > 0
"""

BUNDLE_SUMMARY = f"""
WITH {predictions(corpus_rows_sql("class IS NOT NULL"))}
SELECT model, held_out, count(*) AS n_rows, max(n_terms)::INT AS n_terms, coalesce(sum(width), 0)::BIGINT AS n_cells,
       coalesce(sum(total), 0)::BIGINT AS total_count, count(*) FILTER (class = predicted) AS n_correct
FROM predictions JOIN (SELECT model, len(terms) AS n_terms FROM model_bundles) USING (model)
LEFT JOIN (SELECT model, id, count(*) AS width, sum(n) AS total FROM cells GROUP BY ALL) USING (model, id)
GROUP BY ALL
"""
