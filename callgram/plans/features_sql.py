"""DuckDB reference SQL for the corpus queries."""

from callgram.plans.common_sql import (
    MODEL_TERMS_CTE,
    corpus_rows_sql,
    display_name_sql,
    model_feature_counts_sql,
    term_occurrences_sql,
    truncated_quantile_sql,
)

_SAMPLES_CTE = f"samples AS ({corpus_rows_sql('class IS NOT NULL')})"
_LENGTH_CTES = f"{_SAMPLES_CTE}, sized AS (SELECT class, len(string_split(api, ','))::INT AS n_calls FROM samples)"

LENGTH_LIMITS = f"""
WITH {_LENGTH_CTES},
ranges AS (
    SELECT class, count(*) AS n_rows, min(n_calls) AS min_count, max(n_calls) AS max_count,
           quantile_cont(n_calls, 0.05) AS q05, quantile_cont(n_calls, 0.95) AS q95,
           list(n_calls ORDER BY n_calls) AS lengths
    FROM sized GROUP BY class
),
limits AS (
    SELECT *, {truncated_quantile_sql("lengths", 5)} AS lower_limit, {truncated_quantile_sql("lengths", 95)} AS upper_limit
    FROM ranges
)
SELECT * EXCLUDE (lengths), len(list_filter(lengths, lambda n: n < lower_limit OR n > upper_limit)) AS n_outliers
FROM limits
"""

LENGTH_DENSITY = f"""
WITH {_LENGTH_CTES},
logs AS (SELECT class, log10(n_calls) AS v FROM sized),
spreads AS (
    SELECT class, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lowest, max(v) AS highest
    FROM logs GROUP BY class HAVING lowest < highest
),
grid AS (
    SELECT *, lowest - 3 * h + point * (highest - lowest + 6 * h) / 199 AS g
    FROM (SELECT *, unnest(range(200))::INT AS point FROM spreads)
)
SELECT class, point, pow(10, g) AS length, avg(exp(-pow((g - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN logs USING (class) GROUP BY class, point, g
"""

TERM_FREQUENCIES = f"""
WITH {_SAMPLES_CTE}
SELECT term, count(*) AS n, count(DISTINCT id) AS n_samples FROM ({term_occurrences_sql("samples")}) GROUP BY term
"""

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS feature, n, n_samples
FROM (SELECT * FROM ({TERM_FREQUENCIES}) ORDER BY n DESC, term LIMIT 1000)
"""

LABEL_INDEX = f"""
WITH {_SAMPLES_CTE}
SELECT class, (row_number() OVER (ORDER BY class) - 1)::INT AS label, count(*) AS n_rows,
       {display_name_sql("class")} AS display_name
FROM samples GROUP BY class
"""

COUNT_CTES = f"""
{_SAMPLES_CTE},
vocabulary AS ({VOCABULARY}),
cells AS (
    SELECT id, feature, count(*)::INT AS n FROM ({term_occurrences_sql("samples")}) JOIN vocabulary USING (term) GROUP BY ALL
),
dense AS (
    SELECT id, class, held_out, feature, coalesce(n, 0) AS n
    FROM (SELECT id, class, held_out, unnest(range((SELECT count(*) FROM vocabulary)))::INT AS feature FROM samples)
    LEFT JOIN cells USING (id, feature)
),
ranges AS (
    SELECT feature, term, coalesce(min(t.n), 0) AS min_count, coalesce(max(t.n), 0) AS max_count,
           count(*) FILTER (t.n > 0) AS n_present
    FROM vocabulary LEFT JOIN (SELECT * FROM dense WHERE NOT held_out) t USING (feature) GROUP BY ALL
)"""

FEATURE_COUNTS = f"""
WITH {COUNT_CTES}
SELECT sample_id, label, coalesce(features, []) AS features, coalesce(counts, []) AS counts
FROM samples JOIN ({LABEL_INDEX}) USING (class)
LEFT JOIN (SELECT id, list(feature ORDER BY feature) AS features, list(n ORDER BY feature) AS counts
           FROM cells GROUP BY id) USING (id)
"""

FEATURE_RANGES = f"WITH {COUNT_CTES} SELECT * FROM ranges"

SCALED_FEATURES = f"""
WITH {COUNT_CTES}
SELECT id AS sample_id, held_out, coalesce(list(feature ORDER BY feature) FILTER (x <> 0), []) AS features,
       coalesce(list(x ORDER BY feature) FILTER (x <> 0), []) AS scaled
FROM (SELECT *, (n - min_count) / greatest(max_count - min_count, 1) AS x FROM dense JOIN ranges USING (feature))
GROUP BY ALL
"""

QUARTILE_PREDICATES = f"""
WITH {MODEL_TERMS_CTE},
samples AS ({corpus_rows_sql("NOT held_out")}),
dense AS (
    SELECT feature, term, coalesce(n, 0) AS n
    FROM (SELECT 'forest' AS model, id FROM samples) JOIN model_terms USING (model)
    LEFT JOIN ({model_feature_counts_sql("samples")}) USING (model, id, feature)
),
cuts AS (SELECT feature, unnest(list_distinct(quantile_cont(n, [0.25, 0.5, 0.75]))) AS cut FROM dense GROUP BY feature)
SELECT feature, cut, op, term, count(*) FILTER ((n <= cut) = (op = '<=')) AS n_rows
FROM (SELECT *, unnest(['<=', '>']) AS op FROM cuts) JOIN dense USING (feature) GROUP BY ALL
"""
