"""DuckDB reference SQL for the attribution queries."""

from callgram.plans.features_sql import COUNT_CTES

_CELLS_CTE = "cells AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(phi) THEN phi ELSE 0 END AS phi) FROM attributions)"

MEAN_RANKING = f"""
WITH {_CELLS_CTE},
runs AS (SELECT run_id, count(DISTINCT instance_id) AS n FROM cells GROUP BY ALL),
means AS (
    SELECT run_id, class, term, sum(abs(phi)) / max(n) AS mean_abs FROM cells JOIN runs USING (run_id) GROUP BY ALL
)
SELECT run_id, class, row_number() OVER (PARTITION BY run_id, class ORDER BY mean_abs DESC, term)::INT AS position,
       term, mean_abs
FROM means QUALIFY position <= 30
"""

PEAK_RANKING = f"""
WITH {_CELLS_CTE},
peaks AS (
    SELECT run_id, class, term, greatest(max(phi), 0) AS peak,
           first(instance_id ORDER BY phi DESC, instance_id) FILTER (phi > 0) AS instance_id
    FROM cells GROUP BY ALL
)
SELECT run_id, class, row_number() OVER (PARTITION BY run_id, class ORDER BY peak DESC, term)::INT AS position,
       term, peak, instance_id
FROM peaks QUALIFY position <= 30
"""

SWARM_POINTS = f"""
WITH {_CELLS_CTE}
SELECT run_id, class, term, instance_id, position, phi, term_count
FROM cells JOIN ({MEAN_RANKING}) USING (run_id, class, term)
"""

PEAK_SWARM_POINTS = f"""
WITH {_CELLS_CTE}
SELECT run_id, class, term, cells.instance_id, position, phi, term_count
FROM cells JOIN ({PEAK_RANKING}) USING (run_id, class, term)
"""

DECISION_PATHS = f"""
WITH {_CELLS_CTE},
steps AS (
    SELECT *, max(base) OVER one + sum(phi) OVER (one ORDER BY abs(phi), term) AS reached,
           max(base) OVER one + sum(phi) OVER (one ORDER BY term) AS reached_by_term,
           CASE WHEN length(term) > 50 THEN left(term, 50) || '…' ELSE term END AS shown
    FROM cells WINDOW one AS (PARTITION BY run_id, instance_id, class)
)
SELECT run_id, instance_id, class, max(base) AS base, last(reached ORDER BY abs(phi), term) AS output,
       list_reverse(list(shown ORDER BY abs(phi) DESC, term DESC)[:15]) AS terms,
       list_reverse(list(reached ORDER BY abs(phi) DESC, term DESC)[:15]) AS path, min(reached_by_term) AS lowest
FROM steps GROUP BY ALL
"""

LINEAR_ATTRIBUTIONS = f"""
WITH {COUNT_CTES},
means AS (SELECT feature, avg(n) AS m FROM dense WHERE NOT held_out GROUP BY ALL),
weights AS (
    SELECT class, feature, m, avg(n) - m AS weight
    FROM dense JOIN means USING (feature) WHERE NOT held_out GROUP BY class, feature, m
)
SELECT id AS sample_id, class, sum(weight * n) AS score, sum(weight * m) AS base,
       list(weight * (n - m) ORDER BY feature) AS phi
FROM dense JOIN weights USING (class, feature) WHERE held_out GROUP BY ALL
"""
