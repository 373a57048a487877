"""DuckDB reference SQL for the preparation queries."""

from callgram.plans.common_sql import (
    WHITE_SPACE,
    lower,
    truncated_quantile_sql,
    clean_sequences_sql,
)

IMPORT_LISTS = "SELECT row_id, feed, file, api, class FROM import_lists"

FIRST_SUBMISSIONS = """
SELECT row_id, file, api, class, count(*) OVER (PARTITION BY file) AS n_submissions
FROM import_lists WHERE feed = 'share'
QUALIFY row_number() OVER (PARTITION BY file ORDER BY row_id) = 1
"""

IMPORT_SOURCE = f"SELECT row_id, api, class FROM ({FIRST_SUBMISSIONS})"

TRACE_SEQUENCES = f"""
SELECT line_id, delivery_id, replace(trim(line, {WHITE_SPACE}), ' ', ',') AS api FROM trace_lines WHERE api <> ''
"""

TRACE_ALIGNMENT = f"""
WITH lines AS (
    SELECT delivery_id, count(*) AS n, count(*) FILTER (trim(line, {WHITE_SPACE}) <> '') AS n_filled
    FROM trace_lines GROUP BY ALL
),
verdicts AS (SELECT delivery_id, count(*) AS n, count(class) AS n_filled FROM trace_labels GROUP BY ALL)
SELECT delivery_id, coalesce(l.n - l.n_filled, 0) AS n_skipped, coalesce(l.n_filled, 0) AS n_lines,
       coalesce(v.n, 0) AS n_labels, coalesce(v.n - v.n_filled, 0) AS n_null_labels, n_lines = n_labels AS aligned
FROM lines l FULL JOIN verdicts v USING (delivery_id)
"""

TRACE_SOURCE = f"""
SELECT line_id, api, class
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS n FROM ({TRACE_SEQUENCES}))
JOIN (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY label_id) AS n FROM trace_labels)
USING (delivery_id, n)
WHERE delivery_id IN (SELECT delivery_id FROM ({TRACE_ALIGNMENT}) WHERE aligned)
"""

_CALL_COUNT_CTES = """
call_names AS (
    SELECT list(column_name) AS names FROM (DESCRIBE call_counts) WHERE column_name NOT IN ('sha256', 'malware')
),
count_rows AS (
    SELECT *, (SELECT names FROM call_names) AS names,
           sha256 IS NOT NULL AND list_count(counts) = len(counts) AND list_sum(counts) > 0 AS usable
    FROM (SELECT sha256, list_value(*COLUMNS(* EXCLUDE (sha256, malware))) AS counts FROM call_counts)
)"""

HASH_VIOLATIONS = f"""
WITH {_CALL_COUNT_CTES}
SELECT 'counts' AS side, sha256, count(*) AS n_rows, count(DISTINCT counts) AS n_variants
FROM count_rows WHERE usable GROUP BY sha256 HAVING n_rows > 1
UNION ALL
SELECT 'labels', sha256, count(*), count(DISTINCT [class])
FROM count_labels WHERE sha256 IN (SELECT sha256 FROM count_rows WHERE usable) GROUP BY sha256 HAVING count(*) > 1
"""

COUNT_SOURCE = f"""
WITH {_CALL_COUNT_CTES}
SELECT sha256,
       array_to_string(flatten(list_transform(names, lambda name, i: repeat([name], greatest(counts[i], 0)))), ',')
       AS api, class
FROM count_rows JOIN count_labels USING (sha256)
WHERE usable AND sha256 NOT IN (SELECT sha256 FROM ({HASH_VIOLATIONS}))
"""

LABEL_COVERAGE = f"""
WITH {_CALL_COUNT_CTES}
SELECT sha256, coalesce(c.n, 0) AS count_rows, coalesce(n_usable, 0) AS usable_rows, coalesce(l.n, 0) AS label_rows,
       CASE WHEN c.n IS NULL THEN 'no_sample' WHEN n_usable = 0 THEN 'unusable'
            WHEN l.n IS NULL THEN 'no_label' ELSE 'matched' END AS status
FROM (SELECT sha256, count(*) AS n, count(*) FILTER (usable) AS n_usable FROM count_rows GROUP BY ALL) c
FULL JOIN (SELECT sha256, count(*) AS n FROM count_labels GROUP BY ALL) l USING (sha256)
WHERE sha256 IS NOT NULL
"""

LONG_CALL_COUNTS = f"""
WITH {_CALL_COUNT_CTES}
SELECT * FROM (SELECT sha256, unnest(names) AS call, (generate_subscripts(counts, 1) - 1)::INT AS position,
                      unnest(counts) AS n
               FROM count_rows WHERE sha256 IS NOT NULL)
WHERE n > 0
"""

SUBSET_CONTAINMENT = f"""
WITH named AS (SELECT *, lower(trim(file, {WHITE_SPACE})) AS file_key FROM import_lists),
shared AS (SELECT replace(file_key, 'virusshare_', '') AS file_key, 1 AS seen FROM named WHERE feed = 'share')
SELECT row_id, file_key, count(seen) AS share_rows, share_rows > 0 AS contained
FROM named LEFT JOIN shared USING (file_key) WHERE feed = 'sample' GROUP BY row_id, file_key
"""

CLEANED_IMPORT_LISTS = clean_sequences_sql("(SELECT row_id, api FROM import_lists)")

_CLEANING_CTES = f"""
united AS (
    SELECT 'imports' AS source, row_id AS source_id, api, lower(class) AS class FROM ({IMPORT_SOURCE})
    UNION ALL
    SELECT 'traces', line_id, api, lower(class) FROM ({TRACE_SOURCE})
),
sizes AS (
    SELECT class, count(*) FILTER (source = 'imports') AS n_imports, count(*) FILTER (source = 'traces') AS n_traces,
           count(*) AS n_rows, count(*) >= least(700, 0.02 * (SELECT count(*) FROM united)) AS kept
    FROM united WHERE class IS NOT NULL GROUP BY class
),
frequent AS (SELECT * FROM united WHERE class IS NULL OR class IN (SELECT class FROM sizes WHERE kept)),
cleaned AS ({clean_sequences_sql("frequent")}),
complete AS (SELECT * FROM cleaned WHERE class IS NOT NULL AND api IS NOT NULL),
limits AS (
    SELECT class, {truncated_quantile_sql("lengths", 5)} AS lower_limit, {truncated_quantile_sql("lengths", 95)} AS upper_limit
    FROM (SELECT class, list(api_count ORDER BY api_count) AS lengths FROM complete GROUP BY class)
),
trimmed AS (SELECT * FROM complete JOIN limits USING (class) WHERE api_count BETWEEN lower_limit AND upper_limit)"""

DATASET = f"WITH {_CLEANING_CTES} SELECT source, source_id, api, class, api_count FROM trimmed"

CLASS_DISTRIBUTION = f"""
WITH {_CLEANING_CTES}
SELECT * EXCLUDE (kept), row_number() OVER (ORDER BY n_rows DESC, class)::INT AS position, kept FROM sizes
"""


def _distinct_calls(relation: str) -> str:
    calls_sql = (
        f"SELECT unnest(string_split({lower('api')}, ',')) AS call FROM {relation}"
    )
    return f"(SELECT count(DISTINCT trim(call, {WHITE_SPACE})) FROM ({calls_sql}))"


AUDIT_LOG = f"""
WITH {_CLEANING_CTES}
SELECT 'rows_before' AS metric, '' AS class, count(*) AS value FROM united
UNION ALL SELECT 'calls_before', '', {_distinct_calls("united")}
UNION ALL SELECT 'class_rows_before', class, n_rows FROM sizes
UNION ALL SELECT 'rows_after_class_filter', '', count(*) FROM frequent
UNION ALL SELECT 'mangled_removed', '', coalesce(sum(removed), 0)::BIGINT FROM cleaned
UNION ALL SELECT 'rows_after_missing', '', count(*) FROM complete
UNION ALL SELECT 'min_count', '', min(api_count) FROM complete
UNION ALL SELECT 'max_count', '', max(api_count) FROM complete
UNION ALL SELECT 'lower_limit', class, lower_limit FROM limits
UNION ALL SELECT 'upper_limit', class, upper_limit FROM limits
UNION ALL SELECT 'rows_after', '', count(*) FROM trimmed
UNION ALL SELECT 'calls_after', '', {_distinct_calls("trimmed")}
UNION ALL SELECT 'class_rows_after', class, count(*) FROM trimmed GROUP BY class
"""

SOURCE_REPORT = f"""
WITH sources AS (
    SELECT 'imports' AS source, api, class FROM ({IMPORT_SOURCE})
    UNION ALL SELECT 'traces', api, class FROM ({TRACE_SOURCE})
    UNION ALL SELECT 'counts', api, class FROM ({COUNT_SOURCE})
)
SELECT name AS source, 'samples' AS section, '' AS item, count(sources.source) AS n, 1::BIGINT AS position
FROM (VALUES ('imports'), ('traces'), ('counts')) names (name) LEFT JOIN sources ON name = sources.source GROUP BY name
UNION ALL
SELECT source, 'class', class, count(*), row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, class)
FROM sources WHERE class IS NOT NULL GROUP BY source, class
UNION ALL
SELECT source, 'call', call, count(*), row_number() OVER (PARTITION BY source ORDER BY call)
FROM (SELECT source, unnest(string_split(api, ',')) AS call FROM sources WHERE api <> '') GROUP BY source, call
"""
