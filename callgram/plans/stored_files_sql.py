"""DuckDB SQL equivalents of the queries over stored solver output."""

from callgram.plans.common_sql import (
    MODEL_TERMS_CTE,
    corpus_rows_sql,
    format_number_list_sql,
    model_feature_counts_sql,
    predictions,
    model_scores_sql,
)

_FILES_CTE = """
files AS (
    SELECT *, CASE WHEN json_valid(content) THEN content END AS document,
           file_id = max(file_id) OVER (PARTITION BY model, kind, sample_id) AS is_latest
    FROM explanation_files
)"""

_WHITE_SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]*"

_PREDICATE_CTES = rf"""
anchor_files AS (
    SELECT *, CASE WHEN json_type(document, '$.data.anchor') = 'ARRAY'
                   THEN json_extract_string(document, '$.data.anchor[*]') END AS anchor
    FROM files WHERE kind IN ('strict', 'general')
),
predicates AS (
    SELECT file_id, model, position, entry, coalesce(part.op <> '', false) AS parsed,
           if(parsed, part.term, NULL) AS term, if(parsed, part.op, NULL) AS op, if(parsed, part.cut, NULL) AS cut
    FROM (SELECT *, regexp_extract(entry, '(?s)^(.*?){_WHITE_SPACE_PATTERN}([<>=]=?){_WHITE_SPACE_PATTERN}(\d+\.?\d*|\.\d+)$',
                                   ['term', 'op', 'cut']) AS part
          FROM (SELECT file_id, model, (generate_subscripts(anchor, 1) - 1)::INT AS position, unnest(anchor) AS entry
                FROM anchor_files))
)"""

_ANCHOR_CTES = f"""
{_PREDICATE_CTES},
conditions AS (
    SELECT *, trunc(cut::DECIMAL(24, 12) * span::BIGINT + lowest::BIGINT)::BIGINT AS unscaled,
           if(model = 'net', unscaled, cut::DOUBLE) AS bound,
           if(model = 'net', concat_ws(' ', term, op, unscaled), entry) AS shown
    FROM predicates LEFT JOIN model_terms USING (model, term)
),
anchors AS (
    SELECT f.*, CASE WHEN anchor IS NULL OR NOT all_parsed THEN 'malformed' WHEN len(anchor) = 0 THEN 'not_found'
                     WHEN NOT all_known THEN 'unknown_term' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN 'IF ' || premise || chr(10) || 'THEN PREDICT ' || class END AS rule
    FROM anchor_files f
    LEFT JOIN (SELECT file_id, bool_and(parsed) AS all_parsed, bool_and(feature IS NOT NULL) AS all_known,
                      string_agg(shown, chr(10) || 'AND ' ORDER BY position) AS premise
               FROM conditions GROUP BY ALL) USING (file_id)
    WHERE is_latest
)"""


def _json_number_sql(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast({value} AS DOUBLE))
                    THEN try_cast({value} AS DOUBLE) END"""


def _single_json_list_sql(field: str) -> str:
    return f"""CASE WHEN json_array_length(document, '$.data.cf.{field}') = 1
                    THEN list_transform(json_extract(document, '$.data.cf.{field}[0][*]'),
                                        lambda x: {_json_number_sql("x")}) END"""


_COUNTERFACTUAL_CTES = f"""
proposals AS MATERIALIZED (
    SELECT * EXCLUDE (terms),
           coalesce(api IS NOT NULL AND len(vector) = len(terms) AND list_count(vector) = len(terms), false)
           AS has_vector
    FROM (SELECT *, {_single_json_list_sql("X")} AS vector, {_single_json_list_sql("proba")} AS claimed,
                 CASE WHEN json_type(document, '$.data.cf.class') LIKE '%BIGINT'
                      THEN (document ->> '$.data.cf.class')::BIGINT END AS claimed_label
          FROM files WHERE kind = 'counterfactual')
    LEFT JOIN (SELECT sample_id, api FROM corpus) USING (sample_id)
    LEFT JOIN (SELECT model, terms, classes FROM model_bundles) USING (model)
),
usable AS (SELECT model, file_id AS id, api, vector FROM proposals WHERE has_vector),
compared AS MATERIALIZED (
    SELECT model, id, feature, term, coalesce(n, 0) AS old_count,
           CASE WHEN abs(x - if(model = 'net', (old_count - lowest) / span, old_count)) <= 1e-6 THEN old_count
                WHEN model = 'forest' THEN round_even(x, 0) WHEN model = 'boosted' THEN trunc(x)
                ELSE round_even(x * span + lowest, 0) END::BIGINT AS new_count
    FROM (SELECT model, id, (generate_subscripts(vector, 1) - 1)::INT AS feature, unnest(vector) AS x FROM usable)
    JOIN model_terms USING (model, feature) LEFT JOIN ({model_feature_counts_sql("usable")}) USING (model, id, feature)
),
changes AS (SELECT id AS file_id, feature, term, old_count, new_count FROM compared WHERE old_count <> new_count),
usable_items AS (SELECT model, id FROM usable),
old_cells AS (SELECT model, id, feature, old_count AS n FROM compared WHERE old_count <> 0),
new_cells AS (SELECT model, id, feature, new_count AS n FROM compared WHERE new_count <> 0),
validated AS (
    SELECT p.*, old.predicted AS from_class, new.predicted AS to_class, old.probabilities AS old_probabilities,
           new.probabilities AS new_probabilities, coalesce(c.n, 0)::INT AS n_changes,
           CASE WHEN json_type(document, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_type(document, '$.data.cf'), 'NULL') = 'NULL' THEN 'not_found'
                WHEN api IS NULL OR classes IS NULL THEN 'no_input'
                WHEN (has_vector AND len(claimed) = len(classes) AND list_count(claimed) = len(classes)
                      AND claimed_label IS NOT NULL) IS NOT TRUE THEN 'bad_shape'
                WHEN claimed_label <> new.label THEN 'class_mismatch'
                WHEN list_bool_or(list_transform(new.probabilities, lambda share, i:
                         abs(if(p.model = 'net', powers[i] / list_sum(powers), claimed[i]) - share)
                         > if(p.model = 'net', 1e-1, 1e-8) + 1e-5 * share)) THEN 'proba_mismatch'
                WHEN c.n IS NULL THEN 'no_change' ELSE 'ok' END AS status
    FROM (SELECT *, list_transform(claimed, lambda x: exp(x - list_max(claimed))) AS powers FROM proposals) p
    LEFT JOIN ({model_scores_sql("usable_items", "old_cells")}) old ON old.id = p.file_id
    LEFT JOIN ({model_scores_sql("usable_items", "new_cells")}) new ON new.id = p.file_id
    LEFT JOIN (SELECT file_id, count(*) AS n FROM changes GROUP BY ALL) c ON c.file_id = p.file_id
),
accepted AS (SELECT * FROM validated WHERE is_latest AND status = 'ok')"""

PARSED_PREDICATES = f"""
WITH {_FILES_CTE}, {_PREDICATE_CTES} SELECT file_id, position, parsed, term, op, cut::DOUBLE AS cut FROM predicates
"""

RENDERED_ANCHORS = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_ANCHOR_CTES} SELECT model, kind, sample_id, file_id, status, rule FROM anchors
"""

ANCHOR_QUALITY = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_ANCHOR_CTES}
SELECT model, kind, count(*) AS n_files, count(*) FILTER (ok) AS n_ok,
       count(*) FILTER (ok AND precision >= if(kind = 'strict', 9e-1, 8e-1)) AS n_reached,
       avg(precision) FILTER (ok) AS mean_precision, avg(coverage) FILTER (ok) AS mean_coverage,
       avg(len(anchor)) FILTER (ok) AS mean_predicates, max(len(anchor)::INT) FILTER (ok) AS max_predicates
FROM (SELECT *, status = 'ok' AS ok, {_json_number_sql("json_extract(document, '$.data.precision')")} AS precision,
             {_json_number_sql("json_extract(document, '$.data.coverage')")} AS coverage
      FROM anchors)
GROUP BY ALL
"""

RULE_MEASURES = f"""
WITH {predictions(corpus_rows_sql("NOT held_out"))}, {_FILES_CTE}, {_ANCHOR_CTES},
rules AS (
    SELECT model, rule, class, count(*) AS n_files, min(file_id) AS file_id FROM anchors WHERE status = 'ok'
    GROUP BY ALL
),
tested AS (
    SELECT file_id, id, class = predicted AS agrees,
           bool_and(CASE op WHEN '<' THEN coalesce(n, 0) < bound WHEN '<=' THEN coalesce(n, 0) <= bound
                            WHEN '>' THEN coalesce(n, 0) > bound WHEN '>=' THEN coalesce(n, 0) >= bound
                            ELSE coalesce(n, 0) = bound END) AS covered
    FROM rules JOIN conditions USING (model, file_id)
    LEFT JOIN (SELECT model, id, predicted FROM predictions) USING (model)
    LEFT JOIN cells USING (model, id, feature)
    GROUP BY ALL
),
tallies AS (
    SELECT file_id, count(id) AS n_rows, count(id) FILTER (covered) AS n_covered,
           count(id) FILTER (covered AND agrees) AS n_hits
    FROM tested GROUP BY file_id
)
SELECT model, rule, n_files, n_covered, n_hits, n_covered / nullif(n_rows, 0) AS coverage,
       n_hits / nullif(n_covered, 0) AS precision
FROM rules JOIN tallies USING (file_id)
"""

COUNTERFACTUAL_CHANGES = f"WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_COUNTERFACTUAL_CTES} SELECT * FROM changes"

COUNTERFACTUAL_STATUS = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_COUNTERFACTUAL_CTES}
SELECT file_id, status, if(checked, n_changes, NULL) AS n_changes, if(checked, to_class, NULL) AS cf_class
FROM (SELECT *, status NOT IN ('malformed', 'not_found', 'no_input', 'bad_shape') AS checked FROM validated)
"""

COUNTERFACTUAL_REPORTS = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_COUNTERFACTUAL_CTES},
blocks AS (
    SELECT file_id, string_agg(concat_ws(chr(10), '', 'Feature: ' || term || ' (index ' || feature || ')',
                                         'Original value: ' || old_count, 'CF Value:       ' || new_count, ''),
                               '' ORDER BY feature) AS listed
    FROM changes GROUP BY ALL
)
SELECT model, sample_id, file_id,
       concat_ws(chr(10),
                 'Counterfactual explanation for instance of class ''' || class || ''' (index ' || sample_id || '):',
                 'Original class: ' || from_class, 'CF class:       ' || to_class, '',
                 'Original class proba: ' || {format_number_list_sql("old_probabilities")},
                 'CF class proba:       ' || {format_number_list_sql("new_probabilities")}, listed) AS report
FROM accepted JOIN blocks USING (file_id)
"""

COUNTERFACTUAL_TRANSITIONS = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_COUNTERFACTUAL_CTES}
SELECT model, from_class, to_class, count(*) AS n_files, min(n_changes) AS min_changes,
       avg(n_changes) AS mean_changes, max(n_changes) AS max_changes,
       count(*) / sum(count(*)) OVER (PARTITION BY model, from_class) AS share
FROM accepted GROUP BY model, from_class, to_class
"""

TERM_USAGE = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_ANCHOR_CTES}, {_COUNTERFACTUAL_CTES},
uses AS (
    SELECT model, class, term, file_id, op, 0 AS change FROM anchors JOIN predicates USING (model, file_id)
    WHERE status = 'ok'
    UNION ALL
    SELECT model, class, term, file_id, NULL, new_count - old_count FROM accepted JOIN changes USING (file_id)
)
SELECT model, class, term, count(DISTINCT file_id) FILTER (op IS NOT NULL) AS n_rules,
       count(DISTINCT file_id) FILTER (op IN ('>', '>=')) AS n_required, count(*) FILTER (change > 0) AS n_raised,
       count(*) FILTER (change < 0) AS n_lowered, n_rules > 0 AND n_raised + n_lowered > 0 AS in_both
FROM uses GROUP BY model, class, term
"""

FILE_ERRORS = f"""
WITH {MODEL_TERMS_CTE}, {_FILES_CTE}, {_ANCHOR_CTES}, {_COUNTERFACTUAL_CTES}
SELECT file_id, model, kind, class, sample_id, status AS error FROM anchors WHERE status <> 'ok'
UNION ALL
SELECT file_id, model, kind, class, sample_id, status FROM validated WHERE is_latest AND status <> 'ok'
"""

PENDING_EXPLANATIONS = f"""
WITH {predictions(corpus_rows_sql("held_out"))}
SELECT * FROM (SELECT model, unnest(['strict', 'general', 'counterfactual']) AS kind, sample_id, class
               FROM predictions WHERE class = predicted)
ANTI JOIN explanation_files USING (model, kind, sample_id)
"""
