"""DuckDB SQL fragments shared by the reference queries."""

_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = (
    f"({' || '.join(f'chr({code_point})' for code_point in _WHITE_SPACE_CODE_POINTS)})"
)


def lower(expr: str) -> str:
    """Build SQL to lowercase ``expr``, keeping the Unicode dot of İ that DuckDB's per-character mapping drops."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def term_occurrences_sql(relation: str) -> str:
    """Build SQL returning ``(id, term)`` for every unigram and bigram in ``relation(id, api)``."""
    return f"""
    SELECT id, unnest(calls || list_transform(list_zip(calls[:-2], calls[2:]), lambda p: p[1] || ' ' || p[2])) AS term
    FROM (SELECT id, string_split({lower("api")}, ',') AS calls FROM {relation})"""


def clean_sequences_sql(relation: str) -> str:
    """Build SQL that cleans the ``api`` column of ``relation`` and adds ``removed`` and ``api_count``."""
    return f"""
    SELECT * EXCLUDE (api, kept, joined),
           CASE WHEN trim(joined, {WHITE_SPACE}) <> '' THEN {lower("joined")} END AS api,
           coalesce(len(string_split(raw.api, ',')) - len(kept), 0)::INT AS removed,
           CASE WHEN trim(joined, {WHITE_SPACE}) <> '' THEN len(kept) ELSE 0 END::INT AS api_count
    FROM (SELECT *, array_to_string(kept, ',') AS joined
          FROM (SELECT *, list_filter(string_split(api, ','),
                                      lambda c: NOT starts_with(c, '?') AND NOT starts_with(c, '_Z')) AS kept
                FROM {relation})) raw"""


def truncated_quantile_sql(sorted_list: str, percent: int) -> str:
    """Build SQL for the interpolated quantile of a sorted integer list, truncated to an integer."""
    scaled_index = f"({percent} * (len({sorted_list}) - 1))"
    lower_value = f"{sorted_list}[{scaled_index} // 100 + 1]"
    upper_value = f"{sorted_list}[({scaled_index} + 99) // 100 + 1]"
    return f"(({lower_value} * (100 - {scaled_index} % 100) + {upper_value} * ({scaled_index} % 100)) // 100)::INT"


MODEL_TERMS_CTE = """
model_terms AS (
    SELECT *, CASE WHEN highest = lowest THEN 1 ELSE highest - lowest END AS span
    FROM (SELECT model, (generate_subscripts(terms, 1) - 1)::INT AS feature, unnest(terms) AS term,
                 unnest(scale_min) AS lowest, unnest(scale_max) AS highest
          FROM model_bundles)
)"""


def model_feature_counts_sql(relation: str) -> str:
    """Build SQL for the non-zero counts ``(model, id, feature, n)`` of ``relation(id, api)``. Requires ``MODEL_TERMS_CTE``."""
    return f"""
    SELECT model, id, feature, count(*) AS n FROM ({term_occurrences_sql(relation)}) JOIN model_terms USING (term) GROUP BY ALL"""


def model_scores_sql(items: str, feature_counts: str) -> str:
    """Build SQL that scores ``items(model, id)`` using ``feature_counts``.

    The query returns ``(model, id, outputs, probabilities, label, predicted)``.
    """
    return f"""
    WITH RECURSIVE
    nodes AS (SELECT model, unnest(nodes, max_depth := 2) FROM model_bundles),
    walk AS (
        SELECT model, id, tree, node FROM {items} JOIN nodes USING (model) WHERE node = 0
        UNION ALL
        SELECT model, id, tree, CASE WHEN coalesce(n, 0) <= threshold THEN low ELSE high END
        FROM walk JOIN nodes USING (model, tree, node) LEFT JOIN {feature_counts} USING (model, id, feature)
        WHERE low IS NOT NULL
    ),
    leaf_scores AS (
        SELECT model, tree, node, generate_subscripts(scores, 1) AS unit, unnest(scores) AS score FROM nodes
    ),
    layers AS (SELECT model, generate_subscripts(layers, 1) AS layer, unnest(layers) AS part FROM model_bundles),
    biases AS (SELECT model, layer, generate_subscripts(part.bias, 1) AS unit, unnest(part.bias) AS bias FROM layers),
    weights AS (
        SELECT model, layer, source, generate_subscripts(outgoing, 1) AS unit, unnest(outgoing) AS weight
        FROM (SELECT model, layer, generate_subscripts(part.weights, 1) AS source, unnest(part.weights) AS outgoing
              FROM layers)
    ),
    first_layer AS (
        SELECT w.model, feature, unit, weight, lowest, span
        FROM weights w JOIN model_terms t ON w.model = t.model AND source = feature + 1 WHERE layer = 1
    ),
    at_zero AS (
        SELECT model, unit, bias - sum(weight * lowest / span) AS received
        FROM first_layer JOIN biases USING (model, unit) WHERE layer = 1 GROUP BY model, unit, bias
    ),
    hidden AS (
        SELECT model, id, unit AS source, greatest(sum(received), 0) AS signal
        FROM (SELECT model, id, unit, received FROM {items} JOIN at_zero USING (model)
              UNION ALL
              SELECT model, id, unit, weight * n / span FROM {feature_counts} JOIN first_layer USING (model, feature))
        GROUP BY ALL
    ),
    class_outputs AS (
        SELECT model, id, unit, CASE WHEN model = 'forest' THEN avg(score) ELSE sum(score) END AS output
        FROM walk JOIN leaf_scores USING (model, tree, node) GROUP BY model, id, unit
        UNION ALL
        SELECT model, id, unit, bias + sum(signal * weight)
        FROM hidden JOIN weights USING (model, source) JOIN biases USING (model, layer, unit)
        WHERE layer = 2 GROUP BY model, id, unit, bias
    ),
    powers AS (SELECT *, exp(output - max(output) OVER (PARTITION BY model, id)) AS power FROM class_outputs),
    shares AS (
        SELECT *, CASE WHEN model = 'forest' THEN output ELSE power / sum(power) OVER (PARTITION BY model, id) END AS p
        FROM powers
    ),
    lists AS (
        SELECT model, id, list(output ORDER BY unit) AS outputs, list(p ORDER BY unit) AS probabilities,
               first(unit ORDER BY p DESC, unit) - 1 AS label
        FROM shares GROUP BY ALL
    )
    SELECT lists.*, classes[label + 1] AS predicted FROM lists JOIN model_bundles USING (model)"""


def predictions(samples_query: str, model: str | None = None) -> str:
    """Build the ``samples``, ``cells`` and ``predictions`` CTEs for a query with ``id`` and ``api`` columns."""
    model_filter = f"model = '{model}'" if model else "true"
    return f"""{MODEL_TERMS_CTE},
    samples AS ({samples_query}),
    items AS (SELECT unnest((SELECT list(model) FROM model_bundles WHERE {model_filter})) AS model, id FROM samples),
    cells AS MATERIALIZED (SELECT * FROM ({model_feature_counts_sql("samples")}) WHERE {model_filter}),
    predictions AS MATERIALIZED (SELECT * FROM ({model_scores_sql("items", "cells")}) JOIN samples USING (id))"""


def corpus_rows_sql(condition: str = "true") -> str:
    """Build SQL selecting corpus rows that have a sequence and match ``condition``, adding ``sample_id`` as ``id``."""
    return (
        f"SELECT sample_id AS id, * FROM corpus WHERE api IS NOT NULL AND {condition}"
    )


def class_scores_sql(relation: str, keys: str) -> str:
    """Build SQL for support, ``n_correct``, precision, recall and F1 of ``relation(label, predicted)`` by ``keys`` and class."""
    return f"""
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM (SELECT {keys}, name, count(*) FILTER (label = name) AS support,
                 count(*) FILTER (label = predicted) AS n_correct,
                 coalesce(n_correct / nullif(count(*) FILTER (predicted = name), 0), 0) AS precision,
                 coalesce(n_correct / nullif(support, 0), 0) AS recall
          FROM (SELECT *, unnest(list_distinct([label, predicted])) AS name FROM {relation})
          GROUP BY {keys}, name)"""


def average_scores_sql(relation: str, keys: str) -> str:
    """Build SQL for ``n_rows``, accuracy, and macro and weighted metrics of ``relation(label, predicted)`` by ``keys``."""
    return f"""
    SELECT {keys}, sum(support)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
           avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
           sum(precision * support) / n_rows AS precision_weighted,
           sum(recall * support) / n_rows AS recall_weighted, sum(f1 * support) / n_rows AS f1_weighted
    FROM ({class_scores_sql(relation, keys)}) GROUP BY {keys}"""


def display_name_sql(class_expr: str) -> str:
    """Build SQL that maps a class to its display name in reports."""
    return f"""CASE {class_expr} WHEN 'adware' THEN 'advér' WHEN 'spyware' THEN 'spajvér' WHEN 'virus' THEN 'vírus'
                           WHEN 'worm' THEN 'červ' ELSE {class_expr} END"""


def format_number_list_sql(values: str) -> str:
    """Build SQL that formats a list of numbers as a comma-separated string with four decimal places."""
    return (
        f"array_to_string(list_transform({values}, lambda p: printf('%.4f', p)), ', ')"
    )
