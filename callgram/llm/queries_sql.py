"""DuckDB reference SQL for the parts of ``queries`` that SQL can express. The tests compare the two implementations."""

QUALITY_LEDGER = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM numbered WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           (n_words < 50)::BIGINT
           + 2 * (2 * n_repeat_words > n_words)::INT
           + 4 * (4 * n_symbols > n_words)::INT
           + 8 * (2 * n_dup_lines > len(lines))::INT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
           + 32 * (2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars)::INT
           + 64 * (2 * len(regexp_extract_all(body, '\p{L}')) < word_chars)::INT AS failures
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (failures), failures & 3 > 0 AS base_failed,
       failures & (1 + 2 + 4 + 32) = 0 AND bit_count(failures) <= 1 AS kept, failures, 2 AS policy_version
FROM measured
"""

URL_RULE_MATCHES = """
WITH rules (rule_verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id,
           split_part(split_part(if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS rest,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           rest[length(host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, rule_verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_NEAREST_CENTROIDS_CTE = """
nearest_{n} AS (
    SELECT row, cluster, sum((value - mean) * (value - mean))::BIGINT AS distance
    FROM cells JOIN centroids_{n} USING (component) GROUP BY row, cluster
    QUALIFY row_number() OVER (PARTITION BY row ORDER BY distance, cluster) = 1
)"""

_UPDATED_CENTROIDS_CTE = """
centroids_{next} AS (
    SELECT cluster, component, coalesce((total - (total % size + size) % size) // size, mean)::BIGINT AS mean
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, component, sum(value) AS total, count(*) AS size
        FROM cells JOIN nearest_{n} USING (row) GROUP BY ALL
    ) USING (cluster, component)
)"""

CENTROID_CLUSTERS = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id), embedding) - 1 AS row
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), cells AS (
    SELECT row, generate_subscripts(embedding, 1) AS component, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM kept
), centroids_0 AS (
    SELECT row::INT AS cluster, component, value AS mean FROM cells WHERE row < 16
), {",".join(f"{_NEAREST_CENTROIDS_CTE},{_UPDATED_CENTROIDS_CTE}".format(n=n, next=n + 1) for n in range(3))},
{_NEAREST_CENTROIDS_CTE.format(n=3)}, digests AS (
    SELECT cluster, sha256(string_agg(mean, ',' ORDER BY component)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM nearest_3 JOIN kept USING (row) JOIN digests USING (cluster)
"""
