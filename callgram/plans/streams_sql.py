"""DuckDB SQL for the final tables of streaming queries that no existing batch query covers."""

from callgram.plans.common_sql import predictions, clean_sequences_sql
from callgram.plans.evaluation_sql import EARLY_STOPPING
from callgram.plans.preparation_sql import TRACE_SEQUENCES

USABLE_IMPORT_LISTS = f"""
SELECT row_id, api, lower(class) AS class, api_count FROM ({clean_sequences_sql("import_lists")})
WHERE api IS NOT NULL AND class IS NOT NULL
"""

TRACE_VERDICTS = f"""
WITH cleaned AS ({clean_sequences_sql(f"({TRACE_SEQUENCES})")}),
{predictions("SELECT line_id AS id, delivery_id, api FROM cleaned WHERE api IS NOT NULL", "boosted")}
SELECT id AS line_id, delivery_id, predicted, list_max(probabilities) AS probability FROM predictions
"""

STOP_DECISIONS = f"SELECT * EXCLUDE (patience, epochs_saved) FROM ({EARLY_STOPPING}) WHERE patience = 50"

LATEST_FILES = """
SELECT model, kind, sample_id, file_id, class, written_at AT TIME ZONE 'UTC' AS written_at, content,
       count(*) OVER versions AS n_versions
FROM explanation_files WINDOW versions AS (PARTITION BY model, kind, sample_id)
QUALIFY file_id = max(file_id) OVER versions
"""
