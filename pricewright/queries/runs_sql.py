"""The queries on tracked runs in plain DuckDB SQL. Tests compare the two."""

_ENTRIES = r"""
current AS (
    SELECT run_id, kind, entry_name, entry_value,
           CASE WHEN regexp_full_match(entry_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(entry_value AS DOUBLE))
                THEN try_cast(entry_value AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(entry_value, ' *[+-]?\d+ *')
                THEN try_cast(entry_value AS INT) END AS whole
    FROM run_entries WHERE kind IN ('param', 'metric', 'tag')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1
), candidates AS (
    SELECT model_runs.* FROM model_runs JOIN current USING (run_id)
    WHERE kind = 'tag' AND entry_name = 'model_type' AND entry_value = 'production_candidate'
)"""

RUN_RECORDS = f"""
WITH {_ENTRIES}
SELECT run_id, coalesce(kind, 'none') AS kind, coalesce(entry_name, '') AS entry_name, experiment,
       CASE WHEN kind <> 'metric' THEN entry_value END AS text_value,
       CASE WHEN kind = 'metric' THEN number END AS metric_value
FROM model_runs LEFT JOIN current USING (run_id)"""

LATEST_CANDIDATES = f"""
WITH {_ENTRIES}
SELECT experiment, count(run_id) OVER (PARTITION BY experiment) AS candidates,
       run_id, start_time, model_path
FROM (SELECT DISTINCT experiment FROM model_runs) LEFT JOIN candidates USING (experiment)
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1"""

BEST_TRIALS = f"""
WITH {_ENTRIES}, scored AS (
    SELECT parent_run_id, run_id, number AS accuracy,
           count(*) OVER (PARTITION BY parent_run_id) AS scored_trials
    FROM model_runs JOIN current USING (run_id)
    WHERE status = 'FINISHED' AND kind = 'metric' AND entry_name = 'accuracy' AND number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY parent_run_id ORDER BY number DESC, start_time, run_id) = 1
), settings AS (
    SELECT run_id,
           max(whole) FILTER (entry_name = 'n_estimators') AS n_estimators,
           max(whole) FILTER (entry_name = 'max_depth') AS max_depth,
           max(number) FILTER (entry_name = 'learning_rate') AS learning_rate,
           max(number) FILTER (entry_name = 'subsample') AS subsample,
           max(number) FILTER (entry_name = 'colsample_bytree') AS colsample_bytree
    FROM current WHERE kind = 'param' GROUP BY ALL
)
SELECT parent_run_id AS study_run_id, trials, coalesce(scored_trials, 0) AS scored_trials,
       run_id AS best_run_id, accuracy, settings.* EXCLUDE (run_id)
FROM (SELECT parent_run_id, count(*) AS trials FROM model_runs GROUP BY ALL)
LEFT JOIN scored USING (parent_run_id) LEFT JOIN settings USING (run_id)
WHERE parent_run_id IS NOT NULL"""

CANDIDATE_COMPARISON = f"""
WITH {_ENTRIES}, scores AS (
    SELECT run_id, number AS final_accuracy FROM current
    WHERE kind = 'metric' AND entry_name = 'final_accuracy'
)
SELECT run_id, experiment, final_accuracy,
       lag(run_id) OVER w AS previous_run_id, lag(final_accuracy) OVER w AS previous_accuracy,
       final_accuracy < lag(final_accuracy) OVER w AS got_worse,
       CASE WHEN final_accuracy IS NOT NULL THEN rank() OVER (
           PARTITION BY experiment ORDER BY final_accuracy DESC NULLS LAST
           )::INT END AS accuracy_rank
FROM candidates LEFT JOIN scores USING (run_id)
WINDOW w AS (PARTITION BY experiment ORDER BY start_time, run_id DESC)"""

CANDIDATES_AT_REQUEST_TIME = f"""
WITH {_ENTRIES}, asked AS (
    SELECT DISTINCT request_id, 'trend_' || symbol AS experiment, received_at FROM score_requests
)
SELECT request_id, asked.experiment, run_id, start_time AS model_start_time
FROM asked LEFT JOIN candidates
  ON asked.experiment = candidates.experiment AND end_time <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY start_time DESC, run_id) = 1"""
