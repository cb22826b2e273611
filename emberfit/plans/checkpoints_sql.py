"""DuckDB reference queries for the ``checkpoints`` jobs, assuming a store containing all ``linear_checkpoints``."""

STORED_CHECKPOINTS = """
SELECT DISTINCT run_id, step, checkpoint_id,
       coalesce(is_committed AND isfinite(weight) AND isfinite(bias), false) AS is_restorable
FROM linear_checkpoints
"""

RETENTION_STATUSES = """
WITH saves AS (
    SELECT DISTINCT *, coalesce(is_committed AND isfinite(weight) AND isfinite(bias), false) AS good
    FROM linear_checkpoints
),
ranked AS (
    SELECT *, max(checkpoint_id) OVER (PARTITION BY good, run_id, step) AS winner,
           dense_rank() OVER (PARTITION BY good, run_id ORDER BY step DESC) AS age
    FROM saves
)
SELECT checkpoint_id, run_id, step,
       CASE WHEN is_committed IS NOT TRUE THEN 'unfinished' WHEN NOT good THEN 'broken'
            WHEN checkpoint_id < winner THEN 'superseded' WHEN age > 5 THEN 'expired' ELSE 'kept' END AS verdict,
       verdict = 'kept' AND age = 1 AS is_latest,
       if(verdict = 'kept', weight, NULL) AS weight, if(verdict = 'kept', bias, NULL) AS bias
FROM ranked
"""
