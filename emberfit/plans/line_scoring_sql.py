"""DuckDB reference queries for the jobs in ``line_scoring`` with their default settings."""

from emberfit.plans.examples_sql import USABLE_CTE

_CHECKPOINTS_CTE = """valid AS (
    SELECT DISTINCT * FROM linear_checkpoints WHERE is_committed AND isfinite(weight) AND isfinite(bias)
),
furthest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC, checkpoint_id DESC) = 1
)"""

PREDICTIONS = f"""
WITH {_CHECKPOINTS_CTE},
models AS (
    SELECT dataset_id, checkpoint_id, weight, bias FROM valid JOIN train_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY saved_at DESC, checkpoint_id DESC) = 1
)
SELECT DISTINCT row_id, checkpoint_id, CASE WHEN isfinite(x) THEN weight::DOUBLE * x + bias END AS prediction
FROM xy_examples LEFT JOIN models USING (dataset_id)
"""

DATASET_LOSSES = f"""
WITH {USABLE_CTE}
SELECT dataset_id, count(*) AS n_rows, avg((0.68 * x::DOUBLE + 1.2 - y) ** 2) AS mse FROM usable GROUP BY ALL
"""

DATASET_GRADIENTS = f"""
WITH {USABLE_CTE}
SELECT dataset_id, count(*) AS n_rows, 2 * avg(e * x) AS grad_weight, 2 * avg(e) AS grad_bias
FROM (SELECT *, 0.5 * x::DOUBLE - y AS e FROM usable)
GROUP BY ALL
"""

CHECKPOINT_LOSSES = f"""
WITH {USABLE_CTE}, {_CHECKPOINTS_CTE}
SELECT checkpoint_id, run_id, step, count(*) AS n_rows, avg((weight::DOUBLE * x + bias - y) ** 2) AS mse
FROM valid JOIN train_runs USING (run_id) JOIN usable USING (dataset_id)
GROUP BY ALL
"""

LEAST_SQUARES_GAPS = f"""
WITH {USABLE_CTE}, {_CHECKPOINTS_CTE},
best AS (
    SELECT dataset_id,
           if(min(x) = max(x), 0, regr_slope(y, x)) AS best_weight,
           avg(y) - best_weight * avg(x::DOUBLE) AS best_bias
    FROM usable
    GROUP BY dataset_id
)
SELECT run_id, best_weight, best_bias,
       avg((best_weight * x + best_bias - y) ** 2) AS best_mse,
       avg((weight::DOUBLE * x + bias - y) ** 2) AS model_mse,
       greatest(model_mse - best_mse, 0) AS excess_mse
FROM furthest JOIN train_runs USING (run_id) JOIN best USING (dataset_id) JOIN usable USING (dataset_id)
GROUP BY run_id, best_weight, best_bias
"""

CURRENT_MODELS = f"""
WITH {_CHECKPOINTS_CTE} SELECT run_id, checkpoint_id, step, weight, bias, saved_at FROM furthest
"""

RATE_LIMITS = f"""
WITH {USABLE_CTE},
curvature AS (
    SELECT dataset_id, 2 * avg(x::DOUBLE * x) + 2 AS trace, 4 * var_pop(x::DOUBLE) AS determinant,
           (trace + sqrt(greatest(trace ** 2 - 4 * determinant, 0))) / 2 AS steepest
    FROM usable
    GROUP BY dataset_id
),
runs AS (SELECT run_id, dataset_id, workers, coalesce(learning_rate, 0.1) AS learning_rate FROM train_runs)
SELECT run_id, workers, learning_rate, 2 / steepest AS sync_limit, sync_limit / nullif(workers, 0) AS stale_limit,
       CASE WHEN learning_rate < stale_limit THEN 'stable' WHEN learning_rate < sync_limit THEN 'sync_only'
            ELSE 'unstable' END AS verdict
FROM runs JOIN curvature USING (dataset_id)
"""
