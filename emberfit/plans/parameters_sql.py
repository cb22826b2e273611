"""DuckDB reference queries for the jobs in ``parameters``, using their default settings."""

LATEST_SNAPSHOT = """
SELECT name, i, j, step, value, m, v
FROM classifier_params
WHERE step = (SELECT max(step) FROM classifier_params)
"""

UPDATED_PARAMETERS = f"""
WITH pending AS (
    SELECT name, i, j, count(*) AS n, avg(grad::DOUBLE) AS g
    FROM (SELECT DISTINCT * FROM gradient_pushes WHERE isfinite(grad))
    GROUP BY ALL
),
joined AS (
    SELECT name, i, j, coalesce(n, 0) AS n_grads, g, step + 1 AS t,
           value::DOUBLE AS old_value, m::DOUBLE AS old_m, v::DOUBLE AS old_v,
           0.9 * old_m + 0.1 * g AS new_m, 0.999 * old_v + 0.001 * g * g AS new_v,
           0.01 * sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t) * new_m / (sqrt(new_v) + 1e-8) AS adam_step
    FROM ({LATEST_SNAPSHOT}) LEFT JOIN pending USING (name, i, j)
)
SELECT 'sgd' AS optimizer, name, i, j, n_grads,
       old_value - 0.1 * coalesce(g, 0) AS value, old_m AS m, old_v AS v
FROM joined
UNION ALL
SELECT 'adam', name, i, j, n_grads,
       old_value - coalesce(adam_step, 0), coalesce(new_m, old_m), coalesce(new_v, old_v)
FROM joined
"""

WORKER_GRADIENTS = f"""
WITH pushed AS (
    SELECT *, if(isfinite(grad) AND step IS NOT NULL, abs(grad::DOUBLE), NULL) AS size
    FROM (SELECT DISTINCT * FROM gradient_pushes) LEFT JOIN ({LATEST_SNAPSHOT}) USING (name, i, j)
),
workers AS (
    SELECT worker, count(*) AS n_gradients, count(*) FILTER (isfinite(grad) IS NOT TRUE) AS n_broken,
           count(*) FILTER (isfinite(grad) AND step IS NULL) AS n_unknown, sqrt(avg(size ** 2)) AS rms_gradient,
           max(size) AS largest_gradient, min(pushed_at) AS first_pushed_at, max(pushed_at) AS last_pushed_at
    FROM pushed
    GROUP BY worker
),
marked AS (
    SELECT *, (max(epoch_us(last_pushed_at)) OVER () - epoch_us(first_pushed_at)) / 1e6 AS oldest_age_s,
           coalesce(rms_gradient > 3 * exp(avg(ln(nullif(rms_gradient, 0))) OVER ()), false) AS is_outsized
    FROM workers
)
SELECT *, oldest_age_s > 3600 AS is_overdue,
       CASE WHEN is_outsized THEN 'outsized' WHEN is_overdue THEN 'overdue'
            WHEN n_broken + n_unknown > 0 THEN 'broken' ELSE 'ok' END AS verdict
FROM marked
"""
