"""DuckDB reference queries for the jobs in ``runs``, using their default settings."""

RECORDS_CTE = "records AS (SELECT DISTINCT ON (run_id, worker, ts) * FROM step_trace)"

GAPS_CTE = f"""{RECORDS_CTE},
gaps AS (
    SELECT run_id, worker,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY run_id, worker ORDER BY ts)) / 1e6 AS gap
    FROM records
    QUALIFY gap IS NOT NULL
)"""

_LINES_CTE = """lines AS (
    SELECT DISTINCT run_id, worker, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS line
    FROM log_lines
)"""

LOG_MESSAGES = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, ts,
       strftime(make_timestamp(epoch_us(ts)), '%a, %d %b %Y %H:%M:%S') AS stamp,
       replace(printf('task: %d, step: %d, weight: %f, biase: %f, loss: %f',
                      worker, global_step, weight::DOUBLE, bias::DOUBLE, loss::DOUBLE),
               '-nan', 'nan') AS message
FROM records
WHERE global_step > 0 AND weight IS NOT NULL AND bias IS NOT NULL AND loss IS NOT NULL
"""

CLASSIFIER_LOG_LINES = f"""
WITH {RECORDS_CTE},
steps AS (
    SELECT run_id, worker, global_step, epoch_us(ts)::DECIMAL(20) * 0.000001 AS seconds,
           row_number() OVER (PARTITION BY run_id, worker ORDER BY ts) AS place
    FROM records JOIN train_runs USING (run_id)
    WHERE kind = 'classifier'
),
logs AS (SELECT run_id, worker, count(*) AS n, min(seconds) AS began, max(seconds) AS ended FROM steps GROUP BY ALL)
SELECT run_id, worker, place + 1 AS line_no,
       concat(seconds, ': Worker ', worker, ': training step ', place, ' done (global step:', global_step, ')') AS line
FROM steps
UNION ALL SELECT run_id, worker, 1, concat('Traing begins @ ', began) FROM logs
UNION ALL SELECT run_id, worker, n + 2, concat('Training ends @ ', ended) FROM logs
UNION ALL SELECT run_id, worker, n + 3, concat('Training elapsed time:', ended - began, ' s') FROM logs
"""

_INT_PATTERN = "[0-9]{1,18}"
_FLOAT_PATTERN = r"(nan|inf|-inf|-?[0-9]+\.[0-9]{6})"
_TIME_PATTERN = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})"
_UNIX_TIME_PATTERN = r"([0-9]{10}\.[0-9]{6})"

PARSED_STEPS = rf"""
WITH {_LINES_CTE},
matched AS (
    SELECT *,
           regexp_extract(line,
               '^(?:{_TIME_PATTERN} [^ ]+ INFO task: {_INT_PATTERN}, )?step: ({_INT_PATTERN}), weight: {_FLOAT_PATTERN}, biase: {_FLOAT_PATTERN}, loss: {_FLOAT_PATTERN}$',
               ['time', 'step', 'weight', 'bias', 'loss']) AS l,
           regexp_extract(line,
               '^{_UNIX_TIME_PATTERN}: Worker {_INT_PATTERN}: training step ({_INT_PATTERN}) done \(global step:({_INT_PATTERN})\)$',
               ['time', 'local', 'step']) AS c
    FROM lines
)
SELECT run_id, worker, line_no, if(l.time = '', 'online', 'linear') AS kind,
       try_strptime(l.time, '%d %b %Y %H:%M:%S') AT TIME ZONE 'UTC' AS ts,
       l.step::BIGINT AS global_step, NULL::BIGINT AS local_step,
       l.weight::DOUBLE AS weight, l.bias::DOUBLE AS bias, l.loss::DOUBLE AS loss
FROM matched
WHERE l.step != '' AND (l.time = '' OR ts IS NOT NULL)
UNION ALL
SELECT run_id, worker, line_no, 'classifier',
       make_timestamp(replace(c.time, '.', '')::BIGINT) AT TIME ZONE 'UTC',
       c.step::BIGINT, c.local::BIGINT, NULL, NULL, NULL
FROM matched
WHERE c.step != ''
"""

STEP_NUMBERS = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, ts,
       row_number() OVER (PARTITION BY run_id, worker ORDER BY ts) AS local_step,
       row_number() OVER (PARTITION BY run_id ORDER BY ts, worker) AS run_step
FROM records
"""

COST_SERIES = """
SELECT run_id, global_step, 'cost' AS tag, ts, loss AS value
FROM step_trace
WHERE loss IS NOT NULL AND global_step % 100 = 1
QUALIFY row_number() OVER (PARTITION BY run_id, global_step ORDER BY ts DESC, worker DESC) = 1
"""

WORKER_SPEEDS = f"""
WITH {RECORDS_CTE}
SELECT run_id, worker, count(*) AS steps, min(ts) AS began_at, max(ts) AS ended_at,
       (epoch_us(ended_at) - epoch_us(began_at)) / 1e6 AS elapsed_s,
       CASE WHEN steps > 1 THEN (steps - 1) / elapsed_s END AS steps_per_s
FROM records
GROUP BY run_id, worker
"""

RUN_OUTCOMES = """
WITH reach AS (SELECT run_id, max(global_step) AS reached FROM step_trace GROUP BY run_id),
losses AS (
    SELECT run_id, loss AS last_loss FROM step_trace WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, worker DESC) = 1
)
SELECT run_id,
       coalesce(last_step, CASE kind WHEN 'classifier' THEN 10000 WHEN 'online' THEN 100 ELSE 30000 END)
           AS step_limit,
       reached,
       CASE WHEN reached IS NOT NULL THEN greatest(reached - step_limit, 0) END AS overshoot,
       last_loss,
       CASE WHEN reached IS NULL THEN 'untraced'
            WHEN NOT isfinite(last_loss) THEN 'diverged'
            WHEN reached >= step_limit THEN 'finished'
            ELSE 'stopped' END AS outcome
FROM train_runs LEFT JOIN reach USING (run_id) LEFT JOIN losses USING (run_id)
"""

RUN_ATTEMPTS = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, coalesce(global_step < lag(global_step) OVER (PARTITION BY run_id ORDER BY ts, worker), true)
                  AS opens
    FROM records
),
attempts AS (
    SELECT run_id, attempt, count(*) AS n_records, min(ts) AS began_at, max(ts) AS ended_at,
           first(global_step ORDER BY ts, worker) AS first_step,
           last(global_step ORDER BY ts, worker) AS final_step
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY ts, worker) AS attempt
        FROM marked
    )
    GROUP BY run_id, attempt
)
SELECT run_id, attempt, n_records, began_at, first_step, final_step,
       lag(final_step) OVER run - first_step + 1 AS redone_steps,
       (epoch_us(began_at) - lag(epoch_us(ended_at)) OVER run) / 1e6 AS downtime_s
FROM attempts
WINDOW run AS (PARTITION BY run_id ORDER BY attempt)
"""

STALENESS_SHARES = f"""
WITH updates AS (
    SELECT run_id, run_step - lag(run_step) OVER (PARTITION BY run_id, worker ORDER BY ts) - 1 AS staleness
    FROM ({STEP_NUMBERS})
)
SELECT run_id, staleness, count(*) AS n_updates,
       n_updates / sum(n_updates) OVER (PARTITION BY run_id) AS share
FROM updates
WHERE staleness IS NOT NULL
GROUP BY run_id, staleness
"""

WORKER_SLOWDOWNS = f"""
WITH {GAPS_CTE}
SELECT run_id, worker, count(*) AS n_gaps, median(gap) AS median_gap_s,
       median_gap_s / min(median_gap_s) OVER (PARTITION BY run_id) AS slowdown
FROM gaps
GROUP BY run_id, worker
"""

CONVERGENCE = f"""
WITH {RECORDS_CTE},
smoothed AS (
    SELECT run_id, ts, global_step, row_number() OVER run AS place,
           first_value(loss::DOUBLE) OVER run AS first_loss,
           CASE WHEN place >= 20 THEN list_sum(list(loss::DOUBLE) OVER (run ROWS 19 PRECEDING)) / 20 END AS mean
    FROM records
    WHERE isfinite(loss)
    WINDOW run AS (PARTITION BY run_id ORDER BY ts, worker)
)
SELECT run_id, first_loss, min(mean) AS best_smoothed,
       arg_min(global_step, place) FILTER (mean <= first_loss / 10) AS converged_step,
       arg_min(ts, place) FILTER (mean <= first_loss / 10) AS converged_at
FROM smoothed
GROUP BY run_id, first_loss
"""


def _latest_reports_cte(pattern: str) -> str:
    return f"""{_LINES_CTE},
reports AS (
    SELECT run_id, arg_max(regexp_extract(line, '{pattern}', 1), line_no)::DOUBLE AS report
    FROM lines
    WHERE regexp_full_match(line, '{pattern}')
    GROUP BY run_id, worker
)"""


_RESULT_PATTERN = r"After [0-9]+ training step\(s\), validation cross entropy = ([0-9]+(\.[0-9]+)?(e[+-][0-9]{2})?)"
_ELAPSED_PATTERN = r"Training elapsed time:([0-9]+\.[0-9]{6}) s"

RUN_RANKING = f"""
WITH {_latest_reports_cte(_RESULT_PATTERN)}
SELECT run_id, count(*) AS n_workers, min(report) AS best, max(report) AS worst,
       rank() OVER (ORDER BY worst) AS place,
       coalesce(any_value(hidden_units), 100) AS hidden_units,
       coalesce(any_value(learning_rate), 0.01) AS learning_rate
FROM reports JOIN train_runs USING (run_id)
GROUP BY run_id
"""

RUN_THROUGHPUT = f"""
WITH {_latest_reports_cte(_ELAPSED_PATTERN)}
SELECT run_id, count(*) AS n_workers, coalesce(any_value(hidden_units), 100) AS hidden_units,
       max(report) AS elapsed_s,
       coalesce(any_value(last_step), 10000) / nullif(elapsed_s, 0) AS steps_per_s,
       steps_per_s * coalesce(any_value(batch_size), 100) AS images_per_s
FROM reports JOIN train_runs USING (run_id)
GROUP BY run_id
"""
