"""DuckDB reference queries over the full tables, giving each streaming job's result once all input has arrived."""

from emberfit.plans.classifier_scoring_sql import LATEST_SCORES_CTE
from emberfit.plans.runs_sql import RECORDS_CTE

COMPLETE_BATCHES = """
SELECT run_id, batch_no, list(x ORDER BY slot) AS xs, list(0.1 * x::DOUBLE + 0.3 ORDER BY slot) AS ys,
       max(arrived_at) AS completed_at
FROM (SELECT DISTINCT * FROM feed_examples WHERE slot BETWEEN 0 AND 99 AND isfinite(x))
GROUP BY run_id, batch_no
HAVING count(*) = 100
"""

RUN_PROGRESS = f"""
WITH {RECORDS_CTE}
SELECT run_id, count(*) OVER run AS n_records, count(DISTINCT worker) OVER run AS n_workers,
       max(global_step) OVER run AS max_step, ts AS latest_ts, global_step AS latest_step, loss, weight, bias,
       min(ts) FILTER (NOT isfinite(loss)) OVER run AS diverged_at
FROM records
WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (run ORDER BY ts DESC, worker DESC) = 1
"""

LOSS_WINDOWS = f"""
WITH {RECORDS_CTE}
SELECT run_id, to_timestamp((floor(epoch_us(ts) / 60e6) - minutes_back) * 60) AS window_start,
       count(*) AS n_records, count(*) FILTER (NOT isfinite(loss)) AS n_not_finite,
       avg(loss::DOUBLE) FILTER (isfinite(loss)) AS mean_loss
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM records)
GROUP BY ALL
"""

DAILY_TALLIES = f"""
WITH {LATEST_SCORES_CTE}
SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_date, predicted, count(*) AS n_images,
       count(loss) AS n_labelled, count(*) FILTER (label = predicted) AS n_correct,
       coalesce(sum(loss), 0) AS loss
FROM scored
GROUP BY scan_date, predicted
"""
