"""DuckDB reference queries for the jobs in ``examples`` with their default settings."""

USABLE_CTE = (
    "usable AS (SELECT DISTINCT * FROM xy_examples WHERE isfinite(x) AND isfinite(y))"
)

DATASET_BATCHES_CTE = f"""{USABLE_CTE},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY dataset_id ORDER BY row_id) - 1) // 100 AS batch_id
    FROM usable
)"""


def shard_batches_cte(workers: int) -> str:
    """Build the CTEs ending in ``batched``, which holds the usable rows with ``shard, batch_id, slot``."""
    return f"""{USABLE_CTE},
sharded AS (
    SELECT *, ({workers} * (row_number() OVER (ORDER BY row_id) - 1) // count(*) OVER ())::INT AS shard
    FROM usable
),
batched AS (
    SELECT *, place // 100 AS batch_id, (place % 100)::INT AS slot
    FROM (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY row_id) - 1 AS place FROM sharded)
)"""


STATUS_COUNTS = """
SELECT dataset_id,
       CASE WHEN x IS NULL OR y IS NULL THEN 'missing'
            WHEN isfinite(x) AND isfinite(y) THEN 'ok'
            ELSE 'not_finite' END AS verdict,
       count(DISTINCT row_id) AS n_rows,
       count(*) - count(DISTINCT row_id) AS n_repeats
FROM xy_examples
GROUP BY ALL
"""

AFFINE_TARGETS = (
    "SELECT DISTINCT row_id, x, 0.68 * x::DOUBLE + 1.2 AS target FROM xy_examples"
)

SHARD_RANGES = f"""
WITH {shard_batches_cte(7)}
SELECT shard, count(*) AS n_rows, min(row_id) AS first_id, max(row_id) AS last_id FROM batched GROUP BY shard
"""

BATCH_SLOTS = (
    f"WITH {shard_batches_cte(2)} SELECT row_id, shard, batch_id, slot FROM batched"
)

FULL_BATCH_ROWS = f"""
WITH {DATASET_BATCHES_CTE}
SELECT row_id, dataset_id, batch_id FROM batched
QUALIFY count(*) OVER (PARTITION BY dataset_id, batch_id) = 100
"""

PACKED_BATCHES = f"""
WITH {DATASET_BATCHES_CTE}
SELECT dataset_id, batch_id, list(x ORDER BY row_id) AS xs, list(y ORDER BY row_id) AS ys
FROM batched
GROUP BY ALL
"""

STEP_SCHEDULE = f"""
WITH {shard_batches_cte(7)},
batches AS (SELECT shard, batch_id, min(row_id) AS first_id FROM batched GROUP BY ALL HAVING count(*) = 100),
shards AS (SELECT shard, count(*) AS n_batches FROM batches GROUP BY shard),
turns AS (SELECT shard, n_batches, unnest(range(30000)) AS turn FROM shards),
steps AS (
    SELECT row_number() OVER (ORDER BY turn, shard) AS global_step, shard, turn % n_batches AS batch_id
    FROM turns
)
SELECT global_step, shard, batch_id, first_id
FROM steps JOIN batches USING (shard, batch_id)
WHERE global_step <= 30000
"""

FEED_HEALTH = """
WITH batches AS (
    SELECT run_id, count(*) FILTER (inside) AS delivered, count(*) FILTER (NOT inside) AS strays,
           count(DISTINCT slot) FILTER (inside) AS arrived,
           count(DISTINCT slot) FILTER (inside AND isfinite(x) AND isfinite(y)) AS usable,
           max(epoch_us(arrived_at) - epoch_us(drawn_at)) / 1e6 AS delay_s
    FROM (SELECT *, slot BETWEEN 0 AND 99 AS inside FROM feed_examples)
    GROUP BY run_id, batch_no
)
SELECT run_id, count(*) AS n_batches, count(*) FILTER (usable = 100) AS n_complete,
       sum(100 - arrived)::BIGINT AS lost_slots, sum(arrived - usable)::BIGINT AS bad_slots,
       sum(delivered - arrived)::BIGINT AS n_repeats, sum(strays)::BIGINT AS stray_rows, max(delay_s) AS worst_delay_s
FROM batches
GROUP BY run_id
"""
