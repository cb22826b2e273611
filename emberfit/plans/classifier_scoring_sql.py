"""DuckDB reference queries for the ``classifier_scoring`` jobs with their default settings."""

from emberfit.plans.images_sql import SCANS_CTE, SPLITS_CTE

_LATEST_STEP = "SELECT max(step) AS step FROM classifier_params"
_ALL_STEPS = "SELECT DISTINCT step FROM classifier_params"


def _forward_pass_cte(steps_query: str) -> str:
    """Build the forward pass CTEs. The last one, ``scored``, has one row per valid image and selected snapshot.

    Weight matrices are represented by column, with the bias as a final row multiplied by a constant input of 1.
    """
    return f"""{SCANS_CTE},
shapes AS (
    SELECT step, unnest([
        {{layer: 1, name: 'hid_w', n_in: 784, n_out: 100}}, {{layer: 1, name: 'hid_b', n_in: 1, n_out: 100}},
        {{layer: 2, name: 'sm_w', n_in: 100, n_out: 10}}, {{layer: 2, name: 'sm_b', n_in: 1, n_out: 10}}
    ], recursive := true)
    FROM ({steps_query})
),
entries AS (
    SELECT step, layer, name, place // n_out AS i, place % n_out AS j
    FROM (SELECT *, unnest(range(n_in * n_out)) AS place FROM shapes)
),
units AS (
    SELECT step, layer, j, list(coalesce(value, 0)::DOUBLE ORDER BY name DESC, i) AS weights
    FROM entries LEFT JOIN classifier_params USING (step, name, i, j)
    GROUP BY ALL
),
inputs AS (
    SELECT unnest((SELECT list(step) FROM ({steps_query}))) AS step, image_id,
           list_append(list_transform(pixels, lambda p: p / 255), 1) AS x
    FROM scans
    WHERE readable
),
first_layer AS (
    SELECT step, image_id, list(list_dot_product(x, weights) ORDER BY j) AS z,
           list_append(list(greatest(list_dot_product(x, weights), 0) ORDER BY j), 1) AS hidden
    FROM inputs JOIN units USING (step)
    WHERE layer = 1
    GROUP BY step, image_id
),
second_layer AS (
    SELECT step, image_id, j, list_dot_product(hidden, weights) AS score,
           exp(score - max(score) OVER (PARTITION BY step, image_id)) AS power
    FROM first_layer JOIN units USING (step)
    WHERE layer = 2
),
shares AS (SELECT *, power / sum(power) OVER (PARTITION BY step, image_id) AS p FROM second_layer),
scored AS (
    SELECT *, (list_position(probs, list_max(probs)) - 1)::INT AS predicted,
           CASE WHEN label BETWEEN 0 AND 9 THEN -ln(greatest(probs[label + 1], 1e-10)) END AS loss
    FROM (SELECT step, image_id, list(p ORDER BY j) AS probs FROM shares GROUP BY ALL)
    JOIN scans USING (image_id)
)"""


LATEST_SCORES_CTE = _forward_pass_cte(_LATEST_STEP)

FIRST_LAYER = f"WITH {LATEST_SCORES_CTE} SELECT image_id, z FROM scans LEFT JOIN first_layer USING (image_id)"

RECTIFIED_VECTORS = """
SELECT vec_id, list_transform(embedding, lambda e: if(e < 0, 0, e)) AS activations FROM embeddings
"""

SOFTMAX_VECTORS = """
WITH powers AS (
    SELECT vec_id, list_transform(embedding, lambda e: exp(e::DOUBLE - list_max(embedding))) AS powers
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda e: isfinite(e))) = len(embedding)
)
SELECT vec_id, list_transform(powers, lambda p: p / list_sum(powers)) AS probs
FROM embeddings LEFT JOIN powers USING (vec_id)
"""

PREDICTIONS = f"""
WITH {LATEST_SCORES_CTE} SELECT image_id, probs, predicted FROM scans LEFT JOIN scored USING (image_id)
"""

IMAGE_LOSSES = f"""
WITH {LATEST_SCORES_CTE}
SELECT image_id, label, loss, probs[label + 1] < 1e-10 AS clipped FROM scored WHERE loss IS NOT NULL
"""

WRITER_LOSSES = f"""
WITH {LATEST_SCORES_CTE}
SELECT writer_id, count(*) AS n_images, sum(loss) AS loss FROM scored WHERE loss IS NOT NULL GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
WITH {LATEST_SCORES_CTE},
cells AS (SELECT (range // 10)::INT AS label, (range % 10)::INT AS predicted FROM range(100))
SELECT label, predicted, count(image_id) AS n_images,
       n_images / nullif(sum(n_images) OVER (PARTITION BY label), 0) AS share
FROM cells LEFT JOIN scored USING (label, predicted)
GROUP BY label, predicted
"""

TOP_MISCLASSIFICATIONS = f"""
WITH {LATEST_SCORES_CTE}
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY loss DESC, image_id))::INT AS place,
       image_id, predicted, loss
FROM scored
WHERE loss IS NOT NULL AND predicted != label
QUALIFY place <= 10
"""

SNAPSHOT_SCORES = f"""
WITH {_forward_pass_cte(_ALL_STEPS)}, {SPLITS_CTE}
SELECT *, row_number() OVER (PARTITION BY split ORDER BY loss, step) = 1 AS is_best
FROM (
    SELECT step, split, count(*) AS n_images, sum(loss) AS loss,
           count(*) FILTER (predicted = label) AS n_correct
    FROM scored JOIN splits USING (image_id)
    GROUP BY ALL
)
"""

UNIT_ACTIVITY = f"""
WITH {_forward_pass_cte(_ALL_STEPS)}
SELECT step, unit::INT AS unit, count(*) FILTER (input > 0) AS n_active,
       avg(greatest(input, 0)) AS mean_activation, max(greatest(input, 0)) AS max_activation
FROM (SELECT step, unnest(range(100)) AS unit, unnest(z) AS input FROM first_layer)
GROUP BY ALL
"""
