"""DuckDB reference queries for the jobs in ``images`` with their default settings."""

SCANS_CTE = """scans AS (
    SELECT DISTINCT *,
           len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784 AS readable
    FROM digit_images
),
labelled AS (SELECT * FROM scans WHERE readable AND label BETWEEN 0 AND 9)"""

SPLITS_CTE = """splits AS (
    SELECT image_id,
           if(row_number() OVER (ORDER BY image_id) <= count(*) OVER () // 12, 'validation', 'train') AS split
    FROM labelled
)"""

IMAGE_STATUSES = """
SELECT image_id,
       CASE WHEN pixels IS NULL THEN 'no_pixels'
            WHEN len(pixels) != 784 THEN 'wrong_length'
            WHEN len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) != 784 THEN 'bad_pixel'
            WHEN label IS NULL THEN 'unlabelled'
            WHEN label NOT BETWEEN 0 AND 9 THEN 'bad_label'
            ELSE 'ok' END AS verdict,
       count(*) AS n_copies
FROM digit_images
GROUP BY ALL
"""

SCALED_PIXELS = f"""
WITH {SCANS_CTE}
SELECT image_id, CASE WHEN readable THEN list_transform(pixels, lambda p: (p / 255)::FLOAT) END AS features
FROM scans
"""

ONE_HOT_TARGETS = """
SELECT DISTINCT image_id,
       CASE WHEN label BETWEEN 0 AND 9
            THEN list_transform(range(10), lambda k: (k = label)::DOUBLE) END AS target
FROM digit_images
"""

SPLIT_POSITIONS = f"""
WITH {SCANS_CTE}, {SPLITS_CTE}
SELECT image_id, split, row_number() OVER (PARTITION BY split ORDER BY image_id) - 1 AS position FROM splits
"""
