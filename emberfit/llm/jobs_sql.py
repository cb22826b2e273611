"""DuckDB SQL equivalents of the output columns in ``jobs`` that do not depend on a trained model."""

TEXT_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS content
    FROM numbered
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

INFILLING_CHECKSUMS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, [('0x' || sha256('1:' || doc_id)[8 * k + 1 : 8 * k + 8])::BIGINT FOR k IN range(4)] AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM documents
),
cut AS (
    SELECT *, coalesce(array_to_string(units[1 : low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1 : n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""
