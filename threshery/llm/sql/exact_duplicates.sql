WITH normalised AS (
    SELECT doc_id, length(text) AS code_points,
           regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM texts
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER (PARTITION BY bare ORDER BY code_points DESC, doc_id) = 1 AS kept,
       sha256(bare) AS text_sha256
FROM normalised
