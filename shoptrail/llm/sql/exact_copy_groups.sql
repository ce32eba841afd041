WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(squeezed) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY squeezed ORDER BY characters DESC, doc_id NULLS LAST)
