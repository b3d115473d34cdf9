WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
