SELECT review_id, verdict, flag_ordinal AS ordinal,
    verdict IS NULL OR flag_ordinal IS NOT NULL AS is_valid
FROM crop_reviews
LEFT JOIN flags ON verdict = data_quality_flag
