WITH trimmed AS (
    SELECT file_name,
        [nullif(nullif(trim(field, e' \t'), ''), 'NA') FOR field IN fields] AS texts,
        [try_cast(regexp_extract(text, '^[-+.eE\d]+$') AS DOUBLE) FOR text IN texts] AS doubles,
        [if(isfinite(number), number, NULL) FOR number IN doubles] AS finite
    FROM csv_records
    WHERE len(fields) <= 10
)
SELECT file_name, texts[1] AS crop, finite[2] AS crop_year, texts[3] AS season, texts[4] AS state,
    finite[5] AS area, finite[6] AS production, finite[7] AS annual_rainfall,
    finite[8] AS fertilizer, finite[9] AS pesticide, finite[10] AS yield
FROM trimmed
