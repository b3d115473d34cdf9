SELECT count(*) AS total_records, 10 AS total_columns,
    count(DISTINCT [crop]) AS unique_crops,
    count(DISTINCT [state]) AS unique_states,
    count(DISTINCT [season]) AS unique_seasons,
    min(crop_year) AS first_year, max(crop_year) AS last_year,
    if(bool_and(crop_year IS NOT NULL), first_year || ' to ' || last_year, 'NA to NA') AS year_range
FROM clean
